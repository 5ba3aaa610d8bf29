"""How the chance to win an auction rises with the bid.

The estimate is the isotonic regression of won and lost bids: the rates that
never fall as the price rises and are closest to what happened. Neighbouring
prices whose rates fall are pooled until none do. Pooling may happen in any
order, so tasks pool stretches of prices first and few pools are left to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.funnel import PLATFORM_THRESHOLD
from bidlens.workspace import materialize, run_dir

PLATFORM = "adplatformproviderid"


def bid_counts(log: DataFrame) -> DataFrame:
    """(platform, bidprice, bids, wins) over the rows that the funnel counts as bids and that have a price."""
    bids = log.where(
        (F.col(PLATFORM) >= PLATFORM_THRESHOLD) & F.col("bidprice").isNotNull() & ~F.isnan("bidprice")
        & F.expr("iseffective = 1 and isbilling = 1 and isbid = 1 and adorderid != 0")
    )
    return bids.groupBy(PLATFORM, "bidprice").agg(F.count(F.lit(1)).alias("bids"), F.count_if(F.col("iswin") == 1).alias("wins"))


def pools(bids: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """The first position of each entry's pool, for entries in order of price."""
    stack: list[list[int]] = []  # start, bids, wins
    for start, (n, won) in enumerate(zip(bids.tolist(), wins.tolist(), strict=True)):
        stack.append([start, n, won])
        # Compared as fractions of whole numbers, so that equal rates are equal.
        while len(stack) > 1 and stack[-2][2] * stack[-1][1] >= stack[-1][2] * stack[-2][1]:
            _, n, won = stack.pop()
            stack[-1][1] += n
            stack[-1][2] += won
    starts = np.array([s for s, _, _ in stack], int)
    return np.repeat(starts, np.diff(np.append(starts, len(bids))))


def _pool_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, own in frame.groupby(PLATFORM, sort=False):
            yield own.assign(pool=own["bidprice"].to_numpy()[pools(own["bids"].to_numpy(), own["wins"].to_numpy())])


def _pool_platform(own: pd.DataFrame) -> pd.DataFrame:
    own = own.sort_values("pool", ignore_index=True)
    first = pools(own["bids"].to_numpy(), own["wins"].to_numpy())
    total = own.groupby(first)[["bids", "wins"]].sum()
    return own[[PLATFORM, "pool"]].assign(win_rate=(total["wins"] / total["bids"]).loc[first].to_numpy())


def win_rates(counts: DataFrame) -> DataFrame:
    """The counts with ``win_rate``, which never falls within a platform as the price rises."""
    in_order = counts.repartitionByRange(PLATFORM, "bidprice").sortWithinPartitions(PLATFORM, "bidprice")
    fields = f"{PLATFORM} int, bidprice double, bids long, wins long, pool double"
    pooled = materialize(in_order.mapInPandas(_pool_stretches, fields), f"{run_dir(counts.sparkSession, 'win_rates')}/pools")
    sums = pooled.groupBy(PLATFORM, "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    rates = sums.groupBy(PLATFORM).applyInPandas(_pool_platform, f"{PLATFORM} int, pool double, win_rate double")
    return pooled.join(rates, [PLATFORM, "pool"]).select(PLATFORM, "bidprice", "bids", "wins", "win_rate")
