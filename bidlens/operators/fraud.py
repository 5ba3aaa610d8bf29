"""Users who click far more often than chance explains."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.workspace import materialize, run_dir

# Chances below this are as good as equal.
LEAST_CHANCE = 1e-12
FALSE_SHARE = 0.01


def chance_of_at_least(clicks: int, exposures: int, rate: float) -> float:
    """The chance of that many clicks or more if each exposure is clicked with chance ``rate``.

    Adds up the shorter side of the distribution, from ``clicks`` outwards
    until further terms no longer matter.
    """
    if clicks <= 0 or rate >= 1:
        return 1.0
    if clicks > exposures or rate <= 0:
        return 0.0
    above = clicks > exposures * rate
    k = clicks if above else clicks - 1
    term = math.exp(
        math.lgamma(exposures + 1) - math.lgamma(k + 1) - math.lgamma(exposures - k + 1) + k * math.log(rate) + (exposures - k) * math.log1p(-rate)
    )
    total, odds = 0.0, rate / (1 - rate)
    while term > total * 1e-17:
        total += term
        if above:
            term *= (exposures - k) / (k + 1) * odds
            k += 1
        else:
            term *= k / (exposures - k + 1) / odds
            k -= 1
    return min(1.0, total) if above else max(0.0, 1 - total)


def suspicious_clickers(exposures: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(user_id, exposures, clicks, p_value, suspicious) from rows (user_id, clicked).

    Of the suspicious users at most about ``false_share`` are there by chance
    (Benjamini and Hochberg, 1995). Chances are worked out once for each pair of
    exposures and clicks that occurs, not for each user.
    """
    folder = run_dir(exposures.sparkSession, "suspicious_clickers")
    users = materialize(
        exposures.groupBy("user_id").agg(F.count(F.lit(1)).alias("exposures"), F.count_if("clicked").alias("clicks")), f"{folder}/users"
    )
    kinds = users.groupBy("exposures", "clicks").agg(F.count(F.lit(1)).alias("users"))
    all_users, seen, clicked = users.agg(F.count(F.lit(1)), F.sum("exposures"), F.sum("clicks")).first()
    rate = clicked / seen if seen else 0.0

    def chances(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [chance_of_at_least(c, n, rate) for c, n in zip(frame["clicks"].tolist(), frame["exposures"].tolist(), strict=True)]
            yield frame.assign(p_value=np.where(np.array(found) < LEAST_CHANCE, 0.0, found))

    kinds = materialize(kinds.mapInPandas(chances, "exposures long, clicks long, users long, p_value double"), f"{folder}/chances")
    no_larger = F.sum("users").over(Window.orderBy("p_value"))
    below = kinds.groupBy("p_value").agg(F.sum("users").alias("users")).withColumn("no_larger", no_larger)
    limit = below.where(F.col("p_value") <= false_share * F.col("no_larger") / max(1, all_users)).agg(F.max("p_value")).first()[0]
    suspicious = F.lit(False) if limit is None else F.col("p_value") <= F.lit(limit)
    return users.join(kinds.drop("users"), ["exposures", "clicks"]).select("user_id", "exposures", "clicks", "p_value", suspicious.alias("suspicious"))
