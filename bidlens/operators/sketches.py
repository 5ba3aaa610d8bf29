"""Approximate aggregates: distinct counts and winning-price quantiles.

Both are mergeable sketches (HyperLogLog and Greenwald-Khanna summaries), so
each task aggregates its rows locally and only sketches are shuffled; a hot
group costs no more network than a cold one.

Distinct counts use the DataSketches HLL sketch: a group with few values keeps
an exact list of hashed coupons (so small counts are exact in practice) and
switches to 2^lg_k registers only when it grows, which bounds the memory of
every group and the relative standard error at about 1.04 / sqrt(2^lg_k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Register count exponent of the distinct-count sketches (0.8% standard error).
DISTINCT_LG_K = 14
# Accuracy of the quantile summaries (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10000


def approx_distinct(c: Column | str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as a double (0.0 when there are none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def approx_distinct_devices(users: DataFrame, keys: Sequence[str], lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct identified users per group; 0 for a group without identified rows."""
    identified_user = F.when(~F.col("anonymous"), F.col("user_id"))
    return users.groupBy(*keys).agg(approx_distinct(identified_user, lg_k).alias("approx_devices"))


def winprice_quantiles(log: DataFrame, keys: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Count, median and 90th percentile of winning prices per group (won rows with a price)."""
    wins = log.where((F.col("iswin") == 1) & F.col("winprice").isNotNull())
    q = F.percentile_approx("winprice", [0.5, 0.9], accuracy)
    return wins.groupBy(*keys).agg(F.count(F.lit(1)).alias("wins"), q.alias("_q")).select(
        *keys, "wins", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
