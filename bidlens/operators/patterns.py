"""Patterns in the log: keywords that keep company, audiences that overlap, and lasting shifts of traffic."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 entries: a standard error of 0.8 %.
SKETCH_LG_ENTRIES = 14
# What a further level costs, in twice the logarithm of the likelihood.
LEVEL_COST = 30.0


def closed_sets(baskets: DataFrame, least_percent: float = 1.0, column: str = "items") -> DataFrame:
    """(items, event_count, lift) of the sets in at least ``least_percent`` of all rows that no larger set matches in every row.

    ``baskets`` should be a stored table, with distinct items in each row.
    """
    total = baskets.count()
    least = max(1, math.ceil(round(total * least_percent / 100, 6)))
    # Half a row below the least count, so that rounding can't lose a set.
    found = FPGrowth(itemsCol=column, minSupport=max(0.0, (least - 0.5) / max(1, total))).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("event_count")).where(F.col("event_count") >= least)
    # If any larger set occurs as often, one with a single further item does.
    inner = sets.select("items", "event_count", F.explode("items").alias("without")).select(
        F.array_remove("items", F.col("without")).alias("items"), "event_count"
    )
    closed = sets.join(inner.distinct(), ["items", "event_count"], "left_anti")
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), (F.col("event_count") / total).alias("share"))
    chance = closed.select("items", "event_count", F.explode("items").alias("item")).join(single, "item").groupBy("items", "event_count").agg(
        F.product("share").alias("chance")
    )
    return chance.select("items", "event_count", (F.col("event_count") / total / F.col("chance")).alias("lift"))


def audience_sketches(seen: DataFrame, group: str, user: str = "user_id") -> DataFrame:
    """(group, audience): one theta sketch of the distinct users of each group. Only sketches are shuffled."""
    return seen.groupBy(group).agg(F.theta_sketch_agg(user, SKETCH_LG_ENTRIES).alias("audience"))


def merge_sketches(stored: DataFrame, further: DataFrame, group: str) -> DataFrame:
    """The sketches of both tables together, one per group."""
    return stored.unionByName(further).groupBy(group).agg(F.theta_union_agg("audience", SKETCH_LG_ENTRIES).alias("audience"))


def audience_overlap(sketches: DataFrame, group: str) -> DataFrame:
    """(group_a, group_b, approx_both, approx_either) for every two groups, the smaller first."""
    a = sketches.select(F.col(group).alias("group_a"), F.col("audience").alias("a"))
    b = sketches.select(F.col(group).alias("group_b"), F.col("audience").alias("b"))
    return a.join(b, F.col("group_a") < F.col("group_b")).select(
        "group_a", "group_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("approx_both"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LG_ENTRIES)).cast("double").alias("approx_either"),
    )


def split_levels(own: np.ndarray, everyone: np.ndarray, level_cost: float = LEVEL_COST) -> list[int]:
    """Where the levels of a share start: the division with the smallest sum of ``level_cost - 2 k ln(k / n)``.

    k and n are the level's sums of ``own`` and ``everyone``. Solved from left
    to right. A start that is already worse than a fresh level stays worse and
    is dropped, as in Killick, Fearnhead and Eckley (2012).
    """
    k, n = np.r_[0, np.cumsum(own)].astype(float), np.r_[0, np.cumsum(everyone)].astype(float)

    def misfit(start: np.ndarray, end: int) -> np.ndarray:
        count = k[end] - k[start]
        return -2 * count * np.log(np.where(count > 0, count, 1) / np.where(count > 0, n[end] - n[start], 1))

    if misfit(np.array([0]), len(own))[0] <= level_cost:
        return [0]
    best, before = np.zeros(len(own) + 1), np.zeros(len(own) + 1, int)
    starts = np.array([0])
    for end in range(1, len(own) + 1):
        cost = best[starts] + misfit(starts, end)
        choice = cost.argmin()
        best[end], before[end] = cost[choice] + level_cost, starts[choice]
        starts = np.append(starts[cost < best[end]], end)
    out, end = [], len(own)
    while end:
        end = int(before[end])
        out.append(end)
    return out[::-1]


def level_shifts(per_hour: DataFrame, group: str, hour: str = "event_hour", count: str = "event_count") -> DataFrame:
    """(group, level_start, level_end, event_count, traffic_share): levels of each group's share of all rows over time.

    ``per_hour`` counts rows by group and hour; rows without a group count for
    the whole only. The hours with any row are known to every task, one number each.
    """
    totals = per_hour.groupBy(hour).agg(F.sum(count).alias("n")).orderBy(hour).toPandas()
    hours, everyone = totals[hour].tolist(), totals["n"].to_numpy()
    place = {h: i for i, h in enumerate(hours)}

    def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(len(hours), np.int64)
        own[rows[hour].map(place)] = rows[count]
        starts = split_levels(own, everyone)
        ends = [*starts[1:], len(hours)]
        counts = np.add.reduceat(own, starts)
        return pd.DataFrame({
            group: key[0], "level_start": [hours[s] for s in starts], "level_end": [hours[e - 1] for e in ends],
            "event_count": counts, "traffic_share": counts / np.add.reduceat(everyone, starts),
        })

    fields = f"{group} string, level_start string, level_end string, event_count long, traffic_share double"
    return per_hour.where(F.col(group).isNotNull()).groupBy(group).applyInPandas(divide, fields)
