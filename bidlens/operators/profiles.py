"""Weighted tag profiles per user, and the audience reports built on them.

A profile weight is the number of the user's events carrying the tag. Profiles
are counted in long form, ``groupBy(user_id, tag).count()``, whose partial
aggregation collapses a hot user (a junk identity shared by many devices)
before the shuffle; nesting per user happens only afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.text import explode_values
from bidlens.operators.identity import filter_identified, with_user
from bidlens.operators.sketches import approx_distinct


def profile_counts(tagged: DataFrame, user: str = "user_id", tags: str = "tags") -> DataFrame:
    """(user_id, tag, weight) from events carrying a user key and a tag array."""
    return (
        tagged.select(F.col(user).alias("user_id"), explode_values(tags).alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("user_id", "tag")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def identified_users(log: DataFrame) -> DataFrame:
    """Identified rows with their user key (the identity filter reaches the scan)."""
    return with_user(filter_identified(log))


def nest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user: the whole profile as a map, and its tag count."""
    return profiles.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("tag", "weight")))).alias("profile"),
        F.count(F.lit(1)).alias("tag_count"),
    )


def top_tags_per_user(profiles: DataFrame, k: int = 5) -> DataFrame:
    """The k heaviest tags of each user, ties by tag in binary order."""
    w = Window.partitionBy("user_id").orderBy(F.col("weight").desc(), F.col("tag").asc())
    return (
        profiles.withColumn("tag_rank", F.row_number().over(w))
        .where(F.col("tag_rank") <= k)
        .select("user_id", "tag_rank", "tag", "weight")
    )


def audience_size_by_tag(profiles: DataFrame) -> DataFrame:
    """Distinct users and summed weights per tag (profile rows are unique per user and tag)."""
    return profiles.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("long").alias("events")
    )


def approx_audience_size_by_tag(tagged: DataFrame) -> DataFrame:
    """Estimated distinct users per tag, straight from tagged events.

    Skips the exact (user, tag) de-duplication shuffle: each task keeps one
    HLL sketch per tag and only sketches cross the network.
    """
    return (
        tagged.select("user_id", explode_values("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(approx_distinct("user_id").alias("approx_users"))
    )


def keyword_frequency(tagged: DataFrame, unknown_tag: str) -> DataFrame:
    """Events and distinct users per keyword tag, leaving out the unknown-keywords tag."""
    return (
        tagged.select("user_id", explode_values("tags").alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != unknown_tag))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("user_count"))
    )
