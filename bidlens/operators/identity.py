"""Device identities and user keys per event, and per-user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.eventtime import event_time_text
from bidlens.functions.identity import (
    has_identity,
    identity_list,
    user_key,
    winning_identity_column,
)
from bidlens.functions.text import not_blank
from bidlens.layout import IDENTITY_COLUMNS


def with_identities(log: DataFrame, normalize: bool = False) -> DataFrame:
    """Adds ``ids``: every non-blank identity, upper-cased and prefixed, in priority order."""
    return log.withColumn("ids", identity_list(normalize))


def with_user(log: DataFrame, session: str = "sessionid", normalize: bool = False) -> DataFrame:
    """Adds ``ids``, ``user_id`` and ``anonymous``.

    ``user_id`` is the first identity; a row with none gets 'ANON:' plus the MD5
    of its session id, so equal sessions share one anonymous user and retries
    give the same key.
    """
    with_ids = with_identities(log, normalize)
    return with_ids.withColumn("user_id", user_key(F.col("ids"), F.col(session))).withColumn(
        "anonymous", F.size("ids") == 0
    )


def filter_identified(log: DataFrame) -> DataFrame:
    """Rows with at least one non-blank identity column."""
    return log.where(has_identity())


def identity_kind_counts(log: DataFrame) -> DataFrame:
    """Per identity column: rows it identifies, and rows where it is present at all.

    One aggregation grouped by the winning column (at most 16 groups, partial
    aggregation in every task) counts rows and, per column, rows where it is
    present; the column totals are then summed over those few rows.
    """
    grouped = log.groupBy(winning_identity_column().alias("identity_column")).agg(
        F.count(F.lit(1)).alias("event_count"),
        *[F.count_if(not_blank(c)).alias(f"p_{c}") for c in IDENTITY_COLUMNS],
    )
    everywhere = Window.partitionBy()
    present = F.lit(None).cast("long")
    for c in IDENTITY_COLUMNS:
        present = F.when(F.col("identity_column") == c, F.sum(f"p_{c}").over(everywhere)).otherwise(present)
    present = F.when(F.col("identity_column") == "none", F.col("event_count")).otherwise(present)
    return grouped.select("identity_column", "event_count", present.cast("long").alias("present_count"))


def device_activity_summary(log: DataFrame) -> DataFrame:
    """Per user: events, first and last valid event time, and distinct non-blank app ids."""
    users = with_user(log)
    t = event_time_text("requestdate")
    return users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"),
        F.count_distinct(F.when(not_blank("appid"), F.col("appid"))).alias("app_count"),
    )
