"""Advertiser and audience jobs: statements, reach, attribution, retention, and who shares which identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.eventtime import event_date, event_time_text, seconds_since_epoch
from bidlens.functions.text import explode_values, not_blank
from bidlens.layout import IDENTITY_COLUMNS
from bidlens.operators import fraud, funnel, graph, identity
from bidlens.operators.apps import filter_has_app
from bidlens.plans import inputs


def advertiser_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed impressions and clicks, spend, cost and margin per advertiser and event day.

    Rows equal in every column are one event that was logged again. It is
    charged once; its further rows only count as repeats_dropped.
    """
    log = inputs.log(spark, data_dir)
    events = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    metrics = funnel.metric_columns("sql")
    charged = ["billed_impressions", "billed_clicks", "dsp_spend", "dsp_cost"]
    statement = events.groupBy("advertisersid", event_date("requestdate").alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(F.col("copies") - 1).alias("repeats_dropped"),
        *[metrics[m].alias(m) for m in charged],
    )
    return statement.withColumn("margin", F.col("dsp_spend") - F.col("dsp_cost"))


def reach_and_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and number of impressions: users with exactly that many, and with at least that many."""
    seen = inputs.log(spark, data_dir).where("requestmode = 2 and iseffective = 1")
    users = identity.with_user(identity.filter_identified(seen))
    per_user = users.groupBy("advertisersid", "user_id").agg(F.count(F.lit(1)).alias("frequency"))
    counted = per_user.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("users"))
    # One row per frequency that occurs, so even the largest advertiser has few rows here.
    higher = Window.partitionBy("advertisersid").orderBy(F.col("frequency").desc())
    return counted.withColumn("users_at_least", F.sum("users").over(higher))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the user's latest earlier impression on the same platform, and the seconds between them.

    Events are compared within an hour; from the hours before, only the last
    impression of each is carried on. So an identity shared by very many
    devices is spread over as many groups as it has hours.
    """
    log = inputs.log(spark, data_dir).where("requestmode in (2, 3) and iseffective = 1")
    events = identity.with_user(log).select(
        "sessionid", "user_id", "adplatformproviderid", "requestmode", event_time_text("requestdate").alias("time")
    ).withColumn("hour", F.substring("time", 1, 13))
    impression = F.when(F.col("requestmode") == 2, F.struct("time", "sessionid"))
    who, hour = ["user_id", "adplatformproviderid"], ["user_id", "adplatformproviderid", "hour"]
    placed = events.where("time is not null and adplatformproviderid is not null")

    before = Window.partitionBy(*who).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(*hour).agg(F.max(impression).alias("last")).select(*hour, F.max("last").over(before).alias("carried"))
    so_far = Window.partitionBy(*hour).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    clicks = placed.withColumn("latest", F.max(impression).over(so_far)).where("requestmode = 3").join(carried, hour)
    credited = clicks.withColumn("found", F.coalesce("latest", "carried")).select(
        "sessionid", *who, F.col("found.sessionid").alias("impression_sessionid"),
        (seconds_since_epoch(F.col("time")) - seconds_since_epoch(F.col("found.time"))).alias("lag_seconds"),
    )
    unplaced = events.where("requestmode = 3 and (time is null or adplatformproviderid is null)").select(
        "sessionid", *who, F.lit(None).cast("string").alias("impression_sessionid"), F.lit(None).cast("long").alias("lag_seconds")
    )
    return credited.unionByName(unplaced)


def suspicious_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified users with far more clicks among their exposures than chance explains. Repeated log rows count once."""
    seen = identity.filter_identified(inputs.log(spark, data_dir).where("iseffective = 1 and requestmode in (2, 3)")).distinct()
    return fraud.suspicious_clickers(identity.with_user(seen).select("user_id", (F.col("requestmode") == 3).alias("clicked")))


def app_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users an app gained on a day, how many came back each number of days later."""
    log = filter_has_app(identity.filter_identified(inputs.log(spark, data_dir)))
    days = identity.with_user(log).groupBy("appid", "user_id").agg(F.collect_set(event_date("requestdate")).alias("days"))
    visits = days.select("appid", F.array_min("days").alias("first_date"), explode_values("days").alias("day")).where("day is not null")
    counted = visits.groupBy("appid", "first_date", F.datediff("day", "first_date").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("users")
    )
    gained = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy("appid", "first_date"))
    return counted.withColumn("retention", F.col("users") / gained)


def shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device identity: the events that carry it, and how many other identities appear beside it."""
    log = identity.with_identities(inputs.log(spark, data_dir).select(*IDENTITY_COLUMNS))
    # Events with the same identities are counted first. A list holds 15 at most, so its pairs are few.
    lists = log.groupBy(F.array_distinct("ids").alias("ids")).agg(F.count(F.lit(1)).alias("events"))
    single = lists.select("events", "ids", explode_values("ids").alias("identity"))
    pairs = single.select("events", "identity", explode_values("ids").alias("partner")).where("identity is not null")
    together = pairs.groupBy("identity", "partner").agg(F.sum("events").alias("events"))
    # Each identity is its own partner too, in all of its events.
    return together.groupBy("identity").agg(
        F.max(F.when(F.col("identity") == F.col("partner"), F.col("events"))).alias("event_count"),
        (F.count(F.lit(1)) - 1).alias("partner_count"),
    )


def person_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, first and last event time and distinct apps per person, over all linked devices.

    Activity is counted per user and app before users are matched to persons.
    """
    log = inputs.log(spark, data_dir)
    time = event_time_text("requestdate")
    per_app = identity.with_user(log).groupBy("user_id", "appid").agg(
        F.count(F.lit(1)).alias("events"), F.min(time).alias("first"), F.max(time).alias("last")
    )
    components = graph.identity_components(identity.with_identities(log.select(*IDENTITY_COLUMNS)))
    person = components.select(F.col("identity").alias("user_id"), "component_id")
    return (
        per_app.join(person, "user_id", "left")
        .groupBy(F.coalesce("component_id", "user_id").alias("person_id"), "appid")
        .agg(F.sum("events").alias("events"), F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("person_id")
        .agg(
            F.sum("events").alias("event_count"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
            F.count_if(not_blank("appid")).alias("app_count"),
        )
    )
