"""Traffic counts by region and time, and their rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.eventtime import event_hour_text
from bidlens.functions.text import field_count, split_keep_empty, strip_one_cr

# Raw-line positions of the province and city fields.
PROVINCE_FIELD = 24
CITY_FIELD = 25


def city_counts(log: DataFrame) -> DataFrame:
    """Events per (provincename, cityname), values exactly as stored."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("event_count"))


def province_counts(log: DataFrame) -> DataFrame:
    """Events per provincename, value exactly as stored."""
    return log.groupBy("provincename").agg(F.count(F.lit(1)).alias("event_count"))


def city_counts_from_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Counts raw lines per province and city read straight from comma fields 24 and 25.

    No full parse: lines of at least 26 fields count, whatever their length.
    """
    fields = split_keep_empty(strip_one_cr(value), ",")
    return (
        lines.where(field_count(value) > CITY_FIELD)
        .select(fields.alias("f"))
        .select(F.get("f", PROVINCE_FIELD).alias("provincename"), F.get("f", CITY_FIELD).alias("cityname"))
        .groupBy("provincename", "cityname")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def top_cities_per_province(log: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest cities of each province (NULL province or city rows left out).

    The window runs over the per-city counts, one row per city, so a hot
    province costs one sort of its cities, not of its events.
    """
    counts = city_counts(log.where(F.col("provincename").isNotNull() & F.col("cityname").isNotNull()))
    w = Window.partitionBy("provincename").orderBy(F.col("event_count").desc(), F.col("cityname").asc())
    return (
        counts.withColumn("city_rank", F.row_number().over(w))
        .where(F.col("city_rank") <= k)
        .select("provincename", "city_rank", "cityname", "event_count")
    )


def hourly_traffic_by_province(log: DataFrame) -> DataFrame:
    """Events, effective impressions and clicks per province and event hour."""
    effective = F.col("iseffective") == 1
    return log.groupBy("provincename", event_hour_text("requestdate").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if((F.col("requestmode") == 2) & effective).alias("impressions"),
        F.count_if((F.col("requestmode") == 3) & effective).alias("clicks"),
    )
