"""Traffic and funnel report jobs over the typed log and the raw log.

Each job takes the session and the folder holding the input tables, runs one
report end to end (including its output files or table where it has one) and
returns the report rows as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.eventtime import event_date
from bidlens.functions.tags import carrier_name
from bidlens.layout import FUNNEL_METRICS
from bidlens.operators import counts, funnel
from bidlens.operators.apps import (
    fill_app_name,
    fill_app_name_from_store,
    filter_has_app,
)
from bidlens.plans import inputs
from bidlens.sinks import files, jdbc, render
from bidlens.workspace import materialize, run_dir

CITY_COUNT_SCHEMA = T.StructType([
    T.StructField("provincename", T.StringType()),
    T.StructField("cityname", T.StringType()),
    T.StructField("event_count", T.LongType()),
])
PROVINCE_COUNT_SCHEMA = T.StructType([
    T.StructField("provincename", T.StringType()),
    T.StructField("event_count", T.LongType()),
])

# Carrier group of everything that is not one of the three carriers ("other").
OTHER_CARRIER = "其他"

# Database tables written by the export jobs.
CITY_COUNTS_TABLE = "city_counts"
REGION_FUNNEL_TABLE = "region_funnel"


# ---------------------------------------------------------------- city and province counts

def city_counts_json_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Events per province and city, exported as JSON lines in one folder per province and city.

    Fails if ``output`` exists.
    """
    out = run_dir(spark, "city_counts_json_export")
    result = materialize(counts.city_counts(inputs.log(spark, data_dir)), f"{out}/rows")
    files.write_json_partitioned(result, output or f"{out}/json", ["provincename", "cityname"],
                                 ["provincename", "cityname"], mode="errorifexists")
    return result


def city_counts_db_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and city, replacing a database table (when one is configured)."""
    result = counts.city_counts(inputs.log(spark, data_dir)).orderBy("provincename", "cityname")
    jdbc.write_if_configured(result, CITY_COUNTS_TABLE, "overwrite")
    return result


def province_counts_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Events per province as one JSON-lines file ordered from fewest events to most.

    Each run writes the next version under ``output``.
    """
    out = files.next_version_path(spark, output or run_dir(spark, "province_counts_export"))
    files.write_json_ordered(counts.province_counts(inputs.log(spark, data_dir)), out,
                             ["event_count", "provincename"], mode="errorifexists")
    return files.read_json(spark, out, PROVINCE_COUNT_SCHEMA)


def city_counts_by_count_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Events per province and city as one JSON-lines file ordered by province, then count.

    Each run writes the next version under ``output``.
    """
    out = files.next_version_path(spark, output or run_dir(spark, "city_counts_by_count_export"))
    files.write_json_ordered(counts.city_counts(inputs.log(spark, data_dir)), out,
                             ["provincename", "event_count", "cityname"], mode="errorifexists")
    return files.read_json(spark, out, CITY_COUNT_SCHEMA)


def city_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per province and city from fields 24 and 25, printed as ordered tuple text."""
    out = run_dir(spark, "city_counts_from_lines")
    result = materialize(counts.city_counts_from_lines(inputs.raw_lines(spark, data_dir)), f"{out}/rows")
    text = render.key_count_lines(result, ["provincename", "cityname"], keep=["cityname", "provincename"])
    files.print_lines(text.orderBy("cityname", "provincename").select("value"))
    return result


def province_city_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw-line city counts as one text folder per province, cities from fewest events to most.

    Returns the rows as read back from the folders (a province of '' reads as NULL).
    Fails if ``output`` exists.
    """
    out = output or f"{run_dir(spark, 'province_city_files')}/text"
    result = counts.city_counts_from_lines(inputs.raw_lines(spark, data_dir))
    lines = render.key_count_lines(result, ["provincename", "cityname"],
                                   keep=["provincename", "cityname", "event_count"])
    files.write_partitioned_text(lines, out, "provincename", ["event_count", "cityname"])
    back = spark.read.schema("value string, provincename string").text(out)
    pattern = r"\A\(\(([^,]*),([^,]*)\),([0-9]+)\)\z"
    return back.select(
        "provincename",
        F.regexp_extract("value", pattern, 2).alias("cityname"),
        F.regexp_extract("value", pattern, 3).cast("long").alias("event_count"),
    )


def top_cities_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest cities of each province."""
    return counts.top_cities_per_province(inputs.log(spark, data_dir), 3)


def hourly_traffic_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, impressions and clicks per province and event hour (late rows in their own hour)."""
    return counts.hourly_traffic_by_province(inputs.log(spark, data_dir))


# ---------------------------------------------------------------- funnels

def region_funnel_db_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per province and city, created as a new database table when one is configured."""
    result = funnel.region_funnel(inputs.log(spark, data_dir), "sql")
    jdbc.write_if_configured(result, REGION_FUNNEL_TABLE, "errorifexists")
    return result


def region_funnel_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-rule funnel per province and city, printed as tuple text lines."""
    out = run_dir(spark, "region_funnel_row_rules")
    result = materialize(funnel.region_funnel(inputs.log(spark, data_dir), "row"), f"{out}/rows")
    files.print_lines(render.funnel_lines(result, ["provincename", "cityname"]))
    return result


def region_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per city, per province and in total."""
    return funnel.funnel_rollup(inputs.log(spark, data_dir), "sql")


def daily_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per event day, province and city, stored by day.

    Re-running replaces only the days present in the input.
    """
    out = f"{run_dir(spark, 'daily_region_funnel')}/parquet"
    log = inputs.log(spark, data_dir).withColumn("event_date", event_date("requestdate"))
    result = funnel.funnel(log, ["event_date", "provincename", "cityname"], "sql")
    return _stored_by_day(spark, result, out).select("event_date", "provincename", "cityname", *FUNNEL_METRICS)


def _stored_by_day(spark: SparkSession, result: DataFrame, out: str) -> DataFrame:
    """Writes a report partitioned by event_date, replacing only the days it holds, and reads it back."""
    files.write_parquet_by_day(result, out, "event_date")
    schema = T.StructType(
        [f for f in result.schema.fields if f.name != "event_date"]
        + [T.StructField("event_date", T.DateType())]
    )
    return spark.read.schema(schema).parquet(out)


def funnel_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per operating-system code."""
    return funnel.funnel(inputs.log(spark, data_dir), ["client"], "sql")


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per ad platform (channel) id."""
    return funnel.funnel(inputs.log(spark, data_dir), ["adplatformproviderid"], "sql")


def funnel_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per device type code."""
    return funnel.funnel(inputs.log(spark, data_dir), ["devicetype"], "sql")


def funnel_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per network name exactly as the SDK wrote it."""
    return funnel.funnel(inputs.log(spark, data_dir), ["networkmannername"], "sql")


def funnel_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per carrier: the three carriers, everything else as 'other'."""
    carrier = F.coalesce(carrier_name("ispname"), F.lit(OTHER_CARRIER)).alias("carrier")
    return funnel.funnel(inputs.log(spark, data_dir), [carrier], "sql")


def funnel_by_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per ad slot type and slot name."""
    return funnel.funnel(inputs.log(spark, data_dir), ["adspacetype", "adspacetypename"], "sql")


def funnel_by_app_and_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sql-rule funnel per app id and province."""
    return funnel.funnel(inputs.log(spark, data_dir), ["appid", "provincename"], "sql")


def funnel_rates_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate and click-through rate per province and city."""
    return funnel.funnel_rates(inputs.log(spark, data_dir), ["provincename", "cityname"])


# ---------------------------------------------------------------- app funnels

def media_funnel_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule funnel per app name over the typed log, blank names filled from the dictionary."""
    named = fill_app_name(filter_has_app(inputs.log(spark, data_dir)), inputs.dictionary(spark, data_dir))
    return funnel.funnel(named, ["appname"], "row")


def app_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule funnel per event day and app name, stored by day so that one day can be refreshed alone."""
    out = f"{run_dir(spark, 'app_funnel_by_day')}/parquet"
    log = filter_has_app(inputs.log(spark, data_dir)).withColumn("event_date", event_date("requestdate"))
    named = fill_app_name(log, inputs.dictionary(spark, data_dir))
    result = funnel.funnel(named, ["event_date", "appname"], "row")
    return _stored_by_day(spark, result, out).select("event_date", "appname", *FUNNEL_METRICS)


def media_funnel_text_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Row-rule funnel per app name from the raw log and the dictionary file, written as text.

    Fails if ``output`` exists.
    """
    out = run_dir(spark, "media_funnel_text_export")
    raw = inputs.raw_log_text(spark, data_dir).where(F.col("appid") != "")
    named = fill_app_name(raw, inputs.dictionary(spark, data_dir))
    result = materialize(funnel.funnel(named, ["appname"], "row"), f"{out}/rows")
    files.write_text(render.funnel_lines(result, ["appname"]), output or f"{out}/text", mode="errorifexists")
    return result


def media_funnel_from_store(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Row-rule funnel per app name from the raw log, blank names filled from the app-name store.

    Each run writes its text as the next version under ``output``.
    """
    out = run_dir(spark, "media_funnel_from_store")
    raw = inputs.raw_log_text(spark, data_dir).where(F.col("appid") != "")
    named = fill_app_name_from_store(raw, inputs.app_store(spark, data_dir))
    result = materialize(funnel.funnel(named, ["appname"], "row"), f"{out}/rows")
    files.write_text(render.funnel_lines(result, ["appname"]), files.next_version_path(spark, output or f"{out}/text"))
    return result


def top_apps_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty app names with the highest row-rule spend (a top-k report)."""
    named = fill_app_name(filter_has_app(inputs.log(spark, data_dir)), inputs.dictionary(spark, data_dir))
    per_app = funnel.funnel(named, ["appname"], "row", ["dsp_spend", "wins"])
    top = per_app.orderBy(F.col("dsp_spend").desc(), F.col("appname").asc()).limit(20)
    # The ranking runs over at most twenty rows.
    w = Window.orderBy(F.col("dsp_spend").desc(), F.col("appname").asc())
    return top.select(F.row_number().over(w).alias("spend_rank"), "appname", "dsp_spend", "wins")
