"""Raw-log ingest and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.eventtime import event_time_text, seconds_since_epoch
from bidlens.operators import log_store, quality
from bidlens.plans import inputs
from bidlens.sinks.files import write_log
from bidlens.workspace import run_dir

# Hourly log file names: adlog-YYYY-MM-DD-HH-<node>.log
_FILE_HOUR_PATTERN = r"\Aadlog-([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-"

# A line is late when its event time lies more than this before its file's start.
LATE_AFTER_SECONDS = 3600


def ingest_raw_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines through the text ingest, written as the typed log."""
    out = f"{run_dir(spark, 'ingest_raw_log_text')}/log"
    write_log(inputs.raw_log_text(spark, data_dir), out)
    return spark.read.parquet(out)


def ingest_raw_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines through the CSV ingest, written as the typed log."""
    out = f"{run_dir(spark, 'ingest_raw_log_csv')}/log"
    write_log(inputs.raw_log_csv(spark, data_dir), out)
    return spark.read.parquet(out)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad raw lines with their reason; good lines become the typed log.

    One pass over the raw lines writes one dataset partitioned by status:
    ``status=bad`` is the quarantine table and ``status=good`` the typed log.
    """
    out = f"{run_dir(spark, 'quarantine_bad_lines')}/lines"
    lines = quality.classify_and_type(inputs.raw_lines(spark, data_dir))
    lines.write.partitionBy("status").parquet(out)
    return read_quarantine_run(spark, out, lines.schema, "bad").select("line_id", "file_name", "reason", "field_count")


def read_quarantine_run(spark: SparkSession, lines_dir: str, schema, status: str) -> DataFrame:
    """One side of a quarantine run: 'bad' lines with their reason, or the 'good' typed log.

    Read with the known schema and a partition filter, so a run without bad
    (or good) lines reads as empty.
    """
    ordered = [f for f in schema.fields if f.name != "status"] + [f for f in schema.fields if f.name == "status"]
    table = spark.read.schema(T.StructType(ordered)).parquet(lines_dir).where(F.col("status") == status)
    return table.drop("status") if status == "bad" else table.drop("status", "reason", "field_count")


def log_store_by_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Loads new raw log files into a typed log stored by event day, and reports what each day holds.

    With ``store``, files that an earlier run has loaded are left out, and so
    are lines that it has stored.
    """
    store = store or f"{run_dir(spark, 'log_store_by_day')}/log"
    log_store.load_log_files(inputs.raw_lines(spark, data_dir), store)
    return log_store.loads_by_day(log_store.loaded_files(spark, store))


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty, padded and distinct values of every log column."""
    return quality.column_quality_report(inputs.log(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw log file: parsed rows, rows more than an hour older than the file, and the largest lag."""
    parsed = inputs.raw_log_csv(spark, data_dir)
    day = F.regexp_extract("file_name", _FILE_HOUR_PATTERN, 1)
    hour = F.regexp_extract("file_name", _FILE_HOUR_PATTERN, 2)
    start_text = event_time_text(F.when(day != "", F.concat(day, F.lit(" "), hour, F.lit(":00:00"))))
    event = event_time_text("requestdate")
    lag = seconds_since_epoch(start_text) - seconds_since_epoch(event)
    late = event.isNotNull() & start_text.isNotNull() & (lag > LATE_AFTER_SECONDS)
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_count"),
        F.max(F.when(late, lag)).alias("max_lag_seconds"),
    )
