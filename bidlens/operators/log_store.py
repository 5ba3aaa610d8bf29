"""A typed log stored by event day, which takes every raw log file once.

A load stores the lines of files that it has not seen: good lines as typed
rows by event day, bad ones with their reason. A good line equal to an earlier
one is a repeat and is only counted. What a load wrote counts once its list of
files is there. That list is a single file and the last thing written, so a
load that fails half-way leaves nothing that a reader sees, and the next one
takes the same files again. Run one load at a time.

The store folder holds ``rows`` (typed lines), ``rejects`` (bad lines) and
``files`` (per file and event day: lines stored and repeats dropped).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.eventtime import event_date
from bidlens.functions.text import strip_one_cr
from bidlens.layout import LOG_COLUMNS, LOG_DDL
from bidlens.operators.quality import classify_lines
from bidlens.sources.raw_log import parse_text_lines
from bidlens.workspace import materialize, run_dir

FILES = "file_name string, event_date date, row_count long, repeats_dropped long, load string"
ROWS = f"file_name string, line_id long, line_digest binary, {LOG_DDL}, load string, event_date date"
REJECTS = "file_name string, line_id long, reason string, field_count int, value string, load string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """Per loaded file and event day: lines stored and repeats dropped."""
    return _stored(spark, f"{store}/files", FILES)


def _of_complete_loads(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    return _stored(spark, f"{store}/{part}", schema).join(loaded_files(spark, store).select("load").distinct(), "load", "left_semi")


def stored_log(spark: SparkSession, store: str) -> DataFrame:
    """The typed log with ``event_date``. A filter on that column reads only its days."""
    return _of_complete_loads(spark, store, "rows", ROWS).select(*LOG_COLUMNS, "event_date")


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Bad lines with the reason and the text as it came."""
    return _of_complete_loads(spark, store, "rejects", REJECTS).drop("load")


def load_log_files(lines: DataFrame, store: str) -> None:
    """Loads the files of ``lines`` (file_name, line_id, value) that the store has not taken yet.

    Of equal lines, the first by file name and line number is stored, unless
    an earlier load has one. Only digests are compared and shuffled for that,
    and only with stored days that the new lines fall on.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    new = lines.join(loaded_files(spark, store).select("file_name").distinct(), "file_name", "left_anti")
    judged = classify_lines(new).select(
        "file_name", "line_id", "reason", F.col("field_count").cast("int").alias("field_count"),
        F.unhex(F.sha2(strip_one_cr("value"), 256)).alias("line_digest"),
        event_date(F.get("_f", LOG_COLUMNS.index("requestdate"))).alias("event_date"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )
    judged = materialize(judged, f"{run_dir(spark, 'log_lines')}/judged")
    bad, good = judged.where("reason is not null"), judged.where("reason is null")
    bad.select("file_name", "line_id", "reason", "field_count", "value").write.parquet(f"{store}/rejects/load={load}")

    place = F.struct("file_name", "line_id")
    firsts = good.groupBy("event_date", "line_digest").agg(F.min(place).alias("first"))
    days = [row[0] for row in good.select("event_date").distinct().collect()]
    on_these_days = F.col("event_date").isin([d for d in days if d]) | F.col("event_date").isNull()
    before = _of_complete_loads(spark, store, "rows", ROWS).where(on_these_days).select("line_digest")
    kept = firsts.join(before, "line_digest", "left_anti").select("first.*", "line_digest", "event_date")
    kept = materialize(kept, f"{run_dir(spark, 'log_lines')}/kept")

    typed = parse_text_lines(new.join(kept, ["file_name", "line_id"]), ["file_name", "line_id", "line_digest", "event_date"])
    # One day may hold most lines; the hint lets Spark spread it over several files.
    typed.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{store}/rows/load={load}")

    counts = judged.groupBy("file_name", "event_date").agg(F.count_if(F.col("reason").isNull()).alias("good"))
    stored = kept.groupBy(F.col("file_name").alias("_file"), F.col("event_date").alias("_day")).agg(F.count(F.lit(1)).alias("kept"))
    same = (F.col("file_name") == F.col("_file")) & F.col("event_date").eqNullSafe(F.col("_day"))
    row_count = F.coalesce("kept", F.lit(0))
    files = counts.join(stored, same, "left").select(
        "file_name", "event_date", row_count.alias("row_count"), (F.col("good") - row_count).alias("repeats_dropped"), F.lit(load).alias("load")
    )
    files.repartition(1).write.mode("append").parquet(f"{store}/files")


def loads_by_day(files: DataFrame) -> DataFrame:
    """Per event day: lines stored, repeats dropped, and files that stored lines came from."""
    return files.groupBy("event_date").agg(
        F.sum("row_count").alias("row_count"), F.sum("repeats_dropped").alias("repeats_dropped"),
        F.count_distinct(F.when(F.col("row_count") > 0, F.col("file_name"))).alias("file_count"),
    ).where("row_count + repeats_dropped > 0")
