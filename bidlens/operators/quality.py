"""Data-quality jobs: per-column profile of the typed log, and raw-line quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.numbers import is_valid_double_field, is_valid_int_field, jvm_double, jvm_int
from bidlens.functions.text import explode_values, split_keep_empty, strip_one_cr
from bidlens.layout import FIELD_COUNT, LOG_FIELDS


def _value_key(name: str, kind: str):
    """The column's value as text for counting distinct values exactly.

    Numbers never render as '' or with surrounding spaces, so the empty and
    padded tests below only ever hit string columns. -0.0 and 0.0 are one
    value, as are all NaNs.
    """
    c = F.col(name)
    if kind == "double":
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_quality_report(log: DataFrame, fields=LOG_FIELDS) -> DataFrame:
    """Per column: rows, NULLs, '' values, space-padded values and distinct non-NULL values.

    One scan. Every row becomes one (column, value) pair per column, counted
    per pair with map-side combining (a column with few values shrinks to a
    handful of rows per task before the shuffle); a second, small aggregation
    per column then derives all five figures from those counts.
    """
    pairs = log.select(explode_values(F.array(*[
        F.struct(F.lit(i).alias("i"), _value_key(name, kind).alias("v")) for i, (name, kind) in enumerate(fields)
    ])).alias("r")).select("r.*")
    per_value = pairs.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("v")
    per_column = per_value.groupBy("i").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).alias("empty_count"),
        F.sum(F.when(v.startswith(" ") | v.endswith(" "), F.col("n")).otherwise(0)).alias("padded_count"),
        F.count(v).alias("distinct_count"),
    )
    names = log.sparkSession.createDataFrame(
        [(i, name, kind) for i, (name, kind) in enumerate(fields)], "i int, column_name string, data_type string"
    )
    return F.broadcast(names).join(per_column, "i", "left").select(
        "column_name", "data_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("row_count", "null_count", "empty_count", "padded_count", "distinct_count")],
    )


def _typed_field(i: int, name: str, kind: str):
    raw = F.get(F.col("_f"), i)
    if kind == "int":
        return jvm_int(raw).alias(name)
    if kind == "double":
        return jvm_double(raw).alias(name)
    return raw.alias(name)


def _bad_field(field, kind):
    return (
        F.when(kind == "int", ~is_valid_int_field(field))
        .when(kind == "double", ~is_valid_double_field(field))
        .otherwise(F.lit(False))
    )


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``field_count`` and ``reason`` (NULL for a good line) to raw lines.

    Reasons, first that applies: 'empty', 'short' (< 85 fields), 'long'
    (> 85), 'bad_number' (a field at a number position that is not a valid
    int / double). Every line is judged on its own.

    The number check is one higher-order ``exists`` over the fields zipped
    with the layout's types, so the split line is referenced once however
    many positions are checked, even after filters are pushed below it.
    """
    text = strip_one_cr(value)
    fields = split_keep_empty(text, ",")
    kinds = F.array(*[F.lit(kind) for _, kind in LOG_FIELDS])
    with_fields = lines.withColumn("_f", fields).withColumn("field_count", F.size("_f"))
    bad = F.exists(F.arrays_zip(F.col("_f").alias("f"), kinds.alias("k")), lambda p: _bad_field(p["f"], p["k"]))
    reason = (
        F.when((F.col("field_count") == 1) & (F.get("_f", 0) == ""), F.lit("empty"))
        .when(F.col("field_count") < FIELD_COUNT, F.lit("short"))
        .when(F.col("field_count") > FIELD_COUNT, F.lit("long"))
        .when(bad, F.lit("bad_number"))
    )
    return with_fields.withColumn("reason", reason)


def classify_and_type(lines: DataFrame, value: str = "value", carry=("line_id", "file_name")) -> DataFrame:
    """Every raw line with ``status`` ('good' / 'bad'), ``reason``, ``field_count`` and the typed fields.

    One projection splits each line once and derives both the verdict and
    the typed values (text rules), so a single pass can write the quarantine
    and the typed log as two partitions of one dataset.
    """
    classified = classify_lines(lines, value)
    typed = [
        _typed_field(i, name, kind) for i, (name, kind) in enumerate(LOG_FIELDS)
    ]
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    return classified.select(*carry, status.alias("status"), "reason",
                             F.col("field_count").cast("int").alias("field_count"), *typed)


def quarantine(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(bad lines with reason, good lines) of a batch of raw lines."""
    classified = classify_lines(lines, value)
    bad = classified.where(F.col("reason").isNotNull()).drop("_f")
    good = classified.where(F.col("reason").isNull()).drop("_f", "reason", "field_count")
    return bad, good
