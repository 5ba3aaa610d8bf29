"""Raw ad-log text into the typed 85-column log.

The input is a DataFrame of lines (``value``, plus any carried columns such as
``file_name`` and ``line_id``); it can come from ``spark.read.text`` over log
files or from a table of stored lines. Two parsers exist because the log is
ingested in two ways with different missing-value conventions:

* :func:`parse_text_lines` splits on every comma, drops lines with fewer than
  85 fields, keeps ``''`` for empty strings and turns any number the JVM
  parser rejects into 0.
* :func:`parse_csv_lines` applies Spark's CSV grammar (quotes respected) with
  the fixed schema in permissive mode: empty fields and malformed numbers are
  NULL, short lines are padded with NULL, extra fields are ignored and blank
  lines are skipped.

Both are single ``select`` projections, so they run inside one scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.numbers import jvm_double, jvm_int
from bidlens.functions.text import field_count, jvm_trim, split_keep_empty, strip_one_cr
from bidlens.layout import FIELD_COUNT, LOG_DDL, LOG_FIELDS

FIELDS = "_fields"


def read_log_text(spark, path: str) -> DataFrame:
    """Raw log files as lines with the name of the file each came from."""
    return spark.read.text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        "value",
    )


def split_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds the comma-split fields (quotes have no meaning) after stripping one trailing CR."""
    return lines.withColumn(FIELDS, split_keep_empty(strip_one_cr(value), ","))


def complete_lines(lines: DataFrame, value: str = "value", min_fields: int = FIELD_COUNT) -> DataFrame:
    """Lines with at least ``min_fields`` comma-separated fields (a trailing CR holds no comma)."""
    return lines.where(field_count(value) >= min_fields)


def _typed_text_field(i: int, name: str, kind: str):
    raw = F.get(F.col(FIELDS), i)
    if kind == "int":
        return jvm_int(raw).alias(name)
    if kind == "double":
        return jvm_double(raw).alias(name)
    return raw.alias(name)


def parse_text_lines(lines: DataFrame, carry: Sequence[str] = (), value: str = "value",
                     min_fields: int = FIELD_COUNT) -> DataFrame:
    """Text ingest: complete lines only, '' kept, bad numbers 0.

    ``min_fields`` is the completeness filter; pass 0 to keep short lines
    (missing fields then read as NULL strings and 0 numbers).
    """
    if min_fields:
        lines = lines.where(field_count(value) >= min_fields)
    split = split_fields(lines, value)
    cols = [F.col(c) for c in carry]
    cols += [_typed_text_field(i, name, kind) for i, (name, kind) in enumerate(LOG_FIELDS)]
    return split.select(*cols)


def parse_csv_lines(lines: DataFrame, carry: Sequence[str] = (), value: str = "value") -> DataFrame:
    """CSV ingest with the fixed schema, permissive: empty or malformed fields are NULL."""
    text = strip_one_cr(value)
    kept = lines.where(jvm_trim(text) != "")
    parsed = F.from_csv(text, LOG_DDL, {"mode": "PERMISSIVE"}).alias("_row")
    return kept.select(*[F.col(c) for c in carry], parsed).select(
        *carry, *[F.col(f"_row.`{name}`").alias(name) for name, _ in LOG_FIELDS]
    )
