"""Building small typed logs for tests: every column not given is NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.layout import LOG_COLUMNS, LOG_SCHEMA


def log_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        values = {c: None for c in LOG_COLUMNS}
        values["sessionid"] = f"s{i:05d}"
        values.update(r)
        full.append(tuple(values[c] for c in LOG_COLUMNS))
    return spark.createDataFrame(full, LOG_SCHEMA)


def line_frame(spark: SparkSession, values: list[str], file_name: str = "adlog-2026-03-01-00-p00.log") -> DataFrame:
    return spark.createDataFrame(
        [(i, file_name, v) for i, v in enumerate(values)], "line_id bigint, file_name string, value string"
    )


def raw_line(fields: dict[int, str], count: int = 85) -> str:
    out = [""] * count
    for i, v in fields.items():
        out[i] = v
    return ",".join(out)
