"""Side inputs: the app dictionary file and the keyword stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import strip_one_cr


def dictionary_entries(lines: DataFrame, value: str = "value", position: str = "line_no") -> DataFrame:
    """Every ``appid:appname`` line as (appid, appname, position).

    One trailing CR is removed; lines without a colon are dropped. The id is the
    text before the first colon and the name the text up to the second colon.
    Nothing is trimmed.
    """
    text = strip_one_cr(value)
    parts = F.split(text, ":", -1)
    return lines.where(F.instr(text, ":") > 0).select(
        F.get(parts, 0).alias("appid"),
        F.get(parts, 1).alias("appname"),
        F.col(position).alias("position"),
    )


def load_app_dictionary(lines: DataFrame, value: str = "value", position: str = "line_no") -> DataFrame:
    """One name per app id; the line with the largest position wins."""
    return (
        dictionary_entries(lines, value, position)
        .groupBy("appid")
        .agg(F.max_by("appname", "position").alias("appname"))
    )


def read_dictionary_file(spark, path: str) -> DataFrame:
    """The dictionary as a text file; positions follow file order across splits."""
    return spark.read.text(path).select(
        "value",
        F.struct(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        ).alias("line_no"),
    )


def load_stop_words(words: DataFrame, column: str = "word") -> DataFrame:
    """The stop list as a set of exact words (case and spaces kept)."""
    return words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
