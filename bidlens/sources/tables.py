"""Reading the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table. Column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(table_path(root, name))


def ad_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_events")


def raw_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_log_lines")


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Exposes stored tables to SQL as temporary views under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
