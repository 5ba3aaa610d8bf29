"""Database outputs through Spark's JDBC writer.

The target is configured on the session (``bidlens.jdbc.url`` and optional
``bidlens.jdbc.user`` / ``bidlens.jdbc.password`` / ``bidlens.jdbc.driver``).
Each executor task opens its own connection; the driver only issues the
table DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

URL_KEY = "bidlens.jdbc.url"


def jdbc_target(spark: SparkSession) -> tuple[str, dict[str, str]] | None:
    """(url, properties) of the configured database, or None when none is configured."""
    url = spark.conf.get(URL_KEY, None)
    if not url:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"bidlens.jdbc.{key}", None)
        if value:
            props[key] = value
    return url, props


def write_table(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str]) -> None:
    """``mode`` 'overwrite' replaces the table; 'errorifexists' creates it and fails if it exists."""
    df.write.jdbc(url, table, mode=mode, properties=properties)


def write_if_configured(df: DataFrame, table: str, mode: str) -> bool:
    """Writes to the session's configured database; returns False when none is configured."""
    target = jdbc_target(df.sparkSession)
    if target is None:
        return False
    url, props = target
    write_table(df, url, table, mode, props)
    return True
