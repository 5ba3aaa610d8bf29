"""File outputs: partitioned and ordered JSON lines, text reports, versioned tables.

Save modes follow what each job promises: exports that must not clobber earlier
results use ``errorifexists``; reports and stores that are renewed get a new
version folder, and readers take the newest; day-partitioned reports replace
only the partitions present in the new data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_log(log: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Stores the typed log as Parquet, optionally partitioned (for partition pruning on read)."""
    writer = log.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_partitioned(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                           mode: str = "errorifexists") -> None:
    """JSON lines in one folder per key combination, rows ordered within each file.

    Rows are clustered by the partition keys first, so each folder gets one
    file instead of one per upstream task.
    """
    (df.repartition(*keys).sortWithinPartitions(*order)
       .write.mode(mode).partitionBy(*keys).json(path))


def write_json_ordered(df: DataFrame, path: str, order: Sequence[str], mode: str = "overwrite") -> None:
    """One ordered JSON-lines file. Only for aggregated (small) results.

    The rows are sorted in the one task that writes them, so the file keeps their order.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode(mode).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    lines.write.mode(mode).text(path)


def print_lines(lines: DataFrame) -> None:
    """Prints every text line to the console; the driver holds one partition at a time."""
    for row in lines.toLocalIterator():
        print(row["value"])


def write_partitioned_text(lines: DataFrame, path: str, key: str, order: Sequence[str],
                           mode: str = "errorifexists") -> None:
    """One text folder per key value, lines ordered within it.

    '' and NULL keys share one folder (Spark's default partition); they are
    merged before sorting so the shared file stays in order.
    """
    merged = lines.withColumn(key, F.nullif(F.col(key), F.lit("")))
    (merged.repartition(key).sortWithinPartitions(key, *order)
           .select(key, "value").write.mode(mode).partitionBy(key).text(path))


def write_parquet_by_day(df: DataFrame, path: str, day: str) -> None:
    """Parquet partitioned by ``day``, replacing only the days present in ``df``."""
    (df.repartition(day).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path))


def newest_version(spark: SparkSession, root: str) -> int:
    """The number of the newest version folder under ``root``; 0 where there is none."""
    try:
        stored = spark.read.option("recursiveFileLookup", True).text(root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return max((int(n) for path in stored for n in re.findall(r"/version=(\d+)/", path)), default=0)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def next_version_path(spark: SparkSession, root: str) -> str:
    """Where the version after the newest one goes. Earlier versions stay."""
    return version_path(root, newest_version(spark, root) + 1)


def write_new_version(df: DataFrame, root: str) -> DataFrame:
    """Writes a table as the next version under ``root`` and reads it back."""
    path = next_version_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_newest_version(spark: SparkSession, root: str, first: DataFrame) -> DataFrame:
    """The newest version under ``root``, or ``first`` where there is none yet."""
    newest = newest_version(spark, root)
    return spark.read.parquet(version_path(root, newest)) if newest else first
