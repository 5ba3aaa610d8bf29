"""Where jobs put what they write, and how they cut lineage.

Output and intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``bidlens.output.dir`` when set), never under a
machine-local temporary folder. Each run writes into its own new sub-folder,
so a job never overwrites the data it is reading.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "bidlens.output.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs: ``bidlens.output.dir``, else ``spark.checkpoint.dir``."""
    out = spark.conf.get(OUTPUT_DIR_KEY, None)
    if out:
        return out.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir or bidlens.output.dir"
        )
    return ckpt.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/bidlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; points Spark at it when only the setting is present."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        raise RuntimeError("spark.checkpoint.dir is not set")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes the frame as Parquet and reads it back, cutting lineage at a durable table.

    Spark drops the shuffle files behind it as soon as the table is stored, so
    that a job of many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    chosen = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    if chosen is None:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if chosen is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
    return spark.read.parquet(path)
