"""Stored intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bidlens.workspace import SHUFFLE_CLEANUP_KEY, materialize


def shuffle_files(spark) -> set[str]:
    """The shuffle data that this session's block managers hold."""
    app_dirs = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {os.path.join(d, f) for top in app_dirs for d, _, names in os.walk(top) for f in names if f.startswith("shuffle_") and f.endswith(".data")}


def test_shuffle_files_go_when_a_table_is_stored(spark, out_dir):
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    before = shuffle_files(spark)
    stored = materialize(counts, f"{out_dir}/counts")
    assert shuffle_files(spark) <= before
    assert stored.count() == counts.count() == 100
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
