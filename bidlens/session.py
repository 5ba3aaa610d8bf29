"""Session settings the jobs are designed for.

The jobs run on any session; these settings are what they assume at scale:
adaptive execution (runtime partition coalescing, skew-join splitting and
runtime broadcast of sides measured small), and the RocksDB state store for
streaming aggregations whose state (per-user profiles) outgrows executor
memory. Settings already present on the session are never overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Rows that a Python worker gets at once. Whole texts take some kilobytes each, on both sides of the exchange.
ARROW_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
RECOMMENDED_CONF[ARROW_ROWS_KEY] = "2000"


def builder(app_name: str = "bidlens", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings (the cluster's own settings take precedence)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def apply_recommended(spark: SparkSession, keys: list[str] | None = None) -> None:
    """Sets recommended SQL settings that the session does not set yet."""
    for key in keys or list(RECOMMENDED_CONF):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, RECOMMENDED_CONF[key])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Streaming state in RocksDB unless the session already chose a provider.

    A restarted query keeps the provider recorded in its checkpoint, so this
    only affects queries started for the first time.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
