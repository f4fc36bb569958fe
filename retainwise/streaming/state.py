"""State store choice for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_scalable_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    The de-duplication state holds one entry per delivered order ever seen,
    which outgrows executor memory long before it outgrows local disk.
    """
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
