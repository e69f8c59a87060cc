"""Starting streaming queries with their own state partitioning."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# State store implementations by short name.
STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions``, its stateful operators use
    that many state-store partitions, and with ``state_store="rocksdb"`` they
    keep state in RocksDB (off-heap, for large state).

    A streaming query copies the session configuration when it starts and
    keeps the partition count in its checkpoint, so the caller's session is
    left unchanged and a restart keeps the count it began with.
    """
    settings = {}
    if state_partitions is not None:
        settings[PARTITIONS] = str(state_partitions)
    if state_store is not None:
        settings[STATE_STORE] = STATE_STORES.get(state_store, state_store)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
