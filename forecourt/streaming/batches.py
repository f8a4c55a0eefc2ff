"""Start streaming queries that process micro-batches with an idempotent `foreachBatch` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# These streams have no watermark by default, so their state is unbounded and must stay off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    step: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `step` with each micro-batch's new or updated rows and batch ID.

    With an `interval` such as '1 minute', the query runs indefinitely; otherwise it processes the
    available data and stops. Restarting from the same `checkpoint` replays the uncommitted batch,
    so `step` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(step).trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _ROCKSDB_STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        for key in unset_keys:
            conf.unset(key)
