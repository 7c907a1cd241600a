"""Exactly-once micro-batch writes to the warehouse."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.settings import overridden
from tieout.sources.warehouse import Warehouse

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context, unless the session is configured otherwise.

    Intended for streams whose state grows with the number of trades.
    """
    return overridden(
        spark,
        {
            key: spark.conf.get(key, None) or value
            for key, value in _ROCKSDB_CONFIG.items()
        },
    )


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(batch_df, tag)`` for each micro-batch.

    After a crash, Spark replays the unfinished batch with the same tag, and tables skip writes already committed with
    it. ``every`` is the trigger interval, for example ``"1 minute"``. Without it, the query processes all available
    data and stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_state(name))
        .trigger(**trigger)
        .start()
    )
