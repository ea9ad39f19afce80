"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from creditmill.schemas import to_ddl
from creditmill.session import is_local_mode, with_defaults

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30

# State never expires, so it must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader limited to `MAX_BATCH_BYTES` per trigger."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Mapping[str, str]
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder."""
    return file_stream_reader(spark).schema(to_ddl(schema)).parquet(folder)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Each shuffle partition gets a store, and the default 200 is too many locally."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        _ROCKSDB_STATE_SETTINGS | local_settings
        if is_local_mode(spark)
        else _ROCKSDB_STATE_SETTINGS
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` per micro-batch. A restart may replay a batch."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session configuration when it starts.
    with with_defaults(stream_df.sparkSession, _state_settings(stream_df.sparkSession)):
        return writer.start(checkpointLocation=checkpoint)
