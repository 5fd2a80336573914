"""A streaming sink that publishes micro-batches to the warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelmart.storage.parquet import Snapshot
from reelmart.storage.scratch import scratch_scope
from reelmart.storage.warehouse import Warehouse

# Late updates are never dropped, so state is never evicted and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Stream settings. Without a trigger `interval`, such as "5 minutes", the stream processes available data and stops.

    `state_partitions` defaults to the session's shuffle partitions and cannot change after a stream's first run.
    """

    interval: str | None = None
    max_batch_bytes: int | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # With the default maxFileAge, Spark ignores late files that are a week older than the newest file.
        reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
        return (
            reader.option("maxBytesPerTrigger", self.max_batch_bytes)
            if self.max_batch_bytes
            else reader
        )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can be restored afterwards."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame], Mapping[str, Snapshot]],
    config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that publishes the table snapshots returned by `write_batch` for each micro-batch.

    On restart, Spark replays any batch that was in progress. To keep writes idempotent, the batch ID is committed
    together with the tables, and batches that are already committed are not applied again.
    """
    batch_id_key = f"stream:{stream_name}"
    pending_release: list[Snapshot] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.notes.get(batch_id_key, -1):
            # Stateful operators must still process the rows to commit their own state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            snapshots = write_batch(batch_df)
        replaced_snapshots = [
            warehouse.tables[table_name]
            for table_name in snapshots
            if table_name in warehouse.tables
        ]
        warehouse.publish(snapshots, notes={batch_id_key: batch_id})
        # Retain replaced snapshots for one more batch, since in-flight queries may still be reading them.
        warehouse.release(pending_release, spare=replaced_snapshots)
        pending_release[:] = replaced_snapshots

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=config.interval)
        if config.interval
        else writer.trigger(availableNow=True)
    )
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(config.state_partitions)}
        if config.state_partitions
        else {}
    )
    with _stream_start_lock, _temporary_settings(
        warehouse.spark, STATE_SETTINGS | partition_settings
    ):
        return writer.start(
            checkpointLocation=f"{warehouse.location}/_streams/{stream_name}"
        )
