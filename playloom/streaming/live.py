"""Write streams to stored tables with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playloom.runtime import files
from playloom.runtime.scratch import scratch_scope
from playloom.runtime.settings import use_default_settings
from playloom.sources.store import AppendTable, Store

# Keyword arguments for DataStreamWriter.trigger. The default processes all available data and then stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A result table maintained by streaming `queries`. `read` returns its current snapshot."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If any query fails, all are stopped."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    stream: DataFrame,
    store: Store,
    table_name: str,
    batch_handler: Callable[[int, DataFrame], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's 1-based ID and its new or updated rows to `batch_handler`.

    `table_name` is the first table that `batch_handler` writes. Progress is checkpointed in the store under that
    name, and on restart an uncommitted micro-batch is replayed with the same ID.
    """
    checkpoint_path = store.path(f"checkpoints/{table_name}")
    if store.appended(table_name).parts() and not files.exists(
        store.spark, checkpoint_path
    ):
        raise FileNotFoundError(
            f"{checkpoint_path} is missing, so new micro-batches would be mistaken for stored ones"
        )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            batch_handler(epoch_id + 1, batch_df)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with use_default_settings(
        stream.sparkSession, _get_state_store_settings(stream.sparkSession)
    ):
        return writer.option("checkpointLocation", checkpoint_path).start()


def maintain_table(
    stream: DataFrame,
    store: Store,
    table_name: str,
    keys: Sequence[str] | None,
    trigger: Trigger,
    after_write: Callable[[int, DataFrame], object] | None = None,
) -> LiveTable:
    """Upsert the stream into a table by `keys`, or append if there are none. See `write_stream_to_table`."""
    table = (
        store.keyed(table_name, keys, stream.schema)
        if keys
        else store.appended(table_name, stream.schema)
    )
    return write_stream_to_table(table, stream, store, trigger, after_write)


def write_stream_to_table(
    table: AppendTable,
    stream: DataFrame,
    store: Store,
    trigger: Trigger,
    after_write: Callable[[int, DataFrame], object] | None = None,
) -> LiveTable:
    """Write the stream to a table in the store.

    `after_write` receives each micro-batch's ID and stored rows, so it can update downstream tables.
    """
    table_name = table.folder.rpartition("/")[2]

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        if table.has(batch_id):
            # The batch is already written, but Spark only commits its state if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        stored_df = table.add(batch_id, batch_df)
        if after_write is not None:
            after_write(batch_id, stored_df)

    return LiveTable(
        [start(stream, store, table_name, write_batch, trigger)], table.read
    )


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings.

    Local mode uses one partition per core, because state partitions are never coalesced and each opens a database.
    """
    sc = spark.sparkContext
    local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return _ROCKSDB_STATE_SETTINGS | (
        local_settings if sc.master.startswith("local") else {}
    )
