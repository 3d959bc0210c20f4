"""Run streaming queries that write each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.keyed import KeyedTable
from crewledger.session import is_local, apply_conf_defaults
from crewledger.sources import files
from crewledger.sources.versioned import Batch, VersionedTable
from crewledger.sources.warehouse import Warehouse

# State grows with the number of employees, so keep it on disk in RocksDB, off the executor heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# The state partition count is fixed when a query first starts, when the cluster may still be small.
MIN_STATE_PARTITIONS_ON_CLUSTER = 200

BatchWriter = Callable[[DataFrame, Batch], None]

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame with its checkpoint location and micro-batch writer.

    An uncommitted batch is replayed with the same ``Batch`` identifier, so tables can detect the
    duplicate. The identifier includes a per-checkpoint source ID, so batches from a new checkpoint,
    whose numbering restarts, are not mistaken for replays.
    """

    stream: DataFrame
    checkpoint: str
    write_batch: BatchWriter
    output_mode: str = "append"

    @classmethod
    def appending(
        cls,
        stream_df: DataFrame,
        checkpoint: str,
        table: VersionedTable,
        output_mode: str = "append",
    ) -> "Flow":
        """Build a flow that writes a stream to an append-only table."""
        return cls(
            stream_df, checkpoint, _make_idempotent(table, table.append), output_mode
        )

    @classmethod
    def upserting(
        cls, aggregates_df: DataFrame, checkpoint: str, table: KeyedTable
    ) -> "Flow":
        """Build a flow that upserts a streaming aggregation, writing only the changed keys."""
        return cls(
            aggregates_df, checkpoint, _make_idempotent(table, table.upsert), "update"
        )

    def showing(self, warehouse: Warehouse, *table_names: str) -> "Flow":
        """Return a copy of this flow that refreshes the tables' catalog views after each batch."""

        def write_and_register(df: DataFrame, batch: Batch) -> None:
            self.write_batch(df, batch)
            for name in table_names:
                warehouse.register(name)

        return replace(self, write_batch=write_and_register)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        spark = self.stream.sparkSession
        source_id = files.load_or_compute(
            spark, f"{self.checkpoint}/source.json", lambda: uuid4().hex
        )
        with _stream_start_lock, _apply_stream_defaults(spark):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .foreachBatch(
                    lambda df, batch_id: self.write_batch(
                        df, Batch(source_id, batch_id)
                    )
                )
                .start()
            )

    def drain(self) -> None:
        """Process all available data, blocking until the query terminates."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _make_idempotent(
    table: VersionedTable | KeyedTable, writer: BatchWriter
) -> BatchWriter:
    def write_batch(df: DataFrame, batch: Batch) -> None:
        if table.has_applied(batch):
            # A replayed batch must still be evaluated so that Spark commits its state.
            df.write.format("noop").mode("append").save()
        else:
            writer(df, batch)

    return write_batch


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs. A query copies them when it starts."""
    min_partitions = 1 if is_local(spark) else MIN_STATE_PARTITIONS_ON_CLUSTER
    num_partitions = max(spark.sparkContext.defaultParallelism, min_partitions)
    settings = {
        **({} if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) else ROCKSDB_SETTINGS),
        "spark.sql.shuffle.partitions": str(num_partitions),
        # No job here emits rows when the watermark advances; the next data batch evicts old state.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    applied_keys = apply_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
