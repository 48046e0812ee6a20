"""Run streaming queries that write to a warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemill.storage.files import ANY_FILE_AGE, escape_glob
from quotemill.storage.scratch import workspace
from quotemill.storage.table import WriteStep, Table
from quotemill.storage.warehouse import Warehouse

# Process a backlog in micro-batches of this size to limit the work lost on failure.
BYTES_PER_BATCH = 8 * 2**30

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_INTERVAL_SECONDS = 5

# State never expires, so it would outgrow the executor heap in Spark's default state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On local disk, the default checkpoint manager spawns several shell processes per committed file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

_start_lock = threading.Lock()


def stream_table(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.options(**ANY_FILE_AGE).parquet(escape_glob(source_dir))


@dataclass(frozen=True)
class Streams:
    """Starts streaming queries that store their output and checkpoints in a warehouse.

    ``every`` is a trigger interval such as '1 minute'. Without it, a query processes the available
    data and stops; on restart, it resumes from its checkpoint.

    ``state_partitions`` cannot change after a query's first start, so size it for years of state.
    It defaults to the session's shuffle partition count, or to one partition per core in a local
    session that does not set one.
    """

    warehouse: Warehouse
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        table: Table,
        df: DataFrame,
        batch_writer: Callable[[DataFrame, WriteStep], None] | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that appends each micro-batch to ``table``, or passes it to ``batch_writer``.

        Each batch carries a ``WriteStep``, which lets tables skip it if it is replayed after a crash.
        """
        spark = df.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            step = WriteStep(f"stream.{table.name}", batch_id)
            if table.has_taken(step):
                # The table will skip this batch, but it must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()
            with workspace(spark):
                (batch_writer or table.append)(batch_df, step)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.foreachBatch(write_batch)
            .outputMode(output_mode)
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/stream-progress/{table.name}",
            )
            .trigger(**trigger)
        )
        defaults = dict(_ROCKSDB_STATE_SETTINGS)
        if self.warehouse.root.startswith("file:"):
            defaults |= _LOCAL_CHECKPOINT_SETTINGS
        if spark.sparkContext.master.startswith("local"):
            defaults[_SHUFFLE_PARTITIONS] = spark.sparkContext.defaultParallelism
        with _start_lock:
            settings = {
                k: v for k, v in defaults.items() if spark.conf.get(k, None) is None
            }
            if self.state_partitions:
                settings[_SHUFFLE_PARTITIONS] = self.state_partitions
            with _temporary_settings(spark, settings):
                return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        while not all(
            [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
        ):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_settings(spark: SparkSession, settings: dict):
    """Apply ``settings`` while a starting query clones the session, then restore the originals."""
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
