"""Shared helpers for configuring and starting streaming queries."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logwarden.session import is_local_mode
from logwarden.sinks.console import print_rows
from logwarden.storage.catalog import open_table
from logwarden.storage.folders import Folder
from logwarden.storage.scratch import scratch_scope
from logwarden.storage.tables import MicroBatch, KeyedTable

type BatchHandler = Callable[[DataFrame, MicroBatch], object]

_STREAMING = "org.apache.spark.sql.execution.streaming"
# Symbols are client-supplied and request IDs never expire, so use RocksDB to let state exceed the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_settings_lock = threading.Lock()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: Folder, every: str | None
) -> StreamingQuery:
    settings = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each state partition adds a commit per micro-batch, and Spark's default of 200 is meant for clusters.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if checkpoint.scheme == "file":
        settings |= _MOUNTED_CHECKPOINT_SETTINGS
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_default_settings(spark, settings):
        return triggered_writer.start(
            queryName=checkpoint.path, checkpointLocation=checkpoint.path
        )


def start_job(
    stream: DataFrame,
    output: str,
    name: str,
    handler: BatchHandler,
    every: str | None,
    knows_repeats: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``handler``.

    The last micro-batch may be replayed. Its writer ID is the query ID stored in the checkpoint, which
    distinguishes its loads from those of backfills and earlier checkpoints. Losing the checkpoint replays
    all input. To avoid double counting, the job then refuses to start on its existing tables unless
    ``knows_repeats`` indicates that the handler deduplicates by content.
    """
    spark = stream.sparkSession
    checkpoint = Folder(spark, output) / "checkpoints" / name
    start_marker = Folder(spark, output) / "started" / name
    if start_marker.exists() and not (
        (checkpoint / "metadata").exists() or knows_repeats
    ):
        raise RuntimeError(
            f"{output} holds results of the job {name} but not its checkpoint; use a new output folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        with scratch_scope(spark):
            handler(
                batch_df,
                MicroBatch(
                    json.loads(checkpoint.read_text("metadata"))["id"], batch_id
                ),
            )

    query = _start_query(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )
    start_marker.create()
    return query


def consume_batch(batch_df: DataFrame) -> None:
    """Evaluate an already written batch with the no-op sink. Spark commits state only if it is fully read."""
    batch_df.write.format("noop").mode("append").save()


def stream_to_table(
    stream: DataFrame, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Write each micro-batch to a catalog table, upserting if the table is keyed and appending otherwise."""
    table = open_table(stream.sparkSession, output, name)
    write = table.upsert if isinstance(table, KeyedTable) else table.append

    def write_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        if table.has(micro_batch):
            consume_batch(batch_df)
        else:
            write(batch_df, micro_batch)

    return start_job(stream, output, name, write_batch, every)


def start_timer(
    spark: SparkSession,
    output: str,
    name: str,
    action: Callable[[], object],
    every: str | None,
) -> StreamingQuery | None:
    """Run an action immediately and, if ``every`` is set, repeat it in a query managed like any other job."""
    with scratch_scope(spark):
        action()
    if every is None:
        return None
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return start_job(
        ticks,
        output,
        name,
        lambda _batch_df, _micro_batch: action(),
        every,
        knows_repeats=True,
    )


def sink_console(
    stream: DataFrame, output: str, every: str | None = "5 seconds"
) -> StreamingQuery:
    """Print a stream's new or updated rows to the console."""

    def print_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        print_rows(batch_df, f"cycle {micro_batch.number}")

    return start_job(stream, output, "console", print_batch, every, knows_repeats=True)
