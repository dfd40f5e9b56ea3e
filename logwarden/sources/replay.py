"""Backfill utilities that replay an archived table through a streaming job in arrival order."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, substring_index
from pyspark.sql.streaming import StreamingQuery

from logwarden.operators.ordering import quantile_boundaries
from logwarden.operators.ranking import latest_row
from logwarden.sources.files import stream_parquet_dir, stream_text_dir
from logwarden.storage.folders import resolve_arrow_path
from logwarden.storage.scratch import materialize, scratch_folder

# Default number of backfill chunks for streaming jobs, and for batch jobs that run once per chunk.
STREAM_CHUNKS = 2
BATCH_CHUNKS = 3


def build_chunk_filters(
    rows: DataFrame, n_chunks: int, order: str = "seq"
) -> list[Column]:
    """Build range predicates that split the rows into ``n_chunks`` consecutive chunks of roughly equal size."""
    if n_chunks < 1:
        raise ValueError("there must be at least one portion")
    if n_chunks == 1:
        return [lit(True)]
    order_col = col(order)
    # Integer boundaries allow predicate pushdown.
    boundaries = [
        int(boundary) for boundary in quantile_boundaries(rows, order_col, n_chunks)
    ] or [0] * (n_chunks - 1)
    middle_filters = [
        (order_col >= start) & (order_col < end) for start, end in pairwise(boundaries)
    ]
    return [order_col < boundaries[0], *middle_filters, order_col >= boundaries[-1]]


class Replay:
    """Replays an archived table as files in an input directory, one chunk at a time.

    With ``as_text``, only the ``line`` column is written, as text; otherwise all columns are written as Parquet.
    """

    def __init__(
        self,
        rows: DataFrame,
        portions: int = STREAM_CHUNKS,
        order: str = "seq",
        as_text: bool = False,
    ) -> None:
        folder = scratch_folder(rows.sparkSession, "replay")
        self.portions = portions
        self.inbox = (folder / "inbox").create()
        self._waiting = folder / "waiting"
        self._schema = None if as_text else rows.schema.toDDL()
        # Write each chunk separately, since a partitioned write would make each task sort all of its input rows.
        for chunk_index, chunk_filter in enumerate(
            build_chunk_filters(rows, portions, order)
        ):
            chunk_df = rows.filter(chunk_filter).select("line" if as_text else "*")
            if not chunk_df.isEmpty():
                chunk_df.write.save(
                    (self._waiting / f"portion={chunk_index}").path,
                    "text" if as_text else "parquet",
                )

    def stream(self) -> DataFrame:
        """Return a stream of the delivered rows that reads all available files in each micro-batch."""
        if self._schema is None:
            return stream_text_dir(
                self.inbox.spark, self.inbox.path, max_files=None, with_origin=True
            )
        return stream_parquet_dir(self.inbox.spark, self.inbox.path, self._schema)

    def deliver(self, chunk_index: int) -> None:
        """Move one staged chunk into the input directory."""
        chunk_dir = self._waiting / f"portion={chunk_index}"
        if chunk_dir.exists():
            chunk_dir.move_to(self.inbox / f"portion-{chunk_index}")


def backfill(start_query: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Deliver the chunks in order; after each, resume the job from its checkpoint until it has caught up.

    ``start_query`` takes one stream per replay and starts a query that stops once all available input is processed.
    """
    for chunk_index in range(max(replay.portions for replay in replays)):
        for replay in replays:
            replay.deliver(chunk_index)
        start_query(*(replay.stream() for replay in replays)).awaitTermination()


def restore_log_files(lines_df: DataFrame) -> str:
    """Write archived lines to a directory of text files and return its path, for jobs that read raw logs."""
    folder = scratch_folder(lines_df.sparkSession, "log")
    lines_df.select("line").write.text(folder.path)
    return folder.path


def _write_contents(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_path(folder_uri)
    for batch in batches:
        for file_id, content in zip(
            batch["file_id"].to_pylist(), batch["content"], strict=True
        ):
            with file_system.open_output_stream(f"{folder}/{file_id}") as stream:
                stream.write(content.as_buffer())
        yield batch.select(["file_id"])


class FileStateReplay:
    """Replays archived snapshots of growing files as real files in a scratch ``folder``, one poll at a time.

    Snapshots with null content are ignored. If a poll has several snapshots of a file, the latest is used.
    """

    def __init__(self, snapshots_df: DataFrame) -> None:
        self.folder = scratch_folder(snapshots_df.sparkSession, "watched").create()
        self._states = materialize(
            latest_row(
                snapshots_df.dropna(subset=["content"]),
                ["file_id", "poll_no"],
                order=["seq"],
            )
        )
        self.polls: list[int] = sorted(
            self._states.agg(collect_set("poll_no")).first()[0]
        )

    @staticmethod
    def archived_id() -> Column:
        """Extract the archived file ID from ``file_path``."""
        return substring_index("file_path", "/", -1).cast("long")

    def deliver(self, poll_no: int) -> None:
        """Write the file contents recorded for the given poll."""
        snapshots_df = self._states.filter(col("poll_no") == poll_no)
        write_files = partial(_write_contents, folder_uri=self.folder.uri)
        snapshots_df.select("file_id", "content").mapInArrow(
            write_files, "file_id long"
        ).write.format("noop").mode("append").save()

    def describe(self, files_df: DataFrame, poll_no: int) -> DataFrame:
        """Join each ``file_path`` to its ``host``, ``feed`` and ``modified_at`` for a poll; ``file_date`` is null.

        The archived modification time replaces the restored file's, which only reflects when it was restored.
        """
        metadata_df = self._states.filter(col("poll_no") == poll_no).select(
            "file_id", "host", "feed", "modified_at"
        )
        enriched_df = (
            files_df.drop("modified_at")
            .withColumn("file_id", self.archived_id())
            .join(metadata_df, "file_id", "left")
        )
        return enriched_df.withColumn("file_date", lit(None).cast("date"))
