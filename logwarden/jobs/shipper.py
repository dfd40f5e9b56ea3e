"""Tail growing log and metric files.

Spark's file streams read each file once, but the service appends to its logs and metric files. The
shipper publishes every complete new line exactly once, as Parquet files that a stream can consume.
"""

import hashlib
import logging
import urllib.parse
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, unix_micros, when
from pyspark.sql.pandas.types import from_arrow_schema

from logwarden.sources.files import DEFAULT_FEED, file_identity, with_path_labels
from logwarden.storage.catalog import SHIPPED_LINE, open_table
from logwarden.storage.folders import Folder, resolve_arrow_path

log = logging.getLogger(__name__)

_CHUNK_BYTES = 4 * 2**20
# A task emits one row per new line, then a checkpoint row (null ``line``) with its position in the file.
_SCAN_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "generation": pa.int32(),
        "modified_at": pa.timestamp("us", "UTC"),
        "seq": pa.int64(),
        "line": pa.string(),
        "n_bytes": pa.int64(),
        "checksum": pa.string(),
        "listed_as": pa.string(),
    }
)
_INITIAL_PROGRESS = {
    "generation": 1,
    "seq": 0,
    "n_bytes": 0,
    "checksum": hashlib.sha1().hexdigest(),
}


def _build_scan_batch(
    n_rows: int, constants: dict, **columns: Iterable
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: columns.get(name, [constants.get(name)] * n_rows)
            for name in _SCAN_SCHEMA.names
        },
        _SCAN_SCHEMA,
    )


def _read_chunks(stream: pa.NativeFile, end: int) -> Iterator[bytes]:
    while chunk := stream.read(min(_CHUNK_BYTES, end - stream.tell())):
        yield chunk


def _read_new_lines(
    stream: pa.NativeFile, size: int, checkpoint: dict
) -> Iterator[pa.RecordBatch]:
    """Yield the complete lines after ``checkpoint``, or all of them if the previously read prefix has changed."""
    checksum = hashlib.sha1()
    for chunk in _read_chunks(stream, min(checkpoint["n_bytes"], size)):
        checksum.update(chunk)
    if checksum.hexdigest() != checkpoint["checksum"]:
        stream.seek(0)
        checksum = hashlib.sha1()
        checkpoint = (
            checkpoint
            | _INITIAL_PROGRESS
            | {"generation": checkpoint["generation"] + 1}
        )

    partial_line = b""
    for chunk in _read_chunks(stream, size):
        complete, line_feed, partial_line = (partial_line + chunk).rpartition(b"\n")
        if line_feed:
            checksum.update(complete + line_feed)
            lines = [
                line.removesuffix("\r")
                for line in complete.decode(errors="replace").split("\n")
            ]
            line_numbers = range(
                checkpoint["seq"] + 1, checkpoint["seq"] + 1 + len(lines)
            )
            checkpoint |= {
                "seq": line_numbers[-1],
                "n_bytes": checkpoint["n_bytes"] + len(complete) + 1,
            }
            yield _build_scan_batch(
                len(lines), checkpoint, seq=line_numbers, line=lines
            )
    yield _build_scan_batch(1, checkpoint | {"checksum": checksum.hexdigest()})


def _scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for checkpoint in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = resolve_arrow_path(checkpoint["file_path"])
        try:
            stream = file_system.open_input_file(path)
        except FileNotFoundError:
            yield _build_scan_batch(1, checkpoint)
        except OSError as error:
            log.warning(
                "%s cannot be read now and will be tried again: %s", path, error
            )
        else:
            with stream:
                # Get the mtime after the size, so that no line read is newer than ``modified_at``.
                size, modified_at = stream.size(), file_system.get_file_info(path).mtime
                yield from _read_new_lines(
                    stream, size, checkpoint | {"modified_at": modified_at}
                )


class LineShipper:
    """Ships lines appended to the uncompressed text files under a path.

    A line is shipped only once it is newline-terminated, with no timeout. A file that no longer starts
    with the bytes already shipped is treated as rotated, regardless of its size: its next ``generation``
    begins at line 1, under a new ``file_id``. Each changed file is streamed by one task, without a shuffle.

    Files with an unchanged size and modification time are skipped, unless ``opens_all`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, output: str, opens_all: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self.output = output
        self.opens_all = opens_all
        self._last_poll = open_table(spark, output, "last_poll")
        self._files = open_table(spark, output, "shipped_files")

    def folder(self, feed: str | None = DEFAULT_FEED) -> Folder:
        """Return the output folder of a feed, or of all feeds if ``None``. ``seq`` holds the line number."""
        root = Folder(self.spark, self.output) / "shipped_lines"
        return (
            root if feed is None else root / f"feed-{urllib.parse.quote(feed, safe='')}"
        ).create()

    def shipped(self) -> DataFrame:
        """Return all lines shipped so far."""
        return self.spark.read.schema(SHIPPED_LINE).parquet(
            self.folder(None).path, recursiveFileLookup=True
        )

    def ship(
        self,
        add_labels: Callable[[DataFrame], DataFrame] = with_path_labels,
        poll_no: int | None = None,
    ) -> None:
        """Ship the lines appended since the last call. A poll without new lines publishes nothing.

        ``add_labels`` adds ``feed``, ``host`` and ``file_date`` for each ``file_path``. ``file_date`` is the first
        generation's start date, and null for later ones. Polls are numbered from 0 unless ``poll_no`` is given.
        """
        self._finish_poll()
        listing = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).select(
            "_metadata.file_path",
            concat_ws(" ", "length", unix_micros("modificationTime")).alias(
                "listed_as"
            ),
        )
        # Spark does not list empty files, so a file that disappears from the listing is scanned once more.
        files = listing.join(
            self._files.read().withColumnRenamed("listed_as", "last_listed_as"),
            "file_path",
            "full",
        )
        files_to_scan = files.where(
            lit(self.opens_all) | ~col("listed_as").eqNullSafe(col("last_listed_as"))
        )
        if files_to_scan.isEmpty():
            return
        partitioned = files_to_scan.fillna(_INITIAL_PROGRESS).repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )
        generation = col("generation")
        metadata_columns = {
            "poll_no": lit(self._last_poll.next_load() if poll_no is None else poll_no),
            "file_id": file_identity(generation),
            "file_date": when(generation == 1, col("file_date")),
        }
        scan_results = partitioned.mapInArrow(
            _scan_files, from_arrow_schema(_SCAN_SCHEMA)
        )
        self._last_poll.replace(add_labels(scan_results).withColumns(metadata_columns))
        self._last_poll.expire()
        self._finish_poll()

    def _finish_poll(self) -> None:
        """Publish the staged poll's lines and then commit its checkpoints, if not already done."""
        scan_results, poll = self._last_poll.unread_by(self._files)
        if not poll.number or self._files.has(poll):
            return
        lines = scan_results.where(col("line").isNotNull()).drop(
            "n_bytes", "checksum", "listed_as"
        )
        for feed in lines.agg(collect_set("feed")).first()[0]:
            target = self.folder(feed) / f"poll-{poll.number}"
            if not target.exists():
                target.publish(lines.where(col("feed") == feed).write.parquet)
        self._files.upsert(scan_results.where(col("line").isNull()), poll)
