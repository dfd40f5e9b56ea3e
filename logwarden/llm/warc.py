"""Convert legacy ARC crawls to WARC and read WARC files into a DataFrame.

Each file is a unit of work and is streamed, so a task holds one record at a time. Payloads are never
shuffled: the first pass indexes their digests, Spark finds duplicates across all files, and the second
pass rewrites each file using its list of revisits. Tasks access files through PyArrow, which supports
local and mounted paths, HDFS and the common object stores.
"""

import gzip
import io
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_to_timestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwarden.llm.archive_formats import (
    ArcReader,
    is_digest_mismatch,
    read_warc_records,
    split_http,
)
from logwarden.llm.tasks import configure_session, stored
from logwarden.operators.joins import salted_join
from logwarden.session import shuffle_partitions
from logwarden.storage.folders import Folder, resolve_arrow_path
from logwarden.storage.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256
_BYTES_PER_BATCH = 8 * 2**20
_INDEX_SCHEMA = (
    "file string, offset long, record_id string, url string, date string, http_headers string, "
    "payload_bytes long, payload_digest string"
)
_REPORT_SCHEMA = "arc_file string, warc_file string, n_records long, n_revisits long, n_skipped_bytes long, damage string"
_RECORDS_SCHEMA = (
    "file string, record_id string, record_type string, url string, date string, ip string, refers_to string, "
    "payload_digest string, is_intact boolean, is_truncated boolean, http_headers string, payload_bytes long, "
    "payload binary"
)


@contextmanager
def _open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file, decompressing it if it starts with the gzip magic bytes."""
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, 2**20)
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


def write_gzip_members(uri: str, records: Iterable[bytes], level: int) -> None:
    """Write each record as a gzip member. The file is written atomically, so task retries are safe."""
    file_system, path = resolve_arrow_path(uri)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, level, mtime=0))
    file_system.move(temp_path, path)


def _list_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """List URIs in a ``file`` column, with partitions roughly balanced by file size. No content is read."""
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": True,
    }
    return (
        configure_session(spark)
        .read.load(path, "binaryFile", **options)
        .select(col("_metadata.file_path").alias("file"))
    )


def batch_records(
    records: Iterable[dict], max_bytes: int = _BYTES_PER_BATCH
) -> Iterator[list[dict]]:
    """Batch records for transfer, flushing early at ``max_bytes`` so large records do not accumulate in memory."""
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record["http_headers"]) + len(record.get("payload") or b"")
        if n_bytes >= max_bytes or len(batch) == _RECORDS_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _read_file_rows(
    files: DataFrame, read_file: Callable[[str], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file in batch["file"].to_pylist()
            for record in read_file(file)
        )
        for output_batch in batch_records(records):
            yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    return files.mapInArrow(read_partition, schema_ddl)


def _relative_path(root: str, file: str) -> str:
    """Return the file's path relative to ``root``, or its basename if ``root`` is the file itself."""
    root_path, path = (unquote(urlsplit(uri).path) for uri in (root, file))
    return (
        posixpath.basename(path)
        if path == root_path
        else posixpath.relpath(path, root_path)
    )


def _find_revisits(
    files: DataFrame, root: str, precedence: Column, min_bytes: int
) -> DataFrame:
    """Return the ``file``, ``offset`` and ``original`` record of each response with a duplicate payload."""

    def read_index_entries(file: str) -> Iterator[dict]:
        with _open_archive(file) as stream:
            for record in ArcReader(stream, _relative_path(root, file)):
                if (
                    record.record_type == "response"
                    and not record.is_truncated
                    and len(record.payload) >= min_bytes
                ):
                    yield {
                        "file": file,
                        "offset": record.offset,
                        "record_id": record.record_id,
                        "url": record.url,
                        "date": record.date,
                        "http_headers": record.http_headers.decode("latin-1"),
                        "payload_bytes": len(record.payload),
                        "payload_digest": record.payload_digest,
                    }

    dedup_keys = ["payload_digest", "payload_bytes"]
    location = struct("file", "offset")
    candidate = struct(
        precedence.alias("precedence"),
        location.alias("place"),
        "record_id",
        "url",
        "date",
    )
    index = materialize(
        _read_file_rows(files, read_index_entries, _INDEX_SCHEMA).select(
            *dedup_keys, candidate.alias("candidate")
        )
    )
    originals = index.groupBy(*dedup_keys).agg(
        F.min("candidate").alias("original"), count("*").alias("n_copies")
    )
    return (
        salted_join(
            index, originals.where(col("n_copies") > 1), dedup_keys, "candidate.place"
        )
        .where(col("candidate.place") != col("original.place"))
        .select(
            "candidate.place.*",
            struct("original.record_id", "original.url", "original.date").alias(
                "original"
            ),
        )
    )


@stored
def _convert_files(
    files: DataFrame,
    root: str,
    target: str,
    precedence: Column,
    min_bytes: int,
    level: int,
) -> DataFrame:
    report_schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def convert_file(revisits: pa.Table) -> pa.Table:
        file = revisits["file"][0].as_py()
        counts = Counter(n_records=0, n_revisits=0)
        originals_by_offset = dict(
            zip(
                revisits["offset"].to_pylist(),
                revisits["original"].to_pylist(),
                strict=True,
            )
        )
        relative_path = _relative_path(root, file)
        warc_file = f"{target.rstrip('/')}/{quote(relative_path)}.warc.gz"

        def convert_records(reader: ArcReader) -> Iterator[bytes]:
            for record in reader:
                counts.update(
                    n_records=1, n_revisits=int(record.offset in originals_by_offset)
                )
                yield record.to_warc(originals_by_offset.get(record.offset))

        with _open_archive(file) as stream:
            write_gzip_members(
                warc_file,
                convert_records(reader := ArcReader(stream, relative_path)),
                level,
            )
        report = {
            "arc_file": file,
            "warc_file": warc_file,
            "n_skipped_bytes": reader.n_skipped_bytes,
        }
        return pa.Table.from_pylist(
            [{**report, **counts, "damage": reader.damage}], report_schema
        )

    files_and_revisits = files.unionByName(
        _find_revisits(files, root, precedence, min_bytes), allowMissingColumns=True
    )
    # These rows are few but expensive to process, so fix the partition count to prevent AQE coalescing.
    by_file = files_and_revisits.repartition(
        shuffle_partitions(files.sparkSession), "file"
    ).groupBy("file")
    return by_file.applyInArrow(convert_file, _REPORT_SCHEMA)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file under ``source`` to ``<name>.warc.gz`` under ``target``.

    Non-truncated HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated
    across all files: one remains a response and the rest become revisit records that refer to it and keep
    their HTTP headers. The retained response has the lowest ``precedence``, an expression over ``url``,
    ``date`` (the default) and ``http_headers``. Nulls sort first, and ties are broken by file and offset.
    Empty payloads count as duplicates of each other.

    Identifiers depend only on the input, so reruns produce byte-identical output. Returns one row per
    file with ``n_records``, ``n_revisits``, ``n_skipped_bytes`` (bytes not parsed as a record) and ``damage``
    (any decompression error). Empty files are skipped, and an empty folder returns no rows.
    """
    root = Folder(spark, source).uri
    target_uri = Folder(spark, target).create().uri
    precedence = col("date") if precedence is None else precedence
    return _convert_files(
        _list_files(spark, source, "arc"),
        root,
        target_uri,
        precedence,
        min_revisit_bytes,
        compression_level,
    )


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path``, one row per record. Missing headers are null.

    ``payload_bytes`` is the size of the payload stored in the record itself, which is zero for revisits.
    ``is_intact`` indicates whether the content matches the MD5 or SHA digests declared in its headers.
    A malformed file raises an error.
    """

    def read_records(file: str) -> Iterator[dict]:
        with _open_archive(file) as stream:
            for headers, block in read_warc_records(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_headers, payload = split_http(block) if is_http else (b"", block)
                digest_checks = [(headers.get("warc-block-digest", ""), block)]
                if headers.get("warc-type") in ("response", "resource"):
                    digest_checks.append(
                        (headers.get("warc-payload-digest", ""), payload)
                    )
                yield {
                    "file": file,
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "ip": headers.get("warc-ip-address"),
                    "refers_to": headers.get("warc-refers-to"),
                    "payload_digest": headers.get("warc-payload-digest"),
                    "is_intact": not any(
                        is_digest_mismatch(digest, data)
                        for digest, data in digest_checks
                    ),
                    "is_truncated": "warc-truncated" in headers,
                    "http_headers": http_headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload": payload if with_payload else None,
                }

    records_df = _read_file_rows(
        _list_files(spark, path, "warc"), read_records, _RECORDS_SCHEMA
    )
    return records_df.withColumn("date", try_to_timestamp("date"))
