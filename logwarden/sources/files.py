"""Readers for the service's raw files: logs, metric CSVs, saved price responses and the labelled corpus."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
    xxhash64,
)

from logwarden.functions.logs import percent_decode
from logwarden.operators.metric_lines import CPU_CSV, ONLINE_CSV, MetricLayout
from logwarden.operators.ordering import with_row_number

# Defaults for files whose path has no host or feed partition.
DEFAULT_HOST = "default"
DEFAULT_FEED = "default"


def _path_partition_value(path: Column, *names: str) -> Column:
    """Extract the value of a ``name=value`` partition directory from a file URI, or null if absent."""
    escaped = regexp_extract(path, rf"/(?:{'|'.join(names)})=([^/]+)/", 1)
    # Decode twice: the value is escaped once as a directory name and again as part of the URI.
    return when(
        escaped != "",
        percent_decode(url_decode(replace(escaped, lit("+"), lit("%2B")))),
    )


def _host_from_path(path: Column) -> Column:
    return coalesce(
        when(path.contains("="), _path_partition_value(path, "host", "site")),
        lit(DEFAULT_HOST),
    )


def file_origin(modified_at: Column, path: Column, first_byte: Column) -> Column:
    """Build a struct identifying the file split a line was read from. These structs sort in arrival order."""
    return struct(
        modified_at.alias("modified_at"),
        path.alias("file_path"),
        first_byte.alias("first_byte"),
    )


def _to_log_lines(text_df: DataFrame, with_origin: bool) -> DataFrame:
    if not with_origin:
        return text_df.toDF("line")
    metadata = col("_metadata")
    origin = file_origin(
        metadata["file_modification_time"],
        metadata["file_path"],
        metadata["file_block_start"],
    )
    return text_df.select("value", _host_from_path(metadata["file_path"]), origin).toDF(
        "line", "host", "origin"
    )


def scan_log_text(
    spark: SparkSession, path: str, with_origin: bool = False
) -> DataFrame:
    """Read each ``line`` of a text file or directory tree, optionally with ``host`` and ``origin``."""
    return _to_log_lines(spark.read.text(path, recursiveFileLookup=True), with_origin)


def stream_text_dir(
    spark: SparkSession,
    input_dir: str,
    max_files: int | None = 1,
    with_origin: bool = False,
) -> DataFrame:
    """Stream a directory with the same columns as ``scan_log_text``, at most ``max_files`` per micro-batch."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    return _to_log_lines(reader.text(input_dir, recursiveFileLookup=True), with_origin)


def stream_parquet_dir(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Stream the Parquet files under a directory using an explicit schema."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file_path``, the file's ``modified_at`` and its line number ``seq``.

    Lines are numbered within each file split and then offset by the preceding splits, so a large file
    is still read in parallel.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        regexp_replace("value", r"\r\z", "").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("_metadata.file_modification_time").alias("modified_at"),
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_df = with_row_number(
        raw_df, ["file_path"], ["read_order"], col("file_block_start"), "seq"
    )
    return numbered_df.select("file_path", "modified_at", "seq", "line")


def with_path_labels(
    files: DataFrame, base_date: datetime.date | None = None
) -> DataFrame:
    """Add ``feed``, ``host`` and ``file_date`` from partition directories such as ``host=...`` in ``file_path``.

    ``site=...`` is an alias for ``host=...``. The date falls back to ``base_date``, which may be ``None``.
    """
    path = col("file_path")
    return files.withColumns(
        {
            "feed": coalesce(_path_partition_value(path, "feed"), lit(DEFAULT_FEED)),
            "host": _host_from_path(path),
            "file_date": coalesce(
                _path_partition_value(path, "file_date").try_cast("date"),
                lit(base_date).cast("date"),
            ),
        }
    )


def file_identity(generation: Column) -> Column:
    """Compute a ``file_id`` by hashing ``file_path`` and the file's generation."""
    return xxhash64("file_path", generation)


def scan_metric_lines(
    spark: SparkSession, path: str, base_date: datetime.date | None = None
) -> DataFrame:
    """Read completed files with ``scan_numbered_lines``, adding the ``file_id`` and labels that metric jobs need.

    If a file's date is unknown, sample dates are inferred backwards from its modification time.
    """
    return with_path_labels(scan_numbered_lines(spark, path), base_date).withColumn(
        "file_id", file_identity(lit(1))
    )


def scan_metric_csv(
    spark: SparkSession,
    path: str,
    layout: MetricLayout,
    header: bool = True,
    infer: bool = False,
) -> DataFrame:
    """Read the ``time`` and value columns of metric CSVs for ad hoc analysis; malformed values become null.

    Uses the declared schema unless ``infer`` is set. Rows are unordered, so times without a date are
    left unchanged; use ``scan_metric_lines`` and ``parse_sample_time`` to resolve their dates.
    """
    column_names = layout.in_file_order("time", layout.value)
    declared_schema = ", ".join(
        layout.in_file_order("time string", f"{layout.value} {layout.value_type}")
    )
    return spark.read.csv(
        path,
        schema=None if infer else declared_schema,
        header=header,
        inferSchema=infer,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        recursiveFileLookup=True,
    ).toDF(*column_names)


def scan_cpu_csv(
    spark: SparkSession, path: str, header: bool = True, infer: bool = False
) -> DataFrame:
    """Read CPU CSVs (``cpu_pct`` and ``time``) with ``scan_metric_csv``."""
    return scan_metric_csv(spark, path, CPU_CSV, header, infer)


def scan_online_csv(
    spark: SparkSession, path: str, header: bool = True, infer: bool = False
) -> DataFrame:
    """Read online user count CSVs (``time`` and ``online``) with ``scan_metric_csv``."""
    return scan_metric_csv(spark, path, ONLINE_CSV, header, infer)


def scan_labelled_corpus(
    spark: SparkSession,
    path: str,
    text_column: str = "payload",
    label_column: str = "class_label",
    id_column: str = "example_id",
    file_format: str = "parquet",
) -> DataFrame:
    """Read a labelled text dataset as ``example_id``, ``payload`` and ``class_label``.

    CSV input must have a header and exactly these three columns, in this order.
    """
    schema = f"`{id_column}` bigint, `{text_column}` string, `{label_column}` string"
    options = (
        {"header": True, "multiLine": True, "escape": '"'}
        if file_format == "csv"
        else {}
    )
    return spark.read.load(path, file_format, schema, **options).toDF(
        "example_id", "payload", "class_label"
    )


def scan_market_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved price API responses, one per file, as ``seq``, ``fetched_at`` and ``body``.

    ``fetched_at`` is the file's modification time. ``seq`` implies no ordering; it only identifies
    responses, including successive ones saved to the same path.
    """
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "seq"
        ),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
