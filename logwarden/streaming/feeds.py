"""Input sources that supply lines to the streaming jobs."""

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from logwarden.jobs.shipper import LineShipper
from logwarden.sources.files import (
    file_origin,
    stream_parquet_dir,
    stream_text_dir,
    with_path_labels,
)
from logwarden.storage.catalog import SHIPPED_LINE
from logwarden.streaming.runner import start_timer

FEED_KINDS = ("text", "growing", "parquet")


@dataclass(frozen=True)
class Feed:
    """A streaming source of lines.

    ``text``: complete text files land in a directory. Their lines are unordered, so metric jobs cannot
    use them. ``growing``: a shipper tails text files and forwards appended lines through
    a ``spool`` directory. ``parquet``: Parquet files of numbered lines land in a directory.

    ``base_date`` is the start date of the tailed files. If it is unset, or after a file is rotated, sample
    dates are inferred backwards from each file's modification time.
    """

    path: str
    kind: str = "text"
    base_date: datetime.date | None = None

    def __post_init__(self) -> None:
        if self.kind not in FEED_KINDS:
            raise ValueError(f"a feed's kind is one of {FEED_KINDS}, not {self.kind!r}")

    def stream(
        self,
        spark: SparkSession,
        spool: str,
        key: str = "host",
        max_files: int | None = None,
    ) -> DataFrame:
        """Stream the lines. ``key`` names the host column; ``max_files`` caps files per micro-batch for text feeds."""
        if self.kind == "text":
            return stream_text_dir(spark, self.path, max_files, with_origin=True)
        if self.kind == "parquet":
            schema = (
                f"seq bigint, file_id bigint, {key} string, file_date date, line string"
            )
            return stream_parquet_dir(spark, self.path, schema)
        return stream_shipped_lines(
            LineShipper(spark, self.path, spool), feed=None
        ).withColumnRenamed("host", key)

    def start_shipping(
        self, spark: SparkSession, spool: str, every: str | None
    ) -> StreamingQuery | None:
        """Ship a ``growing`` feed's available lines and, if ``every`` is set, return a timer query that keeps polling."""
        add_labels = partial(with_path_labels, base_date=self.base_date)
        return start_timer(
            spark,
            spool,
            "shipper",
            partial(LineShipper(spark, self.path, spool).ship, add_labels),
            every,
        )


def stream_shipped_lines(shipper: LineShipper, feed: str | None) -> DataFrame:
    """Stream a shipper's output for one feed (or all feeds if ``None``), adding an ``origin`` column."""
    lines_df = stream_parquet_dir(
        shipper.spark, shipper.folder(feed).path, SHIPPED_LINE
    )
    return lines_df.withColumn(
        "origin", file_origin(col("modified_at"), col("file_path"), lit(0))
    )
