"""Append-only file sinks. Each adds only complete new files, so the folder can be used as a streaming source."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_format, split, struct, to_date

from logwarden.functions.logs import annotate_attack, escape_line_breaks
from logwarden.functions.times import DATE_TIME_FORMAT
from logwarden.operators.messages import CPU_FIELD, TIME_FIELD
from logwarden.operators.metric_lines import MetricLayout, format_metric_lines
from logwarden.operators.ordering import with_global_row_number
from logwarden.session import shuffle_partitions
from logwarden.storage.folders import Folder

KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}


def sink_access_log(lines: DataFrame, folder: str, name: str | None = None) -> None:
    """Append each ``line`` to a log folder as exactly one line of text.

    Files are published atomically in a subfolder. Does nothing if the input is empty or subfolder ``name`` exists.
    """
    target = Folder(lines.sparkSession, folder) / (name or f"lines-{uuid.uuid4().hex}")
    if not (target.exists() or lines.isEmpty()):
        target.publish(lines.select(escape_line_breaks(col("line"))).write.text)


def sink_metric_csv(samples: DataFrame, folder: str, layout: MetricLayout) -> DataFrame:
    """Append the valid samples as CSV files with a header, and return them with their ``line``.

    The lines contain no host or date, so the output is partitioned as ``<key>=.../file_date=...``. Each
    file is sorted by timestamp, so readers do not mistake a late sample for a midnight rollover.
    """
    lines = format_metric_lines(samples, layout).withColumn("file_date", to_date("ts"))
    partition_cols = [layout.key, "file_date"]
    fields = [split("line", ",")[i].alias(name) for i, name in enumerate(layout.fields)]
    (
        lines.repartitionByRange(
            shuffle_partitions(samples.sparkSession), *partition_cols, "ts", "seq"
        )
        .sortWithinPartitions(*partition_cols, "ts", "seq")
        .select(*partition_cols, *fields)
        .write.partitionBy(*partition_cols)
        .csv(folder, mode="append", header=True, ignoreLeadingWhiteSpace=False)
    )
    return lines


@dataclass(frozen=True)
class HistoryFormat:
    """Export format for a history table: grouping key, arrival-order columns and JSON record expression."""

    key: str
    order: tuple[str, ...]
    record: Callable[[], Column]


def _timestamped_record(
    time_format: str, value_col: str, field_name: str
) -> Callable[[], Column]:
    return lambda: struct(
        date_format("ts", time_format).alias(TIME_FIELD),
        col(value_col).alias(field_name),
    )


def _suspect_record() -> Column:
    return coalesce(annotate_attack(col("decoded"), col("attack_type")), "decoded")


# Export formats for the supported history tables, keyed by table name.
HISTORY_FORMATS = {
    "online_samples": HistoryFormat(
        "site", ("seq",), _timestamped_record("HH:mm", "online", "users_online")
    ),
    "anomalies": HistoryFormat(
        "host",
        ("seq", "pos"),
        _timestamped_record(DATE_TIME_FORMAT, "cpu_pct", CPU_FIELD),
    ),
    "request_history": HistoryFormat("host", ("request_id",), lambda: col("line")),
    "latencies": HistoryFormat("host", ("request_id",), lambda: col("latency_s")),
    "quarantine": HistoryFormat("host", ("load", "origin", "seq"), _suspect_record),
}


def export_history_json(
    history: DataFrame, path: str, history_format: HistoryFormat
) -> DataFrame:
    """Write a history table as JSON Lines to a new folder, and return the written rows.

    Each line contains the key, the 1-based ``position`` within that key, the ordering columns and the
    ``record``, so the order can be restored regardless of how the lines are split across files.
    """
    key = history_format.key
    order_cols = history_format.order
    records = history.select(
        key, *order_cols, history_format.record().alias("record")
    ).fillna({key: ""})
    numbered = with_global_row_number(records, order_cols, "position", keys=[key])
    numbered.write.options(**KEEP_NULL_FIELDS).json(path)
    return history.sparkSession.read.schema(numbered.schema).json(path)
