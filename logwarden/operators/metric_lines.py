"""Classify, timestamp and format the lines of metric CSV files."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    floor,
    format_string,
    lit,
    pmod,
    struct,
    substring_index,
    timestamp_seconds,
    trim,
    unix_date,
    unix_seconds,
    when,
)

from logwarden.functions.times import DATE_TIME_PATTERN, DAY, HOUR
from logwarden.operators.frames import with_column_once
from logwarden.operators.joins import lookup_join
from logwarden.operators.ordering import running_break_count, fixed_width_block
from logwarden.operators.samples import valid_samples

_TIME_PATTERN = rf"(?:\d\d:\d\d(?::\d\d)?|{DATE_TIME_PATTERN})"
_ROLLOVER_THRESHOLD = 12 * HOUR


@dataclass(frozen=True)
class MetricLayout:
    """The declared schema of one metric's two-column CSV files."""

    metric: str
    key: str
    value: str
    value_type: str
    value_pattern: str
    header: str
    written_time_format: str
    written_decimals: int

    @property
    def fields(self) -> list[str]:
        """The header's field names in file order, including ``time``."""
        return self.header.split(",")

    @property
    def time_index(self) -> int:
        """The zero-based index of the ``time`` field."""
        return self.fields.index("time")

    def in_file_order[T](self, time: T, value: T) -> tuple[T, T]:
        """Return ``time`` and ``value`` in the file's column order."""
        return (time, value) if self.time_index == 0 else (value, time)


# The two file formats that hosts write, with lines like "41.5, 10:00:03" and "10:30, 57".
CPU_CSV = MetricLayout(
    metric="cpu",
    key="host",
    value="cpu_pct",
    value_type="double",
    value_pattern=r"\d+(?:\.\d+)?",
    header="Cpu_data,time",
    written_time_format="HH:mm:ss",
    written_decimals=1,
)
ONLINE_CSV = MetricLayout(
    metric="online",
    key="site",
    value="online",
    value_type="bigint",
    value_pattern=r"\d{1,9}",
    header="time,online",
    written_time_format="HH:mm",
    written_decimals=0,
)


def non_sample_kind(line: Column, layout: MetricLayout) -> Column:
    """Return ``blank`` for a blank line, ``header`` for a header line, and null otherwise."""
    return when(trim(line) == "", "blank").when(line == layout.header, "header")


def classify_lines(lines: DataFrame, layout: MetricLayout) -> DataFrame:
    """Add ``line_kind`` (``sample``, ``blank``, ``header`` or ``bad``) and the parsed sample fields.

    The value is cast to the layout's type. Full timestamps go in ``stated_ts``; time-only values go
    in ``clock``, as seconds since midnight.
    """
    line = col("line")
    line_pattern = r"\A *{} *, *{} *\z".format(
        *layout.in_file_order(_TIME_PATTERN, layout.value_pattern)
    )
    fields = [trim(substring_index(line, ",", side)) for side in (1, -1)]
    time_text = fields[layout.time_index]
    value_text = fields[1 - layout.time_index]
    has_date = line.contains("-")
    timestamp_text = when(has_date, time_text).otherwise(
        concat(lit("1970-01-01 "), time_text)
    )
    is_sample = col("_moment").isNotNull()
    return (
        with_column_once(
            lines,
            "_moment",
            when(line.rlike(line_pattern), timestamp_text.try_cast("timestamp")),
        )
        .withColumns(
            {
                "line_kind": when(is_sample, "sample").otherwise(
                    coalesce(non_sample_kind(line, layout), lit("bad"))
                ),
                "stated_ts": when(has_date, col("_moment")),
                "clock": when(~has_date, unix_seconds("_moment")),
                layout.value: when(is_sample, value_text.try_cast(layout.value_type)),
            }
        )
        .drop("_moment")
    )


def resolve_sample_timestamps(
    classified: DataFrame, resume: Column | None = None
) -> DataFrame:
    """Add each sample's ``ts``, accounting for midnight rollovers. It is null for non-sample lines.

    A time-only sample's date is ``file_date`` plus ``midnights``: the running count of backward jumps of
    more than twelve hours between consecutive time-only samples of its ``file_id``, in ``seq`` order.
    Smaller jumps are treated as clock jitter. For a partially processed file, ``resume`` is a struct
    with the ``clock`` and ``midnights`` of the last time-only sample already processed.

    Without a ``file_date``, dates are inferred backwards from ``modified_at``, the file's modification time
    when the lines were read. The last sample gets the latest timestamp with its time of day at or before
    ``modified_at``. Each earlier sample takes the next sample's date, or the previous day if that would put
    it after ``modified_at`` or more than twelve hours after the next sample.
    """
    if resume is None:
        resume = lit(None).cast("struct<clock: bigint, midnights: bigint>")
    has_mtime = "modified_at" in classified.columns
    clock = col("clock")
    has_file_date = col("file_date").isNotNull()
    mtime = col("_written")
    direction = when(has_file_date, 1).otherwise(-1)
    resume_state = when(has_file_date, resume)

    def is_rollover(previous: Column, current: Column) -> Column:
        return (
            coalesce(previous.clock, current.resumed_clock) - current.clock
            > _ROLLOVER_THRESHOLD
        )

    mtime_expr = (
        when(has_file_date, 0).otherwise(unix_seconds("modified_at"))
        if has_mtime
        else lit(0)
    )
    clock_state = struct(
        (direction * clock).alias("clock"), resume_state.clock.alias("resumed_clock")
    )
    with_rollovers = running_break_count(
        classified.withColumns(
            {"_written": mtime_expr, "_place": direction * col("seq")}
        ),
        keys=["file_id", "_written"],
        order=["_place"],
        block=fixed_width_block(col("_place")),
        state=when(clock.isNotNull(), clock_state),
        is_break=is_rollover,
        name="midnights",
    )
    rollovers = col("midnights") + coalesce(resume_state.midnights, lit(0))
    epoch_day = unix_date("file_date") + rollovers
    if has_mtime:
        after_mtime = with_rollovers.filter(
            ~has_file_date & (rollovers == 0) & (clock > pmod(mtime, lit(DAY)))
        )
        last_after_mtime = after_mtime.groupBy("file_id", "_written").agg(
            F.max("seq").alias("_too_late")
        )
        with_rollovers = lookup_join(
            with_rollovers, last_after_mtime, ["file_id", "_written"]
        )
        days_back = rollovers + when(col("seq") <= col("_too_late"), 1).otherwise(0)
        epoch_day = coalesce(epoch_day, floor(mtime / DAY) - days_back)
    ts = coalesce("stated_ts", timestamp_seconds(epoch_day * DAY + clock))
    return with_rollovers.withColumns({"midnights": rollovers, "ts": ts}).drop(
        "stated_ts", "_written", "_place", "_too_late"
    )


def parse_sample_time(
    lines: DataFrame, layout: MetricLayout, resume: Column | None = None
) -> DataFrame:
    """Return the sample lines with their parsed value and the ``ts`` from ``resolve_sample_timestamps``."""
    samples = classify_lines(lines, layout).filter(col("line_kind") == "sample")
    return resolve_sample_timestamps(samples.drop("line", "line_kind"), resume)


def infer_layout(lines: DataFrame, layout: MetricLayout) -> MetricLayout:
    """Return the layout, narrowing its value type to ``int`` if every sample value casts losslessly."""
    value = col(layout.value)
    samples = classify_lines(lines, layout).filter(col("line_kind") == "sample")
    all_fit_int = samples.agg(
        bool_and(value.try_cast("int").eqNullSafe(value))
    ).first()[0]
    return replace(layout, value_type="int") if all_fit_int else layout


def format_metric_lines(samples: DataFrame, layout: MetricLayout) -> DataFrame:
    """Add the CSV ``line`` for each valid sample. Times are truncated and values are rounded half away from zero."""
    value = col(layout.value)
    decimal_text = value.try_cast(f"decimal(38, {layout.written_decimals})").cast(
        "string"
    )
    value_text = coalesce(
        decimal_text,
        format_string(f"%.{layout.written_decimals}f", value.cast("double")),
    )
    fields = layout.in_file_order(
        date_format("ts", layout.written_time_format), value_text
    )
    return valid_samples(samples, layout.value).withColumn(
        "line", concat_ws(", ", *fields)
    )
