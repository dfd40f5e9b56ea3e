"""Detect CPU alerts, group them into episodes and correlate them with request traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from logwarden.functions.metrics import CPU_NORMAL_RANGE, NormalRange
from logwarden.functions.times import (
    HOUR,
    MINUTE,
    time_bucket_start,
    time_bucket_index,
    truncate_to_second,
)
from logwarden.operators.access_log import filter_well_formed
from logwarden.operators.frames import union_with_tag, exclude_keys
from logwarden.operators.joins import lookup_join
from logwarden.operators.ordering import (
    running_break_count,
    exact_percentiles,
    quantile_block,
)
from logwarden.operators.samples import incremental_new_rows, valid_samples
from logwarden.operators.windows import range_sum, with_range_windows
from logwarden.storage.scratch import materialize

# Deduplication key for readings and alerts. The timestamp is truncated to the second.
READING_KEYS = ("host", "ts", "cpu_pct")


def filter_out_of_band(
    samples: DataFrame, band: NormalRange = CPU_NORMAL_RANGE, value_col: str = "cpu_pct"
) -> DataFrame:
    """Keep the samples whose value is finite and strictly outside the band."""
    return samples.filter(band.excludes(col(value_col)))


def to_readings(samples: DataFrame) -> DataFrame:
    """Return valid samples with timestamps truncated to the second, without deduplicating."""
    # Adding zero normalizes -0.0 to 0.0; streaming state would otherwise treat them as distinct keys.
    return valid_samples(samples, "cpu_pct").withColumns(
        {"ts": truncate_to_second("ts"), "cpu_pct": col("cpu_pct") + 0.0}
    )


def distinct_readings(samples: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the earliest sequence number of each as ``first_seq``."""
    return (
        to_readings(samples).groupBy(*READING_KEYS).agg(F.min("seq").alias("first_seq"))
    )


def anti_join_sent_alerts(alerts: DataFrame, sent: DataFrame) -> DataFrame:
    """Drop alerts already present in ``sent``, which may contain duplicates."""
    return exclude_keys(alerts, sent, READING_KEYS)


def cpu_alerts(
    samples: DataFrame,
    band: NormalRange = CPU_NORMAL_RANGE,
    sent: DataFrame | None = None,
    after_seq: int | None = None,
) -> DataFrame:
    """Return distinct readings outside the band, optionally only those that are new and not yet sent."""
    alerts = distinct_readings(
        filter_out_of_band(incremental_new_rows(samples, after_seq), band)
    )
    return alerts if sent is None else anti_join_sent_alerts(alerts, sent)


def alert_episodes(
    samples: DataFrame, band: NormalRange = CPU_NORMAL_RANGE, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Group consecutive readings on the same side of the band, at most ``max_gap`` seconds apart, into episodes."""
    second = unix_seconds("ts")
    direction = col("direction")

    def is_episode_start(previous: Column, current: Column) -> Column:
        is_continuation = (previous.direction == current.direction) & (
            current.second - previous.second <= max_gap
        )
        return (current.direction != "normal") & (previous.isNull() | ~is_continuation)

    numbered_readings = running_break_count(
        distinct_readings(samples).withColumn("direction", band.state(col("cpu_pct"))),
        keys=["host"],
        order=["ts", "first_seq"],
        block=time_bucket_index(second, HOUR),
        state=struct(direction, second.alias("second")),
        is_break=is_episode_start,
        name="episode_no",
    )
    return (
        numbered_readings.filter(direction != "normal")
        .groupBy("host", "episode_no", "direction")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_readings"),
            when(direction == "low", F.min("cpu_pct"))
            .otherwise(F.max("cpu_pct"))
            .alias("extreme_pct"),
        )
    )


def traffic_before_alerts(
    alerts: DataFrame,
    lines: DataFrame,
    suspect_lines: DataFrame,
    window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Add the host's logged and quarantined request counts for the ``window_seconds`` before each alert."""
    feeds = {
        "alerts": alerts,
        "requests": filter_well_formed(lines),
        "suspects": filter_well_formed(suspect_lines),
    }
    per_second = (
        union_with_tag(feeds, "feed")
        .groupBy("host", unix_seconds("ts").alias("second"))
        .agg(*(count_if(col("feed") == name).alias(name) for name in feeds))
    )
    rolling_counts = with_range_windows(
        per_second,
        ["host"],
        lambda window: {
            "n_requests": range_sum("requests", window, -window_seconds, -1),
            "n_suspect": range_sum("suspects", window, -window_seconds, -1),
        },
        back=window_seconds,
    )
    traffic = rolling_counts.filter(col("alerts") > 0).select(
        "host", timestamp_seconds("second").alias("ts"), "n_requests", "n_suspect"
    )
    return lookup_join(alerts, traffic, ["host", "ts"])


def load_after_requests(
    requests: DataFrame, readings: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Keep requests followed by a reading on the same host within ``window_seconds``, both bounds inclusive.

    Adds ``n_high``, the number of distinct matching readings, and ``peak_pct``, their highest load. Both
    are computed once per host and second, which avoids a range join between requests and readings.
    """
    per_second = (
        union_with_tag(
            {
                "requests": requests.select("host", "ts"),
                "readings": readings.select(*READING_KEYS),
            },
            "feed",
        )
        .groupBy("host", unix_seconds("ts").alias("second"))
        .agg(
            bool_or(col("feed") == "requests").alias("has_request"),
            count_distinct("cpu_pct").alias("n"),
            F.max("cpu_pct").alias("peak"),
        )
    )
    lookahead_stats = with_range_windows(
        per_second,
        ["host"],
        lambda window: {
            "n_high": range_sum("n", window, 0, window_seconds),
            "peak_pct": F.max("peak").over(window.rangeBetween(0, window_seconds)),
        },
        ahead=window_seconds,
    )
    load = lookahead_stats.filter(col("has_request") & (col("n_high") > 0)).select(
        "host", timestamp_seconds("second").alias("ts"), "n_high", "peak_pct"
    )
    return lookup_join(requests, load, ["host", "ts"], "inner")


def hourly_load(samples: DataFrame) -> DataFrame:
    """Compute the minimum, mean and maximum CPU load per host and clock hour."""
    return (
        valid_samples(samples, "cpu_pct")
        .groupBy("host", time_bucket_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.min("cpu_pct").alias("min_pct"),
            avg("cpu_pct").alias("mean_pct"),
            F.max("cpu_pct").alias("max_pct"),
        )
    )


def _historical_value_counts(daily_counts: DataFrame) -> DataFrame:
    """Return each value's cumulative count ``n`` over all earlier days, per host and ``day_no``.

    A value's running count is forward-filled from the day after it occurs through its next occurrence,
    so the result has one row per day and distinct value rather than one per pair of days.
    """
    by_day = Window.partitionBy("host", "cpu_pct").orderBy("day_no")
    return (
        daily_counts.withColumn("n", F.sum("n").over(by_day))
        .withColumn("until", coalesce(lead("day_no").over(by_day), "n_days"))
        .filter(col("day_no") < col("until"))
        .select(
            "host",
            explode(sequence(col("day_no") + 1, "until")).alias("day_no"),
            "cpu_pct",
            "n",
        )
    )


def fit_adaptive_bands(
    samples: DataFrame,
    fixed_band: NormalRange = CPU_NORMAL_RANGE,
    tail_percent: int = 1,
    min_history: int = 100,
) -> DataFrame:
    """Fit a band per host and day from earlier days, and count the samples outside the learned and fixed bands.

    The learned band excludes ``tail_percent`` of the history in each tail. It falls back to the fixed
    band when there are fewer than ``min_history`` earlier samples.
    """
    value, n = col("cpu_pct"), col("n")
    counts = materialize(
        valid_samples(samples, "cpu_pct")
        .groupBy("host", to_date("ts").alias("sample_date"), "cpu_pct")
        .agg(count("*").alias("n"))
    )
    by_host = Window.partitionBy("host")
    days = (
        counts.select("host", "sample_date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(by_host.orderBy("sample_date")),
                "n_days": count("*").over(by_host),
            }
        )
    )
    daily_counts = lookup_join(counts, days, ["host", "sample_date"])
    bounds = exact_percentiles(
        _historical_value_counts(daily_counts),
        keys=["host", "day_no"],
        value="cpu_pct",
        block=quantile_block(counts, value),
        percents={"low": tail_percent, "high": 100 - tail_percent},
        weight=n,
    ).select("host", col("day_no").cast("int"), n.alias("n_history"), "low", "high")
    has_enough_history = col("n_history") >= min_history
    low = when(has_enough_history, col("low")).otherwise(fixed_band.low)
    high = when(has_enough_history, col("high")).otherwise(fixed_band.high)
    return (
        lookup_join(daily_counts, bounds, ["host", "day_no"])
        .fillna({"n_history": 0})
        .groupBy(
            "host",
            "sample_date",
            "n_history",
            low.alias("low_pct"),
            high.alias("high_pct"),
        )
        .agg(
            F.sum(n).alias("n_samples"),
            F.sum(when(value.between(low, high), 0).otherwise(n)).alias(
                "n_outside_learned"
            ),
            F.sum(when(fixed_band.excludes(value), n).otherwise(0)).alias(
                "n_outside_fixed"
            ),
        )
    )
