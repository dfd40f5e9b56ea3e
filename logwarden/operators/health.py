"""Host health views that combine several feeds. Each site maps to the host with the same name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from logwarden.functions.logs import extract_timestamp
from logwarden.functions.metrics import CPU_NORMAL_RANGE, NormalRange
from logwarden.functions.times import HOUR, time_bucket_start
from logwarden.operators.access_log import filter_well_formed
from logwarden.operators.frames import union_with_tag
from logwarden.operators.metric_lines import (
    CPU_CSV,
    ONLINE_CSV,
    MetricLayout,
    classify_lines,
)
from logwarden.operators.ranking import latest_row
from logwarden.operators.requests import request_latencies
from logwarden.operators.samples import find_gaps, valid_samples


def _online_samples_by_host(online_samples: DataFrame) -> DataFrame:
    return valid_samples(online_samples, "online").withColumnRenamed("site", "host")


def latest_readings(cpu_samples: DataFrame, online_samples: DataFrame) -> DataFrame:
    """Return each host's latest CPU load and online user count by event time, not arrival order."""
    cpu = latest_row(valid_samples(cpu_samples, "cpu_pct"), ["host"])
    online = latest_row(_online_samples_by_host(online_samples), ["host"])
    return cpu.select("host", col("ts").alias("cpu_ts"), "cpu_pct").join(
        online.select("host", col("ts").alias("online_ts"), "online"), "host", "full"
    )


def metric_gaps(
    cpu_samples: DataFrame, online_samples: DataFrame, threshold_seconds: int = 300
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each host's ``cpu`` and ``online`` samples."""
    series = {
        "cpu": valid_samples(cpu_samples, "cpu_pct"),
        "online": _online_samples_by_host(online_samples),
    }
    return find_gaps(
        union_with_tag(series, "metric"), ["metric", "host"], threshold_seconds
    )


def hourly_health(
    requests: DataFrame,
    cpu_samples: DataFrame,
    suspect_lines: DataFrame,
    online_samples: DataFrame,
    normal_range: NormalRange = CPU_NORMAL_RANGE,
) -> DataFrame:
    """Aggregate requests, CPU load, suspect lines and online users for each host and clock hour with data."""

    def aggregate_hourly(df: DataFrame, time_col: str, **measures: Column) -> DataFrame:
        grouped = df.groupBy(
            "host", time_bucket_start(time_col, HOUR).alias("hour_start")
        )
        return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))

    count = F.count("*")
    feeds = {
        "requests": aggregate_hourly(
            request_latencies(requests, "host", "started_at"),
            "started_at",
            n_requests=count,
            mean_latency_s=avg("latency_s"),
        ),
        "cpu": aggregate_hourly(
            valid_samples(cpu_samples, "cpu_pct"),
            "ts",
            n_cpu_samples=count,
            mean_cpu_pct=avg("cpu_pct"),
            n_out_of_band=count_if(normal_range.excludes(col("cpu_pct"))),
        ),
        "suspects": aggregate_hourly(
            filter_well_formed(suspect_lines), "ts", n_suspect=count
        ),
        "online": aggregate_hourly(
            _online_samples_by_host(online_samples), "ts", mean_online=avg("online")
        ),
    }
    # Each feed populates its own columns, so a union and one aggregation replace three outer joins.
    unioned = union_with_tag(feeds, "feed").drop("feed")
    measure_cols = unioned.drop("host", "hour_start").columns
    merged = unioned.groupBy("host", "hour_start").agg(
        *(F.max(name).alias(name) for name in measure_cols)
    )
    return merged.fillna(
        0, ["n_requests", "n_cpu_samples", "n_out_of_band", "n_suspect"]
    )


def line_quality(
    lines: DataFrame,
    suspect_lines: DataFrame,
    cpu_lines: DataFrame,
    online_lines: DataFrame,
) -> DataFrame:
    """Count total and unparseable lines per raw feed and host.

    Blank lines and headers are expected in metric files, so they do not count as unparseable there.
    """

    def flag_bad_log_lines(df: DataFrame) -> DataFrame:
        return df.select(
            "host", extract_timestamp(col("line")).isNull().alias("is_bad")
        )

    def flag_bad_metric_lines(df: DataFrame, layout: MetricLayout) -> DataFrame:
        return (
            classify_lines(df, layout)
            .select(layout.key, col("line_kind") == "bad")
            .toDF("host", "is_bad")
        )

    feeds = {
        "access_log": flag_bad_log_lines(lines),
        "suspect_log": flag_bad_log_lines(suspect_lines),
        "cpu_files": flag_bad_metric_lines(cpu_lines, CPU_CSV),
        "online_files": flag_bad_metric_lines(online_lines, ONLINE_CSV),
    }
    return (
        union_with_tag(feeds, "feed")
        .groupBy("feed", "host")
        .agg(F.count("*").alias("n_lines"), count_if("is_bad").alias("n_unreadable"))
        .withColumn("unreadable_share", col("n_unreadable") / col("n_lines"))
    )
