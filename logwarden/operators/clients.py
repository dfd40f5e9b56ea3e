"""Client analytics: sessionization, peak request rates, distinct client counts and blocklist impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    max_by,
    nullif,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from logwarden.functions.logs import extract_symbol_regex
from logwarden.functions.times import MINUTE
from logwarden.operators.access_log import filter_well_formed
from logwarden.operators.joins import lookup_join
from logwarden.operators.windows import (
    range_sum,
    run_bound_timestamps,
    to_spans,
    with_range_windows,
    with_run_bounds,
)
from logwarden.storage.scratch import materialize


def client_sessions(lines: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Return one row per client session. A session ends after more than ``max_gap`` seconds of inactivity."""
    symbol = nullif(lower(extract_symbol_regex(col("line"))), lit(""))
    spans = materialize(
        to_spans(
            filter_well_formed(lines).withColumn("symbol", symbol),
            ["ip", "host", "symbol"],
            max_gap,
        )
    )
    return (
        with_run_bounds(spans, ["ip"], max_gap)
        .groupBy("ip", *run_bound_timestamps())
        .agg(
            F.sum("n").alias("n_requests"),
            count_distinct("symbol").alias("n_symbols"),
            count_distinct("host").alias("n_hosts"),
        )
    )


def peak_rates(lines: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each client's peak request count over a sliding window, and when it was first reached."""
    per_second = (
        filter_well_formed(lines)
        .groupBy("ip", unix_seconds("ts").alias("second"))
        .agg(count("*").alias("n"))
    )
    rates = with_range_windows(
        per_second,
        ["ip"],
        lambda window: {"rate": range_sum("n", window, 1 - window_seconds, 0)},
        back=window_seconds - 1,
    )
    return rates.groupBy("ip").agg(
        F.sum("n").alias("n_requests"),
        F.max("rate").alias("peak_rate"),
        timestamp_seconds(max_by("second", struct("rate", -col("second")))).alias(
            "peak_ts"
        ),
    )


def build_client_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of the ``clients`` per host and day.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of about 0.8%.
    """
    return (
        filter_well_formed(lines)
        .groupBy("host", to_date("ts").alias("log_date"))
        .agg(
            count("*").alias("n_requests"),
            hll_sketch_agg("ip", precision).alias("clients"),
        )
    )


def estimate_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per host for each day and for the period ``all``, using only daily sketches."""
    periods = array(col("log_date").cast("string"), lit("all"))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("host", "period_name")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("n_clients"),
        )
    )


def blocklist_impact(lines: DataFrame, suspect_lines: DataFrame) -> DataFrame:
    """Count the requests that blocking each IP after its first quarantined request would have rejected."""
    suspects_by_ip = filter_well_formed(suspect_lines).groupBy("ip")
    blocklist = materialize(
        suspects_by_ip.agg(
            count("*").alias("n_suspect"), F.min("ts").alias("blocked_from")
        )
    )
    is_blocked = col("ts") > col("blocked_from")
    traffic = (
        lookup_join(
            filter_well_formed(lines).select("ip", "host", "ts"),
            blocklist,
            ["ip"],
            "inner",
        )
        .groupBy("ip")
        .agg(
            count("*").alias("n_requests"),
            count_if(is_blocked).alias("n_blocked"),
            count_distinct(when(is_blocked, col("host"))).alias("n_hosts_blocked"),
        )
    )
    return blocklist.join(traffic, "ip", "left").fillna(0)
