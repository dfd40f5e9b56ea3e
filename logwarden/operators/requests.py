"""Transformations for the web process's request records and their latencies.

A record may be delivered more than once; records with the same ``request_id`` are exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    percentile_approx,
    sequence,
    to_date,
    unix_micros,
)

from logwarden.functions.logs import PRICE_PATH, format_access_log
from logwarden.functions.metrics import CPU_NORMAL_RANGE, NormalRange, request_latency
from logwarden.functions.times import MINUTE
from logwarden.operators.as_of import bounded_as_of_join
from logwarden.operators.frames import union_with_tag
from logwarden.operators.joins import lookup_join
from logwarden.operators.ordering import (
    exact_percentiles,
    fixed_width_block,
    quantile_block,
    quantile_boundaries,
    running_total,
)
from logwarden.operators.samples import valid_samples
from logwarden.storage.scratch import materialize

# A GET to this path lists the host's request history, and a DELETE clears it.
HISTORY_PATH = "/api/logs"
_LINES_PER_PAGE = 256
_REPORTED_PERCENTILES = {"p50_s": 50, "p95_s": 95, "p99_s": 99}


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with ``request_id`` and the given columns."""
    return requests.select("request_id", *columns).distinct()


def filter_price_requests(requests: DataFrame, path: str = PRICE_PATH) -> DataFrame:
    """Keep requests to the price endpoint, regardless of HTTP method."""
    return requests.filter(col("url_path") == path)


def request_log_lines(requests: DataFrame) -> DataFrame:
    """Deduplicate price requests and format each as an access log ``line``."""
    fields = ("ip", "started_at", "http_method", "url_path", "url_query")
    deduplicated = deduplicate_requests(
        filter_price_requests(requests), "host", *fields
    )
    return deduplicated.withColumn("line", format_access_log(*map(col, fields)))


def filter_history_requests(requests: DataFrame, method: str) -> DataFrame:
    """Return the ``request_id`` and ``host`` of each history endpoint request with the given HTTP method."""
    is_history_request = (col("url_path") == HISTORY_PATH) & (
        col("http_method") == method
    )
    return deduplicate_requests(requests.filter(is_history_request), "host")


def build_listing_responses(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the response to each history GET: its host's log lines since the preceding DELETE in ``requests``.

    ``pos`` is 1-based; an empty response is a single row with ``pos`` 0. Lines are numbered sequentially per
    host, so a response is a range of line numbers. Joining on the pages of that range avoids pairing each
    listing with all of its host's lines.
    """
    requests_by_kind = {
        "listing": filter_history_requests(requests, "GET"),
        "clearing": filter_history_requests(requests, "DELETE"),
    }
    events = union_with_tag(
        {"line": history.select("request_id", "host", "line"), **requests_by_kind},
        "kind",
    )
    kind = col("kind")
    n_lines = col("n_lines")
    n_cleared = col("n_cleared")
    increments = {
        "n_lines": (kind == "line").cast("int"),
        "n_clearings": (kind == "clearing").cast("int"),
    }
    running_counts = materialize(
        running_total(
            events,
            ["host"],
            ["request_id"],
            fixed_width_block(col("request_id")),
            increments,
        )
    )

    clear_events = running_counts.filter(kind == "clearing").select(
        "host", "n_clearings", n_lines.alias("n_cleared")
    )
    listings = lookup_join(
        running_counts.filter(kind == "listing"), clear_events, ["host", "n_clearings"]
    ).select(
        col("request_id").alias("listing_id"),
        "host",
        n_lines,
        coalesce(n_cleared, lit(0)).alias("n_cleared"),
    )
    first_page, page = (
        floor(line_number / _LINES_PER_PAGE) for line_number in (n_cleared, n_lines)
    )
    lines = running_counts.filter(kind == "line").select(
        "host",
        page.alias("page"),
        n_lines.alias("number"),
        col("request_id").alias("logged_id"),
        "line",
    )
    listing_pages = listings.withColumn("page", explode(sequence(first_page, page)))
    # A sort-merge join with the lines on the left keeps copies of each line adjacent, which improves compression.
    non_empty_responses = (
        lines.join(listing_pages.hint("merge"), ["host", "page"])
        .filter(col("number").between(n_cleared + 1, n_lines))
        .select(
            "listing_id",
            "host",
            (col("number") - n_cleared).alias("pos"),
            "logged_id",
            "line",
        )
    )
    empty_responses = listings.filter(n_lines == n_cleared).select(
        "listing_id", "host", lit(0).alias("pos")
    )
    return non_empty_responses.unionByName(empty_responses, allowMissingColumns=True)


def with_latency(requests: DataFrame, digits: int | None = None) -> DataFrame:
    """Add ``latency_s``, rounded to ``digits`` decimals if given; null for a request that never finished."""
    return requests.withColumn(
        "latency_s", request_latency("started_at", "ended_at", digits)
    )


def request_latencies(
    requests: DataFrame, *columns: str, digits: int | None = None
) -> DataFrame:
    """Return one row per request, with the given columns and ``latency_s``."""
    return deduplicate_requests(with_latency(requests, digits), *columns, "latency_s")


def finished_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_latencies`` for finished requests only."""
    return request_latencies(requests.filter(col("ended_at").isNotNull()), *columns)


def latency_stats(latencies: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean and maximum of ``latency_s``. The mean is 0 when there are no requests."""
    return latencies.groupBy(*keys).agg(
        count("latency_s").alias("total_requests"),
        coalesce(avg("latency_s"), lit(0.0)).alias("average_response_time"),
        F.max("latency_s").alias("max_response_time"),
    )


def merge_latency_stats(
    existing_stats: DataFrame, new_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two ``latency_stats`` results, returning only the keys present in ``new_stats``."""
    n = col("total_requests")
    return (
        union_with_tag({"known": existing_stats, "added": new_stats}, "source")
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("total_requests"),
            (F.sum(n * col("average_response_time")) / F.sum(n)).alias(
                "average_response_time"
            ),
            F.max("max_response_time").alias("max_response_time"),
            bool_or(col("source") == "added").alias("has_changed"),
        )
        .filter("has_changed")
        .drop("has_changed")
    )


def _daily_latencies(requests: DataFrame, key: str) -> DataFrame:
    return finished_requests(
        requests.withColumn("request_date", to_date("started_at")), key, "request_date"
    )


def daily_latency_percentiles(requests: DataFrame, key: str = "host") -> DataFrame:
    """Compute exact, uninterpolated latency percentiles and the maximum per key and day."""
    latencies = materialize(_daily_latencies(requests, key).drop("request_id"))
    block = quantile_block(latencies, col("latency_s"))
    percentiles = {**_REPORTED_PERCENTILES, "max_s": 100}
    return exact_percentiles(
        latencies, [key, "request_date"], "latency_s", block, percentiles
    )


def estimated_latency_percentiles(
    requests: DataFrame, key: str = "url_path", relative_error: float = 0.0005
) -> DataFrame:
    """Approximate latency percentiles per key and day with mergeable sketches, within ``relative_error`` in rank."""
    quantiles = [percentile / 100 for percentile in _REPORTED_PERCENTILES.values()]
    estimates = percentile_approx("latency_s", quantiles, round(1 / relative_error))
    return (
        _daily_latencies(requests, key)
        .groupBy(key, "request_date")
        .agg(
            count("*").alias("n"),
            *(estimates[i].alias(name) for i, name in enumerate(_REPORTED_PERCENTILES))
        )
    )


def latency_by_cpu_state(
    requests: DataFrame,
    cpu_samples: DataFrame,
    normal_range: NormalRange = CPU_NORMAL_RANGE,
    max_age: int = MINUTE,
) -> DataFrame:
    """Aggregate latency by host and CPU state at the start of the request.

    The state comes from an as-of join to the host's latest sample; it is ``unknown`` if there is none within
    ``max_age`` seconds.
    """
    latency_by_ts = (
        finished_requests(requests, "host", "started_at")
        .groupBy("host", col("started_at").alias("ts"))
        .agg(
            count("*").alias("n"),
            F.sum("latency_s").alias("total_s"),
            F.max("latency_s").alias("max_s"),
        )
    )
    samples = valid_samples(cpu_samples, "cpu_pct")
    readings = samples.groupBy("host", "ts").agg(
        max_by("cpu_pct", "seq").alias("cpu_pct")
    )
    boundaries = quantile_boundaries(
        samples.select("ts").union(requests.select("started_at")), unix_micros("ts")
    )
    return (
        bounded_as_of_join(
            latency_by_ts, readings, ["host"], "cpu_pct", max_age, boundaries
        )
        .groupBy(
            "host",
            coalesce(normal_range.state(col("cpu_pct")), lit("unknown")).alias(
                "cpu_state"
            ),
        )
        .agg(
            F.sum("n").alias("n_requests"),
            (F.sum("total_s") / F.sum("n")).alias("mean_latency_s"),
            F.max("max_s").alias("max_latency_s"),
        )
    )
