"""Request counts, rankings and trends per symbol."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    lower,
    min_by,
    spark_partition_id,
    struct,
    to_date,
    unix_seconds,
)

from logwarden.functions.logs import extract_symbol_delimited, extract_symbol_regex
from logwarden.functions.times import HOUR, time_bucket_start
from logwarden.operators.access_log import filter_well_formed
from logwarden.operators.frames import with_column_once
from logwarden.operators.ranking import top_rows
from logwarden.session import shuffle_partitions
from logwarden.storage.scratch import materialize

# A frequent-items sketch with m counters overestimates by at most this factor times N / m.
_SKETCH_ERROR_FACTOR = 3.5


def filter_has_symbol(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Keep rows with a non-null ``symbol``, dropping empty strings unless ``keep_empty`` is set."""
    symbol = col("symbol")
    return df.filter(symbol.isNotNull() if keep_empty else symbol != "")


def requested_symbols(lines: DataFrame, fold_case: bool = False) -> DataFrame:
    """Return GET price requests with their alphanumeric ``symbol`` extracted."""
    symbol = extract_symbol_regex(col("line"))
    return filter_has_symbol(
        with_column_once(lines, "symbol", lower(symbol) if fold_case else symbol)
    )


def verbatim_symbols(lines: DataFrame) -> DataFrame:
    """Return price requests of any HTTP method with their raw, unnormalized ``symbol``."""
    symbol = extract_symbol_delimited(col("line"))
    return filter_has_symbol(with_column_once(lines, "symbol", symbol), keep_empty=True)


def timestamped_symbols(lines: DataFrame) -> DataFrame:
    """Return well-formed GET price requests with ``ts``, ``ip`` and a lowercased ``symbol``."""
    return filter_well_formed(requested_symbols(lines, fold_case=True))


def count_by_symbol(df: DataFrame, fold_case: bool = False) -> DataFrame:
    """Count rows per ``symbol`` as ``n``."""
    symbol = lower("symbol") if fold_case else col("symbol")
    return df.groupBy(symbol.alias("symbol")).agg(count("*").alias("n"))


def top_symbols(counts: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` symbols by ``n``, breaking ties by symbol in ascending order."""
    return counts.orderBy(desc("n"), "symbol").limit(k)


def popular_symbol(lines: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most requested symbols in raw log lines, with their counts."""
    return top_symbols(count_by_symbol(requested_symbols(lines)), k)


def merge_case_variants(counts: DataFrame) -> DataFrame:
    """Merge the counts of symbols that differ only in case, and report the most frequent spelling."""
    return (
        counts.withColumnRenamed("symbol", "spelling")
        .groupBy(lower("spelling").alias("symbol"))
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_spellings"),
            min_by("spelling", struct(-col("n"), "spelling")).alias("top_spelling"),
        )
    )


def daily_top_symbols(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` symbols per day, with distinct client counts and share of the day's requests."""
    daily_counts = materialize(
        timestamped_symbols(lines)
        .groupBy(to_date("ts").alias("log_date"), "symbol")
        .agg(count("*").alias("n"), count_distinct("ip").alias("n_clients"))
    )
    daily_totals = daily_counts.groupBy("log_date").agg(F.sum("n").alias("n_day"))
    return (
        top_rows(daily_counts, k, [desc("n"), "symbol"], keys=["log_date"])
        .join(daily_totals, "log_date")
        .select(
            "log_date",
            "place",
            "symbol",
            "n",
            "n_clients",
            (col("n") / col("n_day")).alias("share"),
        )
    )


def rising_symbols(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` symbols with the largest hour-over-hour increase in requests, per clock hour."""
    hourly_counts = (
        timestamped_symbols(lines)
        .groupBy(time_bucket_start("ts", HOUR).alias("hour_start"), "symbol")
        .agg(count("*").alias("n"))
    )
    prev_hour_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-HOUR, -HOUR)
    )
    increases = (
        hourly_counts.withColumn(
            "n_before", coalesce(F.max("n").over(prev_hour_window), lit(0))
        )
        .withColumn("rise", col("n") - col("n_before"))
        .filter(col("rise") > 0)
    )
    top_increases = top_rows(
        increases, k, [desc("rise"), "symbol"], keys=["hour_start"]
    )
    return top_increases.select(
        "hour_start", "place", "symbol", "n", "n_before", "rise"
    )


def heavy_symbols(
    lines: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find heavy hitters: symbols with at least ``share`` of all N requests. Memory depends only on ``error``.

    ``n_estimate`` never undercounts and overcounts by at most ``error * N``, so no heavy hitter is missed
    and no symbol below ``share - error`` is reported. Sketches are merged in two stages, so the final task
    receives one per shuffle partition rather than one per input file.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    n_counters = math.ceil(_SKETCH_ERROR_FACTOR / error)
    max_candidates = min(math.ceil(1 / (share - error)), n_counters)
    sketch = (
        verbatim_symbols(lines)
        .withColumn(
            "shard", spark_partition_id() % shuffle_partitions(lines.sparkSession)
        )
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(symbol, {n_counters})").alias("sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    candidates = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return sketch.select(candidates.alias("symbol", "n_estimate"), "n_total").filter(
        col("n_estimate") / col("n_total") >= share
    )
