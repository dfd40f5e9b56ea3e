"""Trailing and forward means of online user counts, and daily activity patterns per site.

Means are sample-weighted, so a minute with six samples has six times the weight of a minute with one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    row_number,
    to_date,
    unix_seconds,
)

from logwarden.functions.metrics import HIGH_ACTIVITY_THRESHOLD, label_activity
from logwarden.operators.joins import lookup_join
from logwarden.operators.samples import valid_samples
from logwarden.operators.windows import range_mean, with_range_windows

# Length of the forecast's lookback and lookahead windows, in seconds.
HORIZON = 300


def aggregate_per_second(
    samples: DataFrame, keys: Sequence[str], tallies: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the count ``n`` and ``total`` of ``online`` per key and ``second``, plus any ``tallies`` aggregates."""
    aggregates = {"n": count("online"), "total": F.sum("online"), **(tallies or {})}
    return (
        samples.filter(col("ts").isNotNull())
        .groupBy(*keys, unix_seconds("ts").alias("second"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )


def trailing_mean(window: WindowSpec, seconds: int = HORIZON) -> Column:
    """Return the mean of ``aggregate_per_second`` rows over [t - seconds, t - 1], excluding second t."""
    return range_mean("total", "n", window, -seconds, -1)


def forward_mean(window: WindowSpec, seconds: int = HORIZON) -> Column:
    """Return the mean of ``aggregate_per_second`` rows over [t, t + seconds], including second t."""
    return range_mean("total", "n", window, 0, seconds)


def with_rolling_means(
    per_second: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Add ``avg_last`` and ``avg_next`` to ``aggregate_per_second`` rows. An empty window yields null."""
    return with_range_windows(
        per_second,
        keys,
        lambda window: {
            "avg_last": trailing_mean(window, horizon),
            "avg_next": forward_mean(window, horizon),
        },
        back=horizon,
        ahead=horizon,
    )


def drop_incomplete_windows(df: DataFrame) -> DataFrame:
    """Drop rows with a null rolling mean: the first of a series and the first after each long gap."""
    return df.dropna(subset=["avg_last", "avg_next"])


def usable_seconds(
    samples: DataFrame,
    keys: Sequence[str] = ("site",),
    horizon: int = HORIZON,
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return per-second aggregates that have both rolling means, which apply to all ``n`` samples in the second."""
    per_second = aggregate_per_second(valid_samples(samples, "online"), keys, tallies)
    return drop_incomplete_windows(with_rolling_means(per_second, keys, horizon))


def join_to_samples(
    samples: DataFrame, per_second: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join samples to per-second rows on ``keys`` and ``second``, dropping unmatched samples."""
    return lookup_join(
        samples.withColumn("second", unix_seconds("ts")),
        per_second,
        [*keys, "second"],
        "inner",
    )


def window_means(
    samples: DataFrame, keys: Sequence[str] = ("site",), horizon: int = HORIZON
) -> DataFrame:
    """Add ``avg_last`` and ``avg_next`` to each timestamped sample. With no keys, all samples form one series."""
    means = with_rolling_means(
        aggregate_per_second(samples, keys), keys, horizon
    ).select(*keys, "second", "avg_last", "avg_next")
    return join_to_samples(samples, means, keys).select(
        *samples.columns, "avg_last", "avg_next"
    )


def rank_quiet_hours(
    samples: DataFrame, threshold: float = HIGH_ACTIVITY_THRESHOLD
) -> DataFrame:
    """Rank each site's hours of the day by mean online users; ``place`` 1 is the lowest."""
    rank_window = Window.partitionBy("site").orderBy("mean_online", "hour_of_day")
    return (
        valid_samples(samples, "online")
        .groupBy("site", hour("ts").alias("hour_of_day"))
        .agg(
            count("*").alias("n_samples"),
            count_distinct(to_date("ts")).alias("n_days"),
            avg("online").alias("mean_online"),
            F.max("online").alias("max_online"),
            (count_if(col("online") < threshold) / count("*")).alias("low_share"),
        )
        .withColumn("place", row_number().over(rank_window))
    )


def audit_levels(
    predictions: DataFrame,
    samples: DataFrame,
    threshold: float = HIGH_ACTIVITY_THRESHOLD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute per-site confusion matrix counts of published ``low``/``high`` levels against actual levels."""
    levels = ("low", "high")
    published = predictions.filter(col("level").isin(*levels)).select(
        "site", col("received_at").alias("ts"), "level"
    )
    per_second = aggregate_per_second(
        samples.select("site", "ts", "online").unionByName(
            published, allowMissingColumns=True
        ),
        ["site"],
        tallies={level: count_if(col("level") == level) for level in levels},
    )
    actuals = with_range_windows(
        per_second,
        ["site"],
        lambda window: {"avg_next": forward_mean(window, horizon)},
        ahead=horizon,
    )
    return (
        actuals.withColumn(
            "actual_level",
            coalesce(label_activity(col("avg_next"), threshold), lit("unknown")),
        )
        .unpivot(["site", "actual_level"], list(levels), "published_level", "n")
        .filter(col("n") > 0)
        .groupBy("site", "published_level", "actual_level")
        .agg(F.sum("n").alias("n_posts"))
    )
