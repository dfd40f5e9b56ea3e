"""Online user activity plans: sample history, rolling means and published activity levels."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from logwarden.jobs.histories import append_online_samples
from logwarden.jobs.ingest import load_prediction_posts
from logwarden.jobs.metric_loader import load_metric_lines
from logwarden.operators import activity
from logwarden.operators.messages import ingest_prediction_json
from logwarden.operators.metric_lines import ONLINE_CSV, parse_sample_time
from logwarden.sinks.files import HISTORY_FORMATS, KEEP_NULL_FIELDS, export_history_json
from logwarden.sources.archive import load_table
from logwarden.sources.replay import STREAM_CHUNKS, Replay, backfill
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming import metrics as live


def online_csv_ingest(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Ingest the raw online-user CSVs into a typed, timestamped history and return each line's classification."""
    lines = load_table(spark, archive, "online_csv_lines")
    return load_metric_lines(
        lines, output_or_scratch(spark, output), ONLINE_CSV, infer_types
    )


def online_history_append(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Append the typed samples, then those parsed from the raw CSVs, and return the full history."""
    output = output_or_scratch(spark, output)
    append_online_samples(
        load_table(spark, archive, "online_samples"), output, origin="typed"
    )
    csv_samples = parse_sample_time(
        load_table(spark, archive, "online_csv_lines"), ONLINE_CSV
    )
    append_online_samples(csv_samples, output, origin="csv")
    return open_table(spark, output, "online_samples").read().drop("second")


def history_json_export(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Export each site's samples in arrival order to the ``json`` directory and return the records."""
    path = posixpath.join(output_or_scratch(spark, output), "json")
    history = load_table(spark, archive, "online_samples")
    return export_history_json(history, path, HISTORY_FORMATS["online_samples"]).select(
        "site",
        col("position").alias("pos"),
        "seq",
        to_json("record", KEEP_NULL_FIELDS).alias("json_text"),
    )


def activity_window_means(spark: SparkSession, archive: str) -> DataFrame:
    """Return each sample with its site's mean user count over the preceding and following five minutes."""
    return activity.window_means(load_table(spark, archive, "online_samples"))


def activity_window_means_pooled(spark: SparkSession, archive: str) -> DataFrame:
    """Return each sample with the preceding and following five-minute means, pooled across all sites."""
    return activity.window_means(
        load_table(spark, archive, "online_samples").drop("site"), keys=()
    )


def maintenance_hours(spark: SparkSession, archive: str) -> DataFrame:
    """Rank each site's hours of the day by mean online users, for scheduling maintenance."""
    return activity.rank_quiet_hours(load_table(spark, archive, "online_samples"))


def prediction_inbox(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Append valid posted activity levels to the history and return each post's validation result."""
    load_result = load_prediction_posts(
        load_table(spark, archive, "prediction_posts"), output_or_scratch(spark, output)
    )
    return load_result.accepted.unionByName(
        load_result.rejected, allowMissingColumns=True
    ).select(
        "seq",
        "site",
        "received_at",
        col("level").isNotNull().alias("is_valid"),
        "level",
    )


def published_level_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the published activity levels with the actual levels that followed."""
    predictions = ingest_prediction_json(load_table(spark, archive, "prediction_posts"))
    return activity.audit_levels(
        predictions, load_table(spark, archive, "online_samples")
    )


def stream_latest_prediction(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the latest valid activity level received for each site."""
    output = output_or_scratch(spark, output)
    replay = Replay(load_table(spark, archive, "prediction_posts"), portions)
    backfill(
        lambda posts: live.stream_latest_prediction(posts, output, every=None), replay
    )
    return open_table(spark, output, "current_levels").read()
