"""Parse and build the JSON messages exchanged between monitors and the service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    date_format,
    from_json,
    inline,
    lit,
    md5,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from logwarden.functions.strict_json import extract_field, parse_array, parse_document
from logwarden.functions.times import (
    DATE_TIME_FORMAT,
    HOUR,
    parse_date_time,
    time_bucket_start,
)
from logwarden.operators.frames import with_column_once

# Topics, named after the service's endpoints, and their message fields.
ANOMALY_TOPIC = "cpu_anomalies"
PREDICTION_TOPIC = "prediction_online"
TIME_FIELD = "time"
CPU_FIELD = "Cpu_data"
PREDICTION_FIELD = "prediction"


def explode_json_array(posts: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode each JSON array body into one row per ``element``, with a zero-based ``pos``.

    A body that is not a strictly valid JSON array produces one row with a null ``pos``. Only these rows
    retain the body. An empty array produces no rows.
    """
    is_invalid = col("_elements").isNull()
    return (
        with_column_once(posts, "_elements", parse_array(col(body_col)))
        .filter(is_invalid | (size("_elements") > 0))
        .withColumn(body_col, when(is_invalid, col(body_col)))
        .select(*posts.columns, posexplode_outer("_elements").alias("pos", "element"))
    )


def ingest_anomaly_json(posts: DataFrame, body_col: str = "body") -> DataFrame:
    """Apply ``explode_json_array`` to alert posts and extract ``ts`` and ``cpu_pct`` (null if unparseable)."""
    element = col("element")
    return (
        explode_json_array(posts, body_col)
        .withColumn(
            "ts", parse_date_time(extract_field(element, TIME_FIELD, StringType()))
        )
        .withColumn("cpu_pct", extract_field(element, CPU_FIELD, DoubleType()))
        .drop("element")
    )


def ingest_prediction_json(posts: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``level`` and ``is_valid``. A post is valid if it is a JSON object with a string prediction field."""
    level = extract_field(parse_document(col(body_col)), PREDICTION_FIELD, StringType())
    return with_column_once(posts, "level", level).withColumn(
        "is_valid", col("level").isNotNull()
    )


def build_anomaly_messages(alerts: DataFrame, max_alerts: int = 500) -> DataFrame:
    """Batch distinct alerts by host and hour into JSON arrays of at most ``max_alerts`` elements.

    Each alert's ID is a hash of its content, so consumers can deduplicate.
    """
    time_text = date_format("ts", DATE_TIME_FORMAT)
    alert_id = md5(concat_ws("|", time_text, col("cpu_pct").cast("string"), "host"))
    entry = struct(
        time_text.alias(TIME_FIELD),
        col("cpu_pct").alias(CPU_FIELD),
        alert_id.alias("alert_id"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("host", "hour").orderBy("ts", "cpu_pct")
    )
    return (
        alerts.withColumn("hour", time_bucket_start("ts", HOUR))
        .withColumn("part", ceil(row_number / max_alerts))
        .groupBy("host", "hour", "part")
        .agg(to_json(sort_array(collect_list(entry))).alias("body"))
        .select(
            md5("body").alias("message_id"),
            lit(ANOMALY_TOPIC).alias("topic"),
            "host",
            "body",
        )
    )


def unpack_anomaly_messages(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate the alerts in messages from ``build_anomaly_messages``, as a consumer would."""
    entries = from_json(
        "body",
        f"array<struct<{TIME_FIELD}: string, {CPU_FIELD}: double, alert_id: string>>",
    )
    return messages.select(
        "host", inline(entries).alias("time_text", "cpu_pct", "alert_id")
    ).distinct()


def build_prediction_messages(forecasts: DataFrame) -> DataFrame:
    """Build one JSON message with the predicted ``level`` for each ``site`` and forecast ``cycle``."""
    return forecasts.select(
        md5(concat_ws("|", col("cycle").cast("string"), "site")).alias("message_id"),
        lit(PREDICTION_TOPIC).alias("topic"),
        col("site").alias("host"),
        to_json(struct(col("level").alias(PREDICTION_FIELD))).alias("body"),
        "cycle",
    )
