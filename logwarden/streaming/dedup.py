"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate from a stuck producer to one task. Aggregating combines
    duplicates before the shuffle, and a row is new if and only if all its occurrences are in one micro-batch.
    The batch timestamp is checkpointed, so replaying a micro-batch produces the same rows.
    """
    is_new = F.min("_cycle_time") == F.max("_cycle_time")
    timestamped_df = stream_df.withColumn("_cycle_time", current_timestamp())
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
