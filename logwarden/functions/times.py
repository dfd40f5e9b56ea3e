"""Timestamp truncation, bucketing and parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, timestamp_seconds, unix_seconds, when

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds without rounding."""
    return timestamp_seconds(unix_seconds(ts))


def time_bucket_index(epoch_seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``epoch_seconds``."""
    return floor(epoch_seconds / bucket_seconds)


def time_bucket_start(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width time bucket containing ``ts``."""
    return timestamp_seconds(
        time_bucket_index(unix_seconds(ts), bucket_seconds) * bucket_seconds
    )


def parse_date_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return when(text.rlike(rf"\A{DATE_TIME_PATTERN}\z"), text.try_cast("timestamp"))
