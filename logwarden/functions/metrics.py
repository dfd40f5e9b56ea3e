"""Row-level metric expressions: CPU alert thresholds, activity levels and request latency."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, log1p, signum, unix_micros, when

from logwarden.functions.times import MICROS_PER_SECOND

# Mean online-user count at or above which a site's activity is classified as high.
HIGH_ACTIVITY_THRESHOLD = 30.0


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


@dataclass(frozen=True)
class NormalRange:
    """Inclusive range of normal metric values."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(
                f"the band's low end {self.low} lies above its high end {self.high}"
            )

    def excludes(self, value: Column) -> Column:
        """Check whether a value is finite and out of range."""
        return is_finite(value) & ((value < self.low) | (value > self.high))

    def state(self, value: Column) -> Column:
        """Classify a value as ``low``, ``normal`` or ``high``. Null input returns null."""
        return (
            when(value < self.low, "low")
            .when(value <= self.high, "normal")
            .when(value > self.high, "high")
        )


# CPU utilization range, in percent, that does not trigger an alert.
CPU_NORMAL_RANGE = NormalRange(low=3.0, high=50.0)


def label_activity(users: Column, threshold: float = HIGH_ACTIVITY_THRESHOLD) -> Column:
    """Label activity ``high`` at or above the threshold and ``low`` below it. Null input returns null."""
    return when(users >= threshold, "high").when(users < threshold, "low")


def request_latency(
    start: Column | str, end: Column | str, digits: int | None = 2
) -> Column:
    """Compute the latency in seconds, rounded to ``digits`` decimal places, or unrounded if ``None``.

    Rounding is applied to integer microseconds, with ties away from zero, so 2.675 rounds to 2.68
    even though the nearest double is slightly below 2.675.
    """
    micros = unix_micros(end) - unix_micros(start)
    if digits is not None:
        micros = F.round(micros, digits - 6)
    return micros / MICROS_PER_SECOND


def signed_log(value: Column) -> Column:
    """Apply a signed log1p transform, which is defined and increasing for all values, including zero and negatives."""
    return signum(value) * log1p(F.abs(value))


def signed_exp(value: Column) -> Column:
    """Apply the inverse of ``signed_log``."""
    return signum(value) * expm1(F.abs(value))
