"""CPU history retention: keep raw samples for recent days and roll up older ones into hourly aggregates."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, lit, to_date, when

from logwarden.functions.metrics import CPU_NORMAL_RANGE, NormalRange
from logwarden.functions.times import HOUR, time_bucket_start
from logwarden.jobs.appending import append_new_rows
from logwarden.operators.samples import incremental_new_rows, is_valid_sample
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch

RAW, HOURLY = "raw", "hourly"
_POSITION_KEY = "seq"


def _as_raw_rows(samples: DataFrame, normal_range: NormalRange) -> DataFrame:
    cpu_pct = col("cpu_pct")
    return samples.select(
        lit(RAW).alias("tier"),
        "host",
        "ts",
        col("seq").alias("first_seq"),
        lit(1).alias("n_samples"),
        normal_range.excludes(cpu_pct).cast("long").alias("n_out_of_band"),
        *(cpu_pct.alias(name) for name in ("min_pct", "mean_pct", "max_pct")),
    )


def _rollup_hourly(df: DataFrame) -> DataFrame:
    """Aggregate raw rows and existing rollups into one row per host and hour."""
    return df.groupBy(
        lit(HOURLY).alias("tier"), "host", time_bucket_start("ts", HOUR).alias("ts")
    ).agg(
        F.min("first_seq").alias("first_seq"),
        F.sum("n_samples").alias("n_samples"),
        F.sum("n_out_of_band").alias("n_out_of_band"),
        F.min("min_pct").alias("min_pct"),
        (F.sum(col("mean_pct") * col("n_samples")) / F.sum("n_samples")).alias(
            "mean_pct"
        ),
        F.max("max_pct").alias("max_pct"),
    )


def retain_cpu_samples(
    samples: DataFrame,
    output: str,
    recent_days: int = 2,
    normal_range: NormalRange = CPU_NORMAL_RANGE,
) -> None:
    """Add samples after the saved position to ``cpu_retained``, and roll up all but the last ``recent_days``.

    Retention is measured from the latest sample seen. Late-arriving samples are always merged into their
    hourly rollup. Samples without a timestamp or a finite CPU value go to ``unusable_cpu_samples``.

    Rows and position are committed atomically, so an interrupted or repeated run counts each sample once. Only
    days that expire or receive late samples are rewritten; superseded files written by this process are deleted.
    """
    if recent_days < 1:
        raise ValueError("at least the latest day must stay raw")
    history, rejects = (
        open_table(samples.sparkSession, output, t)
        for t in ("cpu_retained", "unusable_cpu_samples")
    )
    new_samples = incremental_new_rows(samples, history.last_cycle(_POSITION_KEY))
    is_valid = is_valid_sample("cpu_pct")
    day = to_date("ts")
    position, new_days = new_samples.agg(
        F.max("seq"), collect_set(when(is_valid, day))
    ).first()
    if position is None:
        return
    append_new_rows(rejects, new_samples.filter(~is_valid), ["seq"], clustered_by="seq")

    partition_days = {
        name: datetime.date.fromisoformat(name.partition("_")[2])
        for name in history.partitions()
    }
    latest_day = max([*new_days, *partition_days.values()], default=datetime.date.max)
    candidate_days = {
        *new_days,
        *(date for name, date in partition_days.items() if name.startswith(RAW)),
    }
    rollup_days = {
        date for date in candidate_days if (latest_day - date).days >= recent_days
    }
    stale_partitions = [
        name for name, date in partition_days.items() if date in rollup_days
    ]
    combined = history.read(stale_partitions).unionByName(
        _as_raw_rows(new_samples.filter(is_valid), normal_range)
    )
    is_recent = datediff(lit(latest_day), day) < recent_days
    retained = combined.filter(is_recent).unionByName(
        _rollup_hourly(combined.filter(~is_recent))
    )
    history.replace(retained, MicroBatch(_POSITION_KEY, position), stale_partitions)
    history.expire()
