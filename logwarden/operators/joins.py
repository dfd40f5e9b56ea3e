"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from logwarden.operators.frames import with_column_once
from logwarden.operators.sizing import deal_out, fits_one_task, total_bytes
from logwarden.session import shuffle_partitions
from logwarden.storage.scratch import materialize, materialize_and_measure

MAX_BROADCAST_ENTRIES = 2**16


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that is unique by ``on``. With no join keys, its single row matches every row.

    This is a regular join: adaptive query execution (AQE) broadcasts a small lookup table and otherwise
    splits skewed partitions. Splitting requires the lookup table to be shuffled for the join itself, so
    its join key is passed through a generator to hide any existing partitioning from the optimizer.
    """
    if not on:
        dummy_key = lit(True)
        return lookup_join(
            rows.withColumn("_all", dummy_key),
            lookup.withColumn("_all", dummy_key),
            ["_all"],
            how,
        ).drop("_all")
    return rows.join(with_column_once(lookup, on[0], col(on[0])), list(on), how)


def skew_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, weight: str
) -> DataFrame:
    """Left join a narrow lookup table, unique by ``key``, whose ``weight`` is each key's total size in ``rows`` in bytes.

    Entries for the hottest keys (at most ``MAX_BROADCAST_ENTRIES``) are broadcast, so their rows are
    neither shuffled nor sorted. The remaining keys are not skewed and are joined in tasks of bounded size.
    ``lookup`` is computed once, but ``rows`` is read twice and should be materialized.
    """
    lookup, (n_entries, n_bytes) = materialize_and_measure(
        lookup, count("*"), F.sum(weight)
    )
    if n_entries <= MAX_BROADCAST_ENTRIES:
        return rows.join(broadcast(lookup.drop(weight)), key, "left")
    is_hot_key = col(weight) > n_bytes // MAX_BROADCAST_ENTRIES
    hot_lookup, cold_lookup = (
        lookup.filter(condition).drop(weight) for condition in (is_hot_key, ~is_hot_key)
    )
    broadcast_joined = rows.join(
        broadcast(hot_lookup.withColumn("_is_heavy", lit(True))), key, "left"
    )
    is_resolved = col("_is_heavy").isNotNull() | col(key).isNull()
    cold_rows = deal_out(
        broadcast_joined.filter(~is_resolved).select(*rows.columns), key, n_bytes
    )
    shuffle_joined = materialize(
        cold_rows.join(deal_out(cold_lookup, key, n_bytes), key, "left")
    )
    return (
        broadcast_joined.filter(is_resolved)
        .drop("_is_heavy")
        .unionByName(shuffle_joined)
    )


def size_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, n_entries: int
) -> DataFrame:
    """Left join a narrow lookup table of ``n_entries`` rows, limiting any sort to tasks of bounded size.

    Small lookup tables are broadcast; large ones use ``skew_aware_lookup_join``. ``rows`` should be materialized.
    """
    if n_entries <= MAX_BROADCAST_ENTRIES:
        return rows.join(broadcast(lookup), key, "left")
    # Measure keys missing from the lookup table too, since they can also be skewed.
    weighted_lookup = (
        rows.groupBy(key)
        .agg(total_bytes(rows).alias("_weight"))
        .join(lookup, key, "left")
    )
    return skew_aware_lookup_join(rows, weighted_lookup, key, "_weight")


def size_aware_anti_join(rows: DataFrame, known: DataFrame, n_bytes: int) -> DataFrame:
    """Anti join ``rows``, of size ``n_bytes``, against ``known``, with bounded task and output partition sizes.

    The columns of ``known`` are the join keys and must not be skewed. It is read twice and should be materialized.
    """
    keys = known.columns
    n_bytes += known.agg(total_bytes(known)).first()[0]
    if fits_one_task(n_bytes):
        return rows.join(known, keys, "left_anti")
    # Use an outer join, since Spark would push an anti join below the repartition.
    flagged_keys = deal_out(known, keys, n_bytes).withColumn("_is_known", lit(True))
    joined = deal_out(rows, keys, n_bytes).join(flagged_keys, keys, "left")
    return joined.filter(col("_is_known").isNull()).drop("_is_known")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table that is unique by ``on``, salting the join key with a hash of ``salt_by``.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    The key columns of ``rows`` are read twice, so it should be materialized.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(rows.sparkSession)))
    )
    replicated_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
