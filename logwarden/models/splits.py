"""Deterministic train/test splits.

Each row is assigned by hashing the seed and its id. Unlike ``randomSplit``, the result does not
depend on row order or partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, md5, substring

TEST_FRACTION = 0.2
SEED = 42

_HASH_DIGITS = 32
_HASH_UPPER_BOUND = "g"


def _split_hash(ids: Sequence[str], seed: int) -> Column:
    """Hash the seed and ids to a hex string representing a uniform value in [0, 1)."""
    return md5(
        concat_ws(":", lit(str(seed)), *(col(name).cast("string") for name in ids))
    )


def _exact_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction < 1:
        raise ValueError(f"the test share must lie in [0, 1), not at {fraction}")
    return Fraction(str(fraction))


def is_held_out(
    ids: Sequence[str], test: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a column that is true with probability ``test``, independently for each id."""
    return _split_hash(ids, seed) < f"{math.floor(_exact_fraction(test) * 16**8):08x}"


def split_random(
    df: DataFrame, ids: Sequence[str], test: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` by Bernoulli sampling, so the ``test`` fraction is approximate."""
    return df.withColumn("is_test", is_held_out(ids, test, seed))


def _find_hash_threshold(df: DataFrame, row_hash: Column, fraction: Fraction) -> str:
    """Find the threshold with exactly ceil(fraction * N) of the N row hashes below it.

    The threshold is refined three hex digits at a time, using histograms of at most 4,096 rows. This
    avoids a global sort and takes only a few passes over the ids for any table size.
    """
    prefix, remaining = "", None
    while remaining != 0:
        if len(prefix) >= _HASH_DIGITS:
            raise ValueError("an exact split needs unique ids")
        bucket = substring(row_hash, 1, len(prefix) + 3)
        histogram = sorted(
            df.filter(row_hash.startswith(prefix)).groupBy(bucket).count().collect()
        )
        if remaining is None:
            remaining = math.ceil(
                fraction * sum(bucket_size for _, bucket_size in histogram)
            )
        prefix = _HASH_UPPER_BOUND
        for bucket_prefix, bucket_size in histogram:
            if bucket_size > remaining:
                prefix = bucket_prefix
                break
            remaining -= bucket_size
    return prefix


def split_exact(
    df: DataFrame, ids: Sequence[str], test: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ceil(test * N) of the N rows. The split is not stratified."""
    row_hash = _split_hash(ids, seed)
    return df.withColumn(
        "is_test", row_hash < _find_hash_threshold(df, row_hash, _exact_fraction(test))
    )
