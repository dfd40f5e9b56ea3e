"""Pack document pieces into training sequences using best-fit vector bin packing.

Each sequence is a bin with three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths under intra-document attention). Pieces are sorted by descending length and assigned to
the best open bin with enough capacity in all three dimensions, using the norm or dot-product heuristic
from Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011.

Pieces are hash-partitioned into shards of a few thousand rows that are packed independently. Each shard
has the corpus's length distribution, so the overhead is about one partially filled sequence per shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from logwarden.llm.tasks import stored

# Sequence IDs for shard s start at s * 2**32.
_SHARD_SHIFT = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits and the bin selection heuristic.

    ``norm`` minimizes the weighted squared residual capacity after placement; ``dot`` maximizes the
    weighted dot product of the bin's load and the piece's demand. Both normalize by capacity, apply
    ``weights`` to tokens, documents and attention, and break ties by choosing the earliest bin.
    """

    max_tokens: int = 2048
    max_documents: int = 128
    max_attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: Literal["norm", "dot"] = "norm"


def best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's zero-based bin index and offset within the bin."""
    capacity = np.array([limits.max_tokens, limits.max_documents, limits.max_attention])
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    if (demands > capacity).any():
        raise ValueError(
            f"a piece of {lengths.max()} tokens does not fit into an empty sequence under {limits}"
        )
    weights = np.array(limits.weights) / capacity.astype(float) ** 2
    residuals = np.asfortranarray(np.broadcast_to(capacity, demands.shape)).copy("F")
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open_bins = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[:n_open_bins, 0] >= demand[0])
        candidates = candidates[(residuals[candidates] >= demand).all(axis=1)]
        if not len(candidates):
            best_bin = n_open_bins
            n_open_bins = n_open_bins + 1
        elif limits.rule == "dot":
            best_bin = candidates[
                np.argmax((capacity - residuals[candidates]) @ (weights * demand))
            ]
        else:
            best_bin = candidates[
                np.argmin(
                    np.square(residuals[candidates] - demand, dtype=float) @ weights
                )
            ]
        bins[piece_idx], offsets[piece_idx] = (
            best_bin,
            capacity[0] - residuals[best_bin, 0],
        )
        residuals[best_bin] -= demand
    return bins, offsets


def _batches_to_tables(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= target_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


@stored
def _drop_placement_columns(pieces: DataFrame) -> DataFrame:
    return pieces.drop("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), shard_size: int = 8192
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Every row, including duplicates, is placed exactly once, and offsets are contiguous from 0. A null
    length is treated as 0. Ties in length are ordered by ``doc_id`` (nulls last), then by ``piece``.
    """
    pieces = _drop_placement_columns(pieces)
    n_shards = max(math.ceil(pieces.count() / shard_size), 1)
    # Pieces with a null doc_id can only be distinguished by their row index in the materialized table.
    shard_key = coalesce(
        col("doc_id").cast("string"),
        pieces.metadataColumn("_metadata").row_index.cast("string"),
    )
    shard_id = pmod(xxhash64(shard_key, "piece", "length"), lit(n_shards))

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << _SHARD_SHIFT
        for table in _batches_to_tables(batches, 2 * shard_size):
            table = table.sort_by(
                [
                    ("length", "descending"),
                    ("doc_id", "ascending"),
                    ("piece", "ascending"),
                ]
            )
            bins, offsets = best_fit(
                table["length"].fill_null(0).to_numpy().astype(np.int64), limits
            )
            table_with_ids = table.append_column("sequence_id", [next_id + bins])
            yield from table_with_ids.append_column("offset", [offsets]).to_batches()
            next_id += int(bins.max()) + 1

    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return pieces.groupBy(shard_id).applyInArrow(pack_shard, output_schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and piece ``lengths`` in offset order."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
