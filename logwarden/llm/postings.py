"""Compute connected components from an inverted index without materializing all pairs in a posting list.

Large posting lists are hash-partitioned into blocks, and each pair of blocks forms a *tile*. This spreads
the work across the cluster, with no task holding more than two blocks. Each task evaluates its candidate
pairs in batches and emits only a spanning forest of the matches, which preserves connectivity.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from logwarden.llm.spans import lengths_to_offsets, concat_ranges
from logwarden.operators.graph import connected_components, union_components
from logwarden.operators.joins import salted_join
from logwarden.storage.scratch import materialize

# Takes the left and right row indices of candidate pairs and returns a boolean mask of the matches.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PAIR_BATCH_SIZE = 2**16
# A tile contains either a single block, or a lower-numbered and a higher-numbered block.
_ALONE, _LOWER, _HIGHER = range(3)


def assign_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Replace the ``key`` of each ``node`` posting with a ``tile`` and a ``side``, replicating rows as needed.

    For each key, any two nodes that share it are paired in exactly one tile.
    """
    block_counts = postings.groupBy("key").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    hot_keys = materialize(block_counts.filter(col("n_blocks") > 1))
    n_blocks = coalesce("n_blocks", lit(1))
    own_block = col("own")
    other_block = col("other")
    return (
        postings.join(hot_keys, "key", "left")
        .withColumn("own", pmod(xxhash64("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            xxhash64(
                "key", least(own_block, other_block), greatest(own_block, other_block)
            ).alias("tile"),
            when(own_block < other_block, _LOWER)
            .when(own_block > other_block, _HIGHER)
            .otherwise(_ALONE)
            .alias("side"),
            *postings.drop("key").columns,
        )
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (
            pending and pending[-1]["tile"][0].as_py() != tile_ids[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _iter_candidate_pairs(
    tile_ids: np.ndarray, sides: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of candidate row index pairs within each tile. Rows must be sorted by tile and side."""
    row_indices = np.arange(len(tile_ids))
    block_ids = 3 * np.cumsum(np.append(False, tile_ids[1:] != tile_ids[:-1])) + sides
    block_ends = np.searchsorted(block_ids, block_ids, "right")
    right_starts = np.where(sides == _ALONE, row_indices + 1, block_ends)
    n_pairs = (
        np.where(
            sides == _LOWER,
            np.searchsorted(block_ids, block_ids + 1, "right"),
            block_ends,
        )
        - right_starts
    )
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(n_pairs)[:-1] // _PAIR_BATCH_SIZE))
        + 1
    )
    for start, end in pairwise([0, *split_points, len(row_indices)]):
        counts = n_pairs[start:end]
        yield np.stack(
            [
                np.repeat(row_indices[start:end], counts),
                concat_ranges(right_starts[start:end], counts),
            ]
        )


def build_tile_edges(
    tiles: DataFrame, make_predicate: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connectivity as all matching pairs within the tiles."""

    def build_spanning_forests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            is_match = make_predicate(batch)
            nodes, row_to_node = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for pairs in _iter_candidate_pairs(
                batch["tile"].to_numpy(), batch["side"].to_numpy()
            ):
                unconnected_pairs = pairs[:, np.not_equal(*roots[row_to_node[pairs]])]
                roots = union_components(
                    roots,
                    row_to_node[unconnected_pairs[:, is_match(*unconnected_pairs)]],
                )
            is_child = nodes != nodes[roots]
            yield pa.record_batch(
                {"source": nodes[is_child], "target": nodes[roots][is_child]}
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    return materialize(
        sorted_tiles.mapInArrow(build_spanning_forests, "source long, target long")
    )


def add_component_representative(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add an ``earliest`` column with the minimum ``first`` value in the connected component of each ``node``."""
    components = materialize(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("earliest")
    )
    node_representatives = salted_join(
        components, representatives, ["component"], "node"
    ).select("node", "earliest")
    return nodes.join(node_representatives, "node", "left").withColumn(
        "earliest", coalesce("earliest", "first")
    )
