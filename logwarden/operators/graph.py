"""Connected components by iterative local contraction.

Each task builds a spanning forest from the edges in its partition. Trees that share a node are linked in
a smaller graph over their roots, and this repeats until no links remain. Roots are reselected by hash
in each iteration, so even a long chain shrinks by a constant factor per iteration (Lacki, Mirrokni and
Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). Edges are never grouped by
node, so high-degree nodes do not cause skew.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from logwarden.operators.joins import lookup_join
from logwarden.storage.scratch import materialize

# Number of Arrow batches merged at once; bounds task memory regardless of partition size.
_BATCHES_PER_FOREST = 100


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the trees connected by ``edges`` (shape 2 x E) and return each node's root, its tree's lowest node."""
    roots = roots.copy()
    while (roots[edges[0]] != roots[edges[1]]).any():
        # Link each root to its lowest adjacent root, then compress paths by pointer jumping.
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _spanning_forest(edges: pa.Table) -> pa.RecordBatch:
    """Map each ``node`` in the edges to the ``root`` of its tree, the node with the lowest hash."""
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[codes] = np.concatenate([edges["source_draw"], edges["target_draw"]])
    hash_order = np.argsort(hashes, kind="stable")

    roots = union_components(
        np.arange(len(nodes)), np.argsort(hash_order)[codes].reshape(2, -1)
    )
    return pa.record_batch(
        {"node": nodes.take(hash_order), "root": nodes.take(hash_order[roots])}
    )


def _spanning_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_FOREST):
        yield _spanning_forest(pa.Table.from_batches(chunk))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``source``, ``target``) with its ``component``.

    The label is an arbitrary node of the component.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    levels = []
    for iteration in count():
        # Sort so that a task retried after executor loss builds the same forests.
        sorted_edges = edges.hint("rebalance", "target").sortWithinPartitions(
            "target", "source"
        )
        hash_cols = {
            f"{endpoint}_draw": xxhash64(endpoint, lit(iteration))
            for endpoint in ("source", "target")
        }
        trees = sorted_edges.withColumns(hash_cols).mapInArrow(
            _spanning_forests, f"node {node_type}, root {node_type}"
        )
        # A node has one row per forest containing it, so this window stays small even for high-degree nodes.
        forest = materialize(
            trees.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(forest.select("node", "component").distinct())
        links = forest.filter(col("root") != col("component"))
        if links.isEmpty():
            break
        edges = links.select(
            col("root").alias("source"), col("component").alias("target")
        ).distinct()

    labels = levels.pop()
    for level in reversed(levels):
        merged = lookup_join(level, labels.toDF("component", "merged"), ["component"])
        labels = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels
