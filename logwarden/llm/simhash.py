"""Near-duplicate detection using SimHash (Charikar, 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each distinct
fingerprint is indexed by its (position, byte) pairs. Candidate pairs from a posting list are filtered by
their number of matching bytes, and those that meet the minimum are verified by exact Hamming distance.

There are only 2,048 such posting lists, so candidate pairs would grow quadratically with corpus size.
Lists are therefore intersected before pairs are generated: the first ``k`` bytes shared by a
near-duplicate pair fall within the first ``d + k`` positions (prefix filtering; Wang, Li and Feng, 2012),
so the pair appears in the intersection of those ``k`` lists. No choice of ``k`` causes false negatives.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, lower, lpad, xxhash64
from xxhash import xxh64_intdigest

from logwarden.llm.documents import document_key, unused_column_name, sanitized_text
from logwarden.llm.postings import (
    PairPredicate,
    assign_tiles,
    add_component_representative,
    build_tile_edges,
)
from logwarden.llm.spans import NON_WHITESPACE_PATTERN, find_words
from logwarden.llm.tasks import stored, text_udf
from logwarden.operators.joins import salted_join
from logwarden.storage.scratch import materialize

_N_BYTES = 8
_SHINGLE_SEED = 42
_TARGET_POSTING_LIST_LENGTH = 16


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = find_words(pc.ascii_lower(texts), NON_WHITESPACE_PATTERN).spaced()
    first, last = words.windows(shingle_words, or_whole_text=True)
    data = words.data.tobytes()
    spans = zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SHINGLE_SEED) for start, end in spans],
        np.uint64,
    )

    text_indices, shingle_offsets, n_shingles = np.unique(
        words.owner[first], return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        n_set = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[text_indices[2 * n_set > n_shingles]] |= 1 << bit
    return pa.array(fingerprints.view(np.int64))


def _byte_postings(fingerprints: DataFrame, max_bits: int, depth: int) -> DataFrame:
    """Index each ``node`` by every combination of ``depth`` bytes from its first ``max_bits + depth`` positions."""
    masks = [
        int.from_bytes(
            bytes(0xFF * (position in positions) for position in range(_N_BYTES)),
            "little",
            signed=True,
        )
        for positions in combinations(range(max_bits + depth), depth)
    ]
    node_masks = fingerprints.select(
        "node", explode(array(*(lit(mask).cast("long") for mask in masks)))
    )
    return node_masks.select(
        xxhash64("col", col("node").bitwiseAND(col("col"))).alias("key"), "node"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_bits: int = 4,
    depth: int | None = None,
    block_size: int = 1024,
) -> DataFrame:
    """Return edges that connect distinct fingerprints (``node``) within Hamming distance ``max_bits``.

    The edges produce the same connected components as the full set of matching pairs. ``depth`` is the
    number of posting lists to intersect, and defaults to the smallest value that keeps the lists short.
    """
    if not 0 <= max_bits < _N_BYTES:
        raise ValueError(
            f"max_bits must be from 0 to {_N_BYTES - 1}, so that close fingerprints share a byte"
        )
    min_shared_bytes = _N_BYTES - max_bits
    depth = depth or math.ceil(
        math.log(max(fingerprints.count() / _TARGET_POSTING_LIST_LENGTH, 2), 256)
    )

    def make_hamming_predicate(batch: pa.RecordBatch) -> PairPredicate:
        values = batch["node"].to_numpy().view(np.uint64)

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            differing_bits = values[left] ^ values[right]
            n_shared_bytes = np.bitwise_count(
                (differing_bits.view(np.uint8) == 0).view(np.uint64)
            )
            match_mask = n_shared_bytes >= min_shared_bytes
            match_mask[match_mask] = (
                np.bitwise_count(differing_bits[match_mask]) <= max_bits
            )
            return match_mask

        return is_match

    postings = _byte_postings(fingerprints, max_bits, min(depth, min_shared_bytes))
    return build_tile_edges(assign_tiles(postings, block_size), make_hamming_predicate)


@stored
def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each row's ``document`` key, its fingerprint as ``node``, and the ``earliest`` document in its group."""
    simhash_udf = text_udf(
        docs.sparkSession,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
    )
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("document"),
            simhash_udf(sanitized_text()).alias("node"),
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("node").agg(F.min("document").alias("first"))
    )
    groups = add_component_representative(
        nodes, build_fingerprint_edges(nodes, max_bits)
    ).drop("first")
    return salted_join(doc_fingerprints, groups, ["node"], "document")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and near-duplicate ``component_id`` of each input row.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in more
    than half of the XXH64 shingle hashes, so ties resolve to 0. A text with fewer than ``shingle_words``
    words is a single shingle. A null or blank text has fingerprint zero and is matched like any other.

    Groups are the connected components of documents within Hamming distance ``max_bits``. Each is identified
    by its minimum ``doc_id``, which is null only if all its IDs are null. Other input columns are dropped.
    """
    return _group_near_duplicates(docs, shingle_words, max_bits).select(
        "document.doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("earliest.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one row for the earliest document in each ``simhash_groups`` group, preserving all columns."""
    join_key = unused_column_name(docs)
    groups = _group_near_duplicates(docs, shingle_words, max_bits)
    representatives = groups.filter(col("document") == col("earliest")).select(
        col("document").alias(join_key)
    )
    distinct_docs = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return distinct_docs.join(representatives.distinct(), join_key).drop(join_key)
