"""Partition-based edit distance similarity join on lines (Li, Deng, Wang and Feng, "Pass-Join", 2011).

If a line is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits. Segments
are therefore indexed by line length and segment number. Each line probes the indexes for its own and
slightly shorter lengths, using only the substrings where an unchanged segment could occur. This stage
shuffles only hashes; the text is then joined back to the candidates for verification.

Short lines may have a lower edit threshold. A pair uses the threshold of its shorter line, the segmented one.

Lines generated from the same template collide on its constant segments, creating hot keys. The guarantee holds
for any segmentation, so the lines of a hot key are self-joined again on segments that split their variable parts.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from logwarden.llm.edit_distance import MAX_EDITS, CodePoints
from logwarden.llm.postings import PairPredicate, assign_tiles, build_tile_edges
from logwarden.llm.spans import SpanHasher
from logwarden.llm.tasks import configure_session, text_slices
from logwarden.storage.scratch import materialize

# A key's low bits hold the low bits of the indexed length, enough to distinguish the lengths a line probes.
_LENGTH_BITS = MAX_EDITS.bit_length()
_SAMPLE_LINES = 64
_TEMPLATE_NGRAM_SIZE = 4
# Resegment a hot key only if at most this fraction of its pairs would still collide. Remaining hot keys are tiled.
_MAX_COLLISION_RATE = 0.25
_MAX_RESEGMENT_ROUNDS = 4


class _EditThreshold(NamedTuple):
    """Edit threshold: ``max_edits`` for lines of at least ``full_chars``, else scaled by length and rounded down."""

    max_edits: int
    full_chars: int

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(lengths * self.max_edits // self.full_chars, self.max_edits)


def _probe_positions(max_edits: int) -> list[tuple[int, int, int, int]]:
    """List each (edits, length_diff, segment, shift) to probe for a segment of a shorter line with that threshold.

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    This bounds its shift from both ends.
    """
    return [
        (edits, length_diff, segment, shift)
        for edits in range(max_edits + 1)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= edits - segment
    ]


def _substring_keys(
    lines: DataFrame,
    positions: Sequence[tuple[int, int, int, int]],
    threshold: _EditThreshold,
) -> DataFrame:
    """Hash the substring, indexed length and segment number into a join ``key`` for each ``node`` and position.

    Lines are split evenly unless they include a hot ``key`` and its segment boundaries in ``cuts``.
    """
    edits, length_diffs, segments, shifts = (
        np.array(positions, np.int64).reshape(-1, 4).T
    )

    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in text_slices(batch["line"])
        ):
            strings = CodePoints(rows["line"])
            lengths = strings.lengths[:, None] - length_diffs
            is_applicable = threshold.edits(lengths) == edits
            is_resegmented = "cuts" in rows.schema.names
            if is_resegmented:
                is_applicable &= (
                    rows["key"].to_numpy()[:, None] - lengths
                ) % 2**_LENGTH_BITS == 0
            row, position = np.nonzero(is_applicable)
            length, offset = (
                lengths[is_applicable],
                strings.starts[row] + shifts[position],
            )
            segment, n_segments = segments[position], edits[position] + 1
            if is_resegmented:
                hot_key, boundaries = rows["key"].to_numpy()[row], rows[
                    "cuts"
                ].flatten().to_numpy().reshape(len(rows), -1)
                start, end = (
                    np.minimum(boundaries[row, i], length)
                    for i in (segment, segment + 1)
                )
            else:
                hot_key = 0
                start = length * segment // n_segments
                end = length * (segment + 1) // n_segments
            seed = hot_key + length * (threshold.max_edits + 1) + segment
            hashes = SpanHasher(strings.codes)(offset + start, offset + end, seed=seed)
            keys = (
                hashes.view(np.int64) & -(2**_LENGTH_BITS)
            ) + length % 2**_LENGTH_BITS
            yield pa.record_batch({"key": keys, "node": rows["node"].to_numpy()[row]})

    return lines.mapInArrow(generate_keys, "key long, node long")


def _shared_key_postings(lines: DataFrame, threshold: _EditThreshold) -> DataFrame:
    """Return (``key``, ``node``) postings for shared keys; ``is_indexed`` distinguishes segments from probes."""
    positions = _probe_positions(threshold.max_edits)
    index_positions = [
        (edits, 0, segment, 0)
        for edits, length_diff, segment, shift in positions
        if length_diff == shift == 0
    ]
    probe_positions = [
        position for position in positions if position not in index_positions
    ]

    segments = materialize(_substring_keys(lines, index_positions, threshold))
    index = materialize(
        segments.groupBy("key").agg((count("*") > 1).alias("is_shared"))
    )
    probes = _substring_keys(lines, probe_positions, threshold)
    matched_probes = materialize(
        probes.join(index.hint("shuffle_hash"), "key", "left_semi")
    )
    shared_keys = materialize(
        index.filter("is_shared")
        .select("key")
        .union(matched_probes.select("key"))
        .distinct()
    )
    matched_segments = segments.join(
        shared_keys.hint("shuffle_hash"), "key", "left_semi"
    ).withColumn("is_indexed", lit(True))
    return materialize(
        matched_segments.unionByName(
            matched_probes.withColumn("is_indexed", lit(False))
        )
    )


def _template_mask(codes: np.ndarray, n_lines: int) -> np.ndarray:
    """Return a mask of the characters covered by an n-gram that occurs in most lines, at any position."""
    starts = np.arange(len(codes) - _TEMPLATE_NGRAM_SIZE + 1)
    hashes = SpanHasher(codes)(starts, starts + _TEMPLATE_NGRAM_SIZE)
    _, ngram_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.convolve(
        2 * counts[ngram_ids] > n_lines, np.ones(_TEMPLATE_NGRAM_SIZE, bool)
    )


def _choose_segment_boundaries(sample: pa.Array, n_segments: int) -> list[int] | None:
    """Return boundaries that split the sample's entropy evenly, or None if too many lines would still collide."""
    if len(sample) < 2:
        return None
    strings = CodePoints(sample)
    char_indices = strings.starts[:, None] + np.arange(strings.lengths.min())
    mismatches = (
        strings.codes[char_indices] != strings.codes[np.roll(char_indices, 1, axis=0)]
    )
    n_varying = (
        mismatches & ~_template_mask(strings.codes, len(sample))[char_indices]
    ).sum(axis=0)
    cum_entropy = np.append(0, np.cumsum(-np.log1p(-n_varying / (len(sample) + 1))))
    boundaries = [
        0,
        *np.searchsorted(
            cum_entropy, cum_entropy[-1] * np.arange(1, n_segments) / n_segments
        ).tolist(),
        2**31,
    ]
    collision_rate = sum(
        (~mismatches[:, start:end].any(axis=1)).mean()
        for start, end in pairwise(boundaries)
    )
    return boundaries if collision_rate <= _MAX_COLLISION_RATE else None


def _resegment_hot_keys(
    postings: DataFrame, threshold: _EditThreshold, crowd_size: int
) -> DataFrame:
    """Compute new boundaries (``cuts``) for each ``key`` with over ``crowd_size`` lines that can be separated.

    The boundaries affect performance only, not results.
    """
    hot_keys = materialize(
        postings.groupBy("key").count().filter(col("count") > crowd_size)
    )
    if hot_keys.isEmpty():
        return hot_keys

    def choose_boundaries(sample: pa.Table) -> pa.Table:
        key = sample["key"][0].as_py()
        length = len(sample["line"][0].as_py())
        indexed_length = length - (length - key) % 2**_LENGTH_BITS
        edits = int(threshold.edits(indexed_length))
        if boundaries := _choose_segment_boundaries(
            sample.sort_by("draw")["line"].combine_chunks(), edits + 1
        ):
            boundaries += boundaries[-1:] * (threshold.max_edits - edits)
        return pa.table(
            {
                "key": sample["key"][:1],
                "cuts": pa.array([boundaries], pa.list_(pa.int64())),
            }
        )

    hot_postings = postings.join(hot_keys, "key").withColumn(
        "draw", pmod(xxhash64("line"), col("count"))
    )
    samples = hot_postings.filter(col("draw") < _SAMPLE_LINES).groupBy("key")
    return materialize(
        samples.applyInArrow(choose_boundaries, "key long, cuts array<long>").dropna()
    )


def candidate_postings(
    lines: DataFrame, max_edits: int, crowd_size: int, full_chars: int = 1
) -> DataFrame:
    """Build postings (``key``, ``node``, ``is_indexed``, ``line``) where each pair within its threshold shares a key."""
    configure_session(lines.sparkSession)
    texts = lines
    finalized = []
    threshold = _EditThreshold(max_edits, full_chars)
    while True:
        postings = materialize(
            _shared_key_postings(lines, threshold)
            .hint("shuffle_hash")
            .join(texts, "node")
        )
        if (
            len(finalized) == _MAX_RESEGMENT_ROUNDS
            or (
                boundaries := _resegment_hot_keys(postings, threshold, crowd_size)
            ).isEmpty()
        ):
            return reduce(DataFrame.unionByName, finalized, postings)
        finalized.append(postings.join(boundaries, "key", "left_anti"))
        lines = materialize(
            postings.drop("is_indexed").join(boundaries, "key").distinct()
        )
        texts = lines.select("node", "line").distinct()


def build_line_edges(
    lines: DataFrame, max_edits: int = 3, block_size: int = 512, full_chars: int = 1
) -> DataFrame:
    """Build edges that give the same connected components as linking every pair of lines within ``max_edits``.

    ``lines`` (``node``, ``line``) must be materialized and deduplicated. If the shorter line of a pair has fewer
    than ``full_chars`` characters, the threshold is scaled proportionally and rounded down.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")

    def make_verifier(rows: pa.RecordBatch) -> PairPredicate:
        strings = CodePoints(rows["line"])
        parities = strings.bigram_parities()
        is_indexed = rows["is_indexed"].to_numpy(zero_copy_only=False)
        thresholds = (
            _EditThreshold(max_edits, full_chars)
            .edits(strings.lengths)
            .astype(np.uint8)
        )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passes_prefilter = (
                np.bitwise_count(parities[left] ^ parities[right])
                <= 4 * thresholds[left]
            )
            mask = passes_prefilter & (is_indexed[left] | is_indexed[right])
            left, right = left[mask], right[mask]
            mask[mask] = strings.within_edits(
                left, right, np.minimum(thresholds[left], thresholds[right])
            )
            return mask

        return is_match

    postings = candidate_postings(
        lines.select("node", "line"), max_edits, 4 * block_size, full_chars
    )
    return build_tile_edges(assign_tiles(postings, block_size), make_verifier)
