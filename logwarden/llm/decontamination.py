"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed into a broadcast index. Tasks hash the n-grams of their documents
and verify each hash match by comparing the words, so the corpus is never shuffled and hash collisions
cannot cause false positives.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from logwarden.llm.documents import annotate, sanitized_text
from logwarden.llm.spans import (
    SpanHasher,
    Words,
    extract_substrings,
    find_words,
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from logwarden.llm.tasks import broadcast_model, text_udf
from logwarden.storage.scratch import materialize

# Applied after lowercasing: matches a-z, digits and all non-ASCII characters.
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, first_word: long, last_word: long>>"
)
_CONTAMINATION_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, hit_spans: {_SPANS_SCHEMA}>"


def _normalised_words(texts: pa.Array) -> Words:
    return find_words(pc.ascii_lower(texts), _WORD_CHAR_PATTERN)


class NgramIndex:
    """An index of benchmark n-grams sorted by hash, with a prefilter on the leading hash bits."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int) -> None:
        words = _normalised_words(texts).spaced()
        first, last = words.windows(ngram_size, or_whole_text=True)
        hashes = SpanHasher(words.data)(words.starts[first], words.ends[last])
        order = np.argsort(hashes)
        self.sizes = np.unique(last - first + 1).tolist()
        self._hashes = hashes[order]
        self._data = words.data
        self._starts = words.starts[first[order]]
        self._ends = words.ends[last[order]]
        self._item_ids = item_ids
        self._item_of = words.owner[first[order]]
        n_bits = max(len(hashes).bit_length() + 3, 16)
        self._shift = 64 - n_bits
        self._may_hold = np.zeros(2**n_bits, bool)
        self._may_hold[hashes >> self._shift] = True

    def find(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return the indices of matching spans, each match's index into an array of item id lists, and that array."""
        candidates = np.flatnonzero(self._may_hold[hashes >> self._shift])
        nearest = self._hashes.take(
            np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
        )
        candidates = candidates[nearest == hashes[candidates]]

        # Verify each distinct n-gram once, against every indexed n-gram with the same hash.
        ngrams = extract_substrings(
            data, starts[candidates], ends[candidates]
        ).dictionary_encode()
        candidate_codes = ngrams.indices.to_numpy()
        ngram_hashes = np.zeros(len(ngrams.dictionary), np.uint64)
        ngram_hashes[candidate_codes] = hashes[candidates]
        low, high = (
            np.searchsorted(self._hashes, ngram_hashes, side)
            for side in ("left", "right")
        )
        codes = lengths_to_parent_indices(high - low)
        entries = concat_ranges(low, high - low)
        indexed_ngrams = extract_substrings(
            self._data, self._starts[entries], self._ends[entries]
        )
        verified = np.flatnonzero(
            pc.equal(ngrams.dictionary.take(codes), indexed_ngrams)
        )
        items = to_list_array(
            self._item_ids.take(self._item_of[entries[verified]]),
            codes[verified],
            len(ngram_hashes),
        )
        is_hit = np.isin(candidate_codes, codes[verified])
        return candidates[is_hit], candidate_codes[is_hit], items


def _scan(
    shared: Broadcast, texts: pa.Array, known_spans: pa.ListArray
) -> pa.StructArray:
    """Match texts against the broadcast n-gram index, and merge the hits with spans from earlier passes."""
    index: NgramIndex = shared.value
    words = _normalised_words(texts)
    spaced = words.spaced()
    hasher = SpanHasher(spaced.data)
    prior_spans = known_spans.flatten()
    word_offsets = words.bounds[
        lengths_to_parent_indices(known_spans.value_lengths().to_numpy())
    ]
    is_hit = words.covered(
        word_offsets + prior_spans.field("first_word").to_numpy(),
        word_offsets + prior_spans.field("last_word").to_numpy(),
    )
    item_ids = [set() for _ in range(len(texts))]
    for size in index.sizes:
        first, last = words.windows(size)
        starts = spaced.starts[first]
        ends = spaced.ends[last]
        hits, ngram_codes, items = index.find(
            spaced.data, starts, ends, hasher(starts, ends)
        )
        is_hit |= words.covered(first[hits], last[hits])
        items_by_ngram = items.to_pylist()
        for text_index, code in set(
            zip(words.owner[first[hits]].tolist(), ngram_codes.tolist(), strict=True)
        ):
            item_ids[text_index].update(items_by_ngram[code])

    first, last = words.runs(is_hit)
    start, end = words.character_spans(first, last)
    word_offsets = words.bounds[words.owner[first]]
    spans = to_struct_array(
        start=start,
        end=end,
        first_word=first - word_offsets,
        last_word=last - word_offsets,
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=words.totals(is_hit),
        item_ids=pa.array(
            [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        hit_spans=to_list_array(spans, words.owner[first], len(texts)),
    )


def _merge_contamination_results(found: Column) -> dict[str, Column]:
    return {
        "item_ids": sort_array(array_union("item_ids", found["item_ids"])),
        "hit_spans": found["hit_spans"],
        "n_words": found["n_words"],
        "n_hit": found["n_hit"],
        "contaminated": found["n_hit"] > 0,
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    max_broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Null items and items without
    words are ignored. Items that share an id count as one; an item with a null id can match but is not listed.

    Adds ``n_words``, ``n_hit``, ``contaminated``, the sorted ``item_ids`` as strings, and ``hit_spans``:
    each contiguous run of matched words, as character offsets and word indices. Null text has no words.

    The benchmark size is computed first. If its text exceeds ``max_broadcast_bytes``, it is hash-partitioned
    into parts of about that size, and the corpus is scanned once per part.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0]
    n_parts = math.ceil((n_bytes or 1) / max_broadcast_bytes)
    annotated = docs.withColumns(
        {
            "item_ids": array().cast("array<string>"),
            "hit_spans": array().cast(_SPANS_SCHEMA),
        }
    )
    for part_index in range(n_parts):
        part = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_parts)) == part_index
        ).toArrow()
        index = NgramIndex(
            part["item_id"].combine_chunks(), part["text"].combine_chunks(), ngram_size
        )
        scan_udf = text_udf(
            docs.sparkSession,
            partial(_scan, broadcast_model(docs.sparkSession, index)),
            _CONTAMINATION_SCHEMA,
        )
        previous = materialize(annotated) if part_index else annotated
        annotated = annotate(
            previous,
            scan_udf(sanitized_text(), col("hit_spans")),
            _merge_contamination_results,
        )
    return annotated


def _find_contamination_by_row(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Run ``find_contamination``, preserving each input row in a ``row`` struct column."""
    return find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, ngram_size
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    return (
        _find_contamination_by_row(docs, benchmark, ngram_size)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove the spans from each text in a single pass. Return null for texts with no spans."""
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths()):
        text, hits = texts[row].as_py(), spans[row].values
        gaps = zip(
            [0, *hits.field("end").to_pylist()],
            [*hits.field("start").to_pylist(), len(text)],
            strict=True,
        )
        cleaned_texts[row] = "".join(text[start:end] for start, end in gaps)
    return pa.array(cleaned_texts, pa.string())


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return all rows with the spans matched by ``find_contamination`` removed from ``text``. Nulls are preserved."""
    remove_spans_udf = text_udf(docs.sparkSession, _remove_spans, "string")
    cleaned_text = coalesce(
        remove_spans_udf(sanitized_text(), col("hit_spans")), "text"
    )
    annotated = _find_contamination_by_row(docs, benchmark, ngram_size)
    return annotated.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
