"""Tests that pieces match the tokenizer's output and packed sequences are valid with minimal padding."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from tokenizers import Tokenizer

from logwarden.llm import reports
from logwarden.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from logwarden.llm.tokens import TOKEN_TYPE, CachingEncoder, tokenize_into_pieces
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, rows


def tokenizer_file(name=reports.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_valid_packing(placements, limits):
    """Assert (sequence, offset, length) placements are contiguous and within limits; return the sequence count."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    for lengths in lengths_by_sequence.values():
        assert sum(lengths) <= limits.max_tokens
        assert len(lengths) <= limits.max_documents
        assert sum(length**2 for length in lengths) <= limits.max_attention
    return len(lengths_by_sequence)


@pytest.mark.parametrize("name", [reports.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer_after_evictions(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), max_words=50
    )
    fragments = [
        *" \n\t\r\x0b\x0c\x1c\x00\x85  ́.,'aB1ΣİßÉ字😀",
        " the",
        "'s",
        "<|endoftext|>",
        "  ",
    ]
    for i in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(15)
        ]
        texts += [] if i % 5 else [f"a word that ends in the separator{i}\x01"]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_tokenization_appends_eos_and_splits_only_at_max_length(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    records = [
        *EDGE_CASE_ROWS,
        (20, "a " * 2047, None, None, None),
        (21, "a " * 2048, None, None, None),
    ]
    for doc_id, text, *_ in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_TYPE
        )
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk := token_ids[start : start + 2048]),
                    zlib.crc32(chunk),
                )
            )
    assert_rows(
        reports.checksummed_pieces(
            spark.createDataFrame(records, DOCUMENT_SCHEMA)
        ).drop("token_ids"),
        expected,
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_selects_lowest_cost_feasible_bin(rule):
    rng = random.Random(2)
    limits = SequenceLimits(64, 4, 2048, (1.0, 0.5, 2.0), rule)
    lengths = sorted(
        (rng.choice([rng.randint(1, 6), rng.randint(1, 45)]) for _ in range(300)),
        reverse=True,
    )
    bins, expected = [], []

    def utilization(items):
        return np.array(
            [sum(items) / 64, len(items) / 4, sum(length**2 for length in items) / 2048]
        )

    def cost(items, length):
        terms = (
            (1 - utilization([*items, length])) ** 2
            if rule == "norm"
            else -utilization(items) * utilization([length])
        )
        return terms @ limits.weights

    for length in lengths:
        feasible_bins = [
            bin_id
            for bin_id, items in enumerate(bins)
            if utilization([*items, length]).max() <= 1
        ]
        if not feasible_bins:
            feasible_bins, bins = [len(bins)], [*bins, []]
        _, best_bin = min(
            (cost(bins[bin_id], length), bin_id) for bin_id in feasible_bins
        )
        bins[best_bin].append(length)
        expected.append(best_bin)
    assignments, offsets = best_fit(np.array(lengths), limits)
    assert assignments.tolist() == expected
    assert_valid_packing(zip(assignments, offsets, lengths, strict=True), limits)


def test_best_fit_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit(np.array([11]), SequenceLimits(max_attention=100))


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    records = [
        (doc_id, 0, min(int(rng.lognormvariate(6, 1)) + 1, 2048))
        for doc_id in range(6_000)
    ]
    pieces_df = spark.createDataFrame(records, "doc_id long, piece int, length long")
    packed_df = pack_pieces(pieces_df, shard_size=1_500)
    n_sequences = assert_valid_packing(
        rows(packed_df.select("sequence_id", "offset", "length")), SequenceLimits()
    )
    assert n_sequences <= 1.005 * sum(length for *_, length in records) / 2048
    assert_rows(
        pack_pieces(pieces_df.repartition(3), shard_size=1_500), rows(packed_df)
    )


def test_packing_preserves_heavily_duplicated_rows(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "7L AS doc_id", "0 AS piece", "512L AS length", "'old' AS offset"
    )
    packed_df = pack_pieces(pieces_df, shard_size=1_000)
    assert (
        assert_valid_packing(
            rows(packed_df.select("sequence_id", "offset", "length")), SequenceLimits()
        )
        <= 7_530
    )
    assert packed_df.count() == 30_000


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [generate_text(rng, rng.randrange(12)) for _ in range(40)]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, texts), tokenizer_file(), 128),
        SequenceLimits(128),
    )
    restored = {}
    for _, token_ids, doc_ids, lengths in rows(assemble_sequences(packed_df)):
        chunks = np.split(np.frombuffer(token_ids, TOKEN_TYPE), np.cumsum(lengths)[:-1])
        restored |= {
            doc_id: chunk.tolist()
            for doc_id, chunk in zip(doc_ids, chunks, strict=True)
        }
    assert restored == {
        i: [*tokenizer.encode(text).ids, 0] for i, text in enumerate(texts)
    }


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, medium_archive):
    plan_df = reports.packing_plan(spark, medium_archive)
    n_sequences, n_tokens = plan_df.agg(
        count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert n_sequences <= math.ceil(n_tokens / 2048) + 1
