"""Tests for line deduplication via the edit-distance join, checked against an all-pairs Levenshtein reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logwarden.llm.edit_distance import CodePoints
from logwarden.llm.edit_join import candidate_postings, build_line_edges
from logwarden.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    brute_force_components,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, rows

ALPHABET = "abcé字😀"


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def within_edit_distance(max_edits):
    return (
        lambda left, right: abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def within_edit_ratio(max_edits, min_chars):
    return lambda left, right: within_edit_distance(
        min(len(left), len(right), min_chars) * max_edits // min_chars
    )(left, right)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(text) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = text[:pos] + rng.choice(ALPHABET) * n_added + text[pos + n_removed :]
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 3, 8, 31])
def test_banded_edit_distance_and_bigram_sketch_agree_with_reference(max_edits):
    rng = random.Random(max_edits)
    left_texts = [
        "".join(rng.choices(ALPHABET[: rng.randint(1, 6)], k=rng.randrange(110)))
        for _ in range(400)
    ]
    right_texts = [
        apply_random_edits(rng, text, rng.randrange(2 * max_edits + 3))
        for text in left_texts
    ]
    expected = np.array(
        list(map(within_edit_distance(max_edits), left_texts, right_texts))
    )
    code_points = CodePoints(pa.array(left_texts + right_texts))
    left_indices = np.arange(len(left_texts))
    assert 0 < expected.sum() < len(expected)
    assert (
        code_points.within_edits(
            left_indices, left_indices + len(left_texts), max_edits
        ).tolist()
        == expected.tolist()
    )
    hamming_distances = np.bitwise_count(
        np.bitwise_xor(*code_points.bigram_parities().reshape(2, -1))
    )
    assert hamming_distances[expected].max() <= 4 * max_edits


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "shortest"),
    [(0, 12, 12), (1, 12, 12), (3, 12, 12), (3, 30, 1)],
)
def test_removed_lines_match_brute_force_reference(
    spark, max_edits, min_chars, shortest
):
    rng = random.Random(max_edits)
    lines = ["short"] * 5 + [""] * 5
    for _ in range(60):
        line = "".join(rng.choices(ALPHABET, k=rng.randint(shortest, 45)))
        for _ in range(4):
            lines.append(rng.choice(["", " "]) + line + rng.choice(["", "\r"]))
            line = apply_random_edits(
                rng, line, rng.choice([0, max_edits, max_edits, max_edits + 2])
            )
    rng.shuffle(lines)
    texts = [lines[start : start + 5] for start in range(0, len(lines), 5)]

    line_by_pos = {
        (i, j): line.strip()
        for i, text in enumerate(texts)
        for j, line in enumerate(text)
    }
    line_by_pos = {pos: line for pos, line in line_by_pos.items() if line}
    components = brute_force_components(
        line_by_pos.values(), within_edit_ratio(max_edits, min_chars)
    )
    first_occurrences = {
        pos: min(p for p in line_by_pos if line_by_pos[p] in components[line])
        for pos, line in line_by_pos.items()
    }
    duplicates = {
        pos: first_pos
        for pos, first_pos in first_occurrences.items()
        if pos != first_pos
    }
    duplicate_counts = Counter(duplicates.values())
    flagged_doc_ids = {
        pos[0]
        for pos, first_pos in duplicates.items()
        if duplicate_counts[first_pos] * len(line_by_pos[pos]) >= min_chars
    }
    removed = {
        pos: first_pos
        for pos, first_pos in duplicates.items()
        if pos[0] in flagged_doc_ids
    }
    remaining = [
        [line for j, line in enumerate(text) if (i, j) not in removed]
        for i, text in enumerate(texts)
    ]

    deduped_df = remove_repeated_lines(
        make_documents_df(spark, map("\n".join, texts)), max_edits, min_chars
    )
    assert_rows(
        deduped_df.select("doc_id", "text"), enumerate(map("\n".join, remaining))
    )
    removed_lines_df = deduped_df.selectExpr("doc_id", "inline(removed_lines)")
    assert_rows(
        removed_lines_df, [pos + first_pos for pos, first_pos in removed.items()]
    )


def test_removes_short_duplicates_but_keeps_incidental_ones_in_clean_documents(spark):
    # The texts are synthetic and the misspellings are intentional.
    article = f"{generate_text(random.Random(3), 10)}\nEnd"
    cases = [
        ("Share this with your friends\nYes.", "Share this with your friends\nYes."),
        ("Share this with your friends", ""),
        ("Shore this with your friend", ""),
        ("\n".join(["Buy!"] * 40), "Buy!"),
        ("Is it raining?\n\nYes.", "Is it raining?\n\nYes."),
        ("Bun!", "Bun!"),
        (article, article),
        (article, ""),
    ]
    texts, expected = zip(*cases, strict=True)
    assert_rows(
        remove_repeated_lines(make_documents_df(spark, texts)).select("doc_id", "text"),
        enumerate(expected),
    )


def test_resegmenting_large_buckets_of_short_lines_preserves_components(spark):
    rng = random.Random(8)
    prefixes = ("order no. ", "your order is no. ")
    originals = [
        f"{prefix}{rng.getrandbits(32):08x}" for prefix in prefixes for _ in range(80)
    ]
    lines = sorted(
        {
            *originals,
            *(apply_random_edits(rng, line, rng.randint(1, 3)) for line in originals),
        }
    )
    lines_df = spark.createDataFrame(enumerate(lines), "node long, line string")
    edges = set(rows(build_line_edges(lines_df, 3, block_size=8, full_chars=30)))
    components = brute_force_components(
        range(len(lines)), lambda i, j: bool({(i, j), (j, i)} & edges)
    )
    assert components == brute_force_components(
        range(len(lines)), lambda i, j: within_edit_ratio(3, 30)(lines[i], lines[j])
    )
    assert len(originals) < len(set(components.values())) < len(lines)


def test_tiling_skewed_segment_key_preserves_components(spark):
    rng = random.Random(4)
    lines = sorted({f"posted by {rng.randrange(10**5)}" for _ in range(150)})
    edges = set(
        rows(
            build_line_edges(
                spark.createDataFrame(enumerate(lines), "node long, line string"),
                2,
                block_size=16,
            )
        )
    )
    components = brute_force_components(
        range(len(lines)), lambda i, j: bool({(i, j), (j, i)} & edges)
    )
    assert components == brute_force_components(
        range(len(lines)), lambda i, j: within_edit_distance(2)(lines[i], lines[j])
    )
    assert 1 < len(set(components.values())) < len(lines)


def test_templated_lines_yield_few_candidate_pairs_without_missing_near_duplicates(
    spark,
):
    rng = random.Random(7)
    originals = [
        f"this order was placed in our shop and has the number {rng.getrandbits(64):x}"
        for _ in range(2_000)
    ]
    variants = [
        apply_random_edits(rng, line[:50], n)
        + apply_random_edits(rng, line[50:], 3 - n)
        for line in originals
        for n in (0, 1)
    ]
    lines = originals + variants
    lines_df = spark.createDataFrame(enumerate(lines), "node long, line string")
    postings = rows(
        candidate_postings(lines_df, max_edits=3, crowd_size=64).select("key", "node")
    )
    keys_by_node = defaultdict(set)
    for key, node in postings:
        keys_by_node[node].add(key)
    assert all(
        keys_by_node[i // 2] & keys_by_node[len(originals) + i]
        for i in range(2 * len(originals))
    )
    n_pairs = sum(
        size * (size - 1) // 2 for size in Counter(key for key, *_ in postings).values()
    )
    assert n_pairs < 30 * len(lines)


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = generate_text(random.Random(5), 3_000)
    line = generate_text(random.Random(6), 10)
    near_duplicate = f"X{long_line[1:9_000]}{long_line[9_001:]}X"
    non_duplicate = f"YY{long_line[2:]}YY"
    records = [
        (1, long_line),
        (2, near_duplicate),
        (3, non_duplicate),
        (4, line),
        (4, line),
        (None, line),
        (5, None),
    ]
    deduped_df = remove_repeated_lines(
        spark.createDataFrame(
            [(*row, None, None, None) for row in records], DOCUMENT_SCHEMA
        )
    )
    expected = [
        (1, long_line, 0),
        (2, "", 1),
        (3, non_duplicate, 0),
        (4, line, 0),
        (4, line, 0),
        (None, "", 1),
        (5, None, 0),
    ]
    assert_rows(deduped_df.select("doc_id", "text", "n_removed_lines"), expected)
