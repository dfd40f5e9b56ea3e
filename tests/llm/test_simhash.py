"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from logwarden.llm.postings import assign_tiles
from logwarden.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_groups,
)
from logwarden.session import settings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    brute_force_components,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, rows


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bits)]
            for column in zip(*bits, strict=True)
        ),
        2,
    )


def within_hamming_distance(max_bits):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_bits


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["A b", "a\x0bB", "É", "é", "one two three four five"]
    for _ in range(8):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    records = [
        *((100 + i, text, None, None, None) for i, text in enumerate(texts)),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in records]
    components = brute_force_components(
        (value for _, value in fingerprints), within_hamming_distance(4)
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    i
                    for i, v in fingerprints
                    if i is not None and v in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert any(
        not within_hamming_distance(4)(*pair)
        for members in components.values()
        for pair in combinations(members, 2)
    )
    assert_rows(
        simhash_groups(spark.createDataFrame(records, DOCUMENT_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    ("max_bits", "depth"), [(4, 1), (4, 2), (4, 4), (7, 3), (1, 5)]
)
def test_edges_preserve_components_across_depths_with_large_posting_lists(
    spark, max_bits, depth
):
    rng, fingerprints = random.Random(depth), set()
    for cluster_size in (120, *[2] * 60):
        centre = rng.getrandbits(64)
        fingerprints.add(centre)
        for _ in range(cluster_size - 1):
            changed_bytes = rng.sample(range(8), rng.choice([max_bits, max_bits + 1]))
            fingerprints.add(
                centre
                ^ sum(
                    1 << 8 * position + rng.randrange(8) for position in changed_bytes
                )
            )
    nodes = [value - 2**63 for value in fingerprints]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        edges = set(
            rows(
                build_fingerprint_edges(
                    spark.createDataFrame(zip(nodes), "node long"), max_bits, depth, 8
                )
            )
        )
    actual = brute_force_components(
        nodes, lambda left, right: bool({(left, right), (right, left)} & edges)
    )
    assert actual == brute_force_components(nodes, within_hamming_distance(max_bits))


def test_skewed_key_is_split_into_small_tiles(spark):
    postings_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS node"
    )
    assert (
        assign_tiles(postings_df, block_size=100)
        .groupBy("tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )


def test_deduplication_keeps_one_row_of_earliest_document(spark):
    text = generate_text(random.Random(2), 50)
    docs_df = make_documents_df(
        spark, [text, text.replace(" ", "\n"), "other", None, ""]
    )
    assert_rows(
        drop_near_duplicates(docs_df.union(docs_df)),
        rows(docs_df.filter("doc_id IN (0, 2, 3)")),
    )
