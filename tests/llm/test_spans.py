"""Tests for the vectorised word span helpers against regex and slicing reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from logwarden.llm.spans import (
    NON_WHITESPACE_PATTERN,
    SpanHasher,
    extract_substrings,
    find_words,
)
from logwarden.llm.tasks import text_slices

TEXTS = st.lists(st.text("ab É\n\t\x00-字😀 ́", max_size=25), max_size=6)


@pytest.mark.parametrize("character_class", [NON_WHITESPACE_PATTERN, r"[\p{L}\p{M}]"])
@settings(deadline=None)
@given(TEXTS)
def test_words_and_offsets_match_regex(character_class, texts):
    words = find_words(pa.array(["sliced off", *texts])[1:], character_class)
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in regex.finditer(character_class + "+", text)
    ]
    indices = np.arange(len(matches))
    assert words.strings().to_pylist() == [match[0] for _, match in matches]
    assert words.owner.tolist() == [row for row, _ in matches]
    assert list(zip(*words.character_spans(indices, indices), strict=True)) == [
        match.span() for _, match in matches
    ]


@settings(deadline=None)
@given(TEXTS)
def test_windows_respect_text_boundaries_and_hash_consistently(texts):
    words = find_words(pa.array(texts, pa.string()), NON_WHITESPACE_PATTERN).spaced()
    first, last = words.windows(2, or_whole_text=True)
    tokenized_texts = [
        tokens
        for text in texts
        if (tokens := regex.findall(NON_WHITESPACE_PATTERN + "+", text))
    ]
    expected = [
        " ".join(tokens[i : i + 2])
        for tokens in tokenized_texts
        for i in range(max(len(tokens) - 1, 1))
    ]
    assert (
        extract_substrings(
            words.data, words.starts[first], words.ends[last]
        ).to_pylist()
        == expected
    )

    window_buffers = [np.frombuffer(window.encode(), np.uint8) for window in expected]
    expected_hashes = [
        SpanHasher(data)(np.array([0]), np.array([len(data)]))[0]
        for data in window_buffers
    ]
    assert (
        SpanHasher(words.data)(words.starts[first], words.ends[last]).tolist()
        == expected_hashes
    )


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["aaa", "bbb", "c" * 50, "", "d"])
    assert [texts[part].to_pylist() for part in text_slices(texts, 5)] == [
        ["aaa", "bbb"],
        ["c" * 50],
        ["", "d"],
    ]
