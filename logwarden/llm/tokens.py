"""Tokenize documents into pieces of token ids using a pretrained ``tokenizers`` file."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from logwarden.llm.documents import sanitized_text
from logwarden.llm.spans import (
    NON_WHITESPACE_PATTERN,
    find_words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from logwarden.llm.tasks import broadcast_model, text_slices

TOKEN_TYPE = np.dtype("<u4")
_SLICE_BYTES = 4 * 2**20
_STRINGS_PER_CALL = 20
_WORDS_PER_STRING = 50
_SEPARATOR = "\x01"
_WORD_BY_WORD_PROBE = " It's  a\tcafé,\r\n12 34 -- - New York.\x0b\x0cEnd \n"


class CachingEncoder:
    """Encodes texts, caching token ids per distinct word if the tokenizer ignores whitespace between words.

    This holds for end-of-word BPE and WordPiece and is detected with a probe text; other tokenizers encode
    whole texts. When the cache is full, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 2_000_000) -> None:
        self._definition = tokenizer_json
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_word_by_word(self) -> bool:
        full_text_ids = self._encode_each([_WORD_BY_WORD_PROBE])
        per_word_ids = self._encode_each(_WORD_BY_WORD_PROBE.split())
        return full_text_ids.flatten() == per_word_ids.flatten()

    def _encode_each(self, strings: list[str]) -> pa.ListArray:
        batches = batched(strings, _STRINGS_PER_CALL)
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encodings in encoded for encoding in encodings],
            self._ids.type,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in joined groups to amortize per-string overhead, then split the ids by word."""
        separator_ids = self._encode_each([_SEPARATOR]).flatten().to_numpy()
        joined = [
            f" {_SEPARATOR} ".join([*group, ""])
            for group in batched(words, _WORDS_PER_STRING)
        ]
        ids = self._encode_each(joined).flatten().to_numpy()
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        all_ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.to_pylist())]
        )
        n_cached = (
            len(all_ids) if len(all_ids) <= self._max_words else self._max_words // 2
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[:n_cached],
            all_ids[:n_cached],
        )
        return all_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text, without adding special tokens."""
        if not self._works_word_by_word:
            return self._encode_each(texts.to_pylist())
        words = find_words(texts, NON_WHITESPACE_PATTERN)
        distinct_words, word_indices = words.distinct()
        ids = self._encode_distinct(distinct_words).take(word_indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    n_tokens = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    ids_with_eos = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(n_tokens - 1), eos_id
    ).astype(TOKEN_TYPE)
    n_pieces = -(-n_tokens // max_tokens)
    doc_indices = lengths_to_parent_indices(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * max_tokens, max_tokens)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths * TOKEN_TYPE.itemsize)),
        pa.py_buffer(ids_with_eos),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row's text, append ``eos_id``, and split the result every ``max_tokens`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based), its ``start`` offset in the document, its ``length``, and
    ``token_ids`` packed as little-endian uint32. Null or empty text produces just the EOS token, and
    duplicate rows each produce their own pieces. The tokenizer file is read on the driver and broadcast.
    """
    encoder = broadcast_model(
        docs.sparkSession,
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], _SLICE_BYTES)
        ):
            yield _split_into_pieces(
                rows["doc_id"], encoder.value.encode(rows["text"]), max_tokens, eos_id
            )

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    piece_fields = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema[0], *piece_fields])
    )
