"""Words and other spans in a batch of texts, represented as NumPy index arrays over Arrow buffers."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into one list per parent. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the substrings between pairs of byte offsets. Ranges may overlap."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return _strings_from_buffers(
        views.flatten().to_numpy(), lengths_to_offsets(ends - starts)
    )


class SpanHasher:
    """Computes a 64-bit polynomial hash of any span of an array in constant time (Karp and Rabin, 1987).

    Equal spans have the same hash across arrays. Collisions are possible, so matches must be verified.
    """

    def __init__(self, values: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.broadcast_to(np.uint64(base), len(values) + 1))

        terms = powers(_HASH_BASE)
        terms[1:] *= values
        self._sums = np.cumsum(terms, out=terms)
        self._inverse_powers = powers(pow(_HASH_BASE, -1, 2**64))

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, seed: np.ndarray | int = 0
    ) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        hashes ^= hashes >> 29
        hashes += np.asarray(seed).astype(np.uint64)
        return hashes * np.uint64(_HASH_BASE)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``offsets[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return all words as strings, in order."""
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return _strings_from_buffers(self.data, word_and_gap_offsets).take(
            np.arange(0, len(word_and_gap_offsets) - 1, 2)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def spaced(self) -> "Words":
        """Return a copy with exactly one space after each word, so consecutive words form a single span."""
        word_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        space = pa.scalar(" ", pa.large_string())
        empty = pa.scalar("", pa.large_string())
        data, _ = text_bytes(pc.binary_join_element_wise(self.strings(), empty, space))
        return Words(
            data,
            word_offsets[self.bounds],
            word_offsets[:-1],
            word_offsets[1:] - 1,
            self.bounds,
        )

    def windows(
        self, size: int, or_whole_text: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of every sliding window of ``size`` words within a text.

        Shorter texts have no windows. With ``or_whole_text``, each non-empty one forms a single window instead.
        """
        sizes = (
            np.clip(self.counts, 1, size)
            if or_whole_text
            else np.full_like(self.counts, size)
        )
        n_windows = np.maximum(self.counts - sizes + 1, 0)
        first = concat_ranges(self.bounds[:-1], n_windows)
        return first, first + np.repeat(sizes - 1, n_windows)

    def covered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by at least one of the given windows."""
        n_boundaries = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(first, minlength=n_boundaries)
                - np.bincount(last + 1, minlength=n_boundaries)
            )[:-1]
            > 0
        )

    def runs(self, is_marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each contiguous run of marked words within a text."""
        marked = np.flatnonzero(is_marked)
        # Adding the text index leaves a gap between texts, so runs never cross a text boundary.
        positions = marked + self.owner[marked]
        return (
            marked[np.diff(positions, prepend=-2) != 1],
            marked[np.diff(positions, append=-1) != 1],
        )

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end offsets within their texts, in code points."""
        continuations = np.flatnonzero(~is_utf8_start_byte(self.data))
        byte_offsets = np.stack(
            [self.offsets[self.owner[first]], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owner, values, len(self.counts)).astype(np.float64)


def _bytes_in_class(data: np.ndarray, character_class: str) -> np.ndarray:
    def matches(characters: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(characters, character_class).to_numpy(
            zero_copy_only=False
        )

    ascii_table = matches(pa.array(map(chr, range(128)))).tobytes().ljust(256, b"\0")
    in_class = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    non_ascii = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii]
    char_offsets = np.append(
        np.flatnonzero(is_utf8_start_byte(non_ascii_bytes)), len(non_ascii)
    )
    characters = _strings_from_buffers(
        non_ascii_bytes, char_offsets
    ).dictionary_encode()
    in_class[non_ascii] = np.repeat(
        matches(characters.dictionary)[characters.indices.to_numpy()],
        np.diff(char_offsets),
    )
    return in_class


def find_words(texts: pa.Array, character_class: str) -> Words:
    """Split non-null texts into words, defined as maximal runs of a regex character class."""
    data, offsets = text_bytes(texts)
    in_class = _bytes_in_class(data, character_class)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_class[:-1] & in_class[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_class & ~continues_word[:-1])
    ends = np.flatnonzero(in_class & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
