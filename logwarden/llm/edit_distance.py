"""Vectorized edit distance threshold checks for batches of string pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from logwarden.llm.spans import lengths_to_offsets, text_bytes

# The band of 2 * edits + 1 diagonals has to fit in a 64-bit word.
MAX_EDITS = 31
# Number of characters processed between early-termination checks.
_STRIDE = 32
_PADDING = _STRIDE + 2 * MAX_EDITS


class CodePoints:
    """Strings stored as a flat array of code points, padded at both ends to keep sliding windows in bounds."""

    def __init__(self, strings: pa.Array) -> None:
        data, _ = text_bytes(strings)
        self.codes = np.pad(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32),
            _PADDING,
        )
        self.lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1] + _PADDING

    def bigram_parities(self) -> np.ndarray:
        """Return a 64-bit sketch of each string, in which a single edit flips at most four bits."""
        bigram_hashes = (
            self.codes[:-1] * np.uint32(0x01000193) + self.codes[1:]
        ) * np.uint32(0x9E3779B1)
        prefix_xor = np.bitwise_xor.accumulate(np.uint64(1) << (bigram_hashes >> 26))
        return (
            prefix_xor[self.starts - 1]
            ^ prefix_xor[self.starts + np.maximum(self.lengths, 1) - 2]
        )

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return the common prefix length (suffix if ``backwards``) at each pair of offsets, capped at ``limit``."""
        if backwards:
            left = len(self.codes) - left
            right = len(self.codes) - right
        windows = sliding_window_view(
            self.codes[::-1] if backwards else self.codes, _STRIDE
        )
        match_lengths = np.zeros_like(limit)
        active = np.flatnonzero(limit)
        while len(active):
            offsets = match_lengths[active]
            mismatches = (
                windows[left[active] + offsets] != windows[right[active] + offsets]
            )
            has_mismatch = mismatches.any(axis=1)
            match_lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), _STRIDE
            )
            active = active[~has_mismatch & (match_lengths[active] < limit[active])]
        return np.minimum(match_lengths, limit)

    def within_edits(
        self, left: np.ndarray, right: np.ndarray, max_edits: int | np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of strings, given by index, has a Levenshtein distance of at most ``max_edits``."""
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        left_lengths = self.lengths[left]
        right_lengths = self.lengths[right]
        min_lengths = np.minimum(left_lengths, right_lengths)
        prefix = self._agreement(
            left_starts, right_starts, min_lengths, backwards=False
        )
        suffix = self._agreement(
            left_starts + left_lengths,
            right_starts + right_lengths,
            min_lengths - prefix,
            backwards=True,
        )
        remaining = right_lengths - prefix - suffix
        band = int(np.max(max_edits, initial=0))
        return (
            self._banded(
                left_starts + prefix,
                right_starts + prefix,
                remaining,
                left_lengths - right_lengths,
                band,
            )
            <= max_edits
        )

    def _banded(
        self,
        row_starts: np.ndarray,
        column_starts: np.ndarray,
        n_columns: np.ndarray,
        length_diff: np.ndarray,
        band: int,
    ) -> np.ndarray:
        """Compute edit distances, exact up to ``band``, with the banded Myers bit-vector algorithm (Hyyrö, 2003).

        Bit ``band + d`` represents the diagonal ``d`` rows below the main one. ``vert_pos`` and ``vert_neg``
        mark cells that are one more or one less than the cell above. The distance is tracked along the
        diagonal that ends in the last cell. It never decreases there, so a pair is pruned once it exceeds ``band``.
        """
        distances = np.abs(length_diff)
        active = np.flatnonzero((distances <= band) & (n_columns > 0))
        vert_neg = np.full(len(active), 2**band - 1, np.uint64)
        vert_pos = ~vert_neg
        row_windows = sliding_window_view(self.codes, _STRIDE + 2 * band)
        offset = 0
        while len(active):
            row_chars = row_windows[row_starts[active] + offset - band].T.copy()
            column_chars = row_windows[
                column_starts[active] + offset, :_STRIDE
            ].T.copy()
            matches = sum(
                (row_chars[bit : bit + _STRIDE] == column_chars).astype(np.uint64)
                << bit
                for bit in range(2 * band + 1)
            )
            last_diagonal = np.uint64(1) << (band + length_diff[active]).astype(
                np.uint64
            )
            active_distances = distances[active]
            remaining = n_columns[active] - offset
            for step, match in enumerate(matches[: remaining.max()]):
                diag_zero = (
                    (((match & vert_pos) + vert_pos) ^ vert_pos) | match | vert_neg
                )
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                horiz_neg = diag_zero & vert_pos
                active_distances += (diag_zero & last_diagonal == 0) & (
                    step < remaining
                )
                diag_zero >>= 1
                vert_pos = horiz_neg | ~(diag_zero | horiz_pos)
                vert_neg = diag_zero & horiz_pos
            distances[active] = active_distances
            still_active = (active_distances <= band) & (remaining > _STRIDE)
            active = active[still_active]
            vert_pos = vert_pos[still_active]
            vert_neg = vert_neg[still_active]
            offset = offset + _STRIDE
        return distances
