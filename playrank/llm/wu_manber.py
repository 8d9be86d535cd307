"""Executor-side multi-pattern matching (Wu and Manber, 1994) over sequences of integer-encoded words."""

from typing import NamedTuple

import numpy as np

from playrank.llm.words import NGRAM_HASH_MULTIPLIER

BLOCK_WORDS = 3
# The text is split into lanes of this many words. Each vectorized step advances one cursor per lane.
LANE_WORDS = 256
SLOTS_PER_BLOCK = 16


class Patterns(NamedTuple):
    """Index of distinct patterns of equal ``length``. Pattern p is ``words[starts[p]:starts[p] + length]``.

    The shift table ``shifts`` maps the hash of the current block of words to the distance a cursor can advance without
    missing a match. Patterns are sorted by ``keys``: first by the hash of their suffix block, which defines the
    buckets, then by the hash of the preceding words, which limits comparisons when many patterns share a suffix.
    """

    length: int
    words: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple["Patterns", np.ndarray]:
        """Deduplicate and index the sequences at ``starts``. Returns the index and each sequence's pattern ID."""
        rows = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(words, length)[starts]
        )
        _, first_idx, inverse = np.unique(
            rows.view(f"V{rows[0].nbytes}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        keys = _bucket_keys(words, starts[first_idx], length)
        order = np.argsort(keys)
        starts = starts[first_idx[order]]
        block_size = _block_words(length)

        max_shift = min(length - block_size + 1, np.iinfo(np.uint8).max)
        shifts = np.full(
            1 << (SLOTS_PER_BLOCK * (len(starts) + 1024)).bit_length(),
            max_shift,
            np.uint8,
        )
        for shift in reversed(range(max_shift)):
            shifts[
                _block_hashes(words, starts + length - block_size - shift, block_size)
                & (len(shifts) - 1)
            ] = shift
        return (
            cls(length, words, starts, keys[order], shifts),
            np.argsort(order)[inverse],
        )

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern ID of every match in ``text``, including overlapping matches."""
        positions = self._candidates(text)
        keys = _bucket_keys(text, positions, self.length)
        pattern_ids = np.searchsorted(self.keys, keys, "left")
        stops = np.searchsorted(self.keys, keys, "right")
        matched_ids = np.full(len(positions), -1)
        pending = np.flatnonzero(pattern_ids < stops)
        while len(pending):
            matches = pending
            for i in range(self.length):
                matches = matches[
                    text[positions[matches] + i]
                    == self.words[self.starts[pattern_ids[matches]] + i]
                ]
            matched_ids[matches] = pattern_ids[matches]
            pattern_ids[pending] += 1
            pending = pending[
                (matched_ids[pending] < 0) & (pattern_ids[pending] < stops[pending])
            ]
        return positions[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def _candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        block_size = _block_words(self.length)
        n_windows = len(text) - self.length + 1
        cursors = np.arange(0, n_windows, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hashes(text, cursors + self.length - block_size, block_size)
                & (len(self.shifts) - 1)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)


def _block_words(length: int) -> int:
    return min(BLOCK_WORDS, length // 2 + 1)


def _block_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute a 31-bit hash of the ``size`` words at each start position."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        hashes = (
            hashes + words[starts + offset].astype(np.uint64)
        ) * NGRAM_HASH_MULTIPLIER
    return (hashes >> 33).view(np.int64)


def _bucket_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    block_size = _block_words(length)
    return _block_hashes(
        words, starts + length - block_size, block_size
    ) << 32 | _block_hashes(words, starts, length - block_size)
