"""Vectorized word tokenization and hashing for blocks of texts, using flat arrays."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playrank.functions.hashing import splitmix64
from playrank.functions.vectors import ArrowColumn, positions_in_runs
from playrank.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from playrank.llm.corpus import WORD_PATTERN

# An odd multiplier with well-mixed bits, from Knuth's 64-bit linear congruential generator.
NGRAM_HASH_MULTIPLIER = np.uint64(6364136223846793005)


def byte_class(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern.encode(), bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(WORD_PATTERN)


def is_in_class(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(class_table), bool)


def concat_texts(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by a space, and their offsets. Nulls are treated as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    return from_binary(
        pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
    )


@dataclass(frozen=True)
class Words:
    """A block of tokenized texts.

    Word i is ``data[starts[i]:ends[i]]``. Text t starts at byte ``offsets[t]`` and at word ``bounds[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, class_table: bytes = NON_SPACE) -> "Words":
        """Tokenize ``texts`` into runs of bytes that belong to the given ``byte_class``."""
        data, offsets = concat_texts(texts)
        return cls.where(data, offsets, is_in_class(data, class_table))

    @classmethod
    def where(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Tokenize ``data`` into runs of bytes where ``word_mask`` is true."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        return cls(
            data, offsets, starts, edges[1::2].copy(), np.searchsorted(starts, offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word sliding window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            to_binary(self.data, edges)
            .take(np.arange(0, 2 * len(self), 2))
            .view(pa.string())
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * positions_in_runs(n_chunks)
    bytes_left = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(bytes_left, 8))
    return np.add.reduceat(
        splitmix64(chunks + bytes_left * NGRAM_HASH_MULTIPLIER),
        lengths_to_offsets(n_chunks)[:-1],
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` consecutive values. The result is indexed by window start."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, size):
        ngrams *= NGRAM_HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return splitmix64(ngrams)
