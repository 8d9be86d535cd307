"""Executor-side helpers for word shingling, consistent weighted sampling and weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playrank.functions.hashing import splitmix64
from playrank.functions.vectors import ArrowColumn, contiguous, to_numpy
from playrank.llm.arrays import from_binary, lengths_to_offsets, concat_ranges
from playrank.llm.words import Words, ngram_hashes

POOL_BITS = 18
SHINGLES_PER_STEP = 256
VECTOR_TYPE = "struct<shingles: binary, weights: binary, total: double>"


class Shingles(NamedTuple):
    """Shingles per text. Text t has the distinct, sorted ``hashes[bounds[t]:bounds[t + 1]]`` and their ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, size: int) -> "Shingles":
        """Extract ``size``-word shingles, ignoring ASCII case. Shorter or empty texts are padded to one shingle."""
        words = Words.of(pc.ascii_lower(contiguous(texts)))
        padded_bounds = lengths_to_offsets(np.maximum(words.counts, size))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        ngrams = ngram_hashes(padded, size)
        spans = zip(padded_bounds, padded_bounds[1:] - size + 1)
        hashes, counts = zip(
            *(np.unique(ngrams[start:end], return_counts=True) for start, end in spans)
        )
        return cls(
            np.concatenate(hashes),
            np.concatenate(counts),
            lengths_to_offsets(list(map(len, hashes))),
        )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity. Each sample
    needs three random numbers per shingle, which are read from precomputed pools indexed by the shingle's hash.
    """

    def __init__(self, bands: int, band_size: int, seed: int) -> None:
        self._shape = bands, band_size
        rng = np.random.default_rng(seed)
        pool_size = 2**POOL_BITS + bands * band_size
        pools = (
            rng.gamma(2, size=pool_size),
            np.log(rng.gamma(2, size=pool_size)),
            rng.random(pool_size),
        )
        self._pools = [
            np.lib.stride_tricks.sliding_window_view(
                np.float32(pool), bands * band_size
            )
            for pool in pools
        ]

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature. Each minimum represents the selected shingle and its quantized weight."""
        log_weights = np.log(weights).astype(np.float32)[:, None]
        signature = np.float32(np.inf)
        pool_offsets = [
            (shingles >> (POOL_BITS * i) & (2**POOL_BITS - 1)).view(np.int64)
            for i in range(3)
        ]
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            chunk = slice(start, start + SHINGLES_PER_STEP)
            r, log_c, beta = (
                pool[offsets[chunk]] for pool, offsets in zip(self._pools, pool_offsets)
            )
            quantized = np.floor(log_weights[chunk] / r + beta)
            signature = np.minimum(
                signature, (log_c - r * (quantized - beta + 1)).min(axis=0)
            )
        return signature

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Two sets share a key if all their samples in that band match."""
        samples = self.samples(shingles, weights).view(np.uint32)
        indexed_samples = np.arange(len(samples), dtype=np.uint64) << 32 | samples
        return (
            splitmix64(indexed_samples).reshape(self._shape).sum(axis=1).view(np.int64)
        )


class WeightedSets:
    """A column of weighted sets. Only shingles shared by multiple documents are stored; ``totals`` covers them all."""

    def __init__(self, column: ArrowColumn) -> None:
        shingles, weights, totals = contiguous(column).flatten()
        self.shingles, self.bounds = from_binary(shingles, np.uint64)
        self.weights, _ = from_binary(weights, np.float32)
        self.totals = to_numpy(totals)

    @staticmethod
    def column(
        shingles: list[np.ndarray], weights: list[np.ndarray], totals: np.ndarray
    ) -> pa.StructArray:
        """Serialize weighted sets into an Arrow struct array for Spark."""
        packed = (
            pa.array([row.tobytes() for row in field], pa.binary())
            for field in (shingles, weights)
        )
        return pa.StructArray.from_arrays(
            [*packed, totals], ["shingles", "weights", "total"]
        )

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.shingles[row_slice], self.weights[row_slice]


def weighted_overlap(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted intersection size: the sum of the minimum weight of each shared shingle."""
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    return np.minimum(left[1][left_idx], right[1][right_idx]).sum(dtype=np.float64)


def jaccard(
    overlaps: np.ndarray, totals: np.ndarray | float, other_totals: np.ndarray
) -> np.ndarray:
    """Return the weighted Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights."""
    return overlaps / (totals + other_totals - overlaps)
