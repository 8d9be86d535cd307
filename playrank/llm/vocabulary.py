"""Corpus term counts and selection of the frequent terms to broadcast to executors.

Term frequencies are heavily skewed. Operators therefore look up a bounded number of frequent terms map-side and join
only the remaining terms, which keeps hot keys out of the join.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from playrank.functions.vectors import ArrowColumn, contiguous, run_starts, to_numpy
from playrank.llm.arrays import MEBIBYTE, iter_blocks, from_binary
from playrank.llm.corpus import stored
from playrank.llm.words import span_hashes

# Number of partial counts a task buffers before merging and flushing them.
MAX_BUFFERED_COUNTS = 1_500_000
LEVELS_PER_DOUBLING = 16
DIRECTORY_BITS = 21
TERMS_PER_STEP = 2**16


class TermIndex(NamedTuple):
    """Hash index over distinct, non-empty ``terms``, with sorted ``hashes`` and their corresponding ``rows``.

    Unlike Arrow's built-in lookup, it is built once and reused read-only. ``directory`` maps each hash prefix to its
    start offset in ``hashes``.
    """

    terms: pa.Array
    hashes: np.ndarray
    rows: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, terms: ArrowColumn) -> "TermIndex":
        """Build the index, appending the maximum hash value as a sentinel that terminates every lookup."""
        chunks = (
            terms.slice(start, TERMS_PER_STEP)
            for start in range(0, len(terms) + 1, TERMS_PER_STEP)
        )
        hashes = np.concatenate(list(map(_hash_strings, chunks)))
        rows = np.argsort(hashes).astype(np.int32)
        directory = np.searchsorted(
            hashes[rows], np.arange(0, 2**32, 2 ** (32 - DIRECTORY_BITS), np.uint32)
        )
        with_sentinel = np.append(hashes[rows], ~np.uint32(0)), np.append(
            rows, np.int32(0)
        )
        return cls(contiguous(terms), *with_sentinel, directory.astype(np.int32))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's row in ``terms``, or -1 if absent. Strings are compared to rule out hash collisions."""
        hashes = _hash_strings(strings)
        term_ids = np.full(len(strings), -1, np.int32)
        pending = np.arange(len(strings))
        slots = self.directory.take(hashes >> 32 - DIRECTORY_BITS).astype(np.int64)
        while len(pending) and len(self.terms):
            slot_hashes = self.hashes.take(slots)
            hash_matches = np.flatnonzero(slot_hashes == hashes)
            rows = self.rows.take(slots[hash_matches])
            is_equal = to_numpy(
                pc.equal(self.terms.take(rows), strings.take(pending[hash_matches]))
            )
            term_ids[pending[hash_matches]] = np.where(is_equal, rows, -1)
            unresolved = np.flatnonzero(
                (slot_hashes <= hashes)
                & (slots < len(self.terms))
                & (term_ids[pending] < 0)
            )
            pending = pending[unresolved]
            hashes = hashes[unresolved]
            slots = slots[unresolved] + 1
        return term_ids


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = from_binary(strings)
    return span_hashes(data, offsets[:-1], offsets[1:]).astype(np.uint32)


def count_terms(
    texts: DataFrame, tokenize: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return the ``count`` of each ``term`` that ``tokenize`` extracts from blocks of the ``text`` column."""

    def count_block(block: pa.Array) -> Iterator[pa.Table]:
        yield pa.table(pc.value_counts(tokenize(block)).flatten(), ["term", "count"])

    return aggregate_term_counts(texts, count_block, "string")


def aggregate_term_counts(
    texts: DataFrame,
    count_block: Callable[[pa.Array], Iterable[pa.Table]],
    term_type: str,
) -> DataFrame:
    """Sum and materialize the (``term``, ``count``) tables that ``count_block`` produces for blocks of ``text``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for block in iter_blocks(batches, 4 * MEBIBYTE):
            for block_counts in filter(len, count_block(block["text"])):
                buffer.append(block_counts)
                if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                    yield _merge_counts(buffer)
                    buffer = []
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, f"term {term_type}, count long"
    )
    # Counts are already combined map-side. Repartition first to avoid a redundant pre-shuffle aggregation.
    return stored(
        partial_counts.repartition("term")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )


def _merge_counts(parts: list[pa.Table]) -> pa.RecordBatch:
    """Sum partial counts by term. Integer terms arrive in sorted runs, so merging them is faster than hashing."""
    terms, counts = map(contiguous, pa.concat_tables(parts).columns)
    if pa.types.is_integer(terms.type):
        order = np.argsort(to_numpy(terms), kind="stable")
        starts = run_starts(to_numpy(terms)[order])
        totals = np.add.reduceat(to_numpy(counts)[order], starts)
        return pa.record_batch({"term": terms.take(order[starts]), "count": totals})
    encoded = terms.dictionary_encode()
    return pa.record_batch(
        {
            "term": encoded.dictionary,
            "count": np.bincount(encoded.indices, counts).astype(np.int64),
        }
    )


def find_frequency_cutoff(counts: DataFrame, max_terms: int) -> int:
    """Return a count exceeded by at most ``max_terms`` terms, using a log-scale histogram of up to about 1,000 rows."""
    bucket = floor(log2("count") * LEVELS_PER_DOUBLING)
    histogram = counts.groupBy(bucket).agg(
        F.max("count").alias("highest"), count("*").alias("terms")
    )
    for max_count, n_terms in sorted(
        histogram.select("highest", "terms").collect(), reverse=True
    ):
        max_terms -= n_terms
        if max_terms < 0:
            return max_count
    return 0
