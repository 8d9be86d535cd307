"""Detect documents that contain benchmark test items, to keep evaluation data from leaking into training data."""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    input_file_name,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from playrank.functions.hashing import hash_bucket
from playrank.functions.vectors import contiguous, to_list_array, to_numpy
from playrank.llm.arrays import (
    MEBIBYTE,
    iter_blocks,
    span_mask,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from playrank.llm.corpus import Corpus, field_ddl, stored
from playrank.llm.words import Words, byte_class
from playrank.llm.wu_manber import Patterns

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_BYTE_CLASS = byte_class(WORD_PATTERN)
# Long items are split into chunks of this many windows before sharding.
WINDOWS_PER_CHUNK = 256


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document if benchmark windows of ``window_words`` words cover at least ``percent`` percent of its words.

    Executors hold about ``shard_words`` words of the benchmark at a time. A larger benchmark takes one pass over the
    documents per shard, with the same result.
    """

    window_words: int = 13
    percent: int = 5
    shard_words: int = 1_000_000

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("A window needs at least one word.")

    def holds(self) -> Column:
        """Return the rule as a predicate over the ``n_hit`` and ``n_words`` columns."""
        return (col("n_hit") > 0) & (
            100 * col("n_hit") >= self.percent * col("n_words")
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Search ``docs`` for every window (word n-gram) of ``items`` (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), their positions as
    ``hit_words``, the sorted matching ``item_ids``, and ``contaminated``. Matching ignores ASCII punctuation and ASCII
    case. An item shorter than a window is treated as a single window.

    Null and empty texts have no words: such documents are clean and such items match nothing. Texts are never
    truncated. Item ids are deduplicated, and items with a null id count as hits but are not listed. Each document is
    evaluated on its own text, regardless of its id. Empty ``docs`` give an empty result, and empty ``items`` leave all
    documents clean. Other columns are ignored.
    """
    corpus = Corpus.of(docs)
    return corpus.per_row(_search_texts(corpus.texts, items, rule))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    return Corpus.of(docs).without(
        lambda texts: _search_texts(texts, items, rule).where("contaminated")
    )


def _search_texts(
    texts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    chunks = stored(_chunk_items(items, rule.window_words))
    num_shards = math.ceil(
        (chunks.agg(F.sum(size("words"))).first()[0] or 1) / rule.shard_words
    )
    loaders = _store_indexes(
        chunks.withColumn("shard", hash_bucket(num_shards, "item_id", "words")),
        num_shards,
        rule,
    )
    item_id_type = chunks.schema["item_id"].dataType.simpleString()
    shard_hits = (_search_shard(texts, loader, item_id_type) for loader in loaders)

    def merge_arrays(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_list(column)))).alias(column)

    hits = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("doc", "n_words")
        .agg(merge_arrays("hit_words"), merge_arrays("item_ids"))
    )
    hit_counts = hits.select(
        "doc",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        "hit_words",
        "item_ids",
    )
    return hit_counts.withColumns(
        {"item_ids": array_compact("item_ids"), "contaminated": rule.holds()}
    )


def _chunk_items(items: DataFrame, window_words: int) -> DataFrame:
    """Split each item's ``words`` into overlapping chunks of bounded length that together contain every window."""
    tokenized = items.select(
        "item_id",
        explode(array(regexp_extract_all("text", lit(WORD_PATTERN), 0))).alias("words"),
    )
    starts = sequence(
        lit(1),
        greatest(size("words") - window_words + 1, lit(1)),
        lit(WINDOWS_PER_CHUNK),
    )
    chunks = transform(
        starts,
        lambda start: F.slice("words", start, WINDOWS_PER_CHUNK + window_words - 1),
    )
    return (
        tokenized.where(size("words") > 0)
        .select("item_id", explode(chunks).alias("words"))
        .distinct()
    )


def _store_indexes(
    stretches: DataFrame, num_shards: int, rule: ContaminationRule
) -> list[Callable[[], tuple]]:
    """Build the shard indexes on executors, write them to shared storage, and return a loader for each."""
    window_words = rule.window_words

    def build_shard_index(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "index": [pickle.dumps(_build_index(shard, window_words))],
            }
        )

    by_shard = stretches.repartitionById(num_shards, "shard").groupBy("shard")
    indexes = stored(
        by_shard.applyInArrow(build_shard_index, "shard int, index binary")
    )
    loaders = [
        partial(_load_index, *row)
        for row in indexes.select("shard", input_file_name()).collect()
    ]
    return loaders or [
        partial(
            _build_index, to_arrow_schema(stretches.schema).empty_table(), window_words
        )
    ]


def _load_index(shard: int, address: str) -> tuple:
    filesystem, path = FileSystem.from_uri(address)
    with pq.ParquetFile(path, filesystem=filesystem) as file:
        table = file.read(use_threads=False)
    return pickle.loads(
        table["index"][table["shard"].to_pylist().index(shard)].as_buffer()
    )


def _search_shard(
    texts: DataFrame, load_index: Callable[[], tuple], item_id_type: str
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = load_index()
        for block in iter_blocks(batches, 4 * MEBIBYTE):
            yield _search_block(block, *index)

    schema = f"{field_ddl(texts, 'doc')}, n_words long, hit_words array<int>, item_ids array<{item_id_type}>"
    return texts.mapInArrow(search_partition, schema)


def _build_index(
    stretches: pa.Table, window_words: int
) -> tuple[pa.Array, pa.Array, list[tuple]]:
    """Return the vocabulary, each chunk's item id, and one pattern table per window length.

    Each table comes with posting lists of the chunks that contain each pattern. Lengths get separate tables because
    the shortest pattern in a table limits the Wu-Manber shift distance.
    """
    word_lists = contiguous(stretches["words"])
    encoded = pc.ascii_lower(word_lists.flatten()).dictionary_encode()
    sizes = to_numpy(pc.list_value_length(word_lists))
    lengths = np.minimum(sizes, window_words)
    offsets = lengths_to_offsets(sizes)[:-1]
    tables = []
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        num_windows = sizes[rows] - length + 1
        patterns, pattern_ids = Patterns.of(
            to_numpy(encoded.indices), concat_ranges(offsets[rows], num_windows), length
        )
        postings = to_list_array(
            np.repeat(rows, num_windows)[np.argsort(pattern_ids)].astype(np.int32),
            np.bincount(pattern_ids),
        )
        tables.append((tuple(patterns), postings))
    return encoded.dictionary, contiguous(stretches["item_id"]), tables


def _search_block(
    block: pa.RecordBatch, vocabulary: pa.Array, item_ids: pa.Array, tables: list[tuple]
) -> pa.RecordBatch:
    words = Words.of(pc.ascii_lower(block["text"]), WORD_BYTE_CLASS)
    token_ids = to_numpy(
        pc.index_in(words.strings(), vocabulary).fill_null(len(vocabulary))
    )
    hit_mask = np.zeros(len(words), bool)
    doc_chunk_pairs = [np.empty(0, np.int64)]
    for pattern_fields, postings in tables:
        patterns = Patterns(*pattern_fields)
        starts, pattern_ids = patterns.search(token_ids)
        doc_rows = words.owners(starts)
        in_bounds = starts + patterns.length <= words.bounds[doc_rows + 1]
        hit_mask |= span_mask(
            starts[in_bounds], starts[in_bounds] + patterns.length, len(words)
        )
        doc_rows, pattern_ids = np.divmod(
            np.unique(doc_rows[in_bounds] * len(postings) + pattern_ids[in_bounds]),
            len(postings),
        )
        chunk_ids = postings.take(pattern_ids)
        doc_rows = doc_rows[to_numpy(pc.list_parent_indices(chunk_ids))]
        doc_chunk_pairs.append(doc_rows * len(item_ids) + to_numpy(chunk_ids.flatten()))

    doc_rows, chunk_ids = np.divmod(
        np.unique(np.concatenate(doc_chunk_pairs)), len(item_ids)
    )
    hit_indices = np.flatnonzero(hit_mask)
    positions = (hit_indices - words.bounds[words.owners(hit_indices)]).astype(np.int32)
    return pa.record_batch(
        {
            "doc": block["doc"],
            "n_words": words.counts,
            "hit_words": to_list_array(positions, segment_sums(hit_mask, words.bounds)),
            "item_ids": to_list_array(
                item_ids.take(chunk_ids), np.bincount(doc_rows, minlength=len(block))
            ),
        }
    )
