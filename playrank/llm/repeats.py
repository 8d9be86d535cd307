"""Exact deduplication of passages that occur earlier in the corpus, using seed-and-extend matching.

1. For each window of ``min_words`` words, select the n-gram with the lowest hash as its *anchor* (winnowing;
   Schleimer, Wilkerson and Aiken, 2003). Identical windows get the same anchor, and adjacent windows usually share one.
2. Treat each later occurrence of an anchor as a *seed* and pair it only with the first occurrence. This keeps the
   number of pairs linear, rather than quadratic, in the number of copies of a passage.
3. Extend seeds word by word in both directions. Only short excerpts of the source document are shuffled for this.
4. A seeded window that differs from the first occurrence may still match another one. Resolve these few windows by
   grouping on their digests, which makes the result exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    floor,
    lit,
    sha2,
    struct,
    unhex,
)

from playrank.functions.vectors import to_list_array, to_numpy
from playrank.llm.arrays import (
    MEBIBYTE,
    iter_blocks,
    span_mask,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from playrank.llm.corpus import Corpus, field_ddl, stored, materialize_result
from playrank.llm.words import Words, ngram_hashes
from playrank.operators.skew import adaptive_skew_join

# Source documents are split into excerpts, each covering the anchors that start in a range of this many words.
EXCERPT_WORDS = 64
DIGEST_BYTES = 16
POSITION_BITS = 32
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for repeat removal. ``min_words`` is the minimum repeat length; ``anchor_words`` only affects cost."""

    min_words: int = 20
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError(
                "An anchor needs at least one word and must fit into the shortest repeat."
            )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of an anchor from the start of its window."""
        return self.min_words - self.anchor_words


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove all words in windows that also occur under a smaller ``doc_id`` or start earlier in the same text.

    Returns each input row with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and the maximal
    ``repeats`` as half-open spans of word positions. Input columns with those names are replaced and all others are
    preserved. Each repeat is removed with its trailing whitespace; the remaining text is preserved byte for byte.

    Null texts have no words and stay null. Texts are never truncated. Null ids sort first, and ties on id are broken
    by text hash. Rows with the same id and text are treated as one document and get the same result.
    Empty input returns no rows.
    """
    corpus = Corpus.of(docs)
    spans = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(corpus.texts, settings)
    )
    rows = corpus.rows.select(
        "doc", "row.text", col("row").withField("text", lit("")).alias("row")
    )
    schema = f"{field_ddl(rows, 'row')}, text string, n_words long, n_removed long, repeats {SPANS_TYPE}"
    # Use a sort-merge join: Spark would broadcast the spans based on file size, but they are far larger in memory.
    deduplicated = (
        adaptive_skew_join(rows, spans.hint("merge"), ["doc"], "left")
        .drop("doc")
        .mapInArrow(_cut, schema)
    )
    result = col("row")
    for name in deduplicated.drop("row").columns:
        result = result.withField(name, col(name))
    return deduplicated.select(result.alias("row")).select("row.*")


def _find_repeated_spans(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the possibly overlapping ``spans`` of repeated words for each ``doc`` that has any."""
    doc_field = field_ddl(texts, "doc")
    seeds = materialize_result(texts.sparkSession, lambda: _find_seeds(texts, settings))
    required_parts = seeds.groupBy(col("source").alias("doc")).agg(
        collect_set("part").alias("parts")
    )
    excerpts = texts.join(required_parts, "doc").mapInArrow(
        partial(_extract_excerpts, settings=settings),
        f"{field_ddl(texts, 'doc', 'source')}, part long, excerpt binary",
    )
    seed = struct("start", "source_start")
    grouped_seeds = seeds.groupBy("doc", "source", "part").agg(
        collect_list(seed).alias("seeds")
    )
    seeds_with_excerpts = adaptive_skew_join(
        grouped_seeds, excerpts, ["source", "part"]
    )
    sources = seeds_with_excerpts.groupBy("doc").agg(
        collect_list(struct("excerpt", "seeds")).alias("sources")
    )
    extended = texts.join(sources, "doc").mapInArrow(
        partial(_extend_matches, settings=settings),
        f"{doc_field}, start long, end long, open_window string",
    )
    candidates = stored(
        extended.withColumn(
            "open_window", unhex(sha2("open_window", 256)).substr(1, DIGEST_BYTES)
        )
    )

    is_unresolved = col("open_window").isNotNull()
    repeated = candidates.where(~is_unresolved).unionByName(
        _find_later_occurrences(candidates.where(is_unresolved), "open_window").drop(
            "first"
        )
    )
    return repeated.groupBy("doc").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _find_seeds(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return repeated anchors with the ``source`` document and ``part`` of their first occurrence."""
    schema = f"{field_ddl(texts, 'doc')}, start long, anchor long"
    return _find_later_occurrences(
        stored(texts.mapInArrow(partial(_extract_anchors, settings=settings), schema)),
        "anchor",
    ).select(
        "doc",
        "start",
        col("first.doc").alias("source"),
        col("first.start").alias("source_start"),
        floor(col("first.start") / EXCERPT_WORDS).alias("part"),
    )


def _find_later_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Return all but the ``first`` occurrence of each ``key``, using partial aggregation to handle hot keys."""
    position = struct("doc", "start")
    first_occurrences = occurrences.groupBy(key).agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    return adaptive_skew_join(
        occurrences, first_occurrences.where("count > 1").drop("count"), [key]
    ).where(position != col("first"))


def _winnow(
    words: Words, settings: RepeatSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window start positions, each window's anchor position, and the hashes of all candidate anchors."""
    hashes = ngram_hashes(words.hashes(), settings.anchor_words)
    window_starts = words.window_starts(settings.min_words)
    # Pack the position into the low bits, so the minimum carries its position and ties go to the earliest one.
    packed = (hashes >> POSITION_BITS << POSITION_BITS).view(np.int64) | np.arange(
        len(hashes)
    )
    rolling_min = packed[: max(len(packed) - settings.reach, 0)].copy()
    for shift in range(1, settings.reach + 1):
        np.minimum(
            rolling_min, packed[shift : shift + len(rolling_min)], out=rolling_min
        )
    return (
        window_starts,
        rolling_min[window_starts] & (2**POSITION_BITS - 1),
        hashes.view(np.int64),
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, 2 * MEBIBYTE):
        words = Words.of(block["text"])
        _, anchor_starts, hashes = _winnow(words, settings)
        anchor_starts = anchor_starts[np.diff(anchor_starts, prepend=-1) > 0]
        doc_indices = words.owners(anchor_starts)
        starts = anchor_starts - words.bounds[doc_indices]
        yield pa.record_batch(
            {
                "doc": block["doc"].take(doc_indices),
                "start": starts,
                "anchor": hashes[anchor_starts],
            }
        )


def _excerpt_starts(parts: np.ndarray, settings: RepeatSettings) -> np.ndarray:
    return np.maximum(parts * EXCERPT_WORDS - settings.reach, 0)


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the requested parts of each text, expanded to cover every window whose anchor starts in the part."""
    for block in iter_blocks(batches, 2 * MEBIBYTE):
        words = Words.of(block["text"])
        doc_indices = to_numpy(pc.list_parent_indices(block["parts"]))
        parts = to_numpy(block["parts"].flatten())
        word_starts = words.bounds[doc_indices] + _excerpt_starts(parts, settings)
        relative_ends = np.minimum(
            (parts + 1) * EXCERPT_WORDS + settings.min_words - 1,
            words.counts[doc_indices],
        )
        byte_spans = zip(
            words.starts[word_starts],
            words.ends[words.bounds[doc_indices] + relative_ends - 1],
        )
        excerpts = pa.array(
            [words.data[start:end].tobytes() for start, end in byte_spans], pa.binary()
        )
        yield pa.record_batch(
            {
                "source": block["doc"].take(doc_indices),
                "part": parts,
                "excerpt": excerpts,
            }
        )


def _extend_matches(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal repeats found by extending seeds, followed by the seeded windows that remain unresolved."""
    window_size = settings.min_words
    for block in iter_blocks(batches, MEBIBYTE // 2):
        words = Words.of(block["text"])
        tokens = words.strings()
        seeds, starts, ends = _extend_seeds(words, tokens, block["sources"], settings)
        meets_min_length = ends - starts >= window_size
        is_confirmed = span_mask(
            starts[meets_min_length],
            ends[meets_min_length] - window_size + 1,
            len(words),
        )
        starts, ends = _mask_to_spans(is_confirmed, words)
        yield _build_span_batch(
            block["doc"],
            words,
            starts,
            ends + window_size - 1,
            pa.nulls(len(starts), pa.string()),
        )

        window_starts, anchor_starts, _ = _winnow(words, settings)
        unresolved_starts = window_starts[
            span_mask(seeds, seeds + 1, len(words))[anchor_starts]
            & ~is_confirmed[window_starts]
        ]
        sizes = np.full(len(unresolved_starts), window_size)
        window_texts = pc.binary_join(
            to_list_array(tokens.take(concat_ranges(unresolved_starts, sizes)), sizes),
            " ",
        )
        yield _build_span_batch(
            block["doc"],
            words,
            unresolved_starts,
            unresolved_starts + window_size,
            window_texts,
        )


def _extend_seeds(
    words: Words, tokens: pa.Array, sources: pa.ListArray, settings: RepeatSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's position in ``words`` and the start and end of its match with the source excerpt.

    Extension is limited to the seed's own windows. Subsequent seeds cover the rest of a longer repeat.
    """
    excerpts, seed_lists = sources.flatten().flatten()
    source_words = Words.of(excerpts)
    start, source_start = map(to_numpy, seed_lists.flatten().flatten())
    excerpt_indices = to_numpy(pc.list_parent_indices(seed_lists))
    doc_indices = to_numpy(pc.list_parent_indices(sources))[excerpt_indices]
    source_start = source_start - _excerpt_starts(
        source_start // EXCERPT_WORDS, settings
    )

    codes = to_numpy(
        pa.concat_arrays([tokens, source_words.strings()]).dictionary_encode().indices
    )
    seed_pos = words.bounds[doc_indices] + start
    source_pos = len(words) + source_words.bounds[excerpt_indices] + source_start
    remaining_words = np.minimum(
        words.counts[doc_indices] - start,
        source_words.counts[excerpt_indices] - source_start,
    )
    forward_lengths = _match_lengths(
        codes, seed_pos, source_pos, 1, np.minimum(remaining_words, settings.min_words)
    )
    backward_lengths = _match_lengths(
        codes,
        seed_pos - 1,
        source_pos - 1,
        -1,
        np.minimum(np.minimum(start, source_start), settings.reach),
    )
    return seed_pos, seed_pos - backward_lengths, seed_pos + forward_lengths


def _match_lengths(
    codes: np.ndarray,
    seed_pos: np.ndarray,
    source_pos: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in direction ``step``, up to ``max_lengths``."""
    lengths = np.zeros(len(seed_pos), np.int64)
    active = np.arange(len(seed_pos))
    for offset in range(max_lengths.max(initial=0)):
        active = active[max_lengths[active] > offset]
        active = active[
            codes[seed_pos[active] + step * offset]
            == codes[source_pos[active] + step * offset]
        ]
        lengths[active] += 1
    return lengths


def _mask_to_spans(mask: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Convert a boolean word mask to span starts and ends, splitting spans at document boundaries."""
    is_boundary = np.diff(mask, prepend=False, append=False)
    is_boundary[words.bounds] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def _build_span_batch(
    docs: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    window_texts: pa.Array,
) -> pa.RecordBatch:
    doc_indices = words.owners(starts)
    doc_offsets = words.bounds[doc_indices]
    spans = {"start": starts - doc_offsets, "end": ends - doc_offsets}
    return pa.record_batch(
        {"doc": docs.take(doc_indices), **spans, "open_window": window_texts}
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, 2 * MEBIBYTE):
        words = Words.of(block["text"])
        doc_offsets = np.repeat(
            words.bounds[:-1],
            to_numpy(pc.list_value_length(block["spans"]).fill_null(0)),
        )
        is_removed = span_mask(
            *(
                to_numpy(endpoint) + doc_offsets
                for endpoint in block["spans"].flatten().flatten()
            ),
            len(words),
        )
        starts, ends = _mask_to_spans(is_removed, words)
        doc_indices = words.owners(starts)
        span_counts = np.bincount(doc_indices, minlength=len(block))

        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.offsets[doc_indices + 1] - 1,
        )
        byte_spans = (
            np.column_stack([words.starts[starts], byte_ends])
            - words.offsets[doc_indices, None]
        )
        texts, span_offsets = block["text"].cast(
            pa.binary()
        ).to_pylist(), lengths_to_offsets(span_counts)
        for row in np.flatnonzero(span_counts):
            boundaries = [
                0,
                *byte_spans[span_offsets[row] : span_offsets[row + 1]].ravel(),
                len(texts[row]),
            ]
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )

        spans = pa.StructArray.from_arrays(
            [endpoint - words.bounds[doc_indices] for endpoint in (starts, ends)],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "row": block["row"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.bounds),
                "repeats": to_list_array(spans, span_counts),
            }
        )
