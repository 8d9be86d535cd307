"""Token counts per field or section that sum to the token count of the whole document.

Encoding sections separately gives a different total from what a model sees, because tokens merge across boundaries.
Instead, each document is encoded once, its token spans are joined to its section spans, and an allocation rule assigns
the tokens that cross a boundary.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    greatest,
    lit,
    split,
    struct,
    transform,
)

from playrank.functions.vectors import positions_in_runs, run_starts, to_numpy
from playrank.llm.arrays import MEBIBYTE, iter_blocks, lengths_to_offsets, concat_ranges
from playrank.llm.corpus import field_ddl, text_or_empty

ALLOCATION_RULES = ("first", "majority", "proportional")
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern of the default vocabulary, applied before the BPE merges.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a very long whitespace run, excluding the last character if a word follows. The encoder's regex engine
# overflows its stack on such runs.
_LONG_WHITESPACE_RE = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{100000,})(?![\S\x1c-\x1f])"
)


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary: a file of base64 tokens with their ranks, and a pre-tokenization pattern.

    The file is read on the driver and defaults to one in ``TOKENIZER_DIR``.
    """

    ranks_file: str | None = None
    pattern: str = DEFAULT_PATTERN

    def ranks(self) -> dict[bytes, int]:
        """Load the mapping from token bytes to token id."""
        path = (
            Path(self.ranks_file)
            if self.ranks_file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }


def sentence_sections(text_col: str = "text") -> Column:
    """Split a text into sections that end after a newline, or after sentence-ending punctuation and a space."""
    sentences = F.filter(
        split(text_col, r"(?<=[.!?] |\n)"), lambda sentence: sentence != ""
    )
    return transform(
        sentences, lambda sentence: _make_section(lit("sentence"), F.length(sentence))
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and its sections. Separators belong to the preceding field; nulls count as empty."""
    parts = [coalesce(field, lit("")) for field in fields]
    parts = [concat(part, lit(separator)) for part in parts[:-1]] + parts[-1:]
    return concat(*parts), array(
        *(
            _make_section(lit(field), F.length(part))
            for field, part in zip(fields, parts)
        )
    )


def count_tokens_by_section(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    vocabulary: ByteVocabulary = ByteVocabulary(),
) -> DataFrame:
    """Count tokens per section without a shuffle. ``sections`` gives each one's ``name`` and ``length`` in characters.

    A token that spans several sections is allocated to the ``first`` one, to the one with the ``majority`` of its
    characters (the first on a tie), or to all of them in ``proportional`` shares. Returns one row per input row and
    section: ``doc_id``, zero-based ``section_no``, ``section``, ``start``, ``end``, ``n_tokens``, ``n_crossing``
    (tokens only partly inside the section) and ``doc_tokens``, the sum of the document's ``n_tokens``.

    Sections are contiguous and clipped to the end of the text; a null or negative length is treated as 0. Any remaining
    text becomes a trailing unnamed section, as does a document without sections. Null text is treated as empty, and
    long texts are never truncated. Rows are processed independently, regardless of id. Empty input returns no rows.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {ALLOCATION_RULES}, not {rule!r}.")
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks())
    pattern = vocabulary.pattern
    remainder = array(_make_section(lit(None), lit(np.iinfo(np.int32).max)))
    normalized = transform(
        sections, lambda section: _make_section(section["name"], section["length"])
    )
    df = docs.select(
        "doc_id",
        text_or_empty(),
        coalesce(concat(normalized, remainder), remainder).alias("sections"),
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _SpanEncoder(ranks.value, pattern)
        for block in iter_blocks(batches, MEBIBYTE):
            yield _count_block(block, encoder, rule)

    counts_ddl = "n_tokens double, n_crossing long, doc_tokens long"
    section_ddl = "section_no long, section string, start long, end long"
    return df.mapInArrow(
        count_tokens, f"{field_ddl(df, 'doc_id')}, {section_ddl}, {counts_ddl}"
    )


def _make_section(name: Column, length: Column) -> Column:
    return struct(
        name.cast("string").alias("name"),
        greatest(length.cast("long"), lit(0)).alias("length"),
    )


class _SpanEncoder:
    """Encodes texts and maps tokens to character spans. A token covers a character if it has any of its bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._encoding = tiktoken.Encoding(
            "words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        byte_lengths = np.fromiter(map(len, ranks), np.int64)
        is_char_start = np.frombuffer(b"".join(ranks), np.uint8) & 0xC0 != 0x80
        ids = np.fromiter(ranks.values(), np.int64)
        offsets = lengths_to_offsets(byte_lengths)[:-1]
        self._opened, self._continues = np.zeros((2, ids.max() + 1), np.int64)
        self._opened[ids], self._continues[ids] = (
            np.add.reduceat(is_char_start, offsets, dtype=np.int64),
            ~is_char_start[offsets],
        )

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end character offsets into the concatenated texts, and the token count per text."""
        encoded = list(map(self._encode, texts))
        ids = np.concatenate(encoded)
        ends = np.cumsum(self._opened[ids])
        return (
            ends - (self._opened + self._continues)[ids],
            ends,
            np.array(list(map(len, encoded))),
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            whitespace_encoding = tiktoken.Encoding(
                "gaps", pat_str=r"\s+", mergeable_ranks=self._ranks, special_tokens={}
            )
            parts = enumerate(_LONG_WHITESPACE_RE.split(text))
            encoded = [
                (whitespace_encoding if i % 2 else self._encoding).encode_to_numpy(part)
                for i, part in parts
            ]
            return np.concatenate(encoded)


def _count_block(
    block: pa.RecordBatch, encoder: _SpanEncoder, rule: str
) -> pa.RecordBatch:
    texts = [
        text.decode(errors="replace")
        for text in block["text"].cast(pa.binary()).to_pylist()
    ]
    text_lengths = np.array(list(map(len, texts)))
    section_counts = to_numpy(pc.list_value_length(block["sections"]))
    names, lengths = block["sections"].flatten().flatten()
    doc_indexes = np.repeat(np.arange(len(texts)), section_counts)
    section_nos = positions_in_runs(section_counts)
    offsets = lengths_to_offsets(
        np.minimum(to_numpy(lengths), text_lengths[doc_indexes])
    )
    doc_starts = offsets[np.arange(len(doc_indexes)) - section_nos]
    starts, ends = (
        np.minimum(offset - doc_starts, text_lengths[doc_indexes])
        for offset in (offsets[:-1], offsets[1:])
    )

    token_starts, token_ends, doc_tokens = encoder.spans(texts)
    n_tokens, n_crossing = _allocate_tokens(
        token_starts, token_ends, lengths_to_offsets(ends - starts), rule
    )
    columns = {
        "doc_id": block["doc_id"].take(doc_indexes),
        "section_no": section_nos,
        "section": names,
        "start": starts,
    }
    columns |= {
        "end": ends,
        "n_tokens": n_tokens,
        "n_crossing": n_crossing,
        "doc_tokens": doc_tokens[doc_indexes],
    }
    return pa.record_batch(columns).filter(
        (section_nos < section_counts[doc_indexes] - 1)
        | (section_nos == 0)
        | (starts < ends)
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to the sections delimited by ``offsets``. Return token and crossing-token counts per section."""
    n_sections = len(offsets) - 1
    char_to_section = np.repeat(np.arange(n_sections), np.diff(offsets))
    first = char_to_section[starts]
    last = char_to_section[ends - 1]
    counts = np.bincount(first[first == last], minlength=n_sections).astype(float)
    crossing = np.flatnonzero(first < last)
    if not len(crossing):
        return counts, np.zeros(n_sections, np.int64)

    sections_spanned = last[crossing] - first[crossing] + 1
    token = np.repeat(crossing, sections_spanned)
    section = concat_ranges(first[crossing], sections_spanned)
    overlap = np.minimum(ends[token], offsets[section + 1]) - np.maximum(
        starts[token], offsets[section]
    )
    if rule == "proportional":
        shares = overlap / (ends - starts)[token]
    else:
        order = (
            np.lexsort((-overlap, token))
            if rule == "majority"
            else np.arange(len(token))
        )
        shares = np.bincount(order[run_starts(token)], minlength=len(token))
    return counts + np.bincount(section, shares, n_sections), np.bincount(
        section[overlap > 0], minlength=n_sections
    )
