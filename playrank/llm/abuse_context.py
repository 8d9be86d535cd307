"""Detect abusive terms and use the surrounding context to distinguish direct use from quotation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playrank.functions.vectors import to_numpy
from playrank.llm.arrays import from_binary, to_binary
from playrank.llm.words import Words, byte_class, concat_texts, is_in_class

LETTERS = byte_class(r"[0-9A-Za-z\x80-\xFF]")
MASKS = byte_class("[*@$!]")
QUOTES = byte_class("[\"']")
# Map leetspeak characters used to evade filters back to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
# Cue words for reported speech or discussion of a term, and for directly addressing the reader.
REPORTING_WORDS = (
    "said",
    "says",
    "wrote",
    "writes",
    "called",
    "calling",
    "quote",
    "quoted",
    "word",
    "words",
    "term",
    "slur",
    "insult",
    "sagte",
    "schrieb",
    "nannte",
    "wort",
    "écrit",
    "traité",
    "mot",
    "dijo",
    "escribió",
    "llamó",
    "palabra",
)
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yours",
    "yourself",
    "dich",
    "dein",
    "bist",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)

# Maximum distance, in words, from a term to a quotation mark, a reporting word and a second-person word.
QUOTE_REACH = 30
REPORT_REACH = 4
ADDRESS_REACH = 3
QUOTED_FACTOR, ADDRESSED_FACTOR = 0.1, 2.0
# Size, in words, of the sliding window over which abuse scores are summed.
PASSAGE_WORDS = 100
FEATURES = ("worst_passage", "abuse", "density", "quoted")


class Reading(NamedTuple):
    """A batch of tokenized texts. ``forms[codes[i]]`` is word i after lowercasing and leetspeak normalization."""

    words: Words
    codes: np.ndarray
    forms: pa.Array
    quote_marks: np.ndarray
    opens_quote: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        """Tokenize on whitespace and punctuation. A masking symbol between two letters stays part of the word."""
        for marks, replacement in (
            ("[“”„«»]", '"'),
            ("[‘’]", "'"),
            (r"[^\x00-\x7F\pL\pN\pM]", " "),
        ):
            texts = pc.replace_substring_regex(texts, marks, replacement)
        data, offsets = concat_texts(texts)
        is_letter = is_in_class(data, LETTERS)
        after_letter = np.roll(is_letter, 1)
        before_letter = np.roll(is_letter, -1)
        between_letters = after_letter & before_letter
        words = Words.where(
            data, offsets, is_letter | between_letters & is_in_class(data, MASKS)
        )
        marks = np.flatnonzero(is_in_class(data, QUOTES) & ~between_letters)

        encoded_words = words.strings().dictionary_encode()
        lowercase_bytes, vocab_offsets = from_binary(
            pc.utf8_lower(encoded_words.dictionary)
        )
        normalized_bytes = np.frombuffer(
            lowercase_bytes.tobytes().translate(LEETSPEAK_TABLE), np.uint8
        )
        forms = (
            to_binary(normalized_bytes, vocab_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        return cls(
            words,
            to_numpy(forms.indices.take(encoded_words.indices)),
            forms.dictionary,
            marks,
            before_letter[marks],
        )

    def judge(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given a weight per word form, return matched word indices, their quoted flags and per-text ``FEATURES``."""
        hits = np.flatnonzero((weights > 0)[self.codes])
        text_idx = self.words.owners(hits)
        num_texts = len(self.words.counts)
        is_quoted = self._between_quotes(hits, text_idx) | self._near(
            REPORTING_WORDS, hits, text_idx, REPORT_REACH, 0
        )
        is_direct_address = self._near(
            SECOND_PERSON_WORDS, hits, text_idx, ADDRESS_REACH, ADDRESS_REACH
        )
        weights = weights[self.codes[hits]]
        scores = weights * np.select(
            [is_quoted, is_direct_address], [QUOTED_FACTOR, ADDRESSED_FACTOR], 1.0
        )

        passage_ends = np.searchsorted(
            hits, np.minimum(hits + PASSAGE_WORDS, self.words.bounds[text_idx + 1])
        )
        passage_scores = np.add.reduceat(
            np.append(scores, 0),
            np.column_stack([np.arange(len(hits)), passage_ends]).ravel(),
        )
        max_passage_scores = np.zeros(num_texts)
        total_scores = np.bincount(text_idx, scores, num_texts)
        np.maximum.at(max_passage_scores, text_idx, passage_scores[::2])
        density = total_scores * PASSAGE_WORDS / (self.words.counts + PASSAGE_WORDS / 4)
        quoted_weights = np.bincount(text_idx, weights * is_quoted, num_texts)
        return (
            hits,
            is_quoted,
            np.log1p(
                np.column_stack(
                    [max_passage_scores, total_scores, density, quoted_weights]
                )
            ),
        )

    def _between_quotes(self, hits: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Check whether the quote marks before and after each hit open and close a quotation within ``QUOTE_REACH``."""
        words = self.words
        marks = np.concatenate([[-1], self.quote_marks, [len(words.data)]])
        is_opening = np.concatenate([[False], self.opens_quote, [True]])
        next_idx = np.searchsorted(marks, words.starts[hits])
        in_same_text = (marks[next_idx - 1] >= words.offsets[text_idx]) & (
            marks[next_idx] < words.offsets[text_idx + 1]
        )
        distances = np.abs(
            np.searchsorted(words.starts, marks[[next_idx - 1, next_idx]]) - hits
        )
        return (
            is_opening[next_idx - 1]
            & ~is_opening[next_idx]
            & in_same_text
            & (distances <= QUOTE_REACH).all(axis=0)
        )

    def _near(
        self,
        cues: tuple[str, ...],
        hits: np.ndarray,
        text_idx: np.ndarray,
        before: int,
        after: int,
    ) -> np.ndarray:
        cue_positions = np.flatnonzero(
            to_numpy(pc.is_in(self.forms, pa.array(cues)))[self.codes]
        )
        window_starts = np.maximum(hits - before, self.words.bounds[text_idx])
        window_ends = np.minimum(hits + after + 1, self.words.bounds[text_idx + 1])
        return np.searchsorted(cue_positions, window_starts) < np.searchsorted(
            cue_positions, window_ends
        )
