"""Text quality scoring using weak supervision over heuristic rules.

Hard filters reject a good text for a single anomaly. Instead, each rule votes good or bad or abstains, the
``label_model`` learns the vote weights from the whole corpus, and texts are filtered on their posterior probability of
being good. All text processing uses built-in Spark functions, row by row, without a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from playrank.llm.corpus import let, stored, text_or_empty, split_words
from playrank.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from playrank.runtime import log

REPEAT_WINDOW = 8
# Texts that violate these hard limits are rejected regardless of the votes.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Patterns for the character count signals. None of them matches a-z or a space, which are stripped before counting.
CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_exclamations": "!",
}
SENTENCE_END_PATTERN = r"[.?。](?:\s*$|\n| [\p{Lu}\p{Lo}])"
# Matches all spaces except those that follow a comma or a lowercase or caseless letter and precede such a letter.
IRREGULAR_GAP_PATTERN = (
    r" (?!(?<=[a-z] )[a-z])(?!(?<=[\p{Ll}\p{Lo}\p{M},] )[\p{Ll}\p{Lo}])"
)


class QualityRule(NamedTuple):
    """A labeling function that votes bad if the SQL predicate ``bad`` holds, otherwise good if ``good`` holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote on a text's signals, abstaining if the text has no words."""
        label = when(expr(self.bad), BAD).when(expr(self.good), GOOD)
        return coalesce(when(col("n_words") > 0, label), lit(ABSTAIN))


RULES = (
    QualityRule(
        "symbols", bad="n_symbols > 0.2 * n_words", good="n_symbols < 0.05 * n_words"
    ),
    QualityRule(
        "capitals",
        bad="n_capitals > 0.4 * word_chars",
        good="n_capitals < 0.15 * word_chars",
    ),
    QualityRule(
        "non_letters",
        bad="n_non_letters > 0.25 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    QualityRule("exclamations", bad="n_exclamations > 0.3 * n_words"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"
    ),
    QualityRule(
        "sentences",
        bad="n_sentence_ends < 0.01 * n_words - 1",
        good="n_sentence_ends > 0.03 * n_words",
    ),
    QualityRule(
        "flow",
        bad="n_flowing_gaps < 0.25 * n_words - 1",
        good="n_flowing_gaps > 0.5 * n_words",
    ),
    QualityRule(
        "variety",
        bad="n_distinct_words < 2 * sqrt(n_words) - 2",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
    QualityRule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    QualityRule(
        "repeated_words",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words < 0.05 * n_words",
    ),
)


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_signals`` columns plus ``votes``, ``quality``, ``base_failed`` and ``kept`` per row.

    ``quality`` is the probability that a text is good. A text is kept if its quality is at least ``threshold``, unless
    it is too short or too repetitive (``base_failed``). Null and empty texts have no words and fail that check. Texts
    are never truncated. Each row is counted and scored separately, regardless of its id. Empty input returns no rows.
    Other columns are ignored. The estimated accuracy of each rule is logged.
    """
    with_votes = stored(compute_text_signals(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(with_votes, len(rules))
    for rule, accuracy in zip(rules, model.accuracies):
        log.info("rule %s has an estimated accuracy of %.3f", rule.name, accuracy)
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = with_votes.withColumns(
        {"quality": model.probability(col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the signals available to rules: the ``CHARACTERS`` counts and those listed below.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``: word counts and total word length.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once in the text.
    - ``n_sentence_ends`` and ``n_flowing_gaps``: sentence endings, and spaces within running text.
    """
    text = col("text")

    def pack_counts(**columns: Column) -> Column:
        return struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    def count_words(words: Column) -> Column:
        return pack_counts(
            n_words=size(words),
            n_distinct_words=size(array_distinct(words)),
            word_chars=F.length(concat_ws("", words)),
            n_repeat_words=_count_repeated_words(words),
        )

    def count_lines(lines: Column) -> Column:
        return pack_counts(
            n_lines=size(lines), n_dup_lines=size(lines) - size(array_distinct(lines))
        )

    def count_character_classes(chars: Column) -> Column:
        return pack_counts(
            **{
                name: regexp_count(chars, lit(pattern))
                for name, pattern in CHARACTERS.items()
            }
        )

    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    num_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    signal_groups = {
        "words": let(split_words(text), count_words),
        "lines": let(lines, count_lines),
        "characters": let(regexp_replace(text, "[a-z ]+", ""), count_character_classes),
        "gaps": pack_counts(
            n_sentence_ends=regexp_count(text, lit(SENTENCE_END_PATTERN)),
            n_flowing_gaps=num_spaces - regexp_count(text, lit(IRREGULAR_GAP_PATTERN)),
        ),
    }
    with_signals = docs.select("doc_id", text_or_empty()).withColumns(signal_groups)
    return with_signals.select("doc_id", *(f"{name}.*" for name in signal_groups))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, avoiding a quadratic search."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        lengths = transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW)))
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("window"),
            start.alias("start"),
        )

    num_windows = size(words) - REPEAT_WINDOW + 1
    sorted_windows = sort_array(transform(sequence(lit(1), num_windows), build_window))
    may_repeat = (
        size(
            array_distinct(
                F.slice(_window_hashes(words), 1, greatest(num_windows, lit(0)))
            )
        )
        < num_windows
    )
    return when(
        may_repeat, let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash the window at each word, as a cheap prefilter that avoids building window strings for most texts.

    Each iteration combines the hashes of two adjacent n-grams, doubling the n-gram length.
    """

    def combine_adjacent(hashes: Column, length: int) -> Column:
        next_hashes = F.slice(hashes, length + 1, size(hashes))
        return zip_with(
            hashes,
            next_hashes,
            lambda left, right: shiftleft(left, 3 * length).bitwiseXOR(right),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(
            hashes, lambda prev_hashes: combine_adjacent(prev_hashes, 2**level)
        )
    return hashes
