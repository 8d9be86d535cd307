"""Test seed-and-extend passage deduplication against a brute-force sliding-window scan."""

import random

import pytest

from playrank.llm import jobs
from playrank.llm.repeats import RepeatSettings, remove_repeats
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents,
    odd_rows,
    generate_text,
    run_statement,
)
from tests.support import assert_same_rows, to_sorted_rows


def run_remove_repeats(spark, rows, settings=RepeatSettings()):
    return remove_repeats(make_documents(spark, rows), settings)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.repeated_passages(spark, medium_dir),
        run_statement(medium_dir, "repeated_passages"),
    )


@pytest.mark.parametrize(
    "settings", [RepeatSettings(), RepeatSettings(9, 2), RepeatSettings(1, 1)]
)
def test_overlapping_repeats_match_brute_force(cramped, settings):
    """With a two-word vocabulary, an anchor's first occurrence is almost never the correct match to extend."""
    rng = random.Random(1)
    texts = [
        generate_text(seed, rng.randrange(400), vocabulary=2) for seed in range(60)
    ]
    texts += [
        " ".join(rng.choice(texts).split()[rng.randrange(50) :][: rng.randrange(99)])
        for _ in range(40)
    ]
    actual = (
        run_remove_repeats(cramped, enumerate(texts), settings)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, removed_positions in zip(
        actual,
        texts,
        brute_force.find_repeated_positions(texts, settings.min_words),
        strict=True,
    ):
        assert row.text.split() == [
            word
            for position, word in enumerate(text.split())
            if position not in removed_positions
        ]
        assert {
            position for start, end in row.repeats for position in range(start, end)
        } == removed_positions
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.repeats, row.repeats[1:])
        )
        assert (row.n_words, row.n_removed) == (
            len(text.split()),
            len(removed_positions),
        )


def test_applies_exact_min_words_threshold_and_preserves_remaining_whitespace(spark):
    at_threshold = generate_text(1, 20)
    below_threshold = generate_text(2, 19)
    shared_passage = generate_text(3, 60)
    rows = [
        (1, f"{at_threshold} and {below_threshold}"),
        (
            2,
            f"Título\n\n{at_threshold.replace(' ', chr(9))}\n  end. {below_threshold}\n",
        ),
    ]
    rows += [
        (doc_id, f"own{doc_id} {shared_passage} own{doc_id}")
        for doc_id in range(10, 2_000)
    ]
    actual = to_sorted_rows(run_remove_repeats(spark, rows).select("doc_id", "text"))
    assert actual[:3] == [rows[0], (2, f"Título\n\nend. {below_threshold}\n"), rows[2]]
    assert actual[3:] == [
        (doc_id, f"own{doc_id} own{doc_id}") for doc_id in range(11, 2_000)
    ]


def test_preserves_extra_columns_for_edge_case_rows(spark):
    rows = [*odd_rows(), (200, generate_text(1, 60_000)), (201, generate_text(5, 60))]
    actual = run_remove_repeats(spark, rows).toArrow()
    changed_texts = {11: "again ", 200: "", 201: ""}
    assert_same_rows(
        actual.select(["doc_id", "text"]),
        [(doc_id, changed_texts.get(doc_id, text)) for doc_id, text in rows],
    )
    assert all(
        set(actual[name].to_pylist()) == {"extra"}
        for name in CONFLICTING_COLUMNS
        if name != "n_words"
    )


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(spark, []).isEmpty()


def test_rejects_min_words_below_anchor_length():
    with pytest.raises(ValueError, match="anchor"):
        RepeatSettings(min_words=5)
