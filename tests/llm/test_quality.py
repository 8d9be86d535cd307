"""Test text signals against plain Python, the label model on simulated votes, and predictions against held-out labels."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from playrank.llm import jobs
from playrank.llm.label_model import fit_label_model
from playrank.llm.quality import RULES, score_quality, compute_text_signals
from playrank.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.samples import make_documents, odd_rows, generate_text, read_stored_rows
from tests.support import assert_same_rows, get_executed_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_edge_case_counts_and_base_filters_match_brute_force(spark):
    rows = odd_rows() + [
        (200 + size, generate_text(size, size, vocabulary=2) + " <#>")
        for size in range(0, 90, 3)
    ]
    rows += [
        (300, "a " * 8),
        (301, "a " * 9),
        (302, f"{generate_text(1, 30_000)} {generate_text(1, 30_000)}"),
    ]
    rows += [
        (
            303 + extra_words,
            f"{generate_text(1, 9)} {generate_text(2, 41 + extra_words)} {generate_text(1, 9)}",
        )
        for extra_words in (0, 1)
    ]
    counts = [(doc_id, *brute_force.compute_text_counts(text)) for doc_id, text in rows]
    scored_df = score_quality(make_documents(spark, rows))
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert scored_df.where(
        "kept IS NULL OR base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_text_signals_use_no_python_udfs_or_shuffle(spark, small_dir):
    plan = get_executed_plan(
        compute_text_signals(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_label_model_recovers_accuracies_and_beats_majority_vote(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.97, 0.9, 0.6, 0.6, 0.55])
    labels = rng.choice([-1, 1], (20_000, 1), p=[0.3, 0.7])
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    votes_df = create_literal_df(
        spark,
        zip(votes.tolist(), (labels[:, 0] > 0).tolist()),
        "votes array<int>, good boolean",
    )
    model = fit_label_model(votes_df, voters=5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03) and model.shares[
        1
    ] == pytest.approx(0.7, abs=0.03)
    model_accuracy = (
        votes_df.where((model.probability(col("votes")) >= 0.5) == col("good")).count()
        / 20_000
    )
    assert (
        model_accuracy > np.mean((votes.sum(axis=1) >= 0) == (labels[:, 0] > 0)) + 0.05
    )


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = jobs.quality_verdicts(spark, medium_dir).where("NOT base_failed").collect()
    is_good, is_kept = np.array(
        [(labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels], bool
    ).T
    assert is_kept[is_good].mean() > 0.99 and is_kept[~is_good].mean() < 0.05


def test_single_negative_vote_can_be_outweighed(spark, medium_dir):
    noisy_rule = RULES[0]._replace(name="picky", bad="n_words % 2 = 0", good="true")
    scored_df = score_quality(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), [*RULES, noisy_rule]
    )
    flagged_df = scored_df.where("n_words % 2 = 0 AND NOT base_failed")
    assert flagged_df.where("kept").count() > 0.8 * flagged_df.count()


def test_handles_empty_input_and_rejects_too_many_rules(spark):
    assert score_quality(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="voters"):
        score_quality(make_documents(spark, []), RULES * 2)
