"""Test Wu-Manber search and benchmark decontamination against a brute-force scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.llm import jobs
from playrank.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from playrank.llm.wu_manber import Patterns
from playrank.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents,
    odd_rows,
    generate_text,
    run_statement,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def make_benchmark(spark, items):
    return add_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 999),
    length=st.integers(1, 13),
    letters=st.integers(1, 5),
    size=st.integers(0, 900),
)
def test_wu_manber_finds_all_occurrences(seed, length, letters, size):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, letters, size, np.int32)
    words = np.concatenate([text[250:280], rng.integers(0, letters, 20, np.int32)])
    patterns, pattern_ids = Patterns.of(
        words, np.arange(len(words) - length + 1), length
    )
    id_by_ngram = dict(zip(brute_force.ngrams(words.tolist(), length), pattern_ids))
    windows = enumerate(brute_force.ngrams(text.tolist(), length))
    assert sorted(zip(*patterns.search(text))) == [
        (start, id_by_ngram[ngram]) for start, ngram in windows if ngram in id_by_ngram
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_statement(medium_dir, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, medium_dir), expected)


@pytest.mark.parametrize("shard_words", [10**6, 250])
def test_edge_case_documents_and_items_match_brute_force(spark, shard_words):
    long_item = generate_text(7, 700)
    split_item = generate_text(8, 14).split()
    items = [
        (1, long_item),
        (1, "Two spaced"),
        (2, "one"),
        (10, "one"),
        (3, None),
        (4, "?!"),
        (5, "école"),
    ]
    items += [(None, "again " * 13), (6, " ".join(split_item)), (2, "one")]
    rows = [
        *odd_rows(),
        (200, " ".join(split_item[:7])),
        (201, " ".join(split_item[7:])),
    ]
    rows += [
        (202, ", ".join(long_item.upper().split()[250:275])),
        (203, f"{generate_text(9, 600)} {generate_text(7, 13)}"),
    ]
    expected = []
    for doc_id, text in rows:
        num_words, hit_positions, item_ids = brute_force.measure_contamination(
            text, items, 13
        )
        expected.append(
            (
                doc_id,
                num_words,
                len(hit_positions),
                hit_positions,
                item_ids,
                0 < num_words <= 20 * len(hit_positions),
            )
        )
    rule = ContaminationRule(shard_words=shard_words)
    assert_same_rows(
        find_contamination(
            make_documents(spark, rows), make_benchmark(spark, items), rule
        ),
        expected,
    )


def test_drops_documents_at_five_percent_contamination(spark):
    item = generate_text(1, 13)
    docs_df = make_documents(
        spark,
        [
            (1, f"{item} {generate_text(2, 247)}"),
            (2, f"{item} {generate_text(2, 248)}"),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(1, item)])).drop(
        "text"
    )
    assert to_sorted_rows(clean_df) == [(2, *["extra"] * len(CONFLICTING_COLUMNS))]


def test_benchmark_words_are_not_collected_to_driver(spark, monkeypatch):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(6)]
    docs_df = make_documents(spark, items)
    collected_columns = []

    def spy_on(action):
        return lambda df: collected_columns.extend(df.columns) or action(df)

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(docs_df), name, spy_on(getattr(type(docs_df), name)))
    result_df = find_contamination(
        docs_df, make_benchmark(spark, items), ContaminationRule(shard_words=40)
    )
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids"),
        [(item_id, 20, [item_id]) for item_id, _ in items],
    )
    assert not {"text", "words", "index"} & set(collected_columns)


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert to_sorted_rows(result_df) == [(1, 2, 0, [], [], False)]
