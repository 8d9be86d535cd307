"""Tests for toxicity scoring: fuzzy matching against brute force, context rules and held-out accuracy.

The insults in this file are synthetic test data.
"""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.llm import jobs
from playrank.llm.fuzzy_lexicon import LexiconTrie, allowed_edits
from playrank.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from playrank.llm.weighted_minhash import Shingles
from playrank.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents,
    odd_rows,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def make_labels(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, toxic int")
    )


def score_texts(spark, model, texts):
    return (
        score_toxicity(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def seeded(spark):
    return fit_toxicity(
        make_documents(spark, []),
        make_labels(spark, []),
        ToxicitySettings(seed_terms=("Idiot", "worthless")),
    )


@pytest.fixture(scope="module")
def learnt(spark):
    """Fit a model where one document in five has the toxic term "grobnik", one edit from the harmless "grobnek"."""
    suffixes = ["grobnik grobnik", "grobnek", "", "", ""]
    rows = [
        (1_000 + i, f"{generate_text(i, 60, vocabulary=300)} {suffixes[i % 5]}")
        for i in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    duplicates = [(2_000 + i, f"bystander {rows[0][1]}") for i in range(40)]
    labels += [(doc_id, 1) for doc_id, _ in duplicates] + [
        (0, 0),
        (1, None),
        (None, 1),
        (12, 0),
        (100, 0),
        (100, 0),
        (7_777, 1),
    ]
    return fit_toxicity(
        make_documents(spark, [*rows, *duplicates, *odd_rows()]),
        make_labels(spark, labels),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    terms=st.lists(st.text("abé", min_size=1, max_size=9), unique=True, max_size=12),
    words=st.lists(st.text("abé日", max_size=11), max_size=30),
)
def test_trie_matches_exactly_the_words_within_allowed_edit_distance(terms, words):
    words += [term[1:] + "a" for term in terms] + [term[:-2] for term in terms]
    distances = {
        (w, t): brute_force.levenshtein(word, term)
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
    }
    expected = [
        (w, t, edits)
        for (w, t), edits in distances.items()
        if edits <= allowed_edits(terms[t])
    ]
    assert (
        sorted(zip(*LexiconTrie(terms).match(pa.array(words, pa.string())))) == expected
    )


def test_detects_misspelt_and_obfuscated_terms(spark, seeded):
    texts = [
        "You IDIOT!!",
        "you idiott",
        "you 1d10t",
        "you id*ot",
        "you are worthles",
        "you wurthlass",
        "you idle lot",
    ]
    rows = score_texts(spark, seeded, texts)
    assert [row.predicted for row in rows] == [1, 1, 1, 1, 1, 1, 0]
    assert [tuple(hit) for hit in rows[5].hits] == [
        (1, "wurthlass", "worthless", 2, False)
    ]


def test_quoted_terms_are_not_classified_as_toxic(spark, seeded):
    quoted = [
        'The sign read "what an idiot" in red',
        "Her note: “idiot”.",
        "He called me an idiot",
        "'idiot' is rude",
    ]
    abusive = [
        "what an idiot",
        '"Fine" what an idiot "fine"',
        "it's an idiot, isn't it",
        'a "stray idiot',
        'idiot"',
    ]
    rows = score_texts(spark, seeded, quoted + abusive)
    assert [(row.predicted, row.hits[0].quoted) for row in rows] == [(0, True)] * 4 + [
        (1, False)
    ] * 5


def test_detects_toxic_passage_at_end_of_long_text(spark, seeded):
    assert (
        score_texts(
            spark, seeded, [f"{generate_text(1, 200_000)} you worthless idiot"]
        )[0].predicted
        == 1
    )


def test_learns_terms_from_labels_ignoring_duplicates_and_harmless_near_matches(
    spark, learnt
):
    suffixes = [
        "grobnik grobnik",
        "grobnick gr0bnikk",
        "grobnek grobnek",
        "bystander bystander",
    ]
    rows = score_texts(
        spark,
        learnt,
        [f"{generate_text(999, 50, vocabulary=300)} {suffix}" for suffix in suffixes],
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0]


def test_texts_sharing_only_a_passage_are_not_deduplicated(spark):
    # Pick the passage with the minimum shingle hash so all texts containing it land in the same MinHash bucket.
    passages = [generate_text(seed, 8, vocabulary=300) for seed in range(1_000, 21_000)]
    hashes, _, offsets = Shingles.of(pa.array(passages), 5)
    shared_passage = passages[hashes[offsets[:-1]].argmin()]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40, vocabulary=300)
            + f" grobnik {shared_passage}" * (doc_id < 10),
        )
        for doc_id in range(100)
    ]
    model = fit_toxicity(
        make_documents(spark, rows),
        make_labels(spark, [(doc_id, int(doc_id < 10)) for doc_id, _ in rows]),
    )
    assert "grobnik" in model.lexicon.terms
    assert model.lexicon.weights[-1, model.lexicon.terms.index("grobnik"), 0] > 0.99


def test_large_lexicon_retains_all_terms_and_harmless_near_matches(spark):
    long_terms = ["grob", "flum", "snid", "wazk", "vept", "chyx"]
    terms = long_terms + [
        "".join(letters) for letters in permutations("bcdfghjklmnpqrstvwz", 3)
    ]
    near_matches = [
        term + chr(0x4E00 + offset) for term in long_terms for offset in range(17_000)
    ]
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, " ".join(rng.permutation(terms if doc_id < 8 else near_matches)))
        for doc_id in range(11)
    ]
    model = fit_toxicity(
        make_documents(spark, rows),
        make_labels(spark, [(doc_id, int(doc_id < 8)) for doc_id, _ in rows]),
    )
    assert (len(model.lexicon.terms), len(model.lexicon.harmless)) == (5_820, 102_000)
    toxic_row, harmless_row = score_texts(
        spark, model, [" ".join(terms), " ".join(sorted(near_matches)[-2_000:])]
    )
    assert len(toxic_row.hits) == len(terms) and all(
        hit.word == hit.term for hit in toxic_row.hits
    )
    assert harmless_row.hits == []


def test_edge_case_rows_are_non_toxic_and_retain_their_columns(spark, learnt):
    filtered_df = drop_toxic(
        make_documents(
            spark, [*odd_rows(), (101, "grobnik grobnik"), (None, "GROBNIK grobnik")]
        ),
        learnt,
    )
    assert_same_rows(
        filtered_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in odd_rows()],
    )
    null_row, empty_row, clean_row = score_texts(spark, learnt, [None, "", "hello"])
    assert 0 < null_row.score == empty_row.score == clean_row.score < 0.1
    assert score_texts(spark, learnt, []) == []


def test_held_out_recall_and_precision(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, large_dir).where("held_out").collect()
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels],
        bool,
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.95
