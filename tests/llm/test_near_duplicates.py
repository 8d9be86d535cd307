"""Test weighted MinHash clustering against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from playrank.llm import jobs
from playrank.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from playrank.llm.weighted_minhash import WeightedSampler
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents,
    odd_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows


def expected_clusters(texts: dict[int, str]) -> list[tuple]:
    cluster_by_doc = brute_force.cluster_duplicates(brute_force.tf_idf(texts))
    cluster_sizes = Counter(cluster_by_doc.values())
    return [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in cluster_by_doc.items()
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(bands=1_000, band_size=5, seed=1)
    shingles = rng.integers(0, 2**64, 600, np.uint64)
    weights_a, weights_b = np.exp(rng.normal(1, spread, (2, 600)))
    collision_rate = np.mean(
        sampler.samples(shingles, weights_a)
        == sampler.samples(shingles[50:], weights_b[50:])
    )
    similarity = brute_force.weighted_jaccard(
        dict(zip(shingles, weights_a)), dict(zip(shingles[50:], weights_b[50:]))
    )
    assert collision_rate == pytest.approx(similarity, abs=0.02)


def test_job_matches_brute_force(spark, medium_dir):
    texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    assert_same_rows(jobs.near_duplicates(spark, medium_dir), expected_clusters(texts))


def test_dense_clusters_near_threshold_match_brute_force_with_small_tiles(cramped):
    """Edits accumulate across copies, so many variants match another variant but not their bucket's representative."""
    rng = random.Random(2)
    variants = [generate_text(1, 120)]
    for _ in range(250):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.choice([0, 1, 1, 2, 3]), rng)
        )
    rng.shuffle(variants)
    texts = dict(
        enumerate(
            [
                *variants,
                *[generate_text(2, 50)] * 200,
                *(generate_text(seed, 50) for seed in range(3, 150)),
            ]
        )
    )
    result_df = cluster_near_duplicates(
        make_documents(cramped, texts.items()),
        NearDuplicateSettings(tile_shingles=1_500),
    )
    expected = expected_clusters(texts)
    assert (
        10
        < len(
            {
                cluster_id
                for doc_id, cluster_id, _, _ in expected
                if doc_id < len(variants)
            }
        )
        < 200
    )
    assert_same_rows(result_df, expected)


def test_shared_boilerplate_is_downweighted(spark):
    """All documents share 90% of their shingles, which would give an unweighted Jaccard similarity of 0.82."""
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"{generate_text(0, 94)} {generate_text(doc_id, 10)}")
            for doc_id in range(1, 40)
        ],
    )
    assert cluster_near_duplicates(docs_df).where("NOT kept").isEmpty()


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *odd_rows(),
        (200, apply_random_edits(generate_text(1, 60_000), 100, random.Random(3))),
        (201, "ONE\n"),
    ]
    cluster_by_duplicate = {0: None, 1: None, 2: None, 3: None, 200: 12, 201: 4}
    result_df = cluster_near_duplicates(make_documents(spark, rows)).select(
        "doc_id", "class_id", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (
                doc_id,
                cluster_by_duplicate.get(doc_id, doc_id),
                doc_id not in cluster_by_duplicate,
            )
            for doc_id, _ in rows
        ],
    )
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    expected = {
        (doc_id, text, *extra_values)
        for doc_id, text in rows
        if doc_id not in cluster_by_duplicate
    }
    assert_same_rows(drop_near_duplicates(make_documents(spark, rows)), list(expected))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
