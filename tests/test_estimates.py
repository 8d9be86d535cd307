"""Tests that estimation, sampling and approximate search jobs stay within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, floor, lit, make_date

from playrank.operators import profiling
from playrank.operators.bootstrap import bootstrap_mean_intervals
from playrank.operators.similar_users import find_similar_users
from playrank.operators.splitting import sample_users
from tests.support import to_sorted_rows, select

SIMILAR_USERS_SQL = """
    WITH sizes AS (SELECT user_id, count(*) AS size FROM history_pairs GROUP BY ALL HAVING size >= 10),
    sets AS (FROM history_pairs JOIN sizes USING (user_id))
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sets a JOIN sets b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY user_a, user_b, a.size, b.size HAVING jaccard >= 0.5
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_recall_at_similarity_threshold_is_high_and_unaffected_by_unrelated_users(
    spark,
):
    """Each of the 500 user pairs shares 10 of its 20 items, giving a Jaccard similarity of exactly 0.5."""
    user_id = floor(col("id") / 15)
    item_index = col("id") % 15
    item_id = concat_ws("/", floor(user_id / 2), item_index + 5 * (user_id % 2))
    paired_users_df = spark.range(15_000).select(
        user_id.alias("user_id"), item_id.alias("item_id")
    )
    actual = to_sorted_rows(find_similar_users(paired_users_df, 10, 0.5))
    unrelated_users_df = spark.range(15_000, 180_000).select(
        user_id, col("id").cast("string")
    )
    assert (
        to_sorted_rows(
            find_similar_users(paired_users_df.union(unrelated_users_df), 10, 0.5)
        )
        == actual
    )
    assert set(actual) <= {
        (user_id, user_id + 1, 10, 0.5) for user_id in range(0, 1_000, 2)
    }
    assert len(set(actual)) == len(actual) >= 490


def test_bootstrap_interval_has_zero_width_for_constant_scores(cramped):
    scores_df = cramped.range(200).select(
        lit("model").alias("name"), col("id").alias("user_id"), lit(0.25)
    )
    assert to_sorted_rows(
        bootstrap_mean_intervals(
            scores_df.toDF("name", "user_id", "score"), "name", 200, 100, 0.95, 1
        )
    ) == [("model", 0.25, 0.25)]


def test_high_cardinality_listener_estimate_is_accurate_and_ignores_duplicates(spark):
    def estimate_listeners(num_rows: int) -> int:
        listened_at = make_date(
            (2015 + col("id") % 7).cast("int"), lit(1), lit(1)
        ).alias("listened_at")
        listens_df = spark.range(num_rows).select(
            (col("id") % 60_000).alias("user_id"),
            lit("hit").alias("item_id"),
            listened_at,
        )
        return (
            profiling.merge_listener_sketches(
                profiling.build_listener_sketches(listens_df)
            )
            .first()
            .est_listeners
        )

    assert (
        estimate_listeners(60_000)
        == estimate_listeners(200_000)
        == pytest.approx(60_000, rel=0.05)
    )


def test_sampling_fraction_holds_for_small_and_large_user_ids(spark):
    for start, step in ((0, 1), (2**40, 10)):
        users_df = spark.range(start, start + 40_000 * step, step).toDF("user_id")
        assert sample_users(users_df, 0.1, seed=42).count() == pytest.approx(
            4_000, abs=200
        )
