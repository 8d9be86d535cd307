"""Tests that listening histories are shuffled once per item block rather than once per item."""

import numpy as np
import pyarrow as pa
import pytest

from playrank import settings
from playrank.operators import colistening
from tests.stage_metrics import collect_stage_metrics
from tests.support import to_sorted_rows, create_session


def compute_neighbours(
    spark, interactions: np.ndarray, task_entries: int
) -> list[tuple]:
    session = create_session(
        spark,
        {settings.TASK_ENTRIES.key: task_entries, "spark.sql.shuffle.partitions": 64},
    )
    pairs_df = session.createDataFrame(
        pa.table(list(np.nonzero(interactions)), ["user_id", "item_id"])
    )
    return to_sorted_rows(colistening.item_neighbours(pairs_df, k=2).drop("cosine"))


def brute_force_neighbours(interactions: np.ndarray) -> list[tuple]:
    cooccurrence = (
        interactions.T.astype(float)
        @ interactions
        * (1 - np.eye(interactions.shape[1]))
    )
    top_k = np.argsort(
        -np.where(cooccurrence >= 3, cooccurrence**2 / interactions.sum(axis=0), 0),
        kind="stable",
    )[:, :2]
    rows = (
        (item, pos + 1, neighbour, int(cooccurrence[item, neighbour]))
        for (item, pos), neighbour in np.ndenumerate(top_k)
    )
    return [row for row in rows if row[3] >= 3]


def test_long_histories_shuffle_less_than_one_bit_per_item_pair(spark):
    interactions = np.random.default_rng(0).random((40, 1_500)) < 0.5
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(compute_neighbours(spark, interactions, 200_000))
    )
    assert actual == brute_force_neighbours(interactions)
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < np.square(interactions.sum(axis=1)).sum() / 8
    )


@pytest.mark.parametrize("long_history", [9, 2_000])
def test_counts_are_exact_for_items_exceeding_block_size(
    spark, monkeypatch, long_history
):
    monkeypatch.setattr(colistening, "LONG_HISTORY", long_history)
    interactions = np.random.default_rng(0).random((100, 30)) < np.append(
        [1, 0.9, 0.8], np.full(27, 0.15)
    )
    assert compute_neighbours(spark, interactions, 200) == brute_force_neighbours(
        interactions
    )


def test_neighbour_pairs_are_shuffled_only_for_the_two_item_id_joins(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    pairs_df = session.range(3 * 200).selectExpr(
        "id % 3 AS user_id", "id DIV 3 AS item_id"
    )
    actual = []
    stages = collect_stage_metrics(
        session,
        lambda: actual.extend(to_sorted_rows(colistening.item_neighbours(pairs_df))),
    )
    assert len(actual) == 200 * colistening.DEFAULT_NEIGHBOURS
    assert sum(stage.shuffleWriteRecords() >= len(actual) for stage in stages) == 2
