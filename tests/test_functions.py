"""Tests for column expressions against worked examples and array helpers against plain Python equivalents."""

from datetime import date, datetime
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from playrank.functions import ranking, times, vectors
from playrank.functions.best_scores import MIN_SCORE, TopKScores

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ([1, 3], (2, 5 / 6, 1, 1.5)),
        ([3], (1, 1 / 3, 1 / 3, 0.5)),
        ([], (0, 0, 0, 0)),
        (None, (0, 0, 0, 0)),
    ],
)
def test_ranking_metrics(spark, positions, expected):
    metrics = (
        ranking.hit_count,
        ranking.average_precision,
        ranking.reciprocal_rank,
        ranking.discounted_gain,
    )
    positions_col = lit(positions).cast("array<int>")
    assert tuple(
        spark.range(1).select(*(metric(positions_col) for metric in metrics)).first()
    ) == pytest.approx(expected)


def test_hit_positions_shift_when_earlier_entries_are_removed(spark):
    assert spark.range(1).select(
        ranking.positions_after_removal(lit([2, 5, 6]), lit([1, 4, 9]))
    ).first()[0] == [1, 3, 4]


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    dst_gap_ts = times.timestamp_ntz_literal(datetime(2019, 3, 10, 2, 30))
    later_ts = times.timestamp_ntz_literal(datetime(2019, 3, 10, 8, 30))
    hours = times.epoch_hours(later_ts) - times.epoch_hours(dst_gap_ts)
    actual = (
        spark.range(1)
        .select(
            hours,
            times.days_between(dst_gap_ts, later_ts),
            times.week_start(dst_gap_ts),
        )
        .first()
    )
    assert tuple(actual) == (6, 0.25, date(2019, 3, 4))


@HYPOTHESIS_SETTINGS
@given(
    scores=arrays(
        np.float64, (3, 40), elements=st.sampled_from([-np.inf, -1.0, 0.0, 0.5, 2.0])
    ),
    order=st.permutations(range(40)),
    parts=st.integers(1, 8),
    k=st.integers(1, 45),
)
def test_top_k_is_independent_of_column_order_and_batching(scores, order, parts, k):
    top_k = TopKScores(np.full(3, MIN_SCORE), k)
    for columns in np.array_split(np.array(order), parts):
        top_k.offer(np.arange(3), columns, scores[:, columns])
    expected = [
        sorted(
            np.flatnonzero(row > -np.inf), key=lambda column: (-row[column], column)
        )[:k]
        for row in scores
    ]
    assert (
        top_k.as_lists(pa.array(range(40)))["recommendations"].to_pylist() == expected
    )


@HYPOTHESIS_SETTINGS
@given(keys=st.lists(st.integers(0, 4)), parts=st.integers(1, 9))
def test_rebatch_by_key_preserves_rows_and_never_splits_a_key(keys, parts):
    batches = [
        pa.record_batch({"key": chunk})
        for chunk in np.array_split(np.array(sorted(keys), np.int64), parts)
    ]
    groups = [
        list(group)
        for batch in vectors.rebatch_by_key(batches, "key")
        for _, group in groupby(batch["key"].to_pylist())
    ]
    assert groups == [list(group) for _, group in groupby(sorted(keys))]


@HYPOTHESIS_SETTINGS
@given(keys=arrays(np.int64, 20, elements=st.integers(-3, 9)))
def test_sums_by_key(keys):
    values = np.arange(40.0).reshape(20, 2)
    distinct_keys, sums = vectors.sum_by_key(keys, values)
    assert distinct_keys.tolist() == sorted(set(keys))
    assert sums.tolist() == [
        values[keys == key].sum(axis=0).tolist() for key in distinct_keys
    ]


def test_matrices_round_trip_through_sliced_arrow_arrays():
    matrix = np.arange(12, dtype=np.float32).reshape(4, 3)
    assert (
        vectors.from_bytes(vectors.to_bytes(matrix)[1:3], np.float32)
        == matrix[1:3].ravel()
    ).all()
    assert (vectors.to_matrix(vectors.from_matrix(matrix)[1:3]) == matrix[1:3]).all()
