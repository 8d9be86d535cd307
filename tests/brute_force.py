"""Brute-force reference implementations of the model computations, using dense matrices."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_sorted_rows, select


class Ratings(NamedTuple):
    users: list[int]
    items: list[str]
    matrix: np.ndarray


def load_ratings(
    data_dir: str, listens_cte: str, items: Sequence[str] | None = None
) -> Ratings:
    """Build a dense ratings matrix from the rows of ``listens_cte`` without nulls, restricted to ``items`` if given."""
    not_null = "user_id IS NOT NULL AND item_id IS NOT NULL AND listened_at IS NOT NULL"
    query = f"SELECT user_id, item_id, count(DISTINCT listened_at) FROM {listens_cte} WHERE {not_null} GROUP BY ALL"
    rows = select(data_dir, query)
    items = sorted({item for _, item, _ in rows}) if items is None else list(items)
    item_index = {item: index for index, item in enumerate(items)}
    users = sorted({user for user, item, _ in rows if item in item_index})
    matrix = np.zeros((len(users), len(items)))
    for user, item, rating in rows:
        if item in item_index:
            matrix[users.index(user), item_index[item]] = rating
    return Ratings(users, items, matrix)


def load_factors(model_dir: object, table: str) -> dict:
    """Load a factor table as a mapping from ID to vector."""
    rows = pq.read_table(f"{model_dir}/{table}.parquet").to_pylist()
    return {
        row[table.replace("factors", "id")]: np.array(row["features"], np.float64)
        for row in rows
    }


def solve(
    ratings: np.ndarray, fixed_factors: np.ndarray, alpha: float, reg: float
) -> np.ndarray:
    """Solve the implicit ALS normal equations for each row of ``ratings``."""
    factors = []
    for row in ratings:
        weighted = fixed_factors.T * (1 + alpha * row)
        penalty = reg * np.count_nonzero(row) * np.eye(fixed_factors.shape[1])
        factors.append(
            np.linalg.solve(weighted @ fixed_factors + penalty, weighted @ (row > 0))
        )
    return np.array(factors)


def compute_loss(
    ratings: np.ndarray, users: np.ndarray, items: np.ndarray, alpha: float, reg: float
) -> float:
    observed = ratings > 0
    penalty = observed.sum(axis=1) @ np.square(users).sum(axis=1) + observed.sum(
        axis=0
    ) @ np.square(items).sum(axis=1)
    return float(
        ((1 + alpha * ratings) * np.square(observed - users @ items.T)).sum()
        + reg * penalty
    )


def top_k_items(user_vector: np.ndarray, items: dict, k: int = 100) -> list:
    scores = dict(zip(items, np.array(list(items.values())) @ user_vector))
    return sorted(items, key=lambda item: (-scores[item], item))[:k]


def compute_ranking_metrics(
    recs: Sequence, ground_truth: Collection
) -> tuple[float, float]:
    """Return average precision (normalised by the number of hits) and reciprocal rank."""
    ranks = np.flatnonzero([item in ground_truth for item in recs]) + 1
    return (
        (float(np.mean(np.arange(1, len(ranks) + 1) / ranks)), 1 / ranks[0])
        if len(ranks)
        else (0.0, 0.0)
    )


def load_ground_truth(data_dir: str, split: str) -> dict[int | None, set]:
    """Return the set of items each user listened to in ``split``."""
    items_by_user = defaultdict(set)
    for user, item in select(
        data_dir, f"SELECT user_id, item_id FROM heard WHERE split_name = '{split}'"
    ):
        items_by_user[user] |= {item} - {None}
    return dict(items_by_user)


def group_lists_by_owner(entries: pa.Table) -> dict[object, list[tuple]]:
    """Group (owner, pos, item, score) rows into (item, score) lists, checking positions, score order and uniqueness."""
    lists = defaultdict(list)
    for owner, pos, item, score in to_sorted_rows(entries):
        assert pos == len(lists[owner]) + 1
        assert not lists[owner] or score <= lists[owner][-1][1]
        lists[owner].append((item, score))
    assert all(len(dict(recs)) == len(recs) for recs in lists.values())
    return dict(lists)


def compute_recalls(
    entries: pa.Table, queries: dict, items: dict, k: int, skip_self: bool = False
) -> np.ndarray:
    """Return each query's recall@k against exact search, asserting that lists are full length and scores correct."""
    lists = group_lists_by_owner(entries)
    item_matrix = np.array(list(items.values()))
    recalls = []
    assert lists.keys() == queries.keys()
    for query_id, recs in lists.items():
        scores = dict(zip(items, item_matrix @ queries[query_id]))
        if skip_self:
            del scores[query_id]
        assert len(recs) == min(k, len(scores))
        assert all(abs(scores[item] - score) < 1e-6 for item, score in recs)
        cutoff = sorted(scores.values())[-len(recs)]
        recalls.append(np.mean([score >= cutoff - 1e-6 for _, score in recs]))
    return np.array(recalls)
