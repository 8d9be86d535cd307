"""Explain each recommendation by the rated item that contributes most to its score (Hu, Koren and Volinsky, 2008).

A folded-in user's vector is the inverse of their normal-equation matrix times the weighted sum of their rated items'
vectors. A score therefore decomposes into one term per rated item.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from playrank.functions.vectors import to_matrix, to_numpy
from playrank.operators.frames import explode_recommendations
from playrank.operators.least_squares import SideSolver
from playrank.operators.retrieval import ExactSearch
from playrank.operators.skew import adaptive_skew_join, split_hot_keys, add_salt
from playrank.settings import get_task_count
from playrank.sources.scratch import materialize

# Target number of recommended and rated item vectors sorted per task.
VECTORS_PER_TASK = 1_000_000
EXPLANATION_SCHEMA = "user_id long, pos int, item_id string, score double, because_item string, contribution double"


def recommend_with_explanations(
    ratings: DataFrame, items: DataFrame, k: int, alpha: float, reg: float
) -> DataFrame:
    """Return the top ``k`` items per user in ``ratings``, each with the ``because_item`` of highest ``contribution``.

    A regular user's recommendations, ratings and matrix are co-located in one shuffle. A hot user's ratings are salted,
    and only the top contributor from each salt bucket reaches the final aggregation. Ties go to the smaller id.
    """
    users = materialize(
        SideSolver(ratings, "user_id", "item_id").solve(
            items, alpha, reg, with_inverse=True
        )
    )
    search, (regular_df, hot_df) = ExactSearch(items, k), split_hot_keys(
        ratings, "user_id"
    )
    task_count = max(
        get_task_count(ratings.sparkSession),
        math.ceil((k * users.count() + ratings.count()) / VECTORS_PER_TASK),
    )

    def build_recommendations(target_users: DataFrame) -> DataFrame:
        entries = adaptive_skew_join(
            explode_recommendations(
                search.lists(target_users.select("user_id", "features"))
            ),
            items,
            ["item_id"],
        )
        entry = struct("pos", "item_id", "score", "features")
        lists = (
            entries.repartition(task_count, "user_id")
            .groupBy("user_id")
            .agg(collect_list(entry).alias("listed"))
        )
        return lists.join(
            target_users.select("user_id", "inverse")
            .repartition(task_count, "user_id")
            .hint("merge"),
            "user_id",
        )

    def group_rated_items(user_ratings: DataFrame, *keys: str) -> DataFrame:
        terms = collect_list(
            struct("item_id", (1 + alpha * col("ratings")).alias("weight"), "features")
        )
        with_features = adaptive_skew_join(
            user_ratings, items, ["item_id"]
        ).repartition(task_count, *keys)
        return with_features.groupBy(*keys).agg(sort_array(terms).alias("rated"))

    def compute_explanations(df: DataFrame) -> DataFrame:
        return df.select("user_id", "inverse", "listed", "rated").mapInArrow(
            _explain_batches, EXPLANATION_SCHEMA
        )

    explanations = compute_explanations(
        group_rated_items(regular_df, "user_id").join(
            build_recommendations(users).hint("merge"), "user_id"
        )
    )
    if hot_df is None:
        return explanations
    hot_recommendations = build_recommendations(
        users.join(hot_df.select("user_id").distinct(), "user_id", "left_semi")
    )
    salted_ratings = group_rated_items(
        add_salt(hot_df, "user_id", "item_id"), "user_id", "piece"
    )
    by_entry = compute_explanations(
        adaptive_skew_join(
            salted_ratings, hot_recommendations.hint("merge"), ["user_id"]
        )
    ).groupBy("user_id", "pos", "item_id", "score")
    best = F.min(struct((-col("contribution")).alias("cost"), "because_item"))
    hot_explanations = by_entry.agg(
        best["because_item"].alias("because_item"),
        (-best["cost"]).alias("contribution"),
    )
    return explanations.unionByName(hot_explanations)


def _explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.concat_batches(list(map(_explain_user, *batch.columns)))


def _explain_user(
    user: pa.Scalar, inverse: pa.ListScalar, listed: pa.ListScalar, rated: pa.ListScalar
) -> pa.RecordBatch:
    *recommendation_columns, recommended_vectors = listed.values.flatten()
    rated_ids, weights, rated_vectors = rated.values.flatten()
    terms = to_matrix(rated_vectors) * to_numpy(weights)[:, None]
    contributions = (
        to_matrix(recommended_vectors)
        @ to_numpy(inverse.values).reshape(terms.shape[1], -1)
        @ terms.T
    )
    explanation_columns = rated_ids.take(
        np.argmax(contributions, axis=1)
    ), contributions.max(axis=1)
    names = ["user_id", "pos", "item_id", "score", "because_item", "contribution"]
    return pa.record_batch(
        [
            pa.repeat(user, len(contributions)),
            *recommendation_columns,
            *explanation_columns,
        ],
        names,
    )
