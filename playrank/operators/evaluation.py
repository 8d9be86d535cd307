"""Evaluate ranked recommendation lists against ground-truth listens.

Evaluation has two steps. First, each user's hits are collected as ``positions`` in the list. The ground truth stays in
long format throughout, so a very large history is spread across many tasks. Metrics are then averaged over all
evaluated users, counting users without a list or a hit as 0.

Any additional column, such as ``model_name`` on the lists or ``split_name`` on the ground truth, is a label. Labels act
as grouping keys, so multiple models and splits can be evaluated in one pass.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    sequence,
    try_divide,
)

from playrank.functions import ranking
from playrank.operators.ratings import USER_ITEM_KEYS
from playrank.operators.skew import adaptive_skew_join
from playrank.settings import LIST_LENGTH

ROUNDING_DIGITS = 12


def find_personalized_hits(
    recommendations: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Find hits for per-user lists (``user_id``, ``recommendations``) in distinct (``user_id``, ``item_id``) rows.

    Most users listen to far fewer items than a list holds, so an array lookup is cheaper than exploding the lists. They
    are never broadcast, because they use many times more memory than Spark estimates from their source files or vectors.
    """
    pos = array_position("recommendations", col("item_id")).cast("int")
    joined = adaptive_skew_join(
        ground_truth, recommendations.drop("scores").hint("merge"), ["user_id"]
    ).withColumn("pos", pos)
    return _collect_hit_positions(joined.where(col("pos") > 0).drop("recommendations"))


def find_global_hits(ranked_items: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Find hits for global top-k lists (``pos``, ``item_id``). Labels present on both sides are also join keys."""
    join_keys = [
        column for column in ranked_items.columns if column in ground_truth.columns
    ]
    return _collect_hit_positions(ground_truth.join(broadcast(ranked_items), join_keys))


def _collect_hit_positions(matches: DataFrame) -> DataFrame:
    group_keys = [
        column for column in matches.columns if column not in ("item_id", "pos")
    ]
    return matches.groupBy(*group_keys).agg(
        ranking.hit_positions("pos").alias("positions")
    )


def add_user_counts(ground_truth: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``users`` to ``groups``: the count of distinct ``ground_truth`` users with matching labels, including null."""
    labels = [column for column in ground_truth.columns if column not in USER_ITEM_KEYS]
    user_counts = (
        ground_truth.select(*labels, "user_id")
        .distinct()
        .groupBy(*labels)
        .agg(count("*").alias("users"))
    )
    if not labels:
        return groups.withColumn("users", user_counts.scalar())
    return groups.join(user_counts, labels, "left").fillna({"users": 0})


def ranking_metrics(k: Column | int = LIST_LENGTH) -> dict[str, Column]:
    """Return expressions for average precision, reciprocal rank and precision at ``k``, keyed by output column name."""
    return {
        "mean_ap": ranking.average_precision("positions"),
        "mean_rr": ranking.reciprocal_rank("positions"),
        "mean_precision": ranking.hit_count("positions") / k,
    }


def ground_truth_metrics(k: Column) -> dict[str, Column]:
    """Return expressions for recall, standard average precision and NDCG at ``k``. Requires ``truth_size`` > 0."""
    max_hits = least(k, col("truth_size"))
    return {
        "mean_recall": ranking.hit_count("positions") / col("truth_size"),
        "mean_ap_standard": ranking.precision_sum("positions") / max_hits,
        "mean_ndcg": ranking.discounted_gain("positions")
        / ranking.discounted_gain(sequence(lit(1), max_hits)),
    }


def compute_mean_metrics(
    hits: DataFrame, groups: DataFrame, metrics: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add total ``hits`` and each metric's mean to the output of ``add_user_counts``. Means are null without users."""
    metrics = metrics or ranking_metrics()
    labels = [column for column in groups.columns if column in hits.columns]
    totals = hits.groupBy(*labels).agg(
        F.sum(ranking.hit_count("positions")).alias("hits"),
        *(F.sum(metric).alias(name) for name, metric in metrics.items()),
    )
    means = {
        name: try_divide(coalesce(name, lit(0.0)), col("users")) for name in metrics
    }
    return groups.join(totals, labels, "left").withColumns(means).fillna({"hits": 0})


def settled(mean: str) -> Column:
    """Round a mean to remove floating-point noise from summation order, so identical lists get identical scores."""
    return F.round(mean, ROUNDING_DIGITS).alias(mean)


def compute_overall_metrics(hits: DataFrame, ground_truth: DataFrame) -> Row:
    """Return the ``users`` count and the rounded means of ``ranking_metrics`` for one model on one split."""
    user_count = ground_truth.select("user_id").distinct().agg(count("*")).scalar()
    metrics = ranking_metrics()
    totals = hits.agg(
        *(
            coalesce(F.sum(metric), lit(0.0)).alias(name)
            for name, metric in metrics.items()
        )
    )
    means = totals.withColumn("users", user_count).withColumns(
        {name: try_divide(name, "users") for name in metrics}
    )
    return means.select("users", *map(settled, metrics)).first()


def compute_user_metrics(users: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``hits``, ``ap`` and ``rr`` to every row of ``users``, which must have all label columns of ``hits``."""
    join_keys = [column for column in hits.columns if column != "positions"]
    return users.join(hits, join_keys, "left").select(
        *users.columns,
        ranking.hit_count("positions").alias("hits"),
        ranking.average_precision("positions").alias("ap"),
        ranking.reciprocal_rank("positions").alias("rr"),
    )


def count_relevant_items(ground_truth: DataFrame) -> DataFrame:
    """Count each user's non-null items in distinct (``user_id``, ``item_id``) rows."""
    return ground_truth.groupBy("user_id").agg(count("item_id").alias("truth_size"))
