"""Non-personalized popularity rankings. Ties are always broken by ascending item id."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from playrank.functions.times import days_between, timestamp_ntz_literal
from playrank.operators.frames import cross_join_labels, top_k, top_k_per_group
from playrank.operators.ratings import USER_ITEM_KEYS
from playrank.settings import LIST_LENGTH


class Damping(NamedTuple):
    """``beta_g`` shrinks the offset subtracted from an item's listens; ``beta_i`` is added to its listener count."""

    beta_g: int
    beta_i: int


DAMPING_SCHEMA = "beta_g int, beta_i int"
# Grid search values for both hyperparameters, and the default that is published without tuning.
DAMPING_VALUES = (100, 1_000, 10_000, 100_000)
DAMPING_GRID = tuple(Damping(*pair) for pair in product(DAMPING_VALUES, repeat=2))
DEFAULT_DAMPING = Damping(beta_g=1_000, beta_i=100_000)
# Means within this tolerance differ only because of floating-point summation order.
SCORE_TOLERANCE = 1e-12


def count_plays(listens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``plays`` per user and item, including null keys."""
    return listens.groupBy(*by, *USER_ITEM_KEYS).agg(count("*").alias("plays"))


def compute_item_statistics(
    play_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``listens`` and ``num_users`` per item from the output of ``count_plays``. Both exclude null users."""
    return (
        play_counts.dropna(subset="item_id")
        .groupBy(*by, "item_id")
        .agg(
            F.sum(when(col("user_id").isNotNull(), col("plays")).otherwise(0)).alias(
                "listens"
            ),
            count("user_id").alias("num_users"),
        )
    )


def top_items_by_listeners(item_stats: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` items by distinct listener count, using that count as the ``score``."""
    ranked = top_k(item_stats, [desc("num_users"), "item_id"], k)
    return ranked.withColumn("score", col("num_users").cast("double"))


def damped_score(beta_g: Column, beta_i: Column) -> Column:
    """Compute listens per listener, damped so that a few heavy listeners cannot push a niche item to the top."""
    return (col("listens") - 1 / (1 + beta_g)) / (col("num_users") + beta_i)


def top_items_by_damped_score(
    item_stats: DataFrame, damping: Damping = DEFAULT_DAMPING, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` items by damped ``score``."""
    scored = item_stats.withColumn(
        "score", damped_score(lit(damping.beta_g), lit(damping.beta_i))
    )
    return top_k(scored, [desc("score"), "item_id"], k)


def top_items_per_damping(
    item_stats: DataFrame, param_grid: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` items for each setting in ``param_grid``, in a single pass over ``item_stats``.

    Items with identical counts tie under every setting, so only the first ``k`` of each such group are scored.
    """
    candidates = top_k_per_group(
        item_stats, ["listens", "num_users"], ["item_id"], k
    ).drop("pos")
    scored = cross_join_labels(candidates, param_grid).withColumn(
        "score", damped_score(col("beta_g"), col("beta_i"))
    )
    ranked = top_k_per_group(scored, Damping._fields, [desc("score"), "item_id"], k)
    return ranked.select(*Damping._fields, "pos", "item_id")


def select_best_damping(scores: Sequence[Row], metric: str) -> Damping:
    """Return the setting that maximizes ``metric``, breaking ties by smallest ``beta_g``, then ``beta_i``."""
    score_by_damping = {
        Damping(row.beta_g, row.beta_i): row[metric] or 0.0 for row in scores
    }
    best_score = max(score_by_damping.values())
    return min(
        damping
        for damping, score in score_by_damping.items()
        if score >= best_score - SCORE_TOLERANCE
    )


def top_items_by_decayed_listeners(
    listens: DataFrame, as_of: datetime, half_life_days: float, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` items by listeners before ``as_of``, decaying each one's weight since their last listen."""
    history = listens.dropna(subset=USER_ITEM_KEYS).where(
        col("listened_at") < timestamp_ntz_literal(as_of)
    )
    last_listens = history.groupBy(*USER_ITEM_KEYS).agg(
        F.max("listened_at").alias("last_at")
    )
    weight = F.pow(
        0.5, days_between(col("last_at"), timestamp_ntz_literal(as_of)) / half_life_days
    )
    scored = last_listens.groupBy("item_id").agg(
        count("*").alias("listeners"), F.sum(weight).alias("score")
    )
    return top_k(scored, [desc("score"), "item_id"], k)
