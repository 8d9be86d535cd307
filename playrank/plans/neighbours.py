"""Neighbourhood-based collaborative filtering jobs that need no trained model."""

from pyspark.sql import DataFrame, SparkSession

from playrank.operators.colistening import (
    MIN_SHARED_LISTENERS,
    DEFAULT_NEIGHBOURS,
    item_neighbours,
    neighbour_votes,
)
from playrank.operators.ratings import get_user_item_pairs
from playrank.operators.similar_users import BAND_LENGTH, find_similar_users
from playrank.plans.inputs import load_item_listens
from playrank.settings import LIST_LENGTH
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder


def colisten_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBOURS,
    min_shared: int = MIN_SHARED_LISTENERS,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by listener overlap."""
    return item_neighbours(_load_history_pairs(spark, data_dir), k, min_shared)


def neighbour_recommendations(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend unseen neighbours of the items in each user's history, as an alternative to the factor models."""
    return neighbour_votes(_load_history_pairs(spark, data_dir), k)


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    min_items: int = 10,
    min_jaccard: float = 0.5,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Find users whose histories have high Jaccard similarity, indicating similar taste or duplicate accounts."""
    return find_similar_users(
        _load_history_pairs(spark, data_dir), min_items, min_jaccard, band_length
    )


def _load_history_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_user_item_pairs(load_item_listens(Folder(spark, data_dir), "train"))
    )
