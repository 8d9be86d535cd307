"""The user-item matrix. An implicit rating is the number of distinct timestamps at which a user played an item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    flatten,
    floor,
    sort_array,
    struct,
)

from playrank.operators.frames import collect_sorted
from playrank.operators.numbering import NumberedRows, assign_int32_ids
from playrank.operators.skew import repartition_with_salt, salted_join
from playrank.sources.scratch import materialize

USER_ITEM_KEYS = ("user_id", "item_id")
EVENT_KEYS = (*USER_ITEM_KEYS, "listened_at")
ITEMS_PER_SEGMENT = 2**20


def get_user_item_pairs(listens: DataFrame) -> DataFrame:
    """Return the distinct non-null user-item pairs."""
    return listens.select(*USER_ITEM_KEYS).dropna().distinct()


def compute_implicit_ratings(
    listens: DataFrame, keys: Sequence[str] = USER_ITEM_KEYS
) -> DataFrame:
    """Compute ``ratings`` grouped by ``keys``. Null keys are kept; null timestamps are not counted."""
    return listens.groupBy(*keys).agg(count_distinct("listened_at").alias("ratings"))


def compute_positive_ratings(listens: DataFrame) -> DataFrame:
    """Compute ratings from listens with a non-null user, item and timestamp."""
    return compute_implicit_ratings(listens.select(*EVENT_KEYS).dropna())


def drop_incomplete_listens(listens: DataFrame) -> DataFrame:
    """Select the user, item and timestamp, drop rows with nulls, and materialize the result."""
    return materialize(listens.select(*EVENT_KEYS).dropna())


def compute_ratings_by_item(listens: DataFrame) -> DataFrame:
    """Like ``compute_positive_ratings``, but with a single shuffle by item so that long item ids compress well.

    Hot items are salted by user.
    """
    salted = repartition_with_salt(
        drop_incomplete_listens(listens), "item_id", by="user_id"
    )
    return compute_implicit_ratings(salted, [*USER_ITEM_KEYS, "piece"]).drop("piece")


def build_item_id_map(listens: DataFrame, first: int = 1) -> NumberedRows:
    """Map the distinct items in ``listens`` to consecutive ``rmsid_int`` indices in byte order."""
    return assign_int32_ids(listens, "item_id", "rmsid_int", first)


def compute_indexed_ratings(listens: DataFrame, item_map: DataFrame) -> DataFrame:
    """Compute ratings by ``user_id`` and ``rmsid_int``. A user's unmapped items share one row with a null index."""
    return compute_implicit_ratings(
        salted_join(listens, item_map, ["item_id"], "left"), ["user_id", "rmsid_int"]
    )


def segment_index(segment_size: int) -> Column:
    """Return the ``segment`` of an item index. Arrays per user and segment hold at most ``segment_size`` items."""
    return floor((col("rmsid_int") - 1) / segment_size).cast("int").alias("segment")


def build_matrix_segments(cells: DataFrame, segment_size: int) -> DataFrame:
    """Pack matrix entries into one row per user and segment, with sorted ``item_ints`` and matching ``ratings``."""
    entries = sort_array(collect_list(struct("rmsid_int", "ratings")))
    return cells.groupBy("user_id", segment_index(segment_size)).agg(
        entries["rmsid_int"].alias("item_ints"), entries["ratings"].alias("ratings")
    )


def concat_segments(column: str) -> Column:
    """Concatenate a user's segment arrays in order. The length is bounded by catalogue size, not listen count."""
    return flatten(collect_sorted(column, "segment")).alias(column)
