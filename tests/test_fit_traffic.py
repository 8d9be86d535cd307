"""Tests for training data preparation, which avoids shuffling the item ID with every listen."""

from playrank import settings
from playrank.operators.ratings import compute_positive_ratings, compute_ratings_by_item
from tests.support import to_sorted_rows, create_session

NUM_LISTENS = 60_000


def generate_listens(spark):
    columns = (
        "id % 3 AS user_id",
        "md5(string(id DIV 30)) AS item_id",
        "timestamp_seconds(id % 23) AS listened_at",
    )
    return spark.range(NUM_LISTENS, numPartitions=2).selectExpr(*columns)


def test_item_skew_handling_does_not_change_ratings(spark):
    listens_df = generate_listens(
        create_session(spark, {settings.HEAVY_KEY_ROWS.key: 10})
    )
    assert to_sorted_rows(compute_ratings_by_item(listens_df)) == to_sorted_rows(
        compute_positive_ratings(listens_df)
    )
