"""Tests that explaining recommendations for non-skewed users needs no shuffle after aggregation."""

from playrank.operators.explanation import recommend_with_explanations
from tests.support import get_executed_plan


def test_no_shuffle_after_aggregating_item_vectors(spark):
    item_factors_df = spark.range(30).selectExpr(
        "string(id) AS item_id", "array(sin(id), cos(id)) AS features"
    )
    ratings_df = spark.range(60).selectExpr(
        "id % 7 AS user_id", "string(id % 30) AS item_id", "1L AS ratings"
    )
    post_agg_plan, _, _ = get_executed_plan(
        recommend_with_explanations(ratings_df, item_factors_df, 5, 2.0, 0.1)
    ).partition("collect_list")
    assert "MapInArrow" in post_agg_plan and "Exchange" not in post_agg_plan
