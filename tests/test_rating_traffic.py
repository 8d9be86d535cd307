"""Test that indexing ratings keeps the item ID map on the executors."""

from playrank.operators.ratings import compute_indexed_ratings
from playrank.sources.scratch import materialize
from tests.stage_metrics import collect_stage_metrics


def test_item_map_is_not_collected_to_driver(spark):
    items = spark.range(50_000, numPartitions=2)
    item_id_expr = "md5(string(id)) AS item_id"
    item_map = materialize(items.selectExpr(item_id_expr, "int(id) AS rmsid_int"))
    listens = items.selectExpr(
        "id % 7 AS user_id", item_id_expr, "timestamp_seconds(id) AS listened_at"
    )
    stages = collect_stage_metrics(
        spark, lambda: materialize(compute_indexed_ratings(listens, item_map))
    )
    assert stages[-1].outputRecords() == 50_000
    assert sum(stage.resultSize() for stage in stages) < 50_000 * 16
