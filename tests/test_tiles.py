"""Test that adding tiles increases the task count rather than the work per task."""

import pyarrow as pa
from pyspark import TaskContext

from playrank.operators.blocks import search_tiles
from tests.stage_metrics import collect_stage_metrics
from tests.support import create_session


def test_tile_task_count_is_not_capped_by_configured_partitions(spark):
    def emit_partition_id(block, batches):
        yield pa.record_batch({"task": [TaskContext.get().partitionId()]})

    visits, items = (
        spark.range(20).selectExpr(f"id AS {key}", "int(id) AS block")
        for key in ("user_id", "item_id")
    )
    assert sorted(
        row.task
        for row in search_tiles(visits, items, emit_partition_id, "task long").collect()
    ) == list(range(20))


def test_block_visits_are_spread_across_tiles_in_one_shuffle(spark):
    def count_visits(block, batches):
        yield pa.record_batch({"visits": [sum(map(len, batches))]})

    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    visit_counts = []
    visits = session.range(4_000).selectExpr(
        "id AS user_id", "int(id DIV 4000) AS block"
    )
    items = session.range(1).selectExpr("id AS item_id", "int(id) AS block")
    tiles = search_tiles(
        visits, items, count_visits, "visits long", queries_per_lane=500
    )
    stages = collect_stage_metrics(
        session, lambda: visit_counts.extend(row.visits for row in tiles.collect())
    )
    assert sum(visit_counts) == 4_000 and max(visit_counts) < 1_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 4_000 + len(
        visit_counts
    )
