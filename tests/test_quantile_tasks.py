"""Test that the number of aggregation tasks scales with the number of listens."""

from playrank import settings
from playrank.plans.audits import approx_activity_quantiles
from tests.stage_metrics import collect_stage_metrics
from tests.support import to_sorted_rows, select, create_session


def test_aggregation_task_count_scales_with_listen_count(spark, awkward_dir):
    ((num_listens,),) = select(awkward_dir, "SELECT count(*) FROM interactions_train")
    conf = {
        settings.GROUPED_ROWS.key: num_listens // 20,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session, results = create_session(spark, conf), []
    stages = collect_stage_metrics(
        session, lambda: results.append(approx_activity_quantiles(session, awkward_dir))
    )
    assert stages[-1].numTasks() >= 20
    assert to_sorted_rows(results[0]) == to_sorted_rows(
        approx_activity_quantiles(spark, awkward_dir)
    )
