"""Test that exact search shuffles only the top-k lists that another item block could improve."""

from playrank import settings
from playrank.operators.retrieval import ExactSearch
from playrank.sources.scratch import materialize
from tests.stage_metrics import collect_stage_metrics
from tests.support import create_session


def test_lists_finalized_by_first_block_are_not_shuffled(spark):
    session = create_session(
        spark,
        {settings.BLOCK_VECTORS.key: 400, "spark.sql.autoBroadcastJoinThreshold": -1},
    )
    users = session.range(2_000).selectExpr(
        "id AS user_id", "array(sqrt(id + 1)) AS features"
    )
    search = ExactSearch(
        session.range(1_000).selectExpr(
            "id AS item_id", "array(sqrt(id + 1)) AS features"
        )
    )
    stages = collect_stage_metrics(
        session,
        lambda: materialize(search.lists(users).where("recommendations[99] = 900")),
    )
    assert stages[-1].outputRecords() == 2_000
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2_000 * 100
