"""Tests that the ratings merge shuffles the listening history once for each of its two target tables."""

from datetime import datetime, timedelta

from playrank import settings
from playrank.plans.maintenance import ratings_merge
from tests.stage_metrics import collect_stage_metrics
from tests.support import to_sorted_rows, create_session, write_tables

NUM_LISTENS = 3_000


def test_history_is_shuffled_once_per_table_and_once_for_the_result(spark, tmp_path):
    history = [
        (hour % 50, f"song {hour}", datetime(2018, 1, 1) + timedelta(hours=hour))
        for hour in range(NUM_LISTENS)
    ]
    batch = [
        history[0],
        (0, "song 0", datetime(2019, 1, 1)),
        (0, "new", datetime(2019, 1, 1)),
    ]
    folder = write_tables(
        tmp_path / "in", interactions_train=history, interactions_test=batch
    )
    actual = []
    session = create_session(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, settings.HEAVY_KEY_ROWS.key: 200},
    )
    stages = collect_stage_metrics(
        session, lambda: actual.extend(to_sorted_rows(ratings_merge(session, folder)))
    )
    unchanged_rows = [(user_id, item_id, 1, 0) for user_id, item_id, _ in history[1:]]
    assert sorted(actual) == sorted(
        [(0, "song 0", 2, 1), (0, "new", 1, 1), *unchanged_rows]
    )
    # Allow two extra shuffles: one to count the recordings and one to join them to their item IDs.
    assert sum(stage.shuffleWriteRecords() >= NUM_LISTENS for stage in stages) <= 3 + 2
