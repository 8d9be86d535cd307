"""Tests that resolving item IDs for listens does not collect a large tracks table to the driver."""

from playrank.operators.canonical import with_item_ids
from playrank.sources.scratch import materialize
from tests.stage_metrics import collect_stage_metrics

NUM_RECORDINGS = 100_000


def test_large_id_mapping_is_not_collected_to_driver(spark):
    recordings_df = spark.range(NUM_RECORDINGS, numPartitions=2)
    msid_expr = "md5(string(id)) AS recording_msid"
    tracks_df = materialize(
        recordings_df.selectExpr(msid_expr, "md5(string(-id)) AS recording_mbid")
    )
    listens_df = recordings_df.selectExpr(msid_expr, "md5(string(-id)) AS expected")
    stages = collect_stage_metrics(
        spark,
        lambda: materialize(
            with_item_ids(listens_df, tracks_df).where("item_id = expected")
        ),
    )
    assert stages[-1].outputRecords() == NUM_RECORDINGS
    assert sum(stage.resultSize() for stage in stages) < NUM_RECORDINGS * 8
