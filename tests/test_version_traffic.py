"""Test that a single delta in a versioned table is not shuffled by key, since it has no conflicts to resolve."""

from playrank.sources.schemas import LONG, define_table
from playrank.sources.tables import Folder
from playrank.sources.versioned import VersionedTable
from tests.stage_metrics import collect_stage_metrics
from tests.support import to_sorted_rows


def test_first_update_shuffles_rows_once(spark, tmp_path):
    table = VersionedTable.by_user(
        Folder(spark, str(tmp_path)),
        define_table("lists", user_id=LONG, pos=LONG),
        ["user_id"],
    )
    df = spark.range(1_000).selectExpr("id DIV 10 AS user_id", "id % 10 AS pos")
    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, lambda: table.update(df))
        )
        == 1_000
    )
    assert to_sorted_rows(table.read()) == to_sorted_rows(df)
