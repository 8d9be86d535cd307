"""Tests that persisted tables stay consistent when a merge is interrupted or rerun."""

from datetime import datetime

import pytest

from playrank.operators.ratings import USER_ITEM_KEYS
from playrank.plans import maintenance
from playrank.plans.inputs import load_item_listens
from playrank.sources.schemas import TRACKS
from playrank.sources.tables import Folder, create_literal_df
from playrank.sources.versioned import VersionedTable
from playrank.statements import get_all_statements
from tests.support import Stopped, assert_same_rows, to_sorted_rows, run_sql, select


def test_tracks_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_sorted_rows(
        maintenance.tracks_upsert(spark, awkward_dir, str(tmp_path))
    )
    batch_df = Folder(spark, awkward_dir).read(TRACKS["test"])
    rerun_result = to_sorted_rows(
        maintenance.merge_tracks(Folder(spark, str(tmp_path)), batch_df)
    )
    assert [row[:-1] for row in rerun_result] == [row[:-1] for row in first_result]
    assert {row[-1] for row in rerun_result} == {"kept", "unchanged"}
    quarantined_df = spark.read.parquet(str(tmp_path / "tracks_without_id_1.parquet"))
    assert_same_rows(
        quarantined_df,
        select(awkward_dir, "FROM tracks_test WHERE recording_msid IS NULL"),
    )


def test_merge_interrupted_between_table_updates_loses_no_listens(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output = Folder(spark, str(tmp_path))
    original_update = VersionedTable.update
    completed_updates = []

    def fail_on_second_update(table, *args):
        if completed_updates:
            raise Stopped
        completed_updates.append(original_update(table, *args))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(VersionedTable, "update", fail_on_second_update)
        maintenance.ratings_merge(spark, awkward_dir, output.path)
    expected = to_sorted_rows(
        run_sql(awkward_dir, get_all_statements()["ratings_merge"])
    )
    previous_ratings = [
        (user_id, item_id, ratings - added)
        for user_id, item_id, ratings, added in expected
        if ratings > added
    ]
    assert_same_rows(
        VersionedTable(output, maintenance.MERGED_RATINGS, USER_ITEM_KEYS).read(),
        previous_ratings,
    )

    batch_df = load_item_listens(Folder(spark, awkward_dir), "test")
    assert_same_rows(maintenance.merge_listens(output, batch_df), expected)
    assert_same_rows(
        maintenance.merge_listens(output, batch_df),
        [(*row[:-1], 0) for row in expected],
    )


def test_third_batch_reads_only_its_month_partition_and_is_preserved_on_rerun(
    spark, awkward_dir, tmp_path
):
    output = Folder(spark, str(tmp_path))
    first_result = to_sorted_rows(
        maintenance.ratings_merge(spark, awkward_dir, str(tmp_path))
    )
    # Deliberately corrupt the other partitions so any job that reads them fails.
    for path in set(tmp_path.glob("counted_instants/*/*/*.parquet")) - set(
        tmp_path.glob("*/*/part=201903/*.parquet")
    ):
        path.write_text("unreadable")
    new_listens = [(77_777, "new", datetime(2019, 3, 1))]
    maintenance.merge_listens(
        output,
        create_literal_df(spark, new_listens, maintenance.COUNTED_INSTANTS.schema),
    )
    assert_same_rows(
        maintenance.ratings_merge(spark, awkward_dir, output.path), first_result
    )
    current_df = VersionedTable(
        output, maintenance.MERGED_RATINGS, USER_ITEM_KEYS
    ).read()
    assert_same_rows(
        current_df, [*(row[:-1] for row in first_result), (77_777, "new", 1)]
    )


def test_rerun_does_not_overwrite_later_tracks_batch(spark, awkward_dir, tmp_path):
    output = Folder(spark, str(tmp_path))
    first_result = to_sorted_rows(
        maintenance.tracks_upsert(spark, awkward_dir, str(tmp_path))
    )
    renamed_track = next(
        (row[0], "renamed", None, None) for row in first_result if row[-1] == "updated"
    )
    maintenance.merge_tracks(
        output, create_literal_df(spark, [renamed_track], TRACKS["test"].schema)
    )
    assert_same_rows(
        maintenance.tracks_upsert(spark, awkward_dir, output.path), first_result
    )
    assert renamed_track in to_sorted_rows(
        VersionedTable(output, maintenance.CURRENT_TRACKS, ["recording_msid"]).read()
    )


def test_item_indices_are_stable_across_batches(spark, tmp_path):
    def add_items(batch: str, *item_ids: str | None) -> list[tuple]:
        items_df = spark.createDataFrame(zip(item_ids), "item_id string")
        return to_sorted_rows(
            maintenance.extend_item_map(Folder(spark, str(tmp_path)), items_df, batch)
        )

    assert add_items("first", "m", "c", None, "c") == [
        ("c", 1, "first"),
        ("m", 2, "first"),
    ]
    expected = [
        ("a", 3, "second"),
        ("c", 1, "first"),
        ("m", 2, "first"),
        ("z", 4, "second"),
    ]
    assert add_items("second", "z", "a", "m") == expected
    assert add_items("second again", "z", "a", "m") == expected


def test_restated_ratings_equal_previous_version_with_changes_applied(
    spark, awkward_dir, tmp_path
):
    changes = to_sorted_rows(
        maintenance.ratings_restate_after_relink(spark, awkward_dir, str(tmp_path))
    )
    table = VersionedTable(
        Folder(spark, str(tmp_path)), maintenance.RESTATED_RATINGS, USER_ITEM_KEYS
    )
    ratings = {
        (user_id, item_id): rating
        for user_id, item_id, rating in to_sorted_rows(table.read(before=1))
    }
    ratings |= {
        (user_id, item_id): new_rating for user_id, item_id, _, new_rating, _ in changes
    }
    assert {change[-1] for change in changes} == {"insert", "update", "delete"}
    assert_same_rows(
        table.read(),
        [(*key, rating) for key, rating in ratings.items() if rating is not None],
    )
