"""Test schema validation, scratch storage, versioned tables, stages and model persistence."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playrank.operators.retrieval import top_items
from playrank.sources import scratch, versioned
from playrank.sources.models import (
    InvalidModelError,
    FactorModel,
    load_model,
    load_spark_ml_model,
    save_model,
)
from playrank.sources.schemas import INT, TEXT, define_table
from playrank.sources.tables import (
    Folder,
    SchemaMismatchError,
    IncompleteWriteError,
    create_literal_df,
)
from playrank.sources.versioned import VersionedTable
from tests.support import Stopped, assert_same_rows, to_sorted_rows, write_tables

SCORES = define_table("scores", key=TEXT, value=INT)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def scores(spark):
    return lambda *rows: create_literal_df(spark, rows, SCORES.schema)


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        ({"key": ["a"]}, "value should be int but is missing"),
        ({"key": ["a"], "value": [1.5]}, "but is double"),
    ],
)
def test_read_rejects_schema_mismatch(folder, columns, fault):
    pq.write_table(pa.table(columns), folder.path_of("scores"))
    with pytest.raises(SchemaMismatchError, match=fault):
        folder.read(SCORES)


def test_read_ignores_extra_columns_and_column_order(folder):
    columns = {"note": ["x"], "value": pa.array([1], pa.int32()), "key": ["a"]}
    pq.write_table(pa.table(columns), folder.path_of("scores"))
    assert to_sorted_rows(folder.read(SCORES)) == [("a", 1)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)


def test_loop_state_keeps_only_latest_iteration(spark):
    state = scratch.LoopState()
    initial_df = state.advance(spark.range(2, numPartitions=1))
    (file,) = initial_df.inputFiles()
    assert to_sorted_rows(
        state.advance(initial_df.select((col("id") + 1).alias("id")))
    ) == [(1,), (2,)]
    assert not Path(file.removeprefix("file://")).exists()


def test_temporary_context_deletes_only_its_own_scratch_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.temporary(spark):
        (file,) = scratch.materialize(outer_df.coalesce(1)).inputFiles()
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.count() == 2


def test_update_upserts_and_deletes_by_key_across_snapshots(
    folder, scores, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_FULL_COPY", 2)
    table = VersionedTable(folder, SCORES, ["key"])
    assert to_sorted_rows(table.read()) == []
    steps = [
        (
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        ),
        ([("a", 3), (None, 2)], [("a", 3), ("b", 1), (None, 2)]),
        ([("a", 0), ("c", 1), ("c", 2)], [("b", 1), ("c", 1), ("c", 2), (None, 2)]),
        ([("b", 0)], [("c", 1), ("c", 2), (None, 2)]),
        ([("a", 4), (None, 0)], [("a", 4), ("c", 1), ("c", 2)]),
    ]
    for changes, expected in steps:
        table.update(scores(*changes), delete_if=col("value") == 0)
        assert to_sorted_rows(table.read()) == expected
    assert to_sorted_rows(table.read(before=2)) == steps[1][1]
    superseded = [Path(path).name for path in table.superseded_folders()]
    assert superseded == ["00000000-full", "00000001-changes", "00000002-changes"]


def test_append_is_idempotent_per_version(folder, scores):
    table = VersionedTable(folder, SCORES)
    for version in (0, 1, 1):
        table.update(scores(("a", version)), version)
    assert to_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_update_overwrites_snapshot_with_same_version(folder, scores):
    table = VersionedTable(folder, SCORES)
    table.replace(scores(("a", 0)))
    table.replace(scores(("abandoned", 1)), 1)
    table.update(scores(("b", 1)), 1)
    assert to_sorted_rows(table.read()) == [("a", 0), ("b", 1)]


def test_read_ignores_uncommitted_version(folder, scores, tmp_path):
    table = VersionedTable(folder, SCORES, ["key"])
    table.replace(scores(("a", 1)))
    table.update(scores(("a", 2), ("b", 2)))
    (tmp_path / "scores" / "00000001-changes" / "_SUCCESS").unlink()
    assert to_sorted_rows(table.read()) == [("a", 1)]
    table.update(scores(("a", 3)))
    assert to_sorted_rows(table.read()) == [("a", 3)]


def test_failed_save_preserves_previous_model(spark, awkward_dir, folder):
    model = load_model(Folder(spark, awkward_dir))
    save_model(model, folder)
    with pytest.raises(PySparkException):
        save_model(
            FactorModel(model.users.limit(1), model.items.select("*", "features")),
            folder,
        )
    for loaded_df, saved_df in zip(load_model(Folder(spark, folder.path)), model):
        assert_same_rows(loaded_df, saved_df)


def test_save_interrupted_during_publish_preserves_new_model(
    spark, awkward_dir, folder, monkeypatch
):
    model = load_model(Folder(spark, awkward_dir))
    original_write = Folder.write
    save_model(model, folder)

    def fail_during_publish(target, name, df):
        if target == folder and name == "item_factors":
            raise Stopped
        return original_write(target, name, df)

    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(Folder, "write", fail_during_publish)
        save_model(FactorModel(model.users.limit(1), model.items.limit(2)), folder)
    assert [factors.count() for factors in load_model(folder)] == [1, 2]
    with pytest.raises(PySparkException):
        save_model(
            FactorModel(model.users, model.items.select("*", "features")), folder
        )
    assert [factors.count() for factors in load_model(folder)] == [1, 2]


def test_interrupted_multi_table_write_is_rejected(folder):
    with pytest.raises(Stopped), folder.writing("pair"):
        raise Stopped
    with pytest.raises(IncompleteWriteError):
        folder.require_finished("pair")


def test_read_and_compaction_skip_unaffected_partitions(folder, scores, tmp_path):
    table = VersionedTable(folder, SCORES, ["key"], part=F.ascii("key"))
    table.replace(scores(("a", 0), ("b", 0), ("c", 0)))
    table.update(scores(("c", 0)), delete_if=lit(True))
    for batch_id in range(1, 21):
        table.update(scores(("a", batch_id)))
    (merged_dir,) = tmp_path.glob("scores/*-merged")
    assert sorted(partition.name for partition in merged_dir.glob("part=*")) == [
        "part=97",
        "part=99",
    ]
    assert {
        Path(file).parent.name
        for file in table.read(near=scores(("a", 0))).inputFiles()
    } == {"part=97"}
    assert to_sorted_rows(table.read()) == [("a", 20), ("b", 0)]
    assert all(path.endswith("changes") for path in table.superseded_folders())


def test_loaded_spark_ml_model_reproduces_als_recommendations(spark, folder):
    ratings = create_literal_df(
        spark,
        [(1, 1, 5), (1, 2, 1), (2, 2, 1), (2, 3, 9)],
        "user int, item int, rating int",
    )
    als_model = ALS(
        rank=2, maxIter=2, implicitPrefs=True, numUserBlocks=1, numItemBlocks=1, seed=1
    ).fit(ratings)
    als_model.save(folder.child("model"))
    item_map = create_literal_df(
        spark,
        [(str(index), index) for index in (1, 2, 3)],
        "item_id string, rmsid_int int",
    )
    expected = als_model.recommendForAllUsers(3).select(
        "user", col("recommendations.item").cast("array<string>")
    )
    assert_same_rows(
        top_items(*load_spark_ml_model(folder.child("model"), item_map)).drop("scores"),
        expected,
    )


@pytest.mark.parametrize("features", [[1.0], [], None])
def test_load_model_rejects_mismatched_vector_dimensions(folder, tmp_path, features):
    write_tables(
        tmp_path,
        user_factors=[(1, [1.0, 2.0])],
        item_factors=[("a", [1.0, 2.0]), ("b", features)],
    )
    with pytest.raises(InvalidModelError, match="different lengths"):
        load_model(folder)
