"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playrank import settings
from playrank.jobs import JOBS
from playrank.sources.tables import Folder, SchemaMismatchError
from playrank.sources.versioned import VersionedTable
from playrank.statements import get_all_statements
from playrank.streaming import intake, running
from playrank.streaming.personal import SCORE_HISTORY
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    select,
    create_session,
    started,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
NUM_FILES = 3


def run_in_instalments(job: str, spark, tables: str, folder: Path):
    """Ingest two files, simulate a crash just before the second batch commits, and restart with a backdated third file."""
    data_dir = folder / "data"
    output_dir = folder / "output"
    shutil.copytree(
        tables, data_dir, ignore=shutil.ignore_patterns("interactions_test.parquet")
    )
    (data_dir / "interactions_test.parquet").mkdir()
    listens = pq.read_table(f"{tables}/interactions_test.parquet")

    def write_input_file(index: int) -> None:
        chunk = listens.take(np.arange(index, listens.num_rows, NUM_FILES))
        pq.write_table(
            chunk, data_dir / "interactions_test.parquet" / f"{index}.parquet"
        )

    write_input_file(0)
    write_input_file(1)
    JOBS[job](spark, str(data_dir), str(output_dir))
    for commit_file in [
        *output_dir.glob("_checkpoints/*/commits/1"),
        *output_dir.glob("_checkpoints/*/commits/.1.crc"),
    ]:
        commit_file.unlink()
    write_input_file(2)
    os.utime(data_dir / "interactions_test.parquet" / "2.parquet", (1, 1))
    return JOBS[job](spark, str(data_dir), str(output_dir))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def results(spark, awkward_dir, folder):
    session = create_session(
        spark,
        {settings.STREAM_FILES_PER_BATCH.key: 1, "spark.sql.shuffle.partitions": 2},
    )
    calls = {
        job: partial(run_in_instalments, job, session, awkward_dir, folder / job)
        for job in reversed(STREAMING_JOBS)
    }
    with started(calls) as futures:
        yield futures


@pytest.mark.parametrize(
    "job", [job for job in STREAMING_JOBS if job in get_all_statements()]
)
def test_stream_matches_reference_sql_after_batch_replay(results, awkward_dir, job):
    assert_same_rows(
        results[job].result(), run_sql(awkward_dir, get_all_statements()[job])
    )


def test_refreshed_recommendations_use_all_user_listens(results, awkward_dir):
    items = brute_force.load_factors(awkward_dir, "item_factors")
    ratings = brute_force.load_ratings(awkward_dir, "test_listens", items)
    users = dict(
        zip(
            ratings.users,
            brute_force.solve(ratings.matrix, np.array(list(items.values())), 2, 0.1),
        )
    )
    assert (
        brute_force.compute_recalls(
            results["stream_refresh_recommendations"].result(), users, items, 100
        ).min()
        == 1
    )


def test_incomplete_listens_are_quarantined_once_with_null_column_names(
    results, spark, awkward_dir, folder
):
    results["stream_canonical_ingest"].result()
    column_names = running.SOURCE_TABLE.schema.names
    expected = [
        (*row, [name for name, value in zip(column_names, row) if value is None])
        for row in select(awkward_dir, "FROM interactions_test")
        if None in row
    ]
    actual = spark.read.parquet(
        str(
            folder / "stream_canonical_ingest" / "output" / "incomplete_listens.parquet"
        )
    )
    assert_same_rows(actual, expected)


def test_scores_are_recorded_once_per_batch(results, spark, folder):
    final_scores = results["stream_list_scores"].result()
    history_df = VersionedTable(
        Folder(spark, str(folder / "stream_list_scores" / "output")), SCORE_HISTORY
    ).read()
    history_rows = to_sorted_rows(history_df)
    assert [row[0] for row in history_rows] == sorted(
        list(range(NUM_FILES)) * final_scores.num_rows
    )
    assert_same_rows(
        [row[1:] for row in history_rows if row[0] == NUM_FILES - 1], final_scores
    )


def test_failed_batch_stops_job_and_restores_session_config(
    spark, awkward_dir, tmp_path
):
    def fail_batch(batch_df, batch_id):
        raise Stopped

    session = create_session(spark, {settings.STREAM_POLL_SECONDS.key: 1})
    counts = (
        running.open_listen_source(Folder(session, awkward_dir))
        .stream.groupBy()
        .count()
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        running.run(
            Folder(session, str(tmp_path)),
            counts=running.create_batch_sink(counts, fail_batch),
        )
    assert not session.streams.active
    assert all(
        session.conf.get(key, None) is None for key in running.STATE_STORE_SETTINGS
    )


def test_stream_rejects_schema_mismatch(spark, awkward_dir, tmp_path):
    shutil.copy(
        f"{awkward_dir}/tracks_test.parquet", tmp_path / "interactions_test.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="user_id"):
        intake.stream_ratings(spark, str(tmp_path))


def test_stream_starts_with_empty_source_directory(spark, awkward_dir, tmp_path):
    shutil.copy(f"{awkward_dir}/tracks_test.parquet", tmp_path)
    (tmp_path / "interactions_test.parquet").mkdir()
    assert to_sorted_rows(intake.stream_ratings(spark, str(tmp_path))) == []
