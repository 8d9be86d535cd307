"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from playrank.cli import parse_arguments, run_job
from playrank.jobs import JOBS
from tests.support import assert_same_rows, select

FOLDER_ARGS = ["--input", "in", "--output", "out"]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_writes_job_result_to_parquet(spark, awkward_dir, tmp_path):
    run_job(
        spark,
        parse_arguments(
            [
                "top_damped",
                "--input",
                awkward_dir,
                "--result",
                str(tmp_path),
                "--set",
                "k=3",
            ]
        ),
    )
    expected_sql = "SELECT pos, item_id FROM damped_lists WHERE beta_g = 1000 AND beta_i = 100000 AND pos <= 3"
    actual = pq.read_table(
        tmp_path / "top_damped_result.parquet", columns=["pos", "item_id"]
    )
    assert_same_rows(actual, select(awkward_dir, expected_sql))
