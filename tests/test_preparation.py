"""Test the output of the preparation jobs and its use by downstream jobs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playrank.functions.hashing import hash_bucket
from playrank.statements import get_all_statements
from tests.support import select

RAW_COLUMNS = "user_id, recording_msid, listened_at"


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("prepared")


def stored(folder: Path, table_name: str):
    return pq.read_table(folder / f"{table_name}.parquet")


def test_hash_bucket_avoids_skew_for_evenly_spaced_ids(spark):
    bucket_counts = spark.range(0, 50_000, 50).groupBy(hash_bucket(50, "id")).count()
    assert bucket_counts.agg(F.max("count")).first()[0] < 50
