"""Tests for ingesting source files and importing saved Spark ML models."""

import shutil
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS

from playrank.plans import imports
from playrank.sources.deliveries import conform_to_schema
from playrank.sources.models import InvalidModelError
from playrank.sources.schemas import LONG, TIME, define_table
from playrank.sources.tables import SchemaMismatchError
from playrank.statements import get_all_statements
from tests.support import to_sorted_rows, write_rows, write_tables

VISITS = define_table("visits", user_id=LONG, listened_at=TIME)
# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)


@pytest.fixture
def delivered(spark, tmp_path_factory):
    def ingest(user_ids, timestamps, **options):
        path = str(tmp_path_factory.mktemp("delivery") / "visits.parquet")
        pq.write_table(pa.table({"user_id": user_ids, "timestamp": timestamps}), path)
        return to_sorted_rows(
            conform_to_schema(
                spark.read.parquet(path), VISITS, imports.SOURCE_COLUMN_MAP, **options
            )
        )

    return ingest


def test_casts_narrow_ids_and_all_time_types_losslessly(delivered):
    user_ids = pa.array([7], pa.int16())
    epoch_seconds = int(DST_GAP_TIMESTAMP.replace(tzinfo=UTC).timestamp())
    for timestamp in (
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP.replace(tzinfo=UTC),
        epoch_seconds,
    ):
        assert delivered(user_ids, [timestamp]) == [(7, DST_GAP_TIMESTAMP)]
    assert delivered(user_ids, [-1], time_unit="milliseconds") == [
        (7, datetime(1969, 12, 31, 23, 59, 59, 999_000))
    ]
    assert delivered(user_ids, [date(2019, 3, 10)]) == [(7, datetime(2019, 3, 10))]


def test_rejects_lossy_casts_missing_columns_and_out_of_range_values(spark, delivered):
    for user_id, timestamp in ((1.0, 0), ("1", 0), (1, 0.5), (1, "2019-03-10")):
        with pytest.raises(SchemaMismatchError, match="without loss"):
            delivered([user_id], [timestamp])
    with pytest.raises(SchemaMismatchError, match="lacks the column"):
        conform_to_schema(spark.range(1), VISITS, {})
    with pytest.raises(PySparkException, match="out of range"):
        conform_to_schema(
            spark.range(2**62, 2**62 + 1),
            VISITS,
            dict.fromkeys(VISITS.schema.names, "id"),
        ).collect()


@pytest.fixture(scope="module")
def model_folder(spark, tmp_path_factory):
    """Save an ALS model where user 1 prefers item 1 and user 2 prefers item 2.

    In the test split, both users and a cold-start user listen to the item with index 2.
    """
    folder = tmp_path_factory.mktemp("saved")
    ratings_df = spark.createDataFrame(
        [(1, 1, 5), (2, 2, 5)], "user int, item int, rating int"
    )
    als = ALS(
        rank=2, maxIter=2, implicitPrefs=True, numUserBlocks=1, numItemBlocks=1, seed=1
    )
    als.fit(ratings_df).save(str(folder / "model"))
    write_tables(
        folder, interactions_test=[(user_id, "b", None) for user_id in (1, 2, 3)]
    )
    return folder


def test_uses_model_indices_as_user_ids_without_a_user_map(spark, model_folder):
    write_rows(
        model_folder / "item_map.parquet",
        imports.ML_ITEM_MAP,
        [("a", 1), ("b", 2), ("unused", 3)],
    )
    expected = [(1, ["a", "b"], 0.5, 0.5), (2, ["b", "a"], 1.0, 1.0), (3, [], 0.0, 0.0)]
    assert (
        to_sorted_rows(imports.score_spark_ml_model(spark, str(model_folder)))
        == expected
    )


@pytest.mark.parametrize(
    ("entries", "fault"),
    [([("a", 1)], "lacks"), ([("a", 1), ("b", 2), ("c", 2)], "repeats")],
)
def test_rejects_item_map_with_missing_or_duplicate_indices(
    spark, model_folder, tmp_path, entries, fault
):
    write_rows(tmp_path / "map", imports.ML_ITEM_MAP, entries)
    with pytest.raises(InvalidModelError, match=f"{fault} the number 2"):
        imports.score_spark_ml_model(
            spark, str(model_folder), item_map=str(tmp_path / "map")
        )
