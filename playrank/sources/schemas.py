"""Names and schemas of the input tables and the intermediate tables shared between jobs."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, TIME = DateType(), TimestampNTZType()
TEXTS = ArrayType(TEXT)
DOUBLES = ArrayType(DOUBLE)
VECTOR = ArrayType(FloatType())


class Table(NamedTuple):
    """A Parquet file or directory named ``<name>.parquet`` and its required schema."""

    name: str
    schema: StructType


def define_table(name: str, **columns: DataType) -> Table:
    """Define a table whose columns are all nullable."""
    return Table(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


# Raw inputs arrive in two batches, each with a listens table and a snapshot of the tracks table at that time.
DELIVERIES = ("train", "test")
INTERACTIONS = {
    batch: define_table(
        f"interactions_{batch}", user_id=LONG, recording_msid=TEXT, listened_at=TIME
    )
    for batch in DELIVERIES
}
TRACKS = {
    batch: define_table(
        f"tracks_{batch}",
        recording_msid=TEXT,
        artist_name=TEXT,
        track_name=TEXT,
        recording_mbid=TEXT,
    )
    for batch in DELIVERIES
}
EXTERNAL_LISTS = define_table(
    "external_recs", user_id=LONG, model_name=TEXT, recommendations=TEXTS
)

# Factor model tables, whether trained by playrank or externally.
USER_FACTORS = define_table("user_factors", user_id=LONG, features=VECTOR)
ITEM_FACTORS = define_table("item_factors", item_id=TEXT, features=VECTOR)
MODEL_TABLES = (USER_FACTORS, ITEM_FACTORS)

# Tables that must be consistent with each other are written as a group.
MODEL_GROUP = "model"
SPLIT_GROUP = "split"
RATING_GROUP = "rating"

# Intermediate tables shared between jobs.
SPLITS = ("train", "val", "test")
HOLDOUT_SPLITS = ("val", "test")
SPLIT_LISTENS = {
    split: define_table(
        f"listens_{split}",
        user_id=LONG,
        item_id=TEXT,
        listened_at=TIME,
        percent_rank=DOUBLE,
    )
    for split in SPLITS
}
ITEM_ID_MAP = define_table("item_id_map", item_id=TEXT, rmsid_int=INT)
RATINGS = {
    split: define_table(f"ratings_{split}", user_id=LONG, rmsid_int=INT, ratings=LONG)
    for split in SPLITS
}
