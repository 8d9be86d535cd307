"""Shared helpers for loading listens and splits from an input directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playrank.operators.canonical import with_item_ids
from playrank.operators.frames import union_with_label
from playrank.operators.ratings import EVENT_KEYS, USER_ITEM_KEYS
from playrank.operators.splitting import split_by_time
from playrank.runtime import log
from playrank.sources import files
from playrank.sources.schemas import (
    DELIVERIES,
    INTERACTIONS,
    SPLIT_GROUP,
    SPLIT_LISTENS,
    SPLITS,
    TRACKS,
)
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder, StaleTablesError, create_literal_df

RAW_TABLES = (*INTERACTIONS.values(), *TRACKS.values())


def load_item_listens(source: Folder, delivery: str) -> DataFrame:
    """Load one delivery's listens, with ``item_id`` resolved from the same delivery's tracks table."""
    return with_item_ids(
        source.read(INTERACTIONS[delivery]), source.read(TRACKS[delivery])
    )


def load_all_item_listens(source: Folder) -> DataFrame:
    """Return the union of ``load_item_listens`` for the train and test deliveries."""
    return load_item_listens(source, "train").unionByName(
        load_item_listens(source, "test")
    )


def load_test_pairs(source: Folder) -> DataFrame:
    """Load the distinct test user-item pairs, including nulls. Materialized because evaluation reads them repeatedly."""
    return materialize(
        load_item_listens(source, "test").select(*USER_ITEM_KEYS).distinct()
    )


def load_raw_listens(source: Folder) -> dict[str, DataFrame]:
    """Load both raw listens tables, keyed by table name."""
    return {
        INTERACTIONS[delivery].name: source.read(INTERACTIONS[delivery])
        for delivery in DELIVERIES
    }


def derive_splits(
    source: Folder,
    with_test: bool = True,
    split_fn: Callable[[DataFrame], DataFrame] = split_by_time,
) -> DataFrame:
    """Add ``item_id`` and ``split_name`` to raw listens. ``split_fn`` splits the train delivery; the other is 'test'."""
    history = source.read(INTERACTIONS["train"])
    listens = with_item_ids(
        split_fn(history), source.read(TRACKS["train"]), counted=history
    )
    if not with_test:
        return listens
    test_listens = load_item_listens(source, "test").withColumn(
        "split_name", lit("test")
    )
    return listens.unionByName(test_listens, allowMissingColumns=True)


def has_current_splits(source: Folder) -> bool:
    """Return whether up-to-date split tables exist. Raise if they are stale with no raw tables to fall back on."""
    if not source.has(*SPLIT_LISTENS.values()):
        return False
    source.require_finished(SPLIT_GROUP)
    raw_paths = source.paths_of(RAW_TABLES)
    has_raw = all(files.exists(source.spark, path) for path in raw_paths)
    if not source.is_stale(SPLIT_GROUP, raw_paths if has_raw else ()):
        return True
    if not has_raw:
        raise StaleTablesError(
            f"The listens that the split tables in {source.path} were made from have changed since."
        )
    log.warning("the split tables in %s are out of date and are not used", source.path)
    return False


def get_split_input_paths(source: Folder) -> list[str]:
    """Return the paths of the tables that ``load_split_listens`` reads."""
    return source.paths_of(
        SPLIT_LISTENS.values() if has_current_splits(source) else RAW_TABLES
    )


def load_split_listens(source: Folder, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Load canonical listens with ``split_name`` from up-to-date split tables, or derive them from the raw tables."""
    if has_current_splits(source):
        log.info("starting from the split tables in %s", source.path)
        listens = union_with_label(
            {split: source.read(SPLIT_LISTENS[split]) for split in splits}, "split_name"
        )
    else:
        listens = filter_splits(
            derive_splits(source, with_test="test" in splits), splits
        )
    return listens.select("split_name", *EVENT_KEYS)


def filter_splits(df: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.where(col("split_name").isin(*splits))


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the ``split_name`` column."""
    return filter_splits(df, [split]).drop("split_name")


def create_split_labels(spark: SparkSession, splits: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per split, so that reports include empty splits."""
    return create_literal_df(spark, [(split,) for split in splits], "split_name string")
