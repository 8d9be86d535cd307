"""Factor models and their persistence as the ``user_factors`` and ``item_factors`` tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from playrank.runtime import run_concurrently
from playrank.sources.schemas import (
    ITEM_FACTORS,
    MODEL_GROUP,
    USER_FACTORS,
    VECTOR,
    Table,
)
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder


class InvalidModelError(ValueError):
    """A stored model has inconsistent factor vectors or id mappings."""


class FactorModel(NamedTuple):
    """Latent ``features`` keyed by ``user_id`` and by ``item_id``. Their dot product is the predicted preference."""

    users: DataFrame
    items: DataFrame

    def with_item_ids(self, item_map: DataFrame) -> "FactorModel":
        """Map the item indices of a newly fitted model back to item ids."""
        items = self.items.withColumnRenamed("item_id", "rmsid_int").join(
            item_map, "rmsid_int"
        )
        return FactorModel(self.users, items.select("item_id", "features"))

    def in_single_precision(self) -> "FactorModel":
        """Select only the ids and vectors, casting the vectors to the single precision used for storage."""
        features = col("features").cast(VECTOR)
        return FactorModel(
            self.users.select("user_id", features),
            self.items.select("item_id", features),
        )


def save_model(model: FactorModel, folder: Folder) -> None:
    """Atomically replace the stored model. After an interruption, either the old or the new model loads in full.

    The model is first written to a staging folder, which serves reads until the copy to ``folder`` completes.
    """
    staging = _get_staging_folder(folder)
    if _resolve_readable_folder(folder) != folder:
        _write_factors(load_model(staging), folder)
    _write_factors(_write_factors(model, staging), folder)


def _get_staging_folder(folder: Folder) -> Folder:
    return Folder(folder.spark, folder.child("_incoming_model"))


def _resolve_readable_folder(folder: Folder) -> Folder:
    return (
        folder
        if folder.is_finished(MODEL_GROUP)
        or not _get_staging_folder(folder).has(ITEM_FACTORS)
        else _get_staging_folder(folder)
    )


def _write_factors(model: FactorModel, folder: Folder) -> FactorModel:
    factor_dfs = {USER_FACTORS.name: model.users, ITEM_FACTORS.name: model.items}
    with folder.writing(MODEL_GROUP):
        return FactorModel(
            *run_concurrently(
                folder.spark,
                lambda name: folder.write(name, factor_dfs[name]),
                factor_dfs,
            )
        )


def load_model(folder: Folder) -> FactorModel:
    """Load a model written by ``save_model`` or by an external system."""
    return FactorModel(*load_vectors(folder, USER_FACTORS, ITEM_FACTORS))


def load_spark_ml_model(
    path: str, item_map: DataFrame, user_map: DataFrame | None = None
) -> FactorModel:
    """Load a saved Spark ML ALS model and map its indices back to ids.

    ``item_map`` has ``item_id`` and ``rmsid_int``; ``user_map`` has ``user_id`` and ``user_int``. Without a user map,
    the user indices are used as ids. Each index in the model must appear exactly once in its map.
    """
    als_model = ALSModel.load(path)
    items = _restore_ids(als_model.itemFactors, item_map.select("rmsid_int", "item_id"))
    if user_map is None:
        return FactorModel(
            als_model.userFactors.select(
                col("id").cast("long").alias("user_id"), "features"
            ),
            items,
        )
    return FactorModel(
        _restore_ids(als_model.userFactors, user_map.select("user_int", "user_id")),
        items,
    )


def _restore_ids(vectors: DataFrame, id_map: DataFrame) -> DataFrame:
    index_col, id_col = id_map.columns
    by_index = id_map.dropna(subset=index_col).groupBy(col(index_col).alias("id"))
    mappings = by_index.agg(count("*").alias("rows"), F.min(id_col).alias(id_col))
    mapped_df = materialize(
        mappings.join(vectors, "id", "full").where("features IS NOT NULL OR rows > 1")
    )
    if invalid_row := mapped_df.where(f"rows > 1 OR {id_col} IS NULL").first():
        reason = "repeats" if (invalid_row.rows or 0) > 1 else "lacks"
        raise InvalidModelError(
            f"The map of {id_col} {reason} the number {invalid_row.id}."
        )
    return mapped_df.select(id_col, "features")


def load_vectors(folder: Folder, *tables: Table) -> list[DataFrame]:
    """Load the given factor tables, validating that the save completed and all vectors have the same nonzero length."""
    folder = _resolve_readable_folder(folder)
    folder.require_finished(MODEL_GROUP)
    factor_dfs = [folder.read(table) for table in tables]
    lengths = reduce(
        DataFrame.union,
        (df.select(array_size("features").alias("length")) for df in factor_dfs),
    )
    min_length, max_length = (
        lengths.fillna(0).agg(F.min("length"), F.max("length")).first()
    )
    if min_length is not None and not 0 < min_length == max_length:
        raise InvalidModelError(
            f"The vectors in {folder.path} are missing, empty or of different lengths."
        )
    return factor_dfs
