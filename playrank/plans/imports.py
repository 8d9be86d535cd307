"""Jobs that import external data files and saved Spark ML models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from playrank.operators.frames import union_with_label
from playrank.plans.inputs import RAW_TABLES, load_test_pairs
from playrank.plans.serving import scored_lists
from playrank.runtime import log_summary, run_concurrently, timed
from playrank.sources import files
from playrank.sources.deliveries import conform_to_schema
from playrank.sources.models import load_spark_ml_model
from playrank.sources.schemas import INT, INTERACTIONS, LONG, TEXT, Table, define_table
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder, check_count

SOURCE_COLUMN_MAP = {"listened_at": "timestamp"}
# Mappings from IDs to a Spark ML model's integer indices. The user map is only needed if user IDs exceed 32 bits.
ML_ITEM_MAP = define_table("item_map", recording_msid=TEXT, rmsid_int=INT)
ML_USER_MAP = define_table("user_map", user_id=LONG, user_int=INT)


@timed("import_deliveries")
def import_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Mapping[str, str] = SOURCE_COLUMN_MAP,
    time_unit: str = "seconds",
) -> DataFrame:
    """Ingest source files, conforming their column names and types to the input schemas used by all other jobs.

    Each table arrives as ``<table>.parquet``, or as several ``<table>.<delivery>.parquet`` files whose types may
    differ. Nothing is written unless all of them can be converted. Writes both listens tables and both tracks tables,
    partitioned by delivery, and returns the listens read back from the output.
    """
    source = Folder(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    output.require_apart_from(source)

    def read_deliveries(table: Table) -> DataFrame:
        paths = files.glob_paths(spark, source.child(f"{table.name}.*parquet"))
        if not paths:
            raise FileNotFoundError(f"{source.path} has no delivery of {table.name}.")
        delivery_paths = {
            name.removesuffix(".parquet").removeprefix(f"{table.name}."): path
            for name, path in paths.items()
        }
        raw_dfs = {
            name: spark.read.parquet(path) for name, path in delivery_paths.items()
        }
        return union_with_label(
            {
                name: conform_to_schema(df, table, columns, time_unit)
                for name, df in raw_dfs.items()
            },
            "delivery",
        )

    conformed_dfs = {table.name: read_deliveries(table) for table in RAW_TABLES}

    def write_and_verify(table_name: str) -> DataFrame:
        row_count = conformed_dfs[table_name].count()
        # A partitioned write of an empty DataFrame produces no data files, so the schema would be lost.
        written_df = output.write(
            table_name,
            conformed_dfs[table_name],
            partition_by="delivery" if row_count else None,
        )
        check_count(f"rows of {table_name}", written_df.count(), row_count)
        return written_df

    written_dfs = dict(
        zip(conformed_dfs, run_concurrently(spark, write_and_verify, conformed_dfs))
    )
    listens = union_with_label(
        {table.name: written_dfs[table.name] for table in INTERACTIONS.values()},
        "source_table",
    )
    return listens.select(
        "source_table", "delivery", *INTERACTIONS["train"].schema.names
    )


@timed("score_spark_ml_model")
def score_spark_ml_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    item_map: str | None = None,
    user_map: str | None = None,
) -> DataFrame:
    """Evaluate a saved Spark ML ALS model's recommendations for every test user, without retraining.

    The model and its item map default to ``model`` and ``item_map.parquet`` in the input directory. If no ``user_map``
    path is given, the model's user indices are used as the user IDs.
    """
    source = Folder(spark, data_dir)
    item_map_df = source.read(ML_ITEM_MAP, item_map).withColumnRenamed(
        "recording_msid", "item_id"
    )
    user_map_df = source.read(ML_USER_MAP, user_map) if user_map else None
    model = load_spark_ml_model(
        model_dir or source.child("model"), item_map_df, user_map_df
    )
    scored_recs = materialize(scored_lists(model, load_test_pairs(source)).drop("hits"))
    log_summary(
        "test scores",
        scored_recs.agg(avg("ap").alias("mean_ap"), avg("rr").alias("mean_rr")),
    )
    return scored_recs
