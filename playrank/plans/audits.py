"""Data quality reports on the listens and the user-item matrix, to review before relying on model metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from playrank.operators import profiling
from playrank.operators.cores import k_core_sizes
from playrank.operators.frames import union_with_label
from playrank.operators.ratings import (
    EVENT_KEYS,
    USER_ITEM_KEYS,
    get_user_item_pairs,
    compute_implicit_ratings,
)
from playrank.operators.skew import adaptive_skew_join
from playrank.operators.splitting import TRAIN_FRACTION, split_by_time
from playrank.plans.inputs import (
    load_all_item_listens,
    filter_splits,
    load_item_listens,
    select_split,
    load_split_listens,
    create_split_labels,
)
from playrank.runtime import log, log_summary, timed
from playrank.settings import tasks_for
from playrank.sources.schemas import HOLDOUT_SPLITS, INTERACTIONS, TRACKS
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder, create_literal_df

PREVIEW_ROWS = 10
PERMILLES = (500, 900, 990, 999)
CORE_SUPPORTS = (1, 2, 5, 10, 20)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, distinct values and duplicate rows in the raw tables, and log a preview of each."""
    source, profiles = Folder(spark, data_dir), {}
    for table in (*INTERACTIONS.values(), *TRACKS.values()):
        df = source.read(table)
        log.info("%s has the schema %s", table.name, df.schema.simpleString())
        log_summary(table.name, df.limit(PREVIEW_ROWS))
        profiles[table.name] = profiling.profile_columns(df)
    return union_with_label(profiles, "table_name").select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "repeated_rows",
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listen volume and active time range to identify one-off and outlier accounts."""
    listens = Folder(spark, data_dir).read(INTERACTIONS["train"])
    user_stats = listens.groupBy("user_id").agg(
        count("*").alias("listens"),
        count_distinct("recording_msid").alias("recordings"),
        F.min("listened_at").alias("first_at"),
        F.max("listened_at").alias("last_at"),
    )
    return user_stats.withColumn(
        "listen_share", col("listens") / listens.agg(count("*")).scalar()
    )


def user_recording_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct timestamps (the basis of implicit ratings) per user and raw recording."""
    listens = Folder(spark, data_dir).read(INTERACTIONS["train"])
    return listens.groupBy("user_id", "recording_msid").agg(
        count("*").alias("listens"), count_distinct("listened_at").alias("instants")
    )


def split_balance(
    spark: SparkSession, data_dir: str, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Report each user's train/validation cutoff and how far timestamp ties shift it from the target fraction."""
    listens = (
        Folder(spark, data_dir)
        .read(INTERACTIONS["train"])
        .select("user_id", "listened_at")
    )
    timestamp_counts = (
        split_by_time(listens, train_share)
        .groupBy("user_id", "split_name", "listened_at")
        .count()
    )

    def when_split(split: str, column: str) -> Column:
        return when(col("split_name") == split, col(column))

    return timestamp_counts.groupBy("user_id").agg(
        F.sum(when_split("train", "count")).alias("train_rows"),
        F.sum(when_split("val", "count").otherwise(0)).alias("val_rows"),
        (F.sum(when_split("train", "count")) / F.sum("count")).alias("train_share"),
        F.max(when_split("train", "listened_at")).alias("last_train_at"),
        F.min(when_split("val", "listened_at")).alias("first_val_at"),
        F.max("count").alias("largest_tie"),
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-start users, cold-start items and repeated train pairs per holdout split. These bound any metric."""
    pairs = materialize(
        load_split_listens(Folder(spark, data_dir))
        .select("split_name", *USER_ITEM_KEYS)
        .dropna()
        .distinct()
    )
    train_pairs = select_split(pairs, "train")
    holdout_pairs = filter_splits(pairs, HOLDOUT_SPLITS)

    def flag_matches(df: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
        return adaptive_skew_join(
            df, lookup_df.withColumn(flag_col, lit(True)), lookup_df.columns, "left"
        ).fillna({flag_col: False})

    train_items = train_pairs.select("item_id").distinct()
    holdout_items = flag_matches(
        holdout_pairs.select("split_name", "item_id").distinct(),
        train_items,
        "warm_item",
    )
    item_summary = holdout_items.groupBy("split_name").agg(
        count("*").alias("item_count"), count_if(~col("warm_item")).alias("cold_items")
    )
    user_stats = (
        flag_matches(
            flag_matches(holdout_pairs, train_pairs, "repeat"), train_items, "warm_item"
        )
        .groupBy("split_name", "user_id")
        .agg(
            count("*").alias("heard"),
            count_if("warm_item").alias("warm"),
            count_if("repeat").alias("repeats"),
        )
    )
    user_stats = flag_matches(
        user_stats, train_pairs.select("user_id").distinct(), "warm_user"
    )
    warm_pair_count = when(col("warm_user"), col("warm")).otherwise(0)
    user_summary = user_stats.groupBy("split_name").agg(
        count("*").alias("users"),
        F.sum("heard").alias("pairs"),
        count_if(~col("warm_user")).alias("cold_users"),
        F.sum(col("heard") - warm_pair_count).alias("cold_pairs"),
        F.sum("repeats").alias("repeat_pairs"),
        count_if(warm_pair_count == 0).alias("unreachable_users"),
    )
    report = (
        create_split_labels(spark, HOLDOUT_SPLITS)
        .join(user_summary, "split_name", "left")
        .join(item_summary, "split_name", "left")
    )
    size_cols = ("users", "item_count", "pairs")
    cold_start_cols = ("cold_users", "cold_items", "cold_pairs")
    return report.fillna(0).select(
        "split_name", *size_cols, *cold_start_cols, "repeat_pairs", "unreachable_users"
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimensions and density of the train matrix, for sizing a training run."""
    ratings = compute_implicit_ratings(
        load_split_listens(Folder(spark, data_dir), ["train"])
    )
    valid_rating = when(
        col("user_id").isNotNull() & col("item_id").isNotNull(), col("ratings")
    )
    num_users = count_distinct("user_id")
    num_items = count_distinct("item_id")
    return ratings.agg(
        num_users.alias("num_users"),
        num_items.alias("num_items"),
        count(valid_rating).alias("entries"),
        try_divide(count(valid_rating), num_users.cast("double") * num_items).alias(
            "density"
        ),
        F.max(valid_rating).alias("max_rating"),
        count_if(valid_rating > 1).alias("repeat_entries"),
    )


def matrix_core_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core sizes to measure how much of the matrix is dense enough for matrix factorization."""
    return k_core_sizes(
        get_user_item_pairs(load_item_listens(Folder(spark, data_dir), "train")),
        CORE_SUPPORTS,
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of listens per user, users per item and ratings, to choose damping and confidence constants."""
    source = Folder(spark, data_dir)
    listens_by_pair = (
        load_item_listens(source, "train")
        .select(*EVENT_KEYS)
        .dropna()
        .groupBy(*USER_ITEM_KEYS)
    )
    with tasks_for(spark, source.read(INTERACTIONS["train"]).count()):
        pair_counts = materialize(
            listens_by_pair.agg(
                count("*").alias("plays"),
                count_distinct("listened_at").alias("ratings"),
            )
        )
    measures = {
        "listens_per_user": pair_counts.groupBy("user_id")
        .agg(F.sum("plays").alias("value"))
        .select("value"),
        "users_per_item": pair_counts.groupBy("item_id")
        .agg(count("*").alias("value"))
        .select("value"),
        "rating": pair_counts.select(col("ratings").alias("value")),
    }
    quantiles = profiling.compute_count_quantiles(
        union_with_label(measures, "measure_name"), "measure_name", PERMILLES
    )
    key_rows = [(measure, permille) for measure in measures for permille in PERMILLES]
    report_keys = create_literal_df(
        spark, key_rows, "measure_name string, permille int"
    )
    return report_keys.join(quantiles, report_keys.columns, "left").fillna(
        {"population": 0}
    )


@timed("approx_item_listeners")
def approx_item_listeners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate all-time distinct listeners per item from yearly sketches that merge without rescanning listens.

    Writes ``listener_summaries``.
    """
    sketches = profiling.build_listener_sketches(
        load_all_item_listens(Folder(spark, data_dir))
    )
    return profiling.merge_listener_sketches(
        Folder.for_output(spark, output_dir).write("listener_summaries", sketches)
    )
