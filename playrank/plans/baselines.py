"""Popularity and user-history baselines for benchmarking trained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
)

from playrank.operators import popularity
from playrank.operators.canonical import with_item_ids
from playrank.operators.evaluation import (
    add_user_counts,
    find_global_hits,
    compute_mean_metrics,
    find_personalized_hits,
)
from playrank.operators.frames import collect_sorted, union_with_label, top_k_per_group
from playrank.operators.popularity import (
    DAMPING_GRID,
    DAMPING_SCHEMA,
    DEFAULT_DAMPING,
    Damping,
)
from playrank.operators.ratings import USER_ITEM_KEYS, compute_implicit_ratings
from playrank.operators.splitting import PERIODS
from playrank.plans.inputs import (
    load_all_item_listens,
    derive_splits,
    filter_splits,
    load_item_listens,
    select_split,
    load_split_listens,
    create_split_labels,
)
from playrank.runtime import log_summary, timed
from playrank.settings import LIST_LENGTH
from playrank.sources.schemas import HOLDOUT_SPLITS, SPLITS, TRACKS
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder, create_literal_df


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens and distinct listeners per train item, the input to both popularity rankings."""
    return popularity.compute_item_statistics(
        popularity.count_plays(load_split_listens(Folder(spark, data_dir), ["train"]))
    )


def top_distinct_listeners(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` items by distinct train listeners, with their recordings' most common artist and title."""
    top_items = popularity.top_items_by_listeners(
        item_stats(spark, data_dir), k
    ).select("pos", "item_id", "num_users")
    top_items = create_literal_df(spark, top_items.collect(), top_items.schema)
    tracks = Folder(spark, data_dir).read(TRACKS["train"])
    top_tracks = with_item_ids(tracks, tracks).join(
        broadcast(top_items), "item_id", "left_semi"
    )
    name_counts = top_tracks.groupBy("item_id", "artist_name", "track_name").count()
    sort_order = [
        desc("count"),
        asc_nulls_last("artist_name"),
        asc_nulls_last("track_name"),
    ]
    item_names = top_k_per_group(name_counts, ["item_id"], sort_order, 1).drop("pos")
    return top_items.join(item_names, "item_id", "left").select(
        *top_items.columns, "artist_name", "track_name"
    )


def top_damped(
    spark: SparkSession,
    data_dir: str,
    beta_g: int = DEFAULT_DAMPING.beta_g,
    beta_i: int = DEFAULT_DAMPING.beta_i,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` items by damped train listens per listener."""
    return popularity.top_items_by_damped_score(
        item_stats(spark, data_dir), Damping(beta_g, beta_i), k
    )


def top_recent_popularity(
    spark: SparkSession,
    data_dir: str,
    half_life_days: float = 90.0,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` items by time-decayed listener count as of the start of the test year."""
    listens = load_item_listens(Folder(spark, data_dir), "train")
    return popularity.top_items_by_decayed_listeners(
        listens, PERIODS.test_from, half_life_days, k
    )


@timed("baseline_distinct_listeners")
def baseline_distinct_listeners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend the top 100 items by distinct train listeners to every user, and evaluate on all three splits.

    Reads raw or split tables. Writes ``listener_baseline_scores``.
    """
    play_counts = _count_plays_by_split(Folder(spark, data_dir), SPLITS)
    top_items = popularity.top_items_by_listeners(
        popularity.compute_item_statistics(select_split(play_counts, "train"))
    )
    ground_truth = play_counts.drop("plays")
    hits = find_global_hits(top_items.select("pos", "item_id"), ground_truth)
    metrics = compute_mean_metrics(
        hits, add_user_counts(ground_truth, create_split_labels(spark, SPLITS))
    )
    metrics = metrics.select("split_name", "users", "mean_ap", "mean_rr")
    return Folder.for_output(spark, output_dir).write(
        "listener_baseline_scores", metrics
    )


def damped_grid(
    spark: SparkSession, data_dir: str, grid: Sequence[Damping] = DAMPING_GRID
) -> DataFrame:
    """Evaluate every damping setting on validation to measure sensitivity to each parameter."""
    play_counts = _count_plays_by_split(Folder(spark, data_dir), ["train", "val"])
    return _evaluate_damping_grid(
        _build_damped_recommendations(play_counts, grid), play_counts, grid, ["val"]
    ).drop("split_name")


@timed("baseline_damped_tuned")
def baseline_damped_tuned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[Damping] = DAMPING_GRID,
) -> DataFrame:
    """Tune damped popularity on validation, then evaluate the best-MAP, best-MRR and pinned default settings.

    Reads raw or split tables. The test split is evaluated only after tuning. Writes ``damped_baseline_scores``.
    """
    play_counts = _count_plays_by_split(Folder(spark, data_dir), SPLITS)
    recs = materialize(
        _build_damped_recommendations(
            play_counts, sorted({*map(Damping._make, grid), DEFAULT_DAMPING})
        )
    )
    val_metrics = log_summary(
        "damping on validation",
        _evaluate_damping_grid(recs, play_counts, grid, ["val"]),
    )
    selected_settings = [
        (
            "best_map",
            popularity.select_best_damping(val_metrics, "mean_ap"),
            HOLDOUT_SPLITS,
        ),
        (
            "best_mrr",
            popularity.select_best_damping(val_metrics, "mean_rr"),
            HOLDOUT_SPLITS,
        ),
        ("pinned", DEFAULT_DAMPING, SPLITS),
    ]
    key_rows = [
        (choice, split, *damping)
        for choice, damping, splits in selected_settings
        for split in splits
    ]
    report_keys = create_literal_df(
        spark, key_rows, f"choice string, split_name string, {DAMPING_SCHEMA}"
    )
    metrics = _evaluate_damping_grid(
        recs,
        play_counts,
        sorted({damping for _, damping, _ in selected_settings}),
        SPLITS,
    )
    metrics = report_keys.join(metrics, ["split_name", *Damping._fields]).select(
        *report_keys.columns, "mean_ap", "mean_rr"
    )
    return Folder.for_output(spark, output_dir).write("damped_baseline_scores", metrics)


def raw_vs_canonical_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the distinct-listener baseline with raw and canonical IDs to measure the effect of record linkage."""
    interactions = materialize(
        derive_splits(Folder(spark, data_dir)).drop("listened_at").distinct()
    )
    pairs_by_id_kind = {
        "raw": interactions.select(
            "split_name", "user_id", col("recording_msid").alias("item_id")
        ),
        "canonical": interactions.select("split_name", *USER_ITEM_KEYS),
    }
    pairs = union_with_label(pairs_by_id_kind, "id_kind")
    train_pairs = select_split(pairs, "train").dropna(subset="item_id")
    listener_counts = materialize(
        train_pairs.groupBy("id_kind", "item_id").agg(
            count_distinct("user_id").alias("num_users")
        )
    )
    recs = top_k_per_group(
        listener_counts, ["id_kind"], [desc("num_users"), "item_id"], LIST_LENGTH
    ).drop("num_users")

    ground_truth = filter_splits(pairs, HOLDOUT_SPLITS)
    key_rows = [
        (id_kind, split) for id_kind in pairs_by_id_kind for split in HOLDOUT_SPLITS
    ]
    eval_groups = add_user_counts(
        filter_splits(pairs_by_id_kind["raw"], HOLDOUT_SPLITS),
        create_literal_df(spark, key_rows, "id_kind string, split_name string"),
    )
    item_counts = listener_counts.groupBy("id_kind").agg(
        count("*").alias("train_items")
    )
    metrics = compute_mean_metrics(
        find_global_hits(recs, ground_truth), eval_groups
    ).join(item_counts, "id_kind", "left")
    return metrics.fillna({"train_items": 0}).select(
        "id_kind", "split_name", "train_items", "mean_ap", "mean_rr"
    )


def yearly_backtest(
    spark: SparkSession,
    data_dir: str,
    first_year: int = PERIODS.history_from.year,
    last_year: int = PERIODS.test_from.year,
) -> DataFrame:
    """Backtest the distinct-listener baseline by year, fit on all prior years, to check if one test year is typical."""
    listens = load_all_item_listens(Folder(spark, data_dir)).select(
        *USER_ITEM_KEYS, F.year("listened_at").alias("test_year")
    )
    yearly_pairs = materialize(
        listens.dropna()
        .where(col("test_year").between(first_year, last_year))
        .distinct()
    )

    # A user counts toward an item's listeners in every year after the year of their first listen to it.
    first_listens = (
        yearly_pairs.where(col("test_year") < last_year)
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.min("test_year").alias("year"))
    )
    new_listener_counts = first_listens.groupBy("item_id", "year").count()
    exploded_counts = new_listener_counts.withColumn(
        "test_year", explode(sequence(col("year") + 1, lit(last_year)))
    )
    cumulative_counts = exploded_counts.groupBy("test_year", "item_id").agg(
        F.sum("count").alias("num_users")
    )
    recs = top_k_per_group(
        cumulative_counts, ["test_year"], [desc("num_users"), "item_id"], LIST_LENGTH
    ).drop("num_users")

    test_years = create_literal_df(
        spark,
        [(year,) for year in range(first_year + 1, last_year + 1)],
        "test_year int",
    )
    metrics = compute_mean_metrics(
        find_global_hits(recs, yearly_pairs), add_user_counts(yearly_pairs, test_years)
    )
    return metrics.select("test_year", "users", "mean_ap", "mean_rr")


def own_history_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommending each user's most played items, the baseline for models that do not exclude seen items."""
    ratings = materialize(
        compute_implicit_ratings(
            load_split_listens(Folder(spark, data_dir)), ["split_name", *USER_ITEM_KEYS]
        )
    )
    train_ratings = select_split(ratings, "train").dropna()
    top_items = top_k_per_group(
        train_ratings, ["user_id"], [desc("ratings"), "item_id"], LIST_LENGTH
    )
    recs = top_items.groupBy("user_id").agg(
        collect_sorted("item_id", "pos").alias("recommendations")
    )
    ground_truth = filter_splits(ratings, HOLDOUT_SPLITS).drop("ratings")
    metrics = compute_mean_metrics(
        find_personalized_hits(recs, ground_truth),
        add_user_counts(ground_truth, create_split_labels(spark, HOLDOUT_SPLITS)),
    )
    return metrics.select("split_name", "users", "mean_ap", "mean_rr")


def _count_plays_by_split(source: Folder, splits: Sequence[str]) -> DataFrame:
    """Count plays per split, user and item. Materialized because recommendations, hits and user counts all reuse it."""
    return materialize(
        popularity.count_plays(load_split_listens(source, splits), by=["split_name"])
    )


def _build_damped_recommendations(
    play_counts: DataFrame, grid: Sequence[Damping]
) -> DataFrame:
    train_stats = popularity.compute_item_statistics(select_split(play_counts, "train"))
    return popularity.top_items_per_damping(
        train_stats, create_literal_df(play_counts.sparkSession, grid, DAMPING_SCHEMA)
    )


def _evaluate_damping_grid(
    recs: DataFrame,
    play_counts: DataFrame,
    grid: Sequence[Damping],
    splits: Sequence[str],
) -> DataFrame:
    key_rows = [(*damping, split) for damping in grid for split in splits]
    eval_groups = create_literal_df(
        play_counts.sparkSession, key_rows, f"{DAMPING_SCHEMA}, split_name string"
    )
    ground_truth = filter_splits(play_counts, splits).drop("plays")
    hits = find_global_hits(
        recs.join(eval_groups, list(Damping._fields), "left_semi"), ground_truth
    )
    return compute_mean_metrics(
        hits, add_user_counts(ground_truth, eval_groups)
    ).select(*eval_groups.columns, "mean_ap", "mean_rr")
