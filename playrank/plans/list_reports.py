"""Jobs that evaluate and blend the ranked recommendations of external models in ``external_recs``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from playrank.functions import ranking
from playrank.operators import evaluation, profiling
from playrank.operators.bootstrap import bootstrap_mean_intervals
from playrank.operators.evaluation import (
    add_user_counts,
    compute_mean_metrics,
    find_personalized_hits,
    count_relevant_items,
    compute_user_metrics,
)
from playrank.operators.frames import cross_join_labels, top_k_per_group
from playrank.operators.popularity import (
    SCORE_TOLERANCE,
    compute_item_statistics,
    count_plays,
)
from playrank.operators.ratings import USER_ITEM_KEYS, get_user_item_pairs
from playrank.plans.inputs import (
    load_test_pairs,
    load_item_listens,
    load_split_listens,
    create_split_labels,
)
from playrank.settings import LIST_LENGTH
from playrank.sources.schemas import EXTERNAL_LISTS, HOLDOUT_SPLITS, INTERACTIONS
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder

CUTOFFS = (1, 10, 50, 100)
ACTIVITY_BUCKETS = (0, 1, 10, 100, 1_000)


def get_model_names(recs: DataFrame) -> DataFrame:
    """Return the distinct model names in the recommendations."""
    return recs.select("model_name").distinct()


def list_scores_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and reciprocal rank for every test user and model."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    ground_truth = load_test_pairs(source)
    metrics = compute_user_metrics(
        cross_join_labels(count_relevant_items(ground_truth), get_model_names(recs)),
        find_personalized_hits(recs, ground_truth),
    )
    return metrics.select("model_name", "user_id", "truth_size", "hits", "ap", "rr")


def list_precision_at_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision@100 on validation and test, over users with a relevant item in that split."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    ground_truth = (
        load_split_listens(source, HOLDOUT_SPLITS)
        .select("split_name", *USER_ITEM_KEYS)
        .dropna(subset="item_id")
    )
    ground_truth = materialize(ground_truth.distinct())
    eval_groups = add_user_counts(
        ground_truth,
        cross_join_labels(
            create_split_labels(spark, HOLDOUT_SPLITS), get_model_names(recs)
        ),
    )
    metrics = compute_mean_metrics(
        find_personalized_hits(recs, ground_truth), eval_groups
    )
    return metrics.select(
        "model_name",
        "split_name",
        "users",
        "hits",
        col("mean_precision").alias("precision_at_100"),
    )


def list_metrics_by_cutoff(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Report each model's hit-based MAP and standard ranking metrics on the test split at each cutoff."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    ground_truth = load_test_pairs(source).dropna(subset="item_id")
    cutoff = col("cutoff")
    exploded_cutoffs = explode(lit(list(cutoffs)))
    hits = (
        find_personalized_hits(recs, ground_truth)
        .join(count_relevant_items(ground_truth), "user_id")
        .withColumn("cutoff", exploded_cutoffs)
    )
    hits = hits.withColumn("positions", ranking.hits_within_cutoff("positions", cutoff))
    eval_groups = add_user_counts(
        ground_truth, get_model_names(recs).withColumn("cutoff", exploded_cutoffs)
    )
    metrics = compute_mean_metrics(
        hits,
        eval_groups,
        evaluation.ranking_metrics(cutoff) | evaluation.ground_truth_metrics(cutoff),
    )
    return metrics.select(
        "model_name",
        "cutoff",
        "mean_precision",
        "mean_recall",
        "mean_rr",
        "mean_ap",
        "mean_ap_standard",
        "mean_ndcg",
    )


def list_scores_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test MAP and MRR, with users bucketed by historical listen count."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    ground_truth = load_test_pairs(source)
    listen_counts = source.read(INTERACTIONS["train"]).groupBy("user_id").count()
    activity_bucket = greatest(
        *(
            when(coalesce("count", lit(0)) >= lower_bound, lower_bound)
            for lower_bound in ACTIVITY_BUCKETS
        )
    )
    users = (
        ground_truth.select("user_id")
        .dropna()
        .distinct()
        .join(listen_counts, "user_id", "left")
    )
    users = cross_join_labels(
        users.select("user_id", activity_bucket.alias("band_from")),
        get_model_names(recs),
    )
    served_flags = recs.select(
        "model_name", "user_id", (array_size("recommendations") > 0).alias("served")
    )
    metrics = compute_user_metrics(
        users.join(served_flags, ["user_id", "model_name"], "left"),
        find_personalized_hits(recs, ground_truth),
    )
    return metrics.groupBy("model_name", "band_from").agg(
        count("*").alias("users"),
        count_if("served").alias("served_users"),
        avg("ap").alias("mean_ap"),
        avg("rr").alias("mean_rr"),
    )


def list_scores_on_unheard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on unseen items, excluding a user's history from their recommendations and ground truth."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    seen_pairs = materialize(get_user_item_pairs(load_item_listens(source, "train")))
    unseen_pairs = materialize(
        get_user_item_pairs(load_item_listens(source, "test")).join(
            seen_pairs, list(USER_ITEM_KEYS), "left_anti"
        )
    )
    eval_user_recs = recs.join(
        unseen_pairs.select("user_id").distinct(), "user_id", "left_semi"
    )
    removed_positions = find_personalized_hits(
        eval_user_recs, seen_pairs
    ).withColumnRenamed("positions", "removed")
    hits = find_personalized_hits(recs, unseen_pairs).join(
        removed_positions, ["user_id", "model_name"], "left"
    )
    hits = hits.withColumn(
        "positions", ranking.positions_after_removal("positions", "removed")
    )
    removed_counts = removed_positions.groupBy("model_name").agg(
        F.sum(ranking.hit_count("removed")).alias("removed_entries")
    )
    metrics = compute_mean_metrics(
        hits, add_user_counts(unseen_pairs, get_model_names(recs))
    ).join(removed_counts, "model_name", "left")
    return metrics.fillna({"removed_entries": 0}).select(
        "model_name", "users", "removed_entries", "mean_ap", "mean_rr"
    )


def list_coverage_and_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's catalogue coverage and popularity bias."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    catalogue = materialize(
        compute_item_statistics(count_plays(load_item_listens(source, "train"))).drop(
            "listens"
        )
    )
    catalogue_size = lit(catalogue.count())
    exploded_recs = recs.select(
        "model_name", explode("recommendations").alias("item_id")
    )
    rec_counts = exploded_recs.groupBy("model_name", "item_id").agg(
        count("*").alias("value")
    )
    rec_counts = materialize(
        rec_counts.join(catalogue, "item_id", "left").drop("item_id")
    )
    totals = rec_counts.groupBy("model_name").agg(
        F.sum("value").alias("entries"),
        count("*").alias("listed_items"),
        count_if(col("num_users").isNull()).alias("unknown_items"),
        F.sum(col("value").cast("double") * col("num_users")).alias("listeners"),
    )
    totals = get_model_names(recs).join(totals, "model_name", "left").fillna(0)
    gini_by_model = profiling.compute_gini(
        rec_counts.dropna(), "model_name", catalogue_size
    )
    return totals.join(gini_by_model, "model_name", "left").select(
        "model_name",
        "entries",
        "listed_items",
        "unknown_items",
        try_divide(col("listed_items") - col("unknown_items"), catalogue_size).alias(
            "coverage"
        ),
        try_divide("listeners", "entries").alias("mean_listeners"),
        "gini",
    )


def paired_model_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on their shared test users to assess whether the MAP difference is significant."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    ground_truth = load_test_pairs(source)
    served_users = recs.select("user_id", "model_name").join(
        ground_truth.select("user_id").distinct(), "user_id", "left_semi"
    )
    metrics = compute_user_metrics(
        served_users, find_personalized_hits(recs, ground_truth)
    )
    # Each user has one score per model, so the per-user fan-out depends only on the number of models.
    scores_by_user = metrics.groupBy("user_id").agg(
        collect_list(struct("model_name", "ap")).alias("scores")
    )
    other_scores = F.filter(
        "scores", lambda score: score["model_name"] > col("a.model_name")
    )
    model_pairs = scores_by_user.withColumn("a", explode("scores")).withColumn(
        "b", explode(other_scores)
    )
    ap_diff = col("a.ap") - col("b.ap")
    return model_pairs.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        count("*").alias("users"),
        count_if(ap_diff > SCORE_TOLERANCE).alias("wins"),
        count_if(ap_diff < -SCORE_TOLERANCE).alias("losses"),
        avg(ap_diff).alias("mean_diff"),
        (stddev_samp(ap_diff) / sqrt(count("*"))).alias("std_error"),
    )


def bootstrap_map_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 2_000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's test MAP by resampling users."""
    source = Folder(spark, data_dir)
    recs = source.read(EXTERNAL_LISTS)
    ground_truth = load_test_pairs(source)
    num_users = ground_truth.select("user_id").distinct().count()
    hits = materialize(find_personalized_hits(recs, ground_truth))
    ap_scores = hits.select(
        "model_name", "user_id", ranking.average_precision("positions").alias("score")
    )
    intervals = bootstrap_mean_intervals(
        ap_scores, "model_name", num_users, resamples, confidence, seed
    )
    metrics = compute_mean_metrics(
        hits, get_model_names(recs).withColumn("users", lit(num_users).cast("long"))
    )
    # A model with no hits has no scores to resample, so both bounds fall back to its mean.
    bounds = (
        coalesce(bound, "mean_ap").alias(bound) for bound in ("ci_low", "ci_high")
    )
    return metrics.join(intervals, "model_name", "left").select(
        "model_name", "users", "mean_ap", *bounds
    )


def blend_lists(spark: SparkSession, data_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Blend all models' recommendations into one list per user by Borda count: 100 points for rank 1, 1 for rank 100."""
    recs = Folder(spark, data_dir).read(EXTERNAL_LISTS).repartition("user_id")
    exploded_recs = recs.select(
        "user_id", posexplode("recommendations").alias("place", "item_id")
    )
    borda_score = F.sum(LIST_LENGTH - col("place"))
    item_scores = exploded_recs.groupBy(*USER_ITEM_KEYS).agg(
        borda_score.alias("points"), count("*").alias("models")
    )
    top_items = top_k_per_group(
        item_scores, ["user_id"], [desc("points"), "item_id"], k
    )
    return top_items.select("user_id", "pos", "item_id", "points", "models")
