"""Streaming jobs that evaluate and refresh personalised recommendations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    collect_list,
    collect_set,
    explode_outer,
    inline_outer,
    lit,
    max_by,
    struct,
    transform,
    try_divide,
    when,
)

from playrank.functions.ranking import hit_positions
from playrank.operators.evaluation import add_user_counts, compute_mean_metrics
from playrank.operators.frames import explode_recommendations, union_with_label
from playrank.operators.least_squares import (
    REFRESH_ALPHA,
    REFRESH_REG,
    SideSolver,
    gramian,
)
from playrank.operators.ratings import USER_ITEM_KEYS
from playrank.operators.retrieval import ExactSearch
from playrank.operators.skew import adaptive_skew_join, broadcast_or_salted_join
from playrank.runtime import timed
from playrank.sources.models import load_vectors
from playrank.sources.schemas import (
    DOUBLE,
    EXTERNAL_LISTS,
    INT,
    ITEM_FACTORS,
    LONG,
    TEXT,
    define_table,
)
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder
from playrank.sources.versioned import VersionedTable
from playrank.streaming.intake import read_item_listen_stream, compute_running_ratings
from playrank.streaming.running import read_listen_snapshot, create_batch_sink, run

# Every user has a row; model_name is null for users with no hits yet.
LIVE_HITS = define_table("live_hits", user_id=LONG, model_name=TEXT, pos=INT)
SCORE_HISTORY = define_table(
    "score_history",
    batch_no=LONG,
    model_name=TEXT,
    users=LONG,
    hits=LONG,
    mean_ap=DOUBLE,
    mean_rr=DOUBLE,
)
METRIC_COLUMNS = SCORE_HISTORY.schema.names[1:]
REFRESH_RATINGS = define_table(
    "refresh_ratings", user_id=LONG, item_id=TEXT, ratings=LONG
)
LIVE_LISTS = define_table(
    "live_lists", user_id=LONG, pos=INT, item_id=TEXT, score=DOUBLE
)


@timed("stream_list_scores")
def stream_list_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each external model's MAP and MRR by evaluating its served recommendations against incoming listens.

    Per-user state is the set of hit positions, bounded by the list lengths. Each batch upserts those into ``live_hits``
    and appends every model's metrics to ``score_history``, updated incrementally from the users in that batch.
    """
    source = Folder(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    recs = source.read(EXTERNAL_LISTS)
    models = materialize(recs.select("model_name").distinct())
    stored_hits = VersionedTable.by_user(output, LIVE_HITS, ["user_id"])
    history = VersionedTable(output, SCORE_HISTORY)

    def compute_metrics(hits: DataFrame) -> DataFrame:
        user_hits = hits.groupBy("model_name", "user_id").agg(
            hit_positions("pos").alias("positions")
        )
        return compute_mean_metrics(
            user_hits, add_user_counts(hits.select("user_id"), models)
        ).select(*METRIC_COLUMNS)

    def get_latest_metrics(before: int | None = None) -> DataFrame:
        latest = max_by(struct(*METRIC_COLUMNS[1:]), "batch_no").alias("newest")
        model_metrics = models.join(
            history.read(before).groupBy("model_name").agg(latest), "model_name", "left"
        )
        return model_metrics.select("model_name", "newest.*").fillna(
            0, ["users", "hits"]
        )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        old_hits = adaptive_skew_join(
            stored_hits.read(batch_id, near=batch_df),
            batch_df.select("user_id"),
            ["user_id"],
            "left_semi",
        )
        new_hits = batch_df.select("user_id", inline_outer("places"))
        metrics = _combine_metrics(
            get_latest_metrics(batch_id).union(compute_metrics(new_hits)),
            without=compute_metrics(old_hits),
        )
        history.update(
            metrics.withColumn("batch_no", lit(batch_id).cast(LONG)), batch_id
        )
        stored_hits.update(new_hits, batch_id)

    def find_hit(model_recs: Column) -> Column:
        pos = array_position(model_recs["recommendations"], col("item_id")).cast(INT)
        return when(
            pos > 0,
            struct(model_recs["model_name"].alias("model_name"), pos.alias("pos")),
        )

    user_recs = recs.groupBy("user_id").agg(
        collect_list(struct("model_name", "recommendations")).alias("served")
    )
    listens = broadcast_or_salted_join(
        read_item_listen_stream(source).select(*USER_ITEM_KEYS),
        user_recs,
        ["user_id"],
        "left",
        read_listen_snapshot(source),
    )
    hits = listens.select(
        "user_id",
        explode_outer(array_compact(transform("served", find_hit))).alias("place"),
    )
    run(
        output,
        list_scores=create_batch_sink(
            hits.groupBy("user_id").agg(collect_set("place").alias("places")),
            update_metrics,
        ),
    )
    return get_latest_metrics()


def _combine_metrics(metrics: DataFrame, without: DataFrame) -> DataFrame:
    """Combine ``metrics`` per model and subtract the contribution of ``without``, weighting means by user count."""
    users, sign = col("users"), col("sign")
    means = (
        try_divide(F.sum(sign * users * col(name)), F.sum(sign * users)).alias(name)
        for name in METRIC_COLUMNS[3:]
    )
    by_model = union_with_label({1: metrics, -1: without}, "sign").groupBy("model_name")
    return by_model.agg(
        F.sum(sign * users).alias("users"),
        F.sum(sign * col("hits")).alias("hits"),
        *means
    )


@timed("stream_refresh_recommendations")
def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    alpha: float = REFRESH_ALPHA,
    reg: float = REFRESH_REG,
) -> DataFrame:
    """Refresh a user's top 100 when new listens arrive, using all their listens so far and the stored item factors.

    Each batch upserts ``refresh_ratings``, folds in the users whose ratings changed, and replaces their ``live_lists``.
    """
    output = Folder.for_output(spark, output_dir)
    ratings = VersionedTable.by_user(output, REFRESH_RATINGS, USER_ITEM_KEYS)
    recs = VersionedTable.by_user(output, LIVE_LISTS, ["user_id"])
    (item_factors,) = load_vectors(Folder(spark, model_dir or data_dir), ITEM_FACTORS)
    item_gramian = gramian(item_factors)
    search = ExactSearch(item_factors)

    def update_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        ratings.update(batch_df, batch_id)
        batch_users = batch_df.select("user_id").distinct()
        user_ratings = materialize(
            adaptive_skew_join(
                ratings.read(near=batch_users), batch_users, ["user_id"], "left_semi"
            )
        )
        user_factors = SideSolver(user_ratings, "user_id", "item_id").solve(
            item_factors, alpha, reg, item_gramian
        )
        recs.update(
            explode_recommendations(
                search.lists(user_factors.select("user_id", "features"))
            ),
            batch_id,
        )

    timestamped_listens = read_item_listen_stream(Folder(spark, data_dir)).dropna(
        subset="listened_at"
    )
    run(
        output,
        live_lists=create_batch_sink(
            compute_running_ratings(timestamped_listens), update_recommendations
        ),
    )
    return recs.read()
