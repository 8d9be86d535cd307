"""Test the query plan properties that determine scalability on large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    format_string,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from playrank import settings
from playrank.functions.hashing import hash_uniform
from playrank.operators import colistening
from playrank.operators.canonical import with_item_ids
from playrank.operators.colistening import item_neighbours
from playrank.operators.skew import (
    fits_broadcast,
    adaptive_skew_join,
    broadcast_or_salted_join,
)
from playrank.operators.splitting import split_by_time, split_with_ranks
from playrank.plans import audits, baselines, list_reports
from playrank.sources.scratch import materialize
from tests.support import get_executed_plan, to_sorted_rows, create_session

NUM_ROWS = 48_000


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with many shuffle partitions, no partition coalescing and no automatic broadcast joins."""
    return create_session(
        spark,
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            settings.BROADCAST_BYTES.key: 0,
            settings.HEAVY_KEY_ROWS.key: 500,
        },
    )


@pytest.fixture(scope="module")
def listens(wide):
    """Return skewed listens: a third are duplicates of one listen, and another third belong to the same user."""
    row_kind, row_id = col("id") % 3, col("id")
    return wide.range(NUM_ROWS, numPartitions=24).select(
        when(row_kind < 2, 0).otherwise(row_id % 997).alias("user_id"),
        when(row_kind == 0, 0)
        .otherwise(row_id % 991)
        .cast("string")
        .alias("recording_msid"),
        timestamp_seconds(when(row_kind == 0, 0).otherwise(row_id * 60))
        .cast("timestamp_ntz")
        .alias("listened_at"),
    )


def max_partition_fraction(df: DataFrame) -> float:
    sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max(F.hash(*df.columns)))
        .collect()
    )
    assert sum(size.rows for size in sizes) == NUM_ROWS
    return max(size.rows for size in sizes) / NUM_ROWS


@pytest.mark.parametrize("split", [split_by_time, split_with_ranks])
def test_split_spreads_skewed_user_and_timestamp_across_partitions(listens, split):
    assert max_partition_fraction(split(listens)) < 0.1


def test_item_id_join_spreads_skewed_recording_across_partitions(wide, listens):
    tracks = wide.range(991).select(
        col("id").cast("string").alias("recording_msid"), lit("song")
    )
    assert (
        max_partition_fraction(
            with_item_ids(listens, tracks.toDF("recording_msid", "recording_mbid"))
        )
        < 0.1
    )


def test_neighbour_search_scales_linearly_when_users_play_every_item(spark):
    """Four users each play all 100,000 items, producing 10^10 item pairs with equal similarity."""
    item_id = format_string("%06d", floor(col("id") / 4)).alias("item_id")
    neighbours = item_neighbours(
        spark.range(400_000).select((col("id") % 4).alias("user_id"), item_id), k=2
    )
    counts = neighbours.groupBy("neighbour_id", "shared_listeners", "cosine").count()
    assert to_sorted_rows(counts) == [
        ("000000", 4, 1.0, 99_999),
        ("000001", 4, 1.0, 99_999),
        ("000002", 4, 1.0, 2),
    ]


def test_heavy_users_add_no_search_work_when_light_users_determine_neighbours(
    spark, monkeypatch
):
    """80 heavy users each play a random 2,500 of 20,000 items. Each item triple has 40 users who play nothing else."""
    user = floor(col("id") / 20_000)
    item = col("id") % 20_000
    visit_counts = []
    heavy_pairs = (
        spark.range(80 * 20_000)
        .where(hash_uniform("id", 1) < 0.125)
        .select(-1 - user, item)
    )
    light_pairs = spark.range(40 * 20_000).select(40 * floor(item / 3) + user, item)
    original_search_tiles = colistening.search_tiles

    def spy_search_tiles(visits, *args):
        visit_counts.append(visits.count())
        return original_search_tiles(visits, *args)

    monkeypatch.setattr(colistening, "search_tiles", spy_search_tiles)
    neighbours = item_neighbours(
        materialize(heavy_pairs.union(light_pairs).toDF("user_id", "item_id")), k=2
    )
    assert (
        neighbours.where("item_id DIV 3 = neighbour_id DIV 3").count() == 2 * 20_000 - 2
    )
    assert visit_counts == [2]


def test_aqe_splits_skewed_join_between_two_aggregations(spark):
    session = create_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    skewed_df = session.range(NUM_ROWS).withColumn(
        "key", when(col("id") % 4 > 0, 0).otherwise(col("id") % 1_000)
    )
    lookup_df = session.range(5_000).groupBy((col("id") % 1_000).alias("key")).count()

    def get_aggregation_plan(joined_df: DataFrame) -> str:
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        )

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(
        adaptive_skew_join(skewed_df, lookup_df, ["key"], "left")
    )


def test_table_small_only_when_compressed_is_not_broadcast(spark):
    session = create_session(spark, {settings.BROADCAST_BYTES.key: 100_000})
    ids = session.range(1_000, numPartitions=1)
    assert fits_broadcast(materialize(ids))
    assert not fits_broadcast(
        materialize(ids.withColumn("text", repeat(lit("x"), 1_000)))
    )


def test_many_identical_lists_are_not_broadcast_at_default_threshold(spark):
    popular_items = lit([f"{index:036d}" for index in range(100)])
    lists_df = materialize(
        spark.range(200_000).withColumn("recommendations", popular_items)
    )
    joined_df = broadcast_or_salted_join(
        spark.range(10**9), lists_df, ["id"], "left", counted=spark.range(1)
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("split", [split_by_time, split_with_ranks])
def test_split_rescans_listens_once_with_skewed_user_filter_pushed_down(listens, split):
    materialized_df = materialize(listens)
    leaves = split(materialized_df)._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaves.apply(index)
        for index in range(leaves.size())
        if "parquet" in leaves.apply(index).nodeName()
    ]
    (scan,) = (
        scan
        for scan in scans
        if scan.relation().inputFiles()[0] in materialized_df.inputFiles()
    )
    assert "Not(EqualTo(user_id,0))" in scan.metadata().apply("PushedFilters")


@pytest.mark.parametrize(
    "job",
    [audits.user_activity, baselines.damped_grid, list_reports.list_scores_per_user],
)
def test_plans_have_no_cross_joins_or_row_wise_python_udfs(spark, small_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_executed_plan(job(spark, small_dir)),
    )


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        baselines.top_damped(spark, small_dir)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(baselines.damped_grid(spark, small_dir)),
    )


def test_item_lookup_prunes_artist_name_column(spark, small_dir):
    assert "artist_name" not in get_executed_plan(
        baselines.item_stats(spark, small_dir)
    )
