"""Streaming jobs that publish non-personalised popularity rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from playrank.functions.times import week_start
from playrank.operators.frames import union_with_label, top_k_per_group
from playrank.operators.popularity import (
    top_items_by_damped_score,
    top_items_by_listeners,
)
from playrank.operators.ratings import USER_ITEM_KEYS
from playrank.runtime import timed
from playrank.settings import LIST_LENGTH
from playrank.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, define_table
from playrank.sources.tables import Folder
from playrank.sources.versioned import VersionedTable
from playrank.streaming.intake import read_item_listen_stream
from playrank.streaming.running import deduplicate_stream, create_batch_sink, run

LIVE_ITEM_STATS = define_table(
    "live_item_stats", item_id=TEXT, listens=LONG, num_users=LONG
)
TOP_ITEMS = define_table(
    "top_items",
    list_name=TEXT,
    pos=INT,
    item_id=TEXT,
    listens=LONG,
    num_users=LONG,
    score=DOUBLE,
)
WEEKLY_CHARTS = define_table(
    "weekly_charts", week_start=DATE, pos=INT, item_id=TEXT, num_users=LONG
)


@timed("stream_top_items")
def stream_top_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top items by distinct listeners and by damped score.

    Each batch upserts counts into ``live_item_stats`` and overwrites ``top_items``. A damped score can decrease, so
    the rankings are recomputed from all items, not just the updated ones.
    """
    output = Folder.for_output(spark, output_dir)
    item_stats = VersionedTable(output, LIVE_ITEM_STATS, ["item_id"])
    top_items = VersionedTable(output, TOP_ITEMS)

    def update_top_items(batch_df: DataFrame, batch_id: int) -> None:
        item_stats.update(batch_df, batch_id)
        stats_df = item_stats.read()
        rankings = {
            "listeners": top_items_by_listeners(stats_df),
            "damped": top_items_by_damped_score(stats_df),
        }
        top_items.replace(union_with_label(rankings, "list_name"), batch_id)

    listens = (
        read_item_listen_stream(Folder(spark, data_dir))
        .select(*USER_ITEM_KEYS)
        .dropna()
    )
    events = union_with_label(
        {"listens": listens, "num_users": deduplicate_stream(listens)}, "adds_to"
    )
    counts = (
        count_if(col("adds_to") == name).alias(name)
        for name in ("listens", "num_users")
    )
    run(
        output,
        top_items=create_batch_sink(
            events.groupBy("item_id").agg(*counts), update_top_items
        ),
    )
    return top_items.read()


@timed("stream_weekly_charts")
def stream_weekly_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each week's top 100 by distinct listeners to ``weekly_charts``, correcting past weeks for late listens.

    Listener counts never decrease, so a week's chart can be rebuilt from its previous chart and the updated counts.
    """
    output = Folder.for_output(spark, output_dir)
    charts = VersionedTable(output, WEEKLY_CHARTS, ["week_start"])

    def update_charts(batch_df: DataFrame, batch_id: int) -> None:
        previous = charts.read(before=batch_id).join(
            batch_df.select("week_start").distinct(), "week_start", "left_semi"
        )
        entries = (
            previous.drop("pos").unionByName(batch_df).groupBy("week_start", "item_id")
        )
        entries = entries.agg(F.max("num_users").alias("num_users"))
        charts.update(
            top_k_per_group(
                entries, ["week_start"], [desc("num_users"), "item_id"], LIST_LENGTH
            ),
            batch_id,
        )

    listens = read_item_listen_stream(Folder(spark, data_dir))
    listeners = deduplicate_stream(
        listens.select(
            week_start(col("listened_at")).alias("week_start"), *USER_ITEM_KEYS
        ).dropna()
    )
    counts = listeners.groupBy("week_start", "item_id").agg(
        count("*").alias("num_users")
    )
    run(output, weekly_charts=create_batch_sink(counts, update_charts))
    return charts.read()
