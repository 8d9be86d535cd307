"""Jobs that audit and extend the mapping from recordings to canonical IDs in the tracks tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    size,
    sort_array,
    when,
)

from playrank.operators import canonical, identity
from playrank.operators.frames import union_with_label
from playrank.plans.inputs import load_item_listens
from playrank.sources.schemas import DELIVERIES, INTERACTIONS, TRACKS
from playrank.sources.scratch import materialize
from playrank.sources.tables import Folder


def track_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate recording IDs in each tracks table and the fan-out they would cause in a join with listens."""
    source, audits = Folder(spark, data_dir), {}
    for delivery in DELIVERIES:
        duplicate_keys = canonical.find_duplicate_keys(source.read(TRACKS[delivery]))
        audits[TRACKS[delivery].name] = _add_listen_counts(
            duplicate_keys, source, delivery, "listens"
        )
    extra_rows = (col("listens") * (col("track_rows") - 1)).alias("extra_rows")
    return union_with_label(audits, "table_name").select(
        "table_name",
        "recording_msid",
        "track_rows",
        "mbids",
        "conflicting",
        "listens",
        extra_rows,
    )


def canonical_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of listens that map to a canonical ID, and break down the unmapped ones by reason."""
    source = Folder(spark, data_dir)
    recordings_by_table = {}
    for delivery in DELIVERIES:
        link_counts = (
            source.read(TRACKS[delivery])
            .groupBy("recording_msid")
            .agg(count("recording_mbid").alias("links"))
        )
        listen_counts = (
            source.read(INTERACTIONS[delivery]).groupBy("recording_msid").count()
        )
        recordings_by_table[INTERACTIONS[delivery].name] = listen_counts.join(
            link_counts, "recording_msid", "left"
        )
    outcome = (
        when(col("recording_msid").isNull(), "no_id")
        .when(col("links").isNull(), "no_track")
        .when(col("links") > 0, "canonical")
        .otherwise("no_mbid")
    )
    outcome_counts = (
        union_with_label(recordings_by_table, "table_name")
        .groupBy("table_name", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("listens"), count("recording_msid").alias("recordings")
        )
    )
    total_listens = F.sum("listens").over(Window.partitionBy("table_name"))
    return outcome_counts.withColumn("listen_share", col("listens") / total_listens)


def track_mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recordings whose canonical ID differs between train and test, which turns true test hits into misses."""
    source = Folder(spark, data_dir)
    changes = canonical.find_link_changes(
        source.read(TRACKS["train"]), source.read(TRACKS["test"])
    )
    old_mbid = col("old_mbid")
    new_mbid = col("new_mbid")
    change_kind = (
        when(old_mbid.isNull(), "gained")
        .when(new_mbid.isNull(), "lost")
        .otherwise("moved")
    )
    drift = changes.where("was_known").select(
        "recording_msid",
        old_mbid.alias("train_mbid"),
        new_mbid.alias("test_mbid"),
        change_kind.alias("change_kind"),
    )
    for delivery in DELIVERIES:
        drift = _add_listen_counts(drift, source, delivery, f"{delivery}_listens")
    return drift


def canonical_merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which played recordings merge into each item, and how many listeners the merge adds."""
    listens = load_item_listens(Folder(spark, data_dir), "train").dropna(
        subset="recording_msid"
    )
    play_counts = materialize(
        listens.groupBy("item_id", "recording_msid", "user_id").count()
    )
    recording_stats = play_counts.groupBy("item_id", "recording_msid").agg(
        F.sum("count").alias("listens"), count("user_id").alias("listeners")
    )
    item_groups = recording_stats.groupBy("item_id").agg(
        sort_array(collect_list("recording_msid")).alias("msids"),
        F.sum("listens").alias("listens"),
        F.max("listeners").alias("best_single_listeners"),
    )
    listener_counts = play_counts.groupBy("item_id").agg(
        count_distinct("user_id").alias("listeners")
    )
    merged_items = item_groups.where(size("msids") > 1).join(listener_counts, "item_id")
    return merged_items.select(
        "item_id", "msids", "listens", "listeners", "best_single_listeners"
    )


def link_recordings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose links for unlinked recordings whose artist and title match exactly one canonical ID."""
    return identity.propose_links(Folder(spark, data_dir).read(TRACKS["train"]))


def recording_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recordings into connected components by shared canonical IDs, to resolve them across train and test."""
    source = Folder(spark, data_dir)
    return identity.cluster_recordings(
        source.read(TRACKS["train"]).unionByName(source.read(TRACKS["test"]))
    )


def _add_listen_counts(
    recordings: DataFrame, source: Folder, delivery: str, count_col: str
) -> DataFrame:
    listen_counts = (
        source.read(INTERACTIONS[delivery])
        .groupBy("recording_msid")
        .agg(count("*").alias(count_col))
    )
    return recordings.join(listen_counts, "recording_msid", "left").fillna(
        {count_col: 0}
    )
