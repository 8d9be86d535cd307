"""Entity resolution for recordings of the same song that the tracks tables do not link directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
)

from playrank.functions.hashing import set_digest
from playrank.operators.components import connected_components
from playrank.operators.skew import adaptive_skew_join
from playrank.sources.scratch import materialize

NAME_COLUMNS = ("artist", "title")


def normalize_name(column: str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return null if the result is empty."""
    return nullif(lower(trim(regexp_replace(column, " {2,}", " "))), lit(""))


def propose_links(tracks: DataFrame) -> DataFrame:
    """Propose a canonical id, with its support count, for each unlinked recording whose names match exactly one id.

    Names are aggregated to one row each before the join, so a name shared by millions of recordings causes no fan-out.
    """
    normalized = tracks.select(
        "recording_msid",
        "recording_mbid",
        normalize_name("artist_name").alias("artist"),
        normalize_name("track_name").alias("title"),
    )
    normalized = materialize(normalized.dropna(subset="recording_msid").distinct())
    linked = normalized.dropna(subset="recording_mbid")
    supporting_tracks = linked.dropna(subset=NAME_COLUMNS)
    name_stats = supporting_tracks.groupBy(*NAME_COLUMNS).agg(
        F.min("recording_mbid").alias("lowest"),
        F.max("recording_mbid").alias("highest"),
        count("*").alias("support"),
    )
    unlinked = adaptive_skew_join(
        normalized,
        linked.select("recording_msid").distinct(),
        ["recording_msid"],
        "left_anti",
    )
    matches = materialize(adaptive_skew_join(unlinked, name_stats, NAME_COLUMNS))
    proposals = matches.groupBy("recording_msid").agg(
        F.min("lowest").alias("proposed_mbid"),
        F.max("highest").alias("highest"),
        F.max(struct("support", *NAME_COLUMNS)).alias("main"),
        set_digest(*NAME_COLUMNS).alias("name_set"),
    )
    proposals = proposals.where(col("proposed_mbid") == col("highest"))
    with_support = adaptive_skew_join(
        proposals,
        _count_additional_support(proposals, matches, supporting_tracks),
        ["name_set"],
        "left",
    )
    total_support = col("main.support") + coalesce("further", lit(0))
    return with_support.select(
        "recording_msid", "proposed_mbid", total_support.alias("supporting_recordings")
    )


def _count_additional_support(
    proposals: DataFrame, matches: DataFrame, supporting_tracks: DataFrame
) -> DataFrame:
    """For each multi-name set, count the supporting recordings not already counted under its best-supported name."""
    representatives = proposals.groupBy("name_set", "main").agg(
        F.min("recording_msid").alias("recording_msid")
    )
    other_names = adaptive_skew_join(
        matches, representatives, ["recording_msid"]
    ).where(struct("support", *NAME_COLUMNS) != col("main"))
    supporter_names = supporting_tracks.select(
        *NAME_COLUMNS, col("recording_msid").alias("supporter")
    )
    candidates = (
        adaptive_skew_join(supporter_names, other_names, NAME_COLUMNS)
        .select("name_set", "supporter", "main.artist", "main.title")
        .distinct()
    )
    uncounted = adaptive_skew_join(
        candidates, supporter_names, [*NAME_COLUMNS, "supporter"], "left_anti"
    )
    return uncounted.groupBy("name_set").agg(count("*").alias("further"))


def cluster_recordings(tracks: DataFrame) -> DataFrame:
    """Cluster recordings that are transitively connected by shared, non-empty canonical ids.

    Only recordings with multiple canonical ids connect different ids, so connected components runs on just those ids.
    """
    links = tracks.select(
        "recording_msid", nullif("recording_mbid", lit("")).alias("mbid")
    )
    links = materialize(links.dropna(subset="recording_msid").distinct())
    recordings = links.groupBy("recording_msid").agg(F.min("mbid").alias("node"))
    edges = adaptive_skew_join(links, recordings, ["recording_msid"]).select(
        col("node").alias("a"), col("mbid").alias("b")
    )
    components = connected_components(edges)

    assignments = adaptive_skew_join(recordings.dropna(), components, ["node"], "left")
    assignments = assignments.select(
        "recording_msid", coalesce("component", "node").alias("component")
    )
    clusters = assignments.groupBy("component").agg(
        F.min("recording_msid").alias("cluster_id"), count("*").alias("cluster_size")
    )
    mbid_counts = components.groupBy("component").agg(count("*").alias("cluster_mbids"))
    clusters = clusters.join(mbid_counts, "component", "left").fillna(
        {"cluster_mbids": 1}
    )
    singletons = recordings.where(col("node").isNull()).select(
        "recording_msid",
        col("recording_msid").alias("cluster_id"),
        lit(1).alias("cluster_size"),
        lit(0).alias("cluster_mbids"),
    )
    return (
        adaptive_skew_join(assignments, clusters, ["component"])
        .drop("component")
        .unionByName(singletons)
    )
