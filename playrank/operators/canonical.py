"""Resolve the recordings reported by players to canonical item ids.

Many recordings (``recording_msid``) can refer to the same song. A tracks table links some of them to the song's
canonical id (``recording_mbid``). A listen's item id is that canonical id, or the recording id if there is no link.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
)

from playrank.operators.skew import (
    fits_auto_broadcast,
    adaptive_skew_join,
    broadcast_or_salted_join,
    salted_join,
)
from playrank.sources.scratch import materialize


def get_canonical_links(tracks: DataFrame) -> DataFrame:
    """Deduplicate to one row per recording with its smallest canonical id, or null, to prevent join fan-out."""
    valid_tracks = tracks.dropna(subset="recording_msid")
    return valid_tracks.groupBy("recording_msid").agg(
        F.min("recording_mbid").alias("recording_mbid")
    )


def with_item_ids(
    listens: DataFrame, tracks: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Add ``item_id`` to batch or streaming ``listens``. See ``broadcast_or_salted_join`` for ``counted``.

    The links grow with the catalogue and a job may join them many times, so batch jobs broadcast them through the
    driver only when they are small. Streaming jobs broadcast them whenever they fit, to avoid a shuffle per micro-batch.
    """
    links = get_canonical_links(
        tracks.dropna(subset="recording_mbid")
    ).withColumnRenamed("recording_mbid", "item_id")
    if listens.isStreaming:
        joined = broadcast_or_salted_join(
            listens, links, ["recording_msid"], "left", counted
        )
    elif fits_auto_broadcast(links):
        joined = adaptive_skew_join(
            listens, broadcast(links), ["recording_msid"], "left"
        )
    else:
        joined = salted_join(listens, links, ["recording_msid"], "left", counted)
    return joined.withColumn("item_id", coalesce("item_id", "recording_msid"))


def find_duplicate_keys(tracks: DataFrame) -> DataFrame:
    """Return recordings with multiple track rows, with ``track_rows``, ``mbids`` and a ``conflicting`` flag."""
    link_counts = (
        tracks.dropna(subset="recording_msid")
        .groupBy("recording_msid", "recording_mbid")
        .count()
    )
    recordings = link_counts.groupBy("recording_msid").agg(
        F.sum("count").alias("track_rows"),
        sort_array(collect_list("recording_mbid")).alias("mbids"),
        (count("*") > 1).alias("conflicting"),
    )
    return recordings.where(col("track_rows") > 1)


def find_link_changes(old_tracks: DataFrame, new_tracks: DataFrame) -> DataFrame:
    """Return the recordings in ``new_tracks`` whose canonical link differs from ``old_tracks``.

    The result has ``old_mbid``, ``new_mbid`` and ``was_known``, which flags recordings also present in ``old_tracks``.
    """
    old = get_canonical_links(old_tracks).select(
        "recording_msid", col("recording_mbid").alias("old_mbid")
    )
    new = get_canonical_links(new_tracks).withColumnRenamed(
        "recording_mbid", "new_mbid"
    )
    joined = new.join(
        old.withColumn("was_known", lit(True)), "recording_msid", "left"
    ).fillna({"was_known": False})
    return joined.where(~col("old_mbid").eqNullSafe(col("new_mbid")))


def find_relinked_items(
    old_tracks: DataFrame, new_tracks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the items that gain or lose a recording when ``new_tracks`` is upserted, and their resulting recordings.

    Recordings missing from ``new_tracks`` keep their link. Both DataFrames have ``item_id``; the second also has
    ``recording_msid``.
    """
    changes = find_link_changes(old_tracks, new_tracks)
    old_and_new_ids = array(
        coalesce("old_mbid", "recording_msid"), coalesce("new_mbid", "recording_msid")
    )
    affected_items = materialize(
        changes.select(explode(old_and_new_ids).alias("item_id")).distinct()
    )

    new_links = get_canonical_links(new_tracks)
    merged_links = new_links.unionByName(
        get_canonical_links(old_tracks).join(new_links, "recording_msid", "left_anti")
    )
    # An item id may also be the id of a recording that appears in neither tracks table.
    merged_links = merged_links.join(
        affected_items.toDF("recording_msid"), "recording_msid", "full"
    )
    recordings = merged_links.select(
        "recording_msid", coalesce("recording_mbid", "recording_msid").alias("item_id")
    )
    return affected_items, materialize(
        adaptive_skew_join(recordings, affected_items, ["item_id"], "left_semi")
    )
