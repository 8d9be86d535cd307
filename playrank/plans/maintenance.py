"""Incremental maintenance of stored tables.

Each job builds its table from the first batch and then merges the second. The merge functions can be called on the same
folder for any number of later batches. All tables are ``VersionedTable``s, so updates are atomic. A rerun skips each
step unless its inputs have changed, which preserves later batches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    year,
)

from playrank.operators import canonical, ratings
from playrank.operators.frames import top_k_per_group
from playrank.operators.ratings import EVENT_KEYS, USER_ITEM_KEYS
from playrank.operators.skew import adaptive_skew_join, broadcast_or_salted_join
from playrank.plans.inputs import load_item_listens, select_split, load_split_listens
from playrank.runtime import log, timed
from playrank.sources.schemas import (
    INT,
    INTERACTIONS,
    LONG,
    SPLITS,
    TEXT,
    TIME,
    TRACKS,
    Table,
    define_table,
)
from playrank.sources.scratch import materialize
from playrank.sources.stages import Journal
from playrank.sources.tables import Folder
from playrank.sources.versioned import VersionedTable

CURRENT_TRACKS = Table("current_tracks", TRACKS["train"].schema)
GROWING_ITEM_MAP = define_table(
    "growing_item_id_map", item_id=TEXT, rmsid_int=INT, added_in=TEXT
)
MERGED_RATINGS = define_table(
    "merged_ratings", user_id=LONG, item_id=TEXT, ratings=LONG
)
COUNTED_INSTANTS = define_table(
    "counted_instants", user_id=LONG, item_id=TEXT, listened_at=TIME
)
RESTATED_RATINGS = Table("restated_ratings", MERGED_RATINGS.schema)
# Deduplication keeps the first row per recording, in ascending order of these columns.
TRACK_DEDUP_ORDER = ("recording_mbid", "artist_name", "track_name")


class _IdempotentSteps:
    """Runs each update step of a table once per combination of inputs and preceding version."""

    def __init__(
        self, source: Folder, output: Folder, target: VersionedTable, table: Table
    ) -> None:
        self._source = source
        self._output = output
        self._stored = target
        self._name = table.name
        self.version: int | None = None

    def run(
        self, step: str, inputs: Sequence[Table], action: Callable[[], object]
    ) -> DataFrame:
        """Run ``action`` unless it has already completed, and return the table snapshot as of that step."""

        def apply_step() -> int:
            action()
            return self._stored.next_version()

        journal = Journal(self._source.paths_of(inputs), self._output, self.version)
        self.version = journal.once(f"{self._name}_{step}", apply_step)
        return self._stored.read(before=self.version)


@timed("tracks_upsert")
def tracks_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``current_tracks`` from the earlier tracks file and upsert the later one into it.

    Rows without a recording id are quarantined in ``tracks_without_id_<version>``.
    """
    source = Folder(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    tracks_table = VersionedTable(output, CURRENT_TRACKS, ["recording_msid"])

    def initial_load() -> None:
        tracks_table.replace(
            _deduplicate_tracks(
                source.read(TRACKS["train"]), output, tracks_table.next_version()
            )
        )

    steps = _IdempotentSteps(source, output, tracks_table, CURRENT_TRACKS)
    old_df = steps.run("base", [TRACKS["train"]], initial_load)
    batch_df = source.read(TRACKS["test"])
    new_df = steps.run(
        "merge", [TRACKS["test"]], lambda: merge_tracks(output, batch_df)
    )
    return _classify_changes(new_df, old_df, batch_df)


def merge_tracks(output: Folder, batch_df: DataFrame) -> DataFrame:
    """Upsert new and changed rows into ``current_tracks`` and return the table with a ``change_kind`` column."""
    tracks_table = VersionedTable(output, CURRENT_TRACKS, ["recording_msid"])
    old_df = tracks_table.read()
    incoming_df = _deduplicate_tracks(batch_df, output, tracks_table.next_version())
    tracks_table.update(
        adaptive_skew_join(incoming_df, old_df, old_df.columns, "left_anti")
    )
    return _classify_changes(tracks_table.read(), old_df, batch_df)


def _classify_changes(
    new_df: DataFrame, old_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    attributes = struct(*TRACK_DEDUP_ORDER)
    before = col("before")
    batch_keys = batch_df.select(
        "recording_msid", lit(True).alias("offered")
    ).distinct()
    joined_df = new_df.join(
        old_df.select("recording_msid", attributes.alias("before")),
        "recording_msid",
        "left",
    )
    change_kind = (
        when(col("offered").isNull(), "kept")
        .when(before.isNull(), "inserted")
        .when(before == attributes, "unchanged")
        .otherwise("updated")
    )
    return joined_df.join(batch_keys, "recording_msid", "left").select(
        *new_df.columns, change_kind.alias("change_kind")
    )


def _deduplicate_tracks(batch_df: DataFrame, output: Folder, version: int) -> DataFrame:
    missing_id_df = output.write(
        f"tracks_without_id_{version}", batch_df.where(col("recording_msid").isNull())
    )
    log.info("%d track rows have no recording id", missing_id_df.count())
    order = [asc_nulls_last(column) for column in TRACK_DEDUP_ORDER]
    return top_k_per_group(
        batch_df.dropna(subset="recording_msid"), ["recording_msid"], order, 1
    ).drop("pos")


@timed("item_id_map_extend")
def item_id_map_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the train items, then append validation and test items without reindexing, so saved models stay valid.

    Reads raw or split tables. Maintains ``growing_item_id_map``.
    """
    output = Folder.for_output(spark, output_dir)
    items = materialize(
        load_split_listens(Folder(spark, data_dir))
        .select("split_name", "item_id")
        .distinct()
    )
    for split in SPLITS:
        item_map = extend_item_map(output, select_split(items, split), split)
    return item_map


def extend_item_map(output: Folder, items: DataFrame, batch_name: str) -> DataFrame:
    """Append unseen ``item_id`` values to ``growing_item_id_map`` with the next free indices, and return the map."""
    item_map = VersionedTable(output, GROWING_ITEM_MAP)
    existing_df = item_map.read()
    new_df = adaptive_skew_join(
        items.select("item_id").distinct(), existing_df, ["item_id"], "left_anti"
    )
    item_map.update(
        ratings.build_item_id_map(
            new_df, first=existing_df.count() + 1
        ).rows.withColumn("added_in", lit(batch_name))
    )
    return item_map.read()


@timed("ratings_merge")
def ratings_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new batch of listens into stored ratings without double counting.

    Maintains ``merged_ratings``, and ``counted_instants`` to detect duplicate listens however late they arrive.
    """
    source = Folder(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    ratings_table, events_table = _open_merge_targets(output)

    def initial_load() -> None:
        version = ratings_table.next_version()
        listens = ratings.drop_incomplete_listens(load_item_listens(source, "train"))
        events_table.replace(
            events_table.gather(listens, by="item_id").distinct(),
            version,
            gathered=True,
        )
        ratings_df = ratings.compute_implicit_ratings(
            ratings_table.gather(listens, by="item_id"), [*USER_ITEM_KEYS, "piece"]
        )
        ratings_table.replace(ratings_df, version, gathered=True)

    def merge_batch() -> None:
        merge_listens(output, load_item_listens(source, "test"))

    steps = _IdempotentSteps(source, output, ratings_table, MERGED_RATINGS)
    old_df = steps.run(
        "base", [INTERACTIONS["train"], TRACKS["train"]], initial_load
    ).withColumnRenamed("ratings", "before")
    start_version = steps.version
    steps.run("merge", [INTERACTIONS["test"], TRACKS["test"]], merge_batch)
    # Ratings are never deleted, so one join of the old snapshot with the rows written since gives both states.
    joined_df = old_df.join(
        ratings_table.written(start_version, steps.version),
        list(USER_ITEM_KEYS),
        "full",
    )
    joined_df = joined_df.withColumn("ratings", coalesce("ratings", "before"))
    return joined_df.select(
        *USER_ITEM_KEYS,
        "ratings",
        (col("ratings") - coalesce("before", lit(0))).alias("added"),
    )


def merge_listens(output: Folder, listens: DataFrame) -> DataFrame:
    """Add unseen listen events to ``merged_ratings`` and return the table with the increments in ``added``.

    Reads only the month and user partitions that ``listens`` touches. The ratings are committed last and their version
    governs both tables, so events written by an interrupted merge are ignored.
    """
    ratings_table, events_table = _open_merge_targets(output)
    version = ratings_table.next_version()
    listens = ratings.drop_incomplete_listens(listens)
    seen_events = events_table.read(before=version, near=listens)
    new_events = materialize(
        listens.distinct().join(seen_events, list(EVENT_KEYS), "left_anti")
    )
    increments = new_events.groupBy(*USER_ITEM_KEYS).agg(count("*").alias("added"))
    updates = increments.join(
        ratings_table.read(near=new_events), list(USER_ITEM_KEYS), "left"
    ).fillna({"ratings": 0})
    events_table.update(new_events, version)
    ratings_table.update(
        updates.withColumn("ratings", col("ratings") + col("added")), version
    )
    return (
        ratings_table.read()
        .join(increments, list(USER_ITEM_KEYS), "left")
        .fillna({"added": 0})
    )


def _open_merge_targets(output: Folder) -> tuple[VersionedTable, VersionedTable]:
    month = 100 * year("listened_at") + F.month("listened_at")
    return VersionedTable.by_user(
        output, MERGED_RATINGS, USER_ITEM_KEYS
    ), VersionedTable(output, COUNTED_INSTANTS, part=month)


@timed("ratings_restate_after_relink")
def ratings_restate_after_relink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate stored ratings after a later tracks file relinks recordings, and return the changed rows.

    Only items that gain or lose a recording are recomputed. Maintains ``restated_ratings``.
    """
    source = Folder(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    old_tracks = source.read(TRACKS["train"])
    new_tracks = source.read(TRACKS["test"])
    history = source.read(INTERACTIONS["train"]).dropna()
    ratings_table = VersionedTable(output, RESTATED_RATINGS, USER_ITEM_KEYS)

    def initial_load() -> None:
        ratings_table.replace(
            ratings.compute_positive_ratings(
                canonical.with_item_ids(history, old_tracks)
            )
        )

    steps = _IdempotentSteps(source, output, ratings_table, RESTATED_RATINGS)
    old_df = steps.run("base", [INTERACTIONS["train"], TRACKS["train"]], initial_load)
    affected_items, item_recordings = canonical.find_relinked_items(
        old_tracks, new_tracks
    )
    new_df = ratings.compute_positive_ratings(
        broadcast_or_salted_join(history, item_recordings, ["recording_msid"])
    )
    old_df = adaptive_skew_join(
        old_df, affected_items, ["item_id"], "left_semi"
    ).withColumnRenamed("ratings", "old_ratings")
    joined_df = old_df.join(
        new_df.withColumnRenamed("ratings", "new_ratings"), list(USER_ITEM_KEYS), "full"
    )
    before = col("old_ratings")
    after = col("new_ratings")
    change_kind = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changes = materialize(
        joined_df.where(~before.eqNullSafe(after)).withColumn(
            "change_kind", change_kind
        )
    )
    restated_df = changes.withColumn("ratings", after)
    steps.run(
        "restate",
        [TRACKS["test"]],
        lambda: ratings_table.update(restated_df, delete_if=after.isNull()),
    )
    return changes
