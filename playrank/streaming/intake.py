"""Streaming ingestion jobs that clean listens, monitor data quality and maintain ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from playrank.operators.canonical import with_item_ids
from playrank.operators.frames import union_with_label
from playrank.operators.ratings import EVENT_KEYS, USER_ITEM_KEYS
from playrank.operators.skew import broadcast_or_salted_join
from playrank.runtime import timed
from playrank.sources.schemas import DATE, LONG, TEXT, TIME, TRACKS, define_table
from playrank.sources.tables import Folder
from playrank.sources.versioned import VersionedTable
from playrank.streaming.running import (
    open_listen_source,
    deduplicate_stream,
    create_batch_sink,
    run,
)

CLEAN_LISTENS = define_table(
    "clean_listens", user_id=LONG, recording_msid=TEXT, listened_at=TIME, item_id=TEXT
)
LIVE_RATINGS = define_table(
    "live_ratings", user_id=LONG, item_id=TEXT, ratings=LONG, last_at=TIME
)
DAILY_HEALTH = define_table(
    "daily_health",
    listen_day=DATE,
    row_count=LONG,
    null_users=LONG,
    null_recordings=LONG,
    repeated_rows=LONG,
    unmatched_rows=LONG,
)


def read_item_listen_stream(source: Folder) -> DataFrame:
    """Read the listen stream, enriched with ``item_id``."""
    listens, snapshot = open_listen_source(source)
    return with_item_ids(listens, source.read(TRACKS["test"]), snapshot)


def compute_running_ratings(listens: DataFrame) -> DataFrame:
    """Aggregate ``ratings`` and ``last_at`` per user and item.

    State holds one small row per distinct event, so the state for any single key stays small.
    """
    events = deduplicate_stream(
        listens.select(*EVENT_KEYS).dropna(subset=USER_ITEM_KEYS)
    )
    return events.groupBy(*USER_ITEM_KEYS).agg(
        count("listened_at").alias("ratings"), F.max("listened_at").alias("last_at")
    )


@timed("stream_canonical_ingest")
def stream_canonical_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest listens: quarantine rows with nulls, then deduplicate the rest and add their ``item_id``.

    Appends valid rows to ``clean_listens``, and quarantined rows to ``incomplete_listens`` with their ``null_columns``.
    """
    source = Folder(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    listens, snapshot = open_listen_source(source)
    null_columns = array_compact(
        array(*(when(col(name).isNull(), name) for name in listens.columns))
    )
    tables = {
        CLEAN_LISTENS.name: with_item_ids(
            deduplicate_stream(listens.dropna()), source.read(TRACKS["test"]), snapshot
        ),
        "incomplete_listens": listens.withColumn("null_columns", null_columns).where(
            size("null_columns") > 0
        ),
    }
    sinks = {
        name: df.writeStream.format("parquet").option("path", output.path_of(name))
        for name, df in tables.items()
    }
    run(output, **sinks)
    return spark.read.schema(CLEAN_LISTENS.schema).parquet(
        output.path_of(CLEAN_LISTENS.name)
    )


@timed("stream_ratings")
def stream_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the implicit ratings. Each batch upserts the changed ratings into ``live_ratings``."""
    output = Folder.for_output(spark, output_dir)
    ratings = VersionedTable.by_user(output, LIVE_RATINGS, USER_ITEM_KEYS)
    run(
        output,
        live_ratings=create_batch_sink(
            compute_running_ratings(read_item_listen_stream(Folder(spark, data_dir))),
            ratings.update,
        ),
    )
    return ratings.read()


@timed("stream_input_health")
def stream_input_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls, duplicates and unmatched recordings in each day's listens, and upsert into ``daily_health``."""
    source = Folder(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    listens, snapshot = open_listen_source(source)
    recordings = (
        source.read(TRACKS["test"])
        .select("recording_msid", lit(True).alias("matched"))
        .distinct()
    )
    # Streaming does not support distinct counts, so count every row on arrival and again if it is a first occurrence.
    events = {
        "arrival": broadcast_or_salted_join(
            listens, recordings, ["recording_msid"], "left", snapshot
        ),
        "novelty": deduplicate_stream(listens).withColumn("matched", lit(True)),
    }
    is_arrival = col("event") == "arrival"
    listen_day = col("listened_at").cast(DATE).alias("listen_day")
    by_day = union_with_label(events, "event").groupBy(listen_day)
    daily_metrics = by_day.agg(
        count_if(is_arrival).alias("row_count"),
        count_if(is_arrival & col("user_id").isNull()).alias("null_users"),
        count_if(is_arrival & col("recording_msid").isNull()).alias("null_recordings"),
        (count_if(is_arrival) - count_if(~is_arrival)).alias("repeated_rows"),
        count_if(col("recording_msid").isNotNull() & col("matched").isNull()).alias(
            "unmatched_rows"
        ),
    )
    health = VersionedTable(output, DAILY_HEALTH, ["listen_day"])
    run(output, daily_health=create_batch_sink(daily_metrics, health.update))
    return health.read()
