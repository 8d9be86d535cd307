"""Helpers for reading the listen stream and running streaming queries."""

import posixpath
import threading
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playrank.runtime import timed
from playrank.settings import (
    STREAM_FILES_PER_BATCH,
    STREAM_POLL_SECONDS,
    get_task_count,
)
from playrank.sources import files, scratch
from playrank.sources.schemas import INTERACTIONS
from playrank.sources.tables import Folder, cached, create_literal_df

SOURCE_TABLE = INTERACTIONS["test"]
# Defaults for keys the session has not set. A query captures its config at start, so the session is restored afterwards.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores a new file whose modification time is over a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"
CHECK_INTERVAL_SECONDS = 1

_start_lock = threading.Lock()


class ListenSource(NamedTuple):
    """The listen ``stream`` and a static snapshot of the existing files (``so_far``), used to detect skewed keys."""

    stream: DataFrame
    so_far: DataFrame


def open_listen_source(source: Folder) -> ListenSource:
    """Open the listen source with the declared schema. Existing files must match that schema."""
    spark = source.spark
    path = source.path_of(SOURCE_TABLE.name)
    snapshot = read_listen_snapshot(source)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = source.child("{" + posixpath.basename(path) + "}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=STREAM_FILES_PER_BATCH.of(spark), maxFileAge=MAX_FILE_AGE
    )
    return ListenSource(
        reader.schema(SOURCE_TABLE.schema)
        .parquet(path)
        .select(*SOURCE_TABLE.schema.names),
        snapshot,
    )


def read_listen_snapshot(source: Folder) -> DataFrame:
    """Read the existing listens. The result may be empty, since a stream can start on an empty directory."""
    try:
        return source.read(SOURCE_TABLE)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_literal_df(source.spark, [], SOURCE_TABLE.schema)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting only the first occurrence of each row.

    Spark shuffles all duplicates of a row to the task that holds its state, so deduplicate map-side first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def create_batch_sink(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a sink that calls ``write_batch`` with each micro-batch's updated rows (cached) and batch ID.

    On restart Spark replays the last batch with the same ID, so ``write_batch`` must be idempotent per batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with timed(f"batch {batch_id}"), cached(
            batch_df
        ) as cached_df, scratch.temporary(stream.sparkSession):
            write_batch(cached_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def run(output: Folder, **sinks: DataStreamWriter) -> None:
    """Run the named queries concurrently until they have caught up, or indefinitely if a polling interval is set."""
    poll_seconds = STREAM_POLL_SECONDS.of(output.spark)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        for name, sink in sinks.items():
            writer = sink.option(
                "checkpointLocation", output.child("_checkpoints", name)
            ).trigger(**trigger)
            queries.append(_start_query(output.spark, writer))
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(CHECK_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(spark: SparkSession, sink: DataStreamWriter) -> StreamingQuery:
    defaults = {
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
    }
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return sink.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
