"""Co-locate query and item vectors in blocks, so scoring is a matrix product instead of a row per pair.

A search function takes a block of items, sorted by ``item_id``, and an iterable of query batches, and yields result
batches. Spark handles routing the queries to the blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    xxhash64,
)

from playrank.functions.hashing import hash_bucket
from playrank.operators.skew import adaptive_skew_join
from playrank.settings import BLOCK_VECTORS, get_task_count
from playrank.sources.scratch import materialize

SearchFn = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Scoring a block for this many queries takes several times longer than transferring a replica of it.
QUERIES_PER_LANE = 8_192
# Target number of query and item vectors per task, subject to a cap that keeps the task count manageable for Spark.
VECTORS_PER_TASK, MOST_TASKS = 2**18, 2**17


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows to bound the size of the score matrix."""
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
        )


def broadcast_block(items: DataFrame) -> Broadcast:
    """Broadcast ``items`` as a single block. The caller must ensure that they fit within the block size."""
    return items.sparkSession.sparkContext.broadcast(
        items.toArrow().sort_by("item_id").combine_chunks()
    )


def search_broadcast_block(
    queries: DataFrame, block: Broadcast, search: SearchFn, schema: str
) -> DataFrame:
    """Run ``search`` for all queries against a broadcast block."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block.value.num_rows:
            yield from search(block.value, batches)

    repartitioned = queries.repartition(
        get_task_count(queries.sparkSession), xxhash64(*queries.columns)
    )
    return repartitioned.mapInArrow(search_partition, schema)


def search_tiles(
    visits: DataFrame,
    items: DataFrame,
    search: SearchFn,
    schema: str,
    queries_per_lane: int = QUERIES_PER_LANE,
) -> DataFrame:
    """Run ``search`` for each query in ``visits`` against the ``items`` with the same ``block``.

    Hot blocks are salted: the block is replicated into several lanes and its queries are split between them. Each
    (block, lane) pair is a tile. Tiles are assigned to tasks round-robin, and the task count scales with the workload
    to keep tasks short.
    """
    lane_count = col("lanes")
    layout = visits.groupBy("block").agg(
        ceil(count("*") / queries_per_lane).cast("int").alias("lanes")
    )
    # One row per block. Always broadcast it, since a shuffle join would send all of a block's queries to one task.
    layout = materialize(
        layout.withColumn(
            "last_tile", F.sum(lane_count).over(Window.orderBy("block")).cast("int")
        )
    )
    spark = visits.sparkSession
    tile_count = layout.agg(F.max("last_tile")).first()[0] or 0
    tiles_per_task = max(
        VECTORS_PER_TASK // (queries_per_lane + BLOCK_VECTORS.of(spark)), 1
    )
    task_count = max(
        get_task_count(spark), min(math.ceil(tile_count / tiles_per_task), MOST_TASKS)
    )

    def group_by_tile(df: DataFrame, lane: Column) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when users and items come from the same table.
        aliased_columns = (col(name).alias(name) for name in df.columns)
        with_lanes = adaptive_skew_join(df, broadcast(layout), ["block"]).withColumn(
            "lane", lane
        )
        tiles = with_lanes.select(
            *aliased_columns, (col("last_tile") - col("lane")).alias("tile")
        )
        return tiles.repartitionById(task_count, "tile").groupBy("tile")

    def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not (queries.num_rows and block.num_rows):
            return pa.table({})
        return pa.Table.from_batches(
            list(
                search(block.sort_by("item_id").combine_chunks(), queries.to_batches())
            )
        )

    query_lane = hash_bucket(lane_count, *visits.columns)
    all_lanes = explode(sequence(lit(0), lane_count - 1))
    return (
        group_by_tile(visits, query_lane)
        .cogroup(group_by_tile(items, all_lanes))
        .applyInArrow(search_tile, schema)
    )


def search_all_blocks(
    queries: DataFrame, items: DataFrame, item_count: int, search: SearchFn, schema: str
) -> DataFrame:
    """Run ``search`` for all queries against every block of ``items``."""
    block_count = math.ceil(item_count / BLOCK_VECTORS.of(items.sparkSession))
    if block_count <= 1:
        return search_broadcast_block(queries, broadcast_block(items), search, schema)
    block_queries = queries.withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    # Each lane replicates the whole catalogue here, so use more queries per lane.
    block_items = items.withColumn("block", hash_bucket(block_count, "item_id"))
    return search_tiles(
        block_queries, block_items, search, schema, 4 * QUERIES_PER_LANE
    )
