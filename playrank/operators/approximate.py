"""Approximate top-k retrieval for catalogues too large to scan, using an inverted file (IVF) index over k-means cells.

Items are clustered into about sqrt(n) cells, and each query scores only the items in its top-ranked cells. The number
of cells to probe depends on the data, so it is calibrated against exact results for a sample of queries to reach the
target recall. Scores are always exact dot products.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    floor,
    pmod,
    sqrt,
    xxhash64,
)

from playrank.functions.best_scores import MIN_SCORE, TopKScores
from playrank.functions.hashing import hash_uniform
from playrank.functions.vectors import (
    contiguous,
    from_matrix,
    is_nonzero,
    positions_in_runs,
    run_starts,
    sum_by_key,
    to_list_array,
    to_matrix,
    to_numpy,
    l2_normalize,
)
from playrank.operators.blocks import (
    slice_batches,
    search_broadcast_block,
    search_tiles,
    broadcast_block,
)
from playrank.operators.frames import explode_recommendations
from playrank.operators.retrieval import (
    prune_candidates,
    recommendation_schema,
    merge_top_k,
    top_items,
)
from playrank.runtime import log
from playrank.settings import BLOCK_VECTORS
from playrank.sources.scratch import materialize
from playrank.sources.tables import create_literal_df

KMEANS_STEPS = 6
# Approximate number of queries sampled for exact search to calibrate the number of probes.
CALIBRATION_QUERIES = 512
DEFAULT_RECALL = 0.97
# In addition to the mean recall target, this fraction of queries must each reach this minimum recall.
SERVED_SHARE, SERVED_RECALL = 0.99, 0.6
# Cells are ranked by their centroid's score plus this many standard deviations of their members' scores.
SPREAD_WEIGHT = 2.0
SCORES_PER_MATMUL = 2**22
QUERIES_PER_MATMUL = 2_048
SEED = 42


class _Cells(NamedTuple):
    """The centroid, per-component standard deviation and size of each IVF cell, and the number of probes per query."""

    centres: np.ndarray
    spreads: np.ndarray
    sizes: np.ndarray
    probes: int = 1

    def ranked(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` cells for each query, in descending order of estimated score."""
        scores = queries @ self.centres.T + SPREAD_WEIGHT * np.outer(
            np.linalg.norm(queries, axis=1), self.spreads
        )
        scores[:, self.sizes == 0] = -np.inf
        top_cells = np.argpartition(-scores, min(count, len(self.sizes)) - 1)[:, :count]
        return np.take_along_axis(
            top_cells, np.argsort(-np.take_along_axis(scores, top_cells, 1)), 1
        )

    def with_probes(
        self, batches: Iterable[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Append the ``cells`` each query probes, best first, adding extra cells if needed to cover ``k`` items."""
        for users in slice_batches(
            batches, min(SCORES_PER_MATMUL // len(self.centres), QUERIES_PER_MATMUL)
        ):
            ranked = self.ranked(to_matrix(users["features"]), max(self.probes, k))
            needed_for_k = (
                np.cumsum(self.sizes[ranked], axis=1) - self.sizes[ranked] < k
            )
            probe_mask = (needed_for_k | (np.arange(ranked.shape[1]) < self.probes)) & (
                self.sizes[ranked] > 0
            )
            yield users.append_column(
                "cells", to_list_array(ranked[probe_mask], probe_mask.sum(axis=1))
            )


def approximate_top_items(
    users: DataFrame, items: DataFrame, k: int, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return full-length top-``k`` lists in the same format as ``top_items``, at roughly the target ``recall``."""
    item_count = items.count()
    block_size = BLOCK_VECTORS.of(items.sparkSession)
    if not item_count:
        return top_items(users, items, k)
    indexed_items, cells = _build_cells(items, item_count, k)
    cells = cells._replace(
        probes=_calibrate_num_probes(users, indexed_items, cells, k, recall)
    )
    log.info("each query probes %d of %d cells", cells.probes, len(cells.sizes))
    schema = recommendation_schema(users, items)
    search = partial(_search_cells, k=k, cell_count=len(cells.sizes))
    if cells.sizes.sum() <= block_size:
        items_bc = broadcast_block(indexed_items)
        return search_broadcast_block(
            users,
            items_bc,
            lambda block, queries: search(block, cells.with_probes(queries, k)),
            schema,
        )

    route = partial(_route_queries, cells=cells, k=k, block_size=block_size)
    routed_queries = materialize(
        users.mapInArrow(route, f"{users.schema.toDDL()}, cells array<long>, block int")
    )
    # A routed query scores only a few cells, so replicating a block only pays off with as many queries as it has items.
    block_top_k = search_tiles(
        routed_queries,
        _assign_blocks(indexed_items, cells, block_size),
        search,
        schema,
        block_size,
    )
    return merge_top_k(block_top_k, k, routed_queries.count())


def similar_items(
    items: DataFrame, k: int, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Find each item's approximate ``k`` nearest neighbours by ``cosine``, excluding self-matches and zero vectors."""
    normalized = materialize(
        items.where(is_nonzero("features")).select(
            "item_id", l2_normalize("features").alias("features")
        )
    )
    top_k = approximate_top_items(
        normalized.withColumnRenamed("item_id", "user_id"), normalized, k + 1, recall
    )
    self_pos = array_position("recommendations", col("user_id"))
    candidates = explode_recommendations(top_k.withColumn("own_pos", self_pos)).where(
        "pos != own_pos"
    )
    pos = col("pos") - col("own_pos").between(1, col("pos")).cast("int")
    neighbours = candidates.select("user_id", pos, "item_id", "score").toDF(
        "item_id", "pos", "neighbour_id", "cosine"
    )
    return neighbours.where(col("pos") <= k)


def _build_cells(items: DataFrame, item_count: int, k: int) -> tuple[DataFrame, _Cells]:
    """Fit the centroids, then assign each candidate item to the cell of its nearest centroid."""
    centres = _fit_kmeans(items, math.isqrt(item_count), item_count)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SCORES_PER_MATMUL // len(centres)):
            vectors = to_matrix(batch["features"])
            cell_ids = _nearest_centroids(vectors, centres)
            variance = np.square(vectors - centres[cell_ids]).mean(axis=1)
            yield batch.append_column(
                "cell", pa.array(cell_ids, pa.int32())
            ).append_column("variance", pa.array(variance))

    indexed_items = materialize(
        prune_candidates(items, k).mapInArrow(
            assign_cells, f"{items.schema.toDDL()}, cell int, variance double"
        )
    )
    spreads = np.zeros(len(centres))
    sizes = np.zeros(len(centres), np.int64)
    spread = sqrt(avg("variance")).cast("float")
    cell_stats = (
        indexed_items.groupBy("cell")
        .agg(spread.alias("spread"), F.count("*").alias("size"))
        .toArrow()
    )
    spreads[to_numpy(cell_stats["cell"])] = to_numpy(cell_stats["spread"])
    sizes[to_numpy(cell_stats["cell"])] = to_numpy(cell_stats["size"])
    return indexed_items.drop("variance"), _Cells(centres, spreads, sizes)


def _fit_kmeans(items: DataFrame, cell_count: int, item_count: int) -> np.ndarray:
    """Run Lloyd's algorithm on all items from ``cell_count`` hash-sampled seeds. Only centroids reach the driver."""
    sample_key = hash_uniform("item_id", SEED)
    # Prefilter to an oversized sample to avoid sorting all items.
    seeds = (
        items.where(sample_key < (2 * cell_count + 50) / item_count)
        .orderBy(sample_key)
        .limit(cell_count)
        .select("features")
    )
    centres = np.unique(to_matrix(seeds.toArrow()["features"]), axis=0)
    for _ in range(KMEANS_STEPS):
        sum_partition = partial(_cell_sums, centres=centres)
        partial_sums = items.select("features").mapInArrow(
            sum_partition, "cell long, sums array<double>"
        )
        means = (
            F.sum(col("sums")[dim]) / F.sum(col("sums")[0])
            for dim in range(1, centres.shape[1] + 1)
        )
        # Cast to single precision to drop the digits that depend on summation order.
        new_centres = partial_sums.groupBy("cell").agg(
            array(*means).cast("array<float>").alias("centre")
        )
        centres = to_matrix(new_centres.toArrow().sort_by("cell")["centre"])
    return centres


def _cell_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's vectors by nearest centroid. ``sums`` holds the count followed by the vector sum."""
    sums = np.zeros((len(centres), 1 + centres.shape[1]))
    for batch in slice_batches(batches, SCORES_PER_MATMUL // len(centres)):
        vectors = to_matrix(batch["features"])
        cell_ids, batch_sums = sum_by_key(
            _nearest_centroids(vectors, centres),
            np.column_stack([np.ones(len(vectors)), vectors]),
        )
        sums[cell_ids] += batch_sums
    yield pa.record_batch(
        {"cell": np.flatnonzero(sums[:, 0]), "sums": from_matrix(sums[sums[:, 0] > 0])}
    )


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - np.square(centres).sum(axis=1) / 2, axis=1)


def _calibrate_num_probes(
    users: DataFrame, indexed_items: DataFrame, cells: _Cells, k: int, recall: float
) -> int:
    """Estimate the number of probes needed to meet the recall targets, using exact search on a sample of users."""
    nonzero_users = users.where(is_nonzero("features"))
    sample = nonzero_users.where(
        hash_uniform("user_id", SEED) * nonzero_users.count() < CALIBRATION_QUERIES
    )
    items_by_cell = indexed_items.select(col("cell").alias("item_id"), "features")

    def compute_probe_depths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SCORES_PER_MATMUL // len(cells.sizes)):
            cell_ranks = (
                np.argsort(cells.ranked(to_matrix(batch["features"]), len(cells.sizes)))
                + 1
            )
            true_cells = to_matrix(batch["recommendations"]).astype(np.int64)
            yield pa.record_batch(
                {"depths": from_matrix(np.take_along_axis(cell_ranks, true_cells, 1))}
            )

    results = (
        top_items(sample, items_by_cell, k)
        .join(sample, "user_id")
        .mapInArrow(compute_probe_depths, "depths array<long>")
        .toArrow()
    )
    if not results.num_rows:
        return 1
    depths = to_matrix(results["depths"])
    probes_per_query = np.quantile(depths, SERVED_RECALL, axis=1, method="higher")
    return math.ceil(
        max(np.quantile(depths, recall), np.quantile(probes_per_query, SERVED_SHARE))
    )


def _assign_blocks(
    indexed_items: DataFrame, cells: _Cells, block_size: int
) -> DataFrame:
    """Range-partition items by cell into blocks of about ``block_size``, so an oversized cell spans several blocks."""
    rows = zip(
        range(len(cells.sizes)),
        (np.cumsum(cells.sizes) - cells.sizes).tolist(),
        cells.sizes.tolist(),
    )
    spans = broadcast(
        create_literal_df(
            indexed_items.sparkSession, rows, "cell int, start long, size long"
        )
    )
    offset = col("start") + pmod(xxhash64("item_id"), col("size"))
    return indexed_items.join(spans, "cell").select(
        *indexed_items.columns, floor(offset / block_size).cast("int").alias("block")
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], cells: _Cells, k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every ``block`` that overlaps its probed cells, with the ``cells`` to probe there."""
    ends = np.cumsum(cells.sizes)
    first_block = (ends - cells.sizes) // block_size
    last_block = (ends - 1) // block_size
    block_count = last_block[-1] + 1
    for users in cells.with_probes(batches, k):
        rows, cell_ids = _flatten_probes(users)
        fanout = last_block[cell_ids] - first_block[cell_ids] + 1
        route_keys = np.repeat(
            rows * block_count + first_block[cell_ids], fanout
        ) + positions_in_runs(fanout)
        cell_ids = np.repeat(cell_ids, fanout)[np.argsort(route_keys, kind="stable")]
        route_keys, lengths = np.unique(route_keys, return_counts=True)
        rows, blocks = np.divmod(route_keys, block_count)
        routed_queries = (
            users.drop_columns("cells")
            .take(rows)
            .append_column("cells", to_list_array(cell_ids, lengths))
        )
        yield routed_queries.append_column("block", pa.array(blocks, pa.int32()))


def _search_cells(
    block: pa.Table, batches: Iterable[pa.RecordBatch], k: int, cell_count: int
) -> Iterator[pa.RecordBatch]:
    """Score each query's ``cells`` in two passes: enough to set a top-``k`` score threshold, then the rest."""
    item_ids = contiguous(block["item_id"])
    vectors = to_matrix(block["features"])
    item_cells = to_numpy(block["cell"])
    inverted_lists = dict(_group_by_cell(item_cells, np.arange(len(item_cells))))
    sizes = np.bincount(item_cells, minlength=cell_count)
    for users in slice_batches(batches, QUERIES_PER_MATMUL):
        queries, (rows, cell_ids) = to_matrix(users["features"]), _flatten_probes(users)
        offsets = np.cumsum(sizes[cell_ids]) - sizes[cell_ids]
        needed_for_k = offsets - offsets[run_starts(rows)][rows] < k
        in_block = sizes[cell_ids] > 0
        top_k = TopKScores(np.full(len(queries), MIN_SCORE), k)
        for probe_mask in (in_block & needed_for_k, in_block & ~needed_for_k):
            for cell_id, query_rows in _group_by_cell(
                cell_ids[probe_mask], rows[probe_mask]
            ):
                chunk_size = SCORES_PER_MATMUL // len(query_rows)
                for start in range(0, len(inverted_lists[cell_id]), chunk_size):
                    item_rows = inverted_lists[cell_id][start : start + chunk_size]
                    top_k.offer(
                        query_rows,
                        item_rows,
                        queries[query_rows] @ vectors[item_rows].T,
                    )
            top_k.settle()
        yield pa.record_batch({"user_id": users["user_id"], **top_k.as_lists(item_ids)})


def _flatten_probes(users: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the query row index and cell ID of every probe."""
    rows = np.repeat(
        np.arange(users.num_rows), to_numpy(users["cells"].value_lengths())
    )
    return rows, to_numpy(users["cells"].flatten())


def _group_by_cell(
    cell_ids: np.ndarray, values: np.ndarray
) -> Iterable[tuple[int, np.ndarray]]:
    if not len(cell_ids):
        return ()
    order = np.argsort(cell_ids, kind="stable")
    starts = run_starts(cell_ids[order])
    return zip(cell_ids[order][starts].tolist(), np.split(values[order], starts[1:]))
