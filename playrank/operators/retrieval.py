"""Exact top-k item retrieval for latent factor models.

Users are (``user_id``, ``features``) rows and items are (``item_id``, ``features``) rows. Scores are double-precision
dot products, and ties are broken by ascending item id.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from playrank.functions.best_scores import MIN_SCORE, TopKScores
from playrank.functions.vectors import (
    SUMMATION_ERROR,
    contiguous,
    norm,
    positions_in_runs,
    run_starts,
    to_list_array,
    to_matrix,
    to_numpy,
    rebatch_by_key,
)
from playrank.operators.blocks import (
    slice_batches,
    search_broadcast_block,
    search_tiles,
    broadcast_block,
)
from playrank.operators.frames import top_k_per_group
from playrank.operators.numbering import number_rows
from playrank.operators.skew import adaptive_skew_join
from playrank.settings import BLOCK_VECTORS, LIST_LENGTH, get_task_count
from playrank.sources.scratch import materialize

QUERIES_PER_MATMUL = 256
ITEMS_PER_MATMUL = 2_048
ENTRIES_PER_MERGE = 1_000_000
NO_EXCLUSIONS = np.empty((2, 0), np.int64)


class ExactSearch:
    """Exact maximum inner product search for each user's top ``k`` items, with norm-based pruning.

    A score is bounded by the product of the two vector norms (Teflioudi, Gemulla and Mykytiuk, 2015), so items are
    split into blocks by descending norm. The first block is broadcast and gives each user a score threshold; other
    blocks are searched only if they could reach it. User-item pairs in ``seen`` must be distinct and are excluded.
    """

    def __init__(
        self, items: DataFrame, k: int = LIST_LENGTH, seen: DataFrame | None = None
    ) -> None:
        self._k = k
        self._block_size = BLOCK_VECTORS.of(items.sparkSession)
        self._single_block = items.count() <= self._block_size
        self._items = (
            items.withColumn("block", lit(0))
            if self._single_block
            else self._cut(items, seen is None)
        )
        self._first_block = broadcast_block(
            self._items.where("block = 0").select("item_id", "features")
        )
        self._hidden = None
        if seen is not None:
            seen_with_block = adaptive_skew_join(
                seen, self._items.select("item_id", "block"), ["item_id"]
            )
            self._hidden = seen_with_block.groupBy("user_id", "block").agg(
                collect_list("item_id").alias("hidden")
            )

    def lists(self, users: DataFrame) -> DataFrame:
        """Return each user's ``recommendations`` and ``scores``, sorted by descending score."""
        schema = recommendation_schema(users, self._items)
        search = partial(_search_top_k, k=self._k)
        queries = self._hide(users.withColumn("block", lit(0)))
        if self._single_block:
            return search_broadcast_block(queries, self._first_block, search, schema)
        # Store the user vectors with the results to avoid a shuffle for users who need no other block.
        search_args = (
            partial(search, carried=("features",)),
            f"{schema}, {users.select('features').schema.toDDL()}",
        )
        initial_recs = self._with_promising_blocks(
            materialize(
                search_broadcast_block(queries, self._first_block, *search_args)
            )
        )
        block_queries = self._hide(
            initial_recs.select(
                "user_id", "features", "floor", explode("promising").alias("block")
            )
        )
        blocks = self._items.select("block", "item_id", "features")
        extra_recs = materialize(
            search_tiles(block_queries, blocks, search, schema).where(
                "size(scores) > 0"
            )
        )
        complete_recs, partial_recs = (
            initial_recs.where(f"size(promising) {op} 0").select(*extra_recs.columns)
            for op in "=>"
        )
        return complete_recs.unionByName(
            merge_top_k(
                partial_recs.unionByName(extra_recs),
                self._k,
                initial_recs.count() + extra_recs.count(),
            )
        )

    def _cut(self, items: DataFrame, can_prune: bool) -> DataFrame:
        """Split items into blocks by descending norm. The smallest ids go first, as they are a zero vector's top-k."""
        smallest_ids = (
            items.select("item_id")
            .orderBy("item_id")
            .limit(min(2 * self._k, self._block_size // 2))
        )
        self._last_small_id = lit(smallest_ids.agg(F.max("item_id")).first()[0])
        with_norms = (
            prune_candidates(items, self._k) if can_prune else items
        ).withColumn("length", norm("features"))
        order_by = [col("item_id") > self._last_small_id, desc("length"), "item_id"]
        ranked = number_rows(with_norms, order_by, "place", first=0).rows
        return ranked.withColumn(
            "block", floor(col("place") / self._block_size).cast("int")
        )

    def _with_promising_blocks(self, recs: DataFrame) -> DataFrame:
        max_norms = (
            self._items.where("block > 0")
            .groupBy("block")
            .agg(F.max("length").alias("longest"))
        )
        recs = recs.withColumns(
            {
                "floor": coalesce(get("scores", self._k - 1), lit(float(MIN_SCORE))),
                "length": norm("features") * (1 + SUMMATION_ERROR),
                "limits": max_norms.agg(
                    collect_list(struct("block", "longest"))
                ).scalar(),
            }
        )
        is_complete = (col("length") == 0) & (
            get("recommendations", self._k - 1) <= self._last_small_id
        )
        candidate_blocks = F.filter(
            "limits", lambda bound: bound["longest"] * col("length") >= col("floor")
        )
        return recs.withColumn(
            "promising", when(is_complete, array()).otherwise(candidate_blocks["block"])
        )

    def _hide(self, visits: DataFrame) -> DataFrame:
        """Attach the excluded items for each user and block. The array length is bounded by the block size."""
        return (
            visits
            if self._hidden is None
            else visits.join(self._hidden, ["user_id", "block"], "left")
        )


def top_items(
    users: DataFrame,
    items: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` items using a one-off ``ExactSearch``."""
    return ExactSearch(items, k, seen).lists(users)


def top_items_per_variant(
    users: DataFrame, items: DataFrame, variants: int, dim: int, k: int = LIST_LENGTH
) -> DataFrame:
    """Return recommendations for several models whose vectors, each of size ``dim``, are concatenated.

    Adds a 0-based ``variant`` column. As many models as fit into one block are searched together.
    """

    def slice_features(df: DataFrame, group: range) -> DataFrame:
        return df.withColumn(
            "features", F.slice("features", group.start * dim + 1, len(group) * dim)
        )

    def search_group(group: range) -> DataFrame:
        if len(group) == 1:
            return top_items(
                slice_features(users, group), slice_features(items, group), k
            ).withColumn("variant", lit(group.start))
        search = partial(_search_variants, variants=group, k=k)
        schema = f"variant int, {recommendation_schema(users, items)}"
        return search_broadcast_block(
            slice_features(users, group),
            broadcast_block(slice_features(items, group)),
            search,
            schema,
        )

    group_size = max(BLOCK_VECTORS.of(items.sparkSession) // max(items.count(), 1), 1)
    groups = (
        range(variants)[start : start + group_size]
        for start in range(0, variants, group_size)
    )
    return reduce(DataFrame.unionByName, map(search_group, groups))


def prune_candidates(items: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest item ids per distinct vector, since the others can never rank in the top ``k``."""
    # Sort by a hash first to avoid nearly all full array comparisons.
    hashed = items.withColumn("hash", xxhash64("features"))
    return top_k_per_group(hashed, ["hash", "features"], ["item_id"], k).select(
        *items.columns
    )


def merge_top_k(recs: DataFrame, k: int, estimated_rows: int = 0) -> DataFrame:
    """Merge each user's partial recommendations, at most one row per block, into their overall top ``k``.

    ``estimated_rows`` is the approximate row count of ``recs``, used to bound the partition size.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "user_id"):
            starts = run_starts(batch["user_id"])
            lengths = np.add.reduceat(
                to_numpy(pc.list_value_length(batch["scores"])), starts
            )
            flattened = {
                name: pc.list_flatten(batch[name])
                for name in ("recommendations", "scores")
            }
            entries = pa.table(
                {"owner": np.repeat(np.arange(len(starts)), lengths), **flattened}
            )
            order_by = [
                ("owner", "ascending"),
                ("scores", "descending"),
                ("recommendations", "ascending"),
            ]
            top_entries = entries.sort_by(order_by).filter(
                pa.array(positions_in_runs(lengths) < k)
            )
            merged = {
                name: to_list_array(
                    contiguous(top_entries[name]), np.minimum(lengths, k)
                )
                for name in flattened
            }
            yield pa.record_batch(
                {"user_id": contiguous(batch["user_id"]).take(starts), **merged}
            )

    num_partitions = max(
        get_task_count(recs.sparkSession),
        math.ceil(estimated_rows * k / ENTRIES_PER_MERGE),
    )
    by_user = recs.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    return by_user.mapInArrow(merge_partition, recs.schema)


def recommendation_schema(users: DataFrame, items: DataFrame) -> str:
    """Return the DDL schema for recommendations, using the model's user and item id types."""
    user_type = dict(users.dtypes)["user_id"]
    item_type = dict(items.dtypes)["item_id"]
    return (
        f"user_id {user_type}, recommendations array<{item_type}>, scores array<double>"
    )


class _NormSortedBlock:
    """A block's vectors sorted by descending norm, so a scan can stop once no item can reach a query's threshold."""

    def __init__(self, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1) * (1 + SUMMATION_ERROR)
        self._columns = np.argsort(-norms, kind="stable")
        self._places = np.argsort(self._columns)
        self._vectors, self._lengths = vectors[self._columns], norms[self._columns]

    def scan(
        self, queries: np.ndarray, top_scores: TopKScores, excluded: np.ndarray
    ) -> TopKScores:
        """Update ``top_scores`` with all top-k candidates, skipping the (row, column) indices in ``excluded``."""
        query_norms = np.linalg.norm(queries, axis=1)
        excluded_rows = excluded[0]
        excluded_positions = self._places[excluded[1]]
        for row in np.flatnonzero(query_norms == 0):
            excluded_cols = excluded[1, excluded_rows == row]
            candidate_cols = np.setdiff1d(
                np.arange(min(top_scores.k + len(excluded_cols), len(self._columns))),
                excluded_cols,
            )
            top_scores.offer(
                np.array([row]), candidate_cols, np.zeros((1, len(candidate_cols)))
            )
        for start in range(0, len(self._vectors), ITEMS_PER_MATMUL):
            stop = start + ITEMS_PER_MATMUL
            is_active = (query_norms > 0) & (
                query_norms * self._lengths[start] >= top_scores.floor
            )
            if not is_active.any():
                break
            scores = queries[is_active] @ self._vectors[start:stop].T
            in_chunk = (
                is_active[excluded_rows]
                & (excluded_positions >= start)
                & (excluded_positions < stop)
            )
            scores[
                np.cumsum(is_active)[excluded_rows[in_chunk]] - 1,
                excluded_positions[in_chunk] - start,
            ] = -np.inf
            top_scores.offer(
                np.flatnonzero(is_active), self._columns[start:stop], scores
            )
        return top_scores


def _search_top_k(
    block: pa.Table,
    batches: Iterable[pa.RecordBatch],
    k: int,
    carried: tuple[str, ...] = (),
) -> Iterator[pa.RecordBatch]:
    item_ids = contiguous(block["item_id"])
    sorted_block = _NormSortedBlock(to_matrix(block["features"]))
    for batch in batches:
        thresholds = (
            to_numpy(batch["floor"])
            if "floor" in batch.column_names
            else np.full(batch.num_rows, MIN_SCORE)
        )
        excluded = (
            _get_excluded_indices(batch["hidden"], item_ids)
            if "hidden" in batch.column_names
            else NO_EXCLUSIONS
        )
        for start in range(0, batch.num_rows, QUERIES_PER_MATMUL):
            stop = start + QUERIES_PER_MATMUL
            users = batch[start:stop]
            chunk_excluded = excluded[
                :, (excluded[0] >= start) & (excluded[0] < stop)
            ] - [[start], [0]]
            top_scores = sorted_block.scan(
                to_matrix(users["features"]),
                TopKScores(thresholds[start:stop], k),
                chunk_excluded,
            )
            passthrough_cols = {name: users[name] for name in carried}
            yield pa.record_batch(
                {
                    "user_id": users["user_id"],
                    **top_scores.as_lists(item_ids),
                    **passthrough_cols,
                }
            )


def _get_excluded_indices(excluded: pa.ListArray, item_ids: pa.Array) -> np.ndarray:
    return np.stack(
        [
            to_numpy(pc.list_parent_indices(excluded)),
            to_numpy(pc.index_in(excluded.flatten(), item_ids)),
        ]
    )


def _search_variants(
    block: pa.Table, batches: Iterable[pa.RecordBatch], variants: range, k: int
) -> Iterator[pa.RecordBatch]:
    item_ids = contiguous(block["item_id"])
    models = [
        _NormSortedBlock(vectors)
        for vectors in np.hsplit(to_matrix(block["features"]), len(variants))
    ]
    for users in slice_batches(batches, QUERIES_PER_MATMUL):
        for variant, model, queries in zip(
            variants, models, np.hsplit(to_matrix(users["features"]), len(variants))
        ):
            top_scores = model.scan(
                queries, TopKScores(np.full(len(queries), MIN_SCORE), k), NO_EXCLUSIONS
            )
            key_cols = {
                "variant": np.full(len(queries), variant, np.int32),
                "user_id": users["user_id"],
            }
            yield pa.record_batch({**key_cols, **top_scores.as_lists(item_ids)})
