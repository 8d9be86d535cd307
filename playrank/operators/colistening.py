"""Exact item-item nearest neighbours by shared listeners, and recommendations based on them.

This is a sparse matrix product that keeps the top k of each row, without exploding user histories into item-pair rows.
Items are partitioned into blocks with a bounded number of listens. Each task holds one block, whose items are its
"anchors", and scans the same users' histories in every other block, counting co-occurrences in arrays and keeping the
top k. A history is therefore shuffled, compressed, once per block it touches, and at most once per item it contains.

Two kinds of skew are handled separately. A hot item whose listeners alone exceed a block's capacity is split into
slices, and Spark sums the partial counts. Users with long histories, who would make the product dense, are instead
encoded as a bitmask on each item, so their contribution to an overlap is a popcount. Pairs that share only masked users
are found last, by comparing masks. By then each item has a cosine threshold, which prunes all candidates with too many
listeners. That step is quadratic only in the number of distinct masks among items with few unmasked listeners.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from playrank.functions.best_scores import TopKScores
from playrank.functions.hashing import hash_bucket
from playrank.functions.vectors import (
    top_k_per_row,
    from_compressed,
    positions_in_runs,
    run_starts,
    to_compressed,
    to_numpy,
)
from playrank.operators.blocks import slice_batches, search_tiles
from playrank.operators.frames import top_k, top_k_per_group
from playrank.operators.numbering import number_rows
from playrank.operators.skew import adaptive_skew_join, split_hot_keys
from playrank.settings import BLOCK_VECTORS, LIST_LENGTH, TASK_ENTRIES, get_task_count
from playrank.sources.scratch import materialize
from playrank.sources.tables import create_literal_df

DEFAULT_NEIGHBOURS = 20
MIN_SHARED_LISTENERS = 3
# Users with more than LONG_HISTORY items are encoded in bitmasks, most active first, up to MASKED_USERS users.
LONG_HISTORY = 2_000
MASKED_USERS = 1_008
BITS_PER_WORD = 63
ANCHORS_PER_STEP, MASKS_PER_STEP = 256, 1_024
# A task holds two blocks, one of them in two sort orders, so each user-item pair counts as this many matrix entries.
ENTRIES_PER_PAIR = 4
# Each output batch holds the top overlaps for roughly this many anchors.
ITEMS_PER_CHUNK = 4_096
PRODUCTS_PER_STEP = 1_000_000
BALLOTS_PER_TASK = 250_000
SCORE_TYPE = "decimal(18,6)"
VOTES_PER_POINT = 1_000_000
NEIGHBOUR_COLUMNS = ("anchor", "neighbour", "listeners")
OVERLAP_SCHEMA = (
    "anchor long, neighbour long, listeners long, counted long, masked long"
)


def item_neighbours(
    pairs: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    min_shared: int = MIN_SHARED_LISTENERS,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by ``cosine`` that share at least ``min_shared`` listeners with it.

    ``pairs`` must be distinct (``user_id``, ``item_id``) rows and is read multiple times.
    """
    neighbours, ids, _ = _find_indexed_neighbours(pairs, k, min_shared)
    return adaptive_skew_join(neighbours, ids, ["neighbour"]).select(
        "item_id", "pos", "neighbour_id", "shared_listeners", "cosine"
    )


def neighbour_votes(pairs: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Recommend each user's top ``k`` unheard items. Each heard item votes for its neighbours, weighted by cosine.

    Votes are fixed-point integers (millionths), so their sum does not depend on summation order. A regular user's votes
    are shuffled to one partition as arrays and aggregated locally. Only hot users are aggregated across the cluster.
    """
    neighbours, ids, cells = _find_indexed_neighbours(
        pairs, DEFAULT_NEIGHBOURS, MIN_SHARED_LISTENERS
    )
    vote = (col("cosine").cast(SCORE_TYPE) * VOTES_PER_POINT).cast("int").alias("vote")
    item_votes = neighbours.groupBy("anchor").agg(
        collect_list(struct("neighbour", vote)).alias("ballot")
    )
    # Append the heard item itself with no vote. The null vote marks it as heard, which avoids an anti-join to remove it.
    candidates = array_append("ballot.neighbour", col("anchor")).alias("neighbour")
    item_votes = materialize(
        item_votes.select(col("anchor").alias("item_no"), candidates, "ballot.vote")
    )

    def rank_candidates(df: DataFrame) -> DataFrame:
        votes = df.select("user_id", inline(arrays_zip("neighbour", "vote"))).groupBy(
            "user_id", "neighbour"
        )
        totals = votes.agg(
            F.sum("vote").alias("votes"), bool_or(col("vote").isNull()).alias("heard")
        )
        return top_k_per_group(
            totals.where("NOT heard"), ["user_id"], [desc("votes"), "neighbour"], k
        )

    task_count = max(
        get_task_count(pairs.sparkSession), math.ceil(cells.count() / BALLOTS_PER_TASK)
    )
    regular_df, hot_df = split_hot_keys(cells.select("user_id", "item_no"), "user_id")
    ranked = rank_candidates(
        adaptive_skew_join(regular_df, item_votes, ["item_no"]).repartition(
            task_count, "user_id"
        )
    )
    if hot_df is not None:
        ranked = ranked.unionByName(
            rank_candidates(adaptive_skew_join(hot_df, item_votes, ["item_no"]))
        )
    score = (
        (col("votes").cast("decimal(18,0)") / VOTES_PER_POINT)
        .cast(SCORE_TYPE)
        .alias("score")
    )
    return adaptive_skew_join(ranked, ids, ["neighbour"]).select(
        "user_id", "pos", col("neighbour_id").alias("item_id"), score
    )


def _find_indexed_neighbours(
    pairs: DataFrame, k: int, min_shared: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each item's top ``neighbour`` indices, an index-to-``neighbour_id`` lookup, and the pairs by ``item_no``.

    Indices follow id order. Items with too few listeners to have a neighbour are not indexed.
    """
    heavy_users = pairs.groupBy("user_id").count().where(col("count") > LONG_HISTORY)
    masked_users = top_k(
        heavy_users, [desc("count"), "user_id"], MASKED_USERS
    ).collect()
    bit_positions = [
        (user.user_id, *divmod(user.pos - 1, BITS_PER_WORD)) for user in masked_users
    ]
    bit_positions = broadcast(
        create_literal_df(
            pairs.sparkSession, bit_positions, "user_id long, word int, bit int"
        )
    )
    with_bits = pairs.join(bit_positions, "user_id", "left")
    bit = expr("shiftleft(1L, bit)")
    words = range(math.ceil(len(masked_users) / BITS_PER_WORD))
    masks = (
        bit_or(when(col("word") == word, bit).otherwise(0)).alias(f"mask_{word}")
        for word in words
    )
    items = with_bits.groupBy("item_id").agg(count("*").alias("listeners"), *masks)
    items = number_rows(
        items.where(col("listeners") >= min_shared), ["item_id"], "item_no"
    ).rows
    cells = materialize(
        adaptive_skew_join(with_bits, items, ["item_id"]).select(
            "user_id", "item_no", "listeners", "bit"
        )
    )

    parts = _partition_by_block(cells.where("bit IS NULL"), items)
    count_fn = partial(_count_overlaps, k=k, min_shared=min_shared)
    overlaps = parts.mapInArrow(count_fn, OVERLAP_SCHEMA)
    if items.where(col("listeners") > _block_capacity(items)).isEmpty():
        # With no sliced items, an anchor has at most k rows, so one shuffle covers the aggregation, ranking and id join.
        overlaps = overlaps.repartition("anchor")
    overlaps = overlaps.groupBy(*NEIGHBOUR_COLUMNS)
    shared = col("shared_listeners")
    overlaps = overlaps.agg(
        (F.sum("counted") + F.max("masked")).alias("shared_listeners")
    ).where(shared >= min_shared)
    ranked = _top_k_neighbours(overlaps, k)
    if len(masked_users) >= min_shared:
        ranked = materialize(ranked)
        # If both searches find a pair, the first has its full overlap, so deduplicate by taking the maximum.
        candidates = ranked.drop("pos").union(
            _find_mask_only_neighbours(
                items, ranked.where(col("pos") == k), k, min_shared
            )
        )
        ranked = _top_k_neighbours(
            candidates.repartition("anchor")
            .groupBy(*NEIGHBOUR_COLUMNS)
            .agg(F.max(shared).alias("shared_listeners")),
            k,
        )
    anchors = items.select(
        col("item_no").alias("anchor"),
        "item_id",
        col("listeners").alias("own_listeners"),
    )
    cosine = shared / sqrt(col("own_listeners").cast("double") * col("listeners"))
    ids = items.select(
        col("item_no").alias("neighbour"), col("item_id").alias("neighbour_id")
    )
    return ranked.join(anchors, "anchor").withColumn("cosine", cosine), ids, cells


def _similarity_sort_key() -> Column:
    """Return a key that sorts an anchor's neighbours by cosine. A single division of integers preserves exact ties."""
    return (
        col("shared_listeners").cast("double")
        * col("shared_listeners")
        / col("listeners")
    )


def _top_k_neighbours(overlaps: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        overlaps, ["anchor"], [desc(_similarity_sort_key()), "neighbour"], k
    )


def _get_mask_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name.startswith("mask_")]


def _find_mask_only_neighbours(
    items: DataFrame, kth_neighbours: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Find each anchor's top neighbours using only masked users, with its current k-th similarity as the threshold."""
    masks = _get_mask_columns(items.columns)
    eligible_items = items.withColumn("bits", sum(map(bit_count, masks))).where(
        col("bits") >= min_shared
    )
    # Among items with the same mask, those with the fewest listeners are the most similar to any anchor.
    candidates = top_k_per_group(eligible_items, masks, ["listeners", "item_no"], k + 1)
    candidates = number_rows(
        candidates, ["listeners", "item_no"], "place", first=0
    ).rows
    block = (
        floor(col("place") / BLOCK_VECTORS.of(items.sparkSession))
        .cast("int")
        .alias("block")
    )
    candidates = candidates.select(
        block, col("item_no").alias("item_id"), "listeners", *masks
    )

    thresholds = kth_neighbours.select(
        col("anchor").alias("item_no"), _similarity_sort_key().alias("floor")
    )
    anchors = eligible_items.join(thresholds, "item_no", "left").fillna({"floor": 0.0})
    block_bounds = candidates.groupBy("block").agg(F.min("listeners").alias("fewest"))
    anchors = anchors.withColumn(
        "limits", block_bounds.agg(collect_list(struct("block", "fewest"))).scalar()
    )
    blocks_to_scan = F.filter(
        "limits",
        lambda bound: col("bits") * col("bits") / bound["fewest"] >= col("floor"),
    )
    queries = materialize(
        anchors.select(
            "item_no", "floor", *masks, explode(blocks_to_scan["block"]).alias("block")
        )
    )
    schema = "anchor long, neighbour long, listeners long, shared_listeners long"
    return search_tiles(
        queries, candidates, partial(_compare_masks, k=k, min_shared=min_shared), schema
    )


def _compare_masks(
    block: pa.Table, batches: Iterable[pa.RecordBatch], k: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Scan a block by ascending listener count, pruning each anchor once no remaining item can reach its threshold."""
    mask_columns = _get_mask_columns(block.column_names)
    item_no, listeners, *masks = (
        to_numpy(block[name]) for name in ("item_id", "listeners", *mask_columns)
    )
    chunks = np.split(
        np.argsort(listeners, kind="stable"),
        range(MASKS_PER_STEP, len(block), MASKS_PER_STEP),
    )
    for batch in slice_batches(batches, ANCHORS_PER_STEP):
        anchors, thresholds, *anchor_masks = (
            to_numpy(batch[name]) for name in ("item_no", "floor", *mask_columns)
        )
        top_scores = TopKScores(thresholds, k)
        max_shared = np.bitwise_count(anchor_masks).sum(axis=0)
        for columns in chunks:
            rows = np.flatnonzero(
                np.square(max_shared) / listeners[columns[0]] >= top_scores.floor
            )
            if not len(rows):
                break
            shared = _count_common_bits(anchor_masks, rows[:, None], masks, columns)
            is_valid = (shared >= min_shared) & (
                anchors[rows, None] != item_no[columns]
            )
            top_scores.offer(
                rows,
                columns,
                np.where(is_valid, np.square(shared) / listeners[columns], -np.inf),
            )
        lists = top_scores.as_lists(pa.array(np.arange(len(block))))["recommendations"]
        a = to_numpy(pc.list_parent_indices(lists))
        b = to_numpy(lists.flatten())
        arrays = [
            anchors[a],
            item_no[b],
            listeners[b],
            _count_common_bits(anchor_masks, a, masks, b),
        ]
        yield pa.record_batch(arrays, names=[*NEIGHBOUR_COLUMNS, "shared_listeners"])


def _count_common_bits(
    left: list[np.ndarray], a: np.ndarray, right: list[np.ndarray], b: np.ndarray
) -> np.ndarray:
    """Count the set bits shared by the masks at indices ``a`` and ``b``. Masks are passed as one array per word."""
    bit_counts = (
        np.bitwise_count(left_word[a] & right_word[b])
        for left_word, right_word in zip(left, right)
    )
    return sum(bit_counts, np.zeros(np.broadcast_shapes(a.shape, b.shape), np.int64))


class _Part(NamedTuple):
    """Listening histories for a subset of one block's users, in a CSR-like layout.

    ``users`` is sorted in ascending order, and ``heard`` concatenates their histories as runs of the given ``lengths``.
    Items are stored as column indices into ``facts``, whose rows are item index, listener count, slice count and masks.
    """

    users: np.ndarray
    lengths: np.ndarray
    heard: np.ndarray
    facts: np.ndarray

    def packed(self, sender: int, block: int) -> pa.RecordBatch:
        """Serialize this part to a single compressed row with destination ``block``."""
        arrays = {
            name: to_compressed(values.ravel(), [0, values.size])
            for name, values in self._asdict().items()
        }
        return pa.record_batch(
            {"sender": np.int32([sender]), "block": np.int32([block]), **arrays}
        )

    @classmethod
    def unpacked(cls, row: pa.RecordBatch) -> "_Part":
        """Deserialize a ``row`` produced by ``packed``."""
        users, lengths, history_items, metadata = (
            from_compressed(row[name], np.int64)[0] for name in cls._fields
        )
        return cls(
            users, lengths, history_items, metadata.reshape(-1, history_items.max() + 1)
        )


def _block_capacity(rows: DataFrame) -> float:
    """Return the number of user-item pairs that fit in a block."""
    return TASK_ENTRIES.of(rows.sparkSession) / ENTRIES_PER_PAIR


def _partition_by_block(cells: DataFrame, items: DataFrame) -> DataFrame:
    """Build one partition per block: its own ``_Part`` first, then its users' histories from each other block."""
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    capacity = _block_capacity(cells)
    block_count = parallelism * max(
        math.ceil(cells.count() / capacity / parallelism), 1
    )
    slice_count = least(ceil(col("listeners") / capacity), lit(block_count)).cast("int")
    base_block = hash_bucket(block_count, "item_no")

    by_block = cells.groupBy(
        "user_id",
        ((base_block + hash_bucket(slice_count, "user_id")) % block_count).alias(
            "block"
        ),
    )
    histories = materialize(by_block.agg(collect_list("item_no").alias("numbers")))
    user_blocks = histories.groupBy("user_id").agg(
        sort_array(collect_list("block")).alias("touched")
    )
    metadata = array(
        "item_no", "listeners", slice_count, *_get_mask_columns(items.columns)
    ).alias("numbers")
    metadata_rows = items.select(
        metadata,
        explode(sequence(base_block, base_block + slice_count - 1)).alias("block"),
    )
    metadata_rows = metadata_rows.withColumn("block", col("block") % block_count)
    combined = histories.join(user_blocks, "user_id").unionByName(
        metadata_rows, allowMissingColumns=True
    )

    schema = ", ".join(
        ["sender int", "block int", *(f"{name} binary" for name in _Part._fields)]
    )
    parts = combined.repartitionById(block_count, "block").mapInArrow(
        _route_parts, schema
    )
    return parts.repartitionById(block_count, "block").sortWithinPartitions(
        col("sender") != col("block")
    )


def _route_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a ``_Part`` per destination block, with this block's histories and item metadata for their shared users."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    histories = table.drop_null().sort_by("user_id")
    metadata_rows = table.filter(table["touched"].is_null())
    if not len(histories):
        return
    metadata = to_numpy(pc.list_flatten(metadata_rows["numbers"])).reshape(
        len(metadata_rows), -1
    )
    metadata = metadata[np.argsort(metadata[:, 0])]
    users, lengths = np.int64(
        [
            to_numpy(histories["user_id"]),
            to_numpy(pc.list_value_length(histories["numbers"])),
        ]
    )
    history_items = np.searchsorted(
        metadata[:, 0], to_numpy(pc.list_flatten(histories["numbers"]))
    )
    offsets = np.cumsum(lengths) - lengths
    destinations = to_numpy(pc.list_flatten(histories["touched"]))
    order = np.argsort(destinations, kind="stable")
    starts = run_starts(destinations[order])
    user_idx = to_numpy(pc.list_parent_indices(histories["touched"]))[order]
    for block, subset in zip(
        destinations[order[starts]], np.split(user_idx, starts[1:])
    ):
        part_items = history_items[
            np.repeat(offsets[subset], lengths[subset])
            + positions_in_runs(lengths[subset])
        ]
        is_present = np.bincount(part_items, minlength=len(metadata)) > 0
        part = _Part(
            users[subset],
            lengths[subset],
            (np.cumsum(is_present) - 1)[part_items],
            metadata[is_present].T,
        )
        yield part.packed(table["block"][0].as_py(), block)


def _count_overlaps(
    batches: Iterator[pa.RecordBatch], k: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's top ``k`` overlaps per anchor for unsliced items, and every partial overlap for sliced items."""
    parts = map(_Part.unpacked, slice_batches(batches, 1))
    if (local_part := next(parts, None)) is None:
        return
    anchor_no, _, anchor_slices, *anchor_masks = local_part.facts
    anchor_bits = np.bitwise_count(local_part.facts[3:]).sum(axis=0, dtype=np.int64)
    order = np.argsort(local_part.heard)
    anchors = local_part.heard[order]
    user_idx = np.repeat(np.arange(len(local_part.users)), local_part.lengths)[order]
    buffer = [np.empty((5, 0), np.int64)]
    thresholds = np.zeros(len(anchor_no))

    def prune_to_top_k() -> np.ndarray:
        """Keep the top ``k`` buffered overlaps per anchor and raise the similarity thresholds for later candidates."""
        a, neighbour, listeners, unmasked, masked = overlaps = np.hstack(buffer)
        buffer.clear()
        similarity = np.square(unmasked + masked) / listeners
        top_idx = top_k_per_row(a, neighbour, similarity, k)
        kth_idx = top_idx[positions_in_runs(np.bincount(a[top_idx])) == k - 1]
        thresholds[a[kth_idx]] = similarity[kth_idx]
        buffer.append(overlaps[:, top_idx])
        return buffer[0]

    def to_record_batch(overlaps: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [anchor_no[overlaps[0]], *overlaps[1:]],
            names=[*NEIGHBOUR_COLUMNS, "counted", "masked"],
        )

    for part in chain([local_part], parts):
        item_no, listeners, slices, *masks = part.facts
        bits = np.bitwise_count(part.facts[3:]).sum(axis=0, dtype=np.int64)
        for a, b, unmasked in _count_cooccurrences(
            anchors, user_idx, local_part.users, part
        ):
            is_sliced = (anchor_slices > 1)[a] | (slices > 1)[b]
            max_shared = unmasked + np.minimum(anchor_bits[a], bits[b])
            is_candidate = (max_shared >= min_shared) & (
                np.square(max_shared) / listeners[b] >= thresholds[a]
            )
            keep_idx = np.flatnonzero(
                (is_sliced | is_candidate) & (anchor_no[a] != item_no[b])
            )
            a, b, unmasked, is_sliced = (
                a[keep_idx],
                b[keep_idx],
                unmasked[keep_idx],
                is_sliced[keep_idx],
            )
            masked = _count_common_bits(anchor_masks, a, masks, b)
            overlaps, shared = (
                np.stack([a, item_no[b], listeners[b], unmasked, masked]),
                unmasked + masked,
            )
            if is_sliced.any():
                yield to_record_batch(overlaps[:, is_sliced])
            buffer.append(
                overlaps[
                    :,
                    ~is_sliced
                    & (shared >= min_shared)
                    & (np.square(shared) / listeners[b] >= thresholds[a]),
                ]
            )
            if sum(chunk.shape[1] for chunk in buffer[1:]) > max(
                buffer[0].shape[1] // 2, PRODUCTS_PER_STEP
            ):
                prune_to_top_k()
    yield from slice_batches(
        [to_record_batch(prune_to_top_k())], ITEMS_PER_CHUNK * max(k, 1)
    )


def _count_cooccurrences(
    anchors: np.ndarray, user_idx: np.ndarray, users: np.ndarray, part: _Part
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of (anchor, item in ``part``, shared listener count), in chunks that never split an anchor.

    ``anchors`` must be sorted in ascending order. ``user_idx`` holds the index in ``users`` of each entry's listener.
    """
    lengths = np.zeros(len(users), np.int64)
    item_count = part.facts.shape[1]
    lengths[np.searchsorted(users, part.users)] = part.lengths
    offsets = np.cumsum(lengths) - lengths
    has_history = lengths[user_idx] > 0
    anchors = anchors[has_history]
    user_idx = user_idx[has_history]
    starts = run_starts(anchors)
    split_points = starts[
        run_starts(np.cumsum(lengths[user_idx])[starts] // PRODUCTS_PER_STEP)
    ][1:]
    for chunk_users, chunk_anchors in zip(
        np.split(user_idx, split_points), np.split(anchors, split_points)
    ):
        item_idx = part.heard[
            np.repeat(offsets[chunk_users], lengths[chunk_users])
            + positions_in_runs(lengths[chunk_users])
        ]
        pair_keys, counts = np.unique(
            np.repeat(chunk_anchors * item_count, lengths[chunk_users]) + item_idx,
            return_counts=True,
        )
        yield *np.divmod(pair_keys, item_count), counts
