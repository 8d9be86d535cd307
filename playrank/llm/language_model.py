"""Score texts with a byte-level context-mixing language model trained on the corpus itself.

Garbled or foreign text takes many bits per byte and boilerplate very few, so both extremes are worth inspecting.
Spark counts the distinct (history, byte) events of all training texts, in shards whose number grows with the corpus.
Contexts never share counts. Logits for a bounded number of frequent events are precomputed and broadcast. During
scoring, each block of texts shuffles its remaining events to their shards to look up their logits. This shuffle data
is several times the size of the text, so blocks are scored in multiple passes, each of which frees its disk space for
the next. See ``bit_mixing`` for a description of the model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, octet_length, struct

from playrank.functions.hashing import hash_bucket, hash_bucket_numpy
from playrank.functions.vectors import (
    contiguous,
    from_compressed,
    from_matrix,
    positions_in_runs,
    uncompressed_size,
    run_starts,
    to_compressed,
    to_numpy,
)
from playrank.llm import bit_mixing
from playrank.llm.arrays import (
    MEBIBYTE,
    iter_blocks,
    release_memory_once_per_stage,
    from_binary,
    rebatch_by_size,
    to_binary,
)
from playrank.llm.bit_mixing import (
    CONTEXT_ORDERS,
    EventIndex,
    Levels,
    Mixer,
    Predictors,
    Reading,
)
from playrank.llm.corpus import Corpus, field_ddl, stored, materialize_result
from playrank.llm.unigram import unigram_scores
from playrank.llm.vocabulary import find_frequency_cutoff
from playrank.operators.frames import combine_arrays
from playrank.settings import get_task_count

# The alphabet size bounds the number of low-order contexts, so they are broadcast. High-order contexts are sharded by
# the bytes they have in common, so that all the counts needed for an event are in one shard.
SHORT_ORDERS = CONTEXT_ORDERS[:2]
LONG_ORDERS = CONTEXT_ORDERS[2:]
EVENTS_PER_ROW = 2**11
EVENTS_PER_MIXER = 500_000
# Every pass rescans all texts and counts, so the number of passes must not grow with the corpus.
MOST_WAVES, FEWEST_BLOCKS_PER_WAVE = 12, 5
# Bytes shuffled per rare-event lookup: the event plus its logits.
LOOKUP_BYTES = 8 + 32
# Caps the broadcast at about 150 MB. Events with low counts are cheaper to look up than to broadcast.
FREQUENT_EVENTS, FEWEST_SIGHTINGS = 3_000_000, 32
COUNTS_SCHEMA = "shard int, events binary, counts binary"


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: low-order ``levels``, the ``mixer``, and materialized ``packed`` counts in ``shards`` shards.

    ``frequent`` holds materialized logits (``opinions``) for the most frequent ``events``, derived from the other fields.
    """

    levels: list[Levels]
    mixer: Mixer
    packed: DataFrame
    shards: int
    frequent: DataFrame

    @property
    def counts(self) -> DataFrame:
        """The ``events`` and ``counts`` of each ``shard``, as uncompressed buffers of 64-bit integers."""
        return self.packed.mapInArrow(_decompress_counts, COUNTS_SCHEMA)


def score_documents(
    docs: DataFrame, held_out: Column, table_bits: int = 23
) -> DataFrame:
    """Train on the documents where ``held_out``, a predicate on ``doc_id``, is not true, then score all documents.

    Returns one row per input row with ``doc_id``, ``held_out``, the ``unigram_scores`` columns as a baseline, ``score``
    (the log10 probability of the text, including the end-of-text marker) and ``bits_per_byte``. Both models ignore
    ASCII case.

    Null text is treated as empty, so only its end-of-text marker is scored. Texts are never truncated. Rows with the
    same id and text are deduplicated for training and get the same score. With no training texts, every byte costs
    eight bits. Empty input returns no rows. Other columns are ignored.
    """
    corpus = Corpus.of(docs)
    texts = corpus.texts.withColumn("doc_id", corpus.id_of("doc")).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    train_df = texts.where(~col("held_out"))
    baseline = unigram_scores(texts, train_df)
    scoring_input = texts.select("doc", "held_out", "text")
    scored = materialize_result(
        docs.sparkSession,
        lambda: apply_context_model(
            scoring_input, fit_context_model(train_df, table_bits), table_bits
        ),
    )
    columns = [
        "doc",
        "held_out",
        *baseline.drop("doc").columns,
        "score",
        "bits_per_byte",
    ]
    return corpus.per_row(scored.join(baseline, "doc").select(*columns))


def fit_context_model(
    train_df: DataFrame, table_bits: int = 23, frequent_events: int = FREQUENT_EVENTS
) -> ContextModel:
    """Fit a context-mixing model on every byte of the ``text`` column.

    Uses one shard per 2 ** (``table_bits`` - 1) bytes of text. At scoring time, logits for up to ``frequent_events``
    events are broadcast and the rest are joined. Neither parameter affects the scores.
    """
    spark = train_df.sparkSession
    num_shards = _estimate_num_partitions(train_df, table_bits)

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 16 * MEBIBYTE):
            yield _count_events_by_shard(pc.ascii_lower(block["text"]), num_shards)

    partial_counts = train_df.select("text").mapInArrow(count_events, COUNTS_SCHEMA)
    by_shard = partial_counts.repartitionById(
        min(num_shards, get_task_count(spark)), "shard"
    ).sortWithinPartitions("shard")
    counts = stored(by_shard.mapInArrow(_sum_shard_counts, COUNTS_SCHEMA))
    low_order_counts = (
        counts.mapInArrow(_count_low_order_events, "term long, count long")
        .groupBy("term")
        .sum("count")
        .toArrow()
    )
    events, totals = map(to_numpy, low_order_counts.columns)
    levels = [
        Levels.of(events.view(np.uint64), totals, order) for order in SHORT_ORDERS
    ]
    mixer = _train_mixers(counts, levels, int(totals.sum()))
    frequent_logits = _compute_frequent_logits(
        counts, num_shards, levels, mixer, frequent_events
    )
    return ContextModel(levels, mixer, counts, num_shards, frequent_logits)


def apply_context_model(
    texts: DataFrame, model: ContextModel, table_bits: int = 23
) -> DataFrame:
    """Replace the ``text`` column with its ``score`` and ``bits_per_byte``.

    Texts are processed in blocks of about 2 ** (``table_bits`` - 1) bytes. The block size does not affect the result.
    """
    spark = texts.sparkSession
    num_shards = model.shards
    mixer = model.mixer
    levels_bc = spark.sparkContext.broadcast(model.levels)
    texts = texts.drop("score", "bits_per_byte")
    rows = texts.select(
        "text", struct("*").withField("text", octet_length("text")).alias("row")
    )
    num_partitions = _estimate_num_partitions(texts, table_bits)
    num_tasks = get_task_count(spark)
    event_index_bc, logits_bc = _broadcast_logits(model)
    num_passes = _estimate_num_passes(texts, num_partitions, event_index_bc)
    blocks_per_pass = math.ceil(num_partitions / num_passes)
    bucket = hash_bucket(num_passes * blocks_per_pass, "row", "text")

    def build_lookup_requests(block: pa.Table) -> pa.Table:
        release_memory_once_per_stage()
        rare_events = _prepare_block(block, event_index_bc).rare_events()
        shard_ids, order, offsets = _group_by_shard(rare_events, num_shards)
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {
                "shard": shard_ids,
                "events": to_binary(rare_events[order], offsets),
                "block": block_ids,
            }
        )

    def lookup_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_once_per_stage()
        fallback_predictors = _predictors(levels_bc, *_unpack_counts([]))
        for _, shard_batches in groupby(
            _split_batches_by_key(batches, "shard"),
            lambda batch: batch["shard"][0].as_py(),
        ):
            predictors = fallback_predictors
            for is_request, group in groupby(
                _split_batches_by_key(shard_batches, "asking"),
                lambda batch: batch["asking"][0].as_py(),
            ):
                if not is_request:
                    predictors = _predictors(levels_bc, *_unpack_counts(list(group)))
                    continue
                for request_batch in rebatch_by_size(group, 4 * MEBIBYTE, "events"):
                    events, offsets = from_binary(request_batch["events"], np.uint64)
                    distinct_events = bit_mixing.distinct(events)
                    indices = EventIndex.of(distinct_events).find(events)
                    logits = bit_mixing.compute_mixer_logits(
                        predictors, mixer, distinct_events
                    ).take(indices, axis=0)
                    yield request_batch.select(["block", "shard"]).append_column(
                        "opinions", to_binary(logits, offsets)
                    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory_once_per_stage()
        # Recomputing the events is cheaper than shuffling them back with the responses.
        prepared = _prepare_block(block, event_index_bc)
        rare_events = prepared.rare_events()
        logits, _ = from_binary(responses.sort_by("shard")["opinions"], np.float32)
        bits = prepared.code_lengths(
            *logits_bc.value,
            rare_events[_group_by_shard(rare_events, num_shards)[1]],
            logits.reshape(len(rare_events), 8),
        )
        return pa.table({"row": block["row"], "bits": bits})

    def run_scoring_pass(pass_index: int) -> DataFrame:
        pass_rows = rows.where(bucket % num_passes == pass_index).withColumn(
            "block", (bucket / num_passes).cast("int")
        )
        by_block = pass_rows.repartitionById(blocks_per_pass, "block").groupBy("block")
        requests = by_block.applyInArrow(
            build_lookup_requests, "shard int, events binary, block int"
        )
        counts_and_requests = model.packed.unionByName(
            requests, allowMissingColumns=True
        )
        counts_and_requests = counts_and_requests.withColumn(
            "asking", col("block").isNotNull().cast("int")
        )
        by_shard = counts_and_requests.repartitionById(
            min(num_shards, num_tasks), "shard"
        ).sortWithinPartitions("shard", "asking")
        responses = by_shard.mapInArrow(
            lookup_logits, "block int, shard int, opinions binary"
        )
        responses_by_block = responses.repartitionById(
            blocks_per_pass, "block"
        ).groupBy("block")
        return stored(
            by_block.cogroup(responses_by_block).applyInArrow(
                score_block, f"{field_ddl(rows, 'row')}, bits double"
            )
        )

    scored = reduce(DataFrame.unionByName, map(run_scoring_pass, range(num_passes)))
    for broadcast in (levels_bc, event_index_bc, logits_bc):
        broadcast.destroy()
    return scored.select(
        "row.*",
        (-math.log10(2) * col("bits")).alias("score"),
        (col("bits") / (coalesce("row.text", lit(0)) + 1)).alias("bits_per_byte"),
    ).drop("text")


def _compute_frequent_logits(
    counted: DataFrame,
    num_shards: int,
    levels: list[Levels],
    mixer: Mixer,
    max_events: int,
) -> DataFrame:
    """Compute logits for up to ``max_events`` frequent events, packed into rows by ``tier``: floor(log2(count))."""
    spark = counted.sparkSession

    def filter_by_min_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, _ = from_compressed(batch["counts"], np.int64)
            yield pa.record_batch({"count": counts[counts >= FEWEST_SIGHTINGS]})

    candidates = counted.select("counts").mapInArrow(filter_by_min_count, "count long")
    cutoff = max(find_frequency_cutoff(candidates, max_events), FEWEST_SIGHTINGS - 1)
    levels_bc = spark.sparkContext.broadcast(levels)

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_once_per_stage()
        for _, shard_batches in groupby(
            _split_batches_by_key(batches, "shard"),
            lambda batch: batch["shard"][0].as_py(),
        ):
            shard_events, counts = _unpack_counts(list(shard_batches))
            frequent_indices = np.flatnonzero(counts > cutoff)
            if len(frequent_indices):
                tiers, order, offsets = _group_by_owner(
                    np.log2(counts[frequent_indices]).astype(np.int64), 64
                )
                events = shard_events[frequent_indices[order]]
                logits = bit_mixing.compute_mixer_logits(
                    _predictors(levels_bc, shard_events, counts), mixer, events
                )
                packed = {
                    "events": to_binary(events, offsets),
                    "opinions": to_binary(logits, offsets),
                }
                yield pa.record_batch({"tier": tiers, **packed})

    by_shard = counted.repartitionById(
        min(num_shards, get_task_count(spark)), "shard"
    ).sortWithinPartitions("shard")
    frequent_logits = stored(
        by_shard.mapInArrow(compute_logits, "tier int, events binary, opinions binary")
    )
    levels_bc.destroy()
    return frequent_logits


def _broadcast_logits(model: ContextModel) -> tuple[Broadcast, Broadcast]:
    """Return two broadcasts: the frequent-event index, and the logits for those events and for all byte bigrams.

    The most frequent tiers come first, so that most lookups hit the CPU cache.
    """
    sc = model.frequent.sparkSession.sparkContext
    size = 1
    tier_offsets = {}
    tier_sizes = model.frequent.groupBy("tier").agg(F.sum(octet_length("events")))
    for tier, num_bytes in sorted(tier_sizes.collect(), reverse=True):
        tier_offsets[tier], size = size, size + num_bytes // 8
    events = np.full(size, bit_mixing.PADDING_EVENT, np.uint64)
    logits = np.zeros((size, 8), np.float32)
    for row in model.frequent.toLocalIterator():
        target_slice = slice(
            tier_offsets[row.tier], tier_offsets[row.tier] + len(row.events) // 8
        )
        events[target_slice] = np.frombuffer(row.events, np.uint64)
        logits[target_slice] = np.frombuffer(row.opinions, np.float32).reshape(-1, 8)
        tier_offsets[row.tier] = target_slice.stop
    logits_bc = sc.broadcast(
        (logits, bit_mixing.compute_bigram_logits(model.levels[0]))
    )
    del logits
    return sc.broadcast(tuple(EventIndex.of(events))), logits_bc


def _prepare_block(
    block: pa.Table | pa.RecordBatch, event_index_bc: Broadcast
) -> Reading:
    return Reading(
        pc.ascii_lower(contiguous(block["text"])), EventIndex(*event_index_bc.value)
    )


def _estimate_num_passes(
    texts: DataFrame, parts: int, event_index_bc: Broadcast
) -> int:
    """Estimate the number of passes needed to keep each pass's lookup shuffle at about the total text size.

    The rare-event rate is estimated from a sample of a few blocks. It affects disk usage and runtime, not scores.
    """
    max_passes = min(parts // FEWEST_BLOCKS_PER_WAVE, MOST_WAVES)
    if max_passes <= 1:
        return 1

    def count_rare_events(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, 4 * MEBIBYTE, "text"):
            num_bytes = pc.sum(
                pc.binary_length(block["text"]), min_count=0
            ).as_py() + len(block)
            yield pa.record_batch(
                {
                    "rare": [len(_prepare_block(block, event_index_bc).rare_events())],
                    "size": [num_bytes],
                }
            )

    sample = texts.select("text").sample(
        fraction=FEWEST_BLOCKS_PER_WAVE / parts, seed=0
    )
    sample_stats = sample.repartition(FEWEST_BLOCKS_PER_WAVE).mapInArrow(
        count_rare_events, "rare long, size long"
    )
    num_rare, num_bytes = sample_stats.agg(F.sum("rare"), F.sum("size")).first()
    return (
        min(LOOKUP_BYTES * num_rare // num_bytes + 1, max_passes)
        if num_bytes
        else max_passes
    )


def _estimate_num_partitions(texts: DataFrame, table_bits: int) -> int:
    if not 12 <= table_bits <= 28:
        raise ValueError(f"table_bits must lie between 12 and 28, not at {table_bits}.")
    total_bytes = texts.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + bit_mixing.SEGMENT_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / 2 ** (table_bits - 1))


def _group_by_owner(
    owner_ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group rows by owner id in ``range(count)``. Return the distinct ids, the sort indices and the group offsets."""
    order = np.argsort(owner_ids.astype(np.min_scalar_type(count)), kind="stable")
    sizes = np.bincount(owner_ids)
    return (
        np.flatnonzero(sizes).astype(np.int32),
        order,
        np.append(0, np.cumsum(sizes[sizes > 0])),
    )


def _group_by_shard(
    events: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group events by the shard that holds their counts. See ``_group_by_owner`` for the return values."""
    return _group_by_owner(
        bit_mixing.context_hashes(events, LONG_ORDERS[0]).astype(np.uint32)
        % num_shards,
        num_shards,
    )


def _count_events_by_shard(texts: pa.Array, num_shards: int) -> pa.RecordBatch:
    """Return the distinct events in ``texts`` and their counts, compressed into one row per shard."""
    events, counts = bit_mixing.count_events(texts)
    shard_ids, order, offsets = _group_by_shard(events, num_shards)
    return _pack_counts(shard_ids, events[order], counts[order], offsets[:-1])


def _pack_counts(
    shard_ids: np.ndarray, events: np.ndarray, counts: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    offsets = np.append(starts, len(events))
    packed = {
        "events": to_compressed(events, offsets),
        "counts": to_compressed(counts, offsets),
    }
    return pa.record_batch({"shard": shard_ids.astype(np.int32), **packed})


def _unpack_counts(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    events, counts = (
        np.concatenate(
            [
                np.empty(0, dtype),
                *(from_compressed(batch[name], dtype)[0] for batch in batches),
            ]
        )
        for name, dtype in (("events", np.uint64), ("counts", np.int64))
    )
    return events, counts


def _decompress_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        events, counts = (
            to_binary(*from_compressed(batch[name], np.uint64))
            for name in ("events", "counts")
        )
        yield pa.record_batch(
            {"shard": batch["shard"], "events": events, "counts": counts}
        )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of ``column`` changes."""
    for batch in filter(len, batches):
        starts = run_starts(to_numpy(batch[column]))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def _sum_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts of each shard, keeping output rows small enough for Spark to read thousands per batch."""
    release_memory_once_per_stage()
    for shard_id, shard_batches in groupby(
        _split_batches_by_key(batches, "shard"), lambda batch: batch["shard"][0].as_py()
    ):
        totals = _unpack_counts([])
        for block in rebatch_by_size(shard_batches, 4 * MEBIBYTE, "events"):
            totals = bit_mixing.sum_counts_by_key(
                *map(np.append, totals, _unpack_counts([block]))
            )
        starts = np.arange(0, len(totals[0]), EVENTS_PER_ROW)
        yield _pack_counts(np.full(len(starts), shard_id), *totals, starts)


def _count_low_order_events(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, 2 * MEBIBYTE, "events"):
        events, counts = _unpack_counts([block])
        events, counts = bit_mixing.sum_counts_by_key(
            bit_mixing.truncate_history(events, SHORT_ORDERS[-1]), counts
        )
        yield pa.record_batch({"term": events.view(np.int64), "count": counts})


def _predictors(
    levels_bc: Broadcast, events: np.ndarray, counts: np.ndarray
) -> Predictors:
    return Predictors(
        [*levels_bc.value, *(Levels.of(events, counts, order) for order in LONG_ORDERS)]
    )


def _train_mixers(counted: DataFrame, levels: list[Levels], total_count: int) -> Mixer:
    """Train one mixer per event shard and average the parameters. Sharding is independent of input partitioning."""
    spark = counted.sparkSession
    untrained = Mixer.untrained()
    if not total_count:
        return untrained
    num_distinct = counted.agg(F.sum(uncompressed_size("events"))).first()[0] // 8
    num_mixers = math.ceil(num_distinct / EVENTS_PER_MIXER)
    mean_count = total_count / num_distinct
    levels_bc = spark.sparkContext.broadcast(levels)

    def assign_events_to_mixers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory_once_per_stage()
        for _, shard_batches in groupby(
            _split_batches_by_key(batches, "shard"),
            lambda batch: batch["shard"][0].as_py(),
        ):
            events, counts = _unpack_counts(list(shard_batches))
            high_order_levels = [
                Levels.of(events, counts, order) for order in LONG_ORDERS
            ]
            states = bit_mixing.lookup_states(
                high_order_levels, LONG_ORDERS, events
            ).swapaxes(0, 1)
            # Split each frequent event's count across mixers, so that all mixers see a similar distribution.
            num_splits = np.minimum(np.ceil(counts / mean_count), num_mixers).astype(
                np.int64
            )
            mixer_ids = (
                np.repeat(hash_bucket_numpy(num_mixers, events), num_splits)
                + positions_in_runs(num_splits)
                + 1
            ) % num_mixers
            shard_ids, order, offsets = _group_by_owner(mixer_ids, num_mixers)
            indices = np.repeat(np.arange(len(events)), num_splits)[order]
            columns = {
                "events": events,
                "counts": counts / num_splits,
                "states": states,
            }
            packed = {
                name: to_compressed(values[indices], offsets)
                for name, values in columns.items()
            }
            yield pa.record_batch({"shard": shard_ids, **packed})

    def train_on_shard(shard: pa.Table) -> pa.Table:
        release_memory_once_per_stage()
        events, _ = from_compressed(shard["events"], np.uint64)
        order = np.argsort(events.view(np.int64))
        events = events[order]
        counts = from_compressed(shard["counts"], np.float64)[0][order]
        states = np.empty((len(events), len(CONTEXT_ORDERS), 8), np.uint16)
        states[:, : len(SHORT_ORDERS)] = bit_mixing.lookup_states(
            levels_bc.value, SHORT_ORDERS, events
        ).swapaxes(0, 1)
        states[:, len(SHORT_ORDERS) :] = from_compressed(
            shard["states"], np.uint16, (len(LONG_ORDERS), 8)
        )[0][order]
        mixer = bit_mixing.train_mixer(events, counts, states)
        return pa.table({"parameters": from_matrix(np.append(*mixer)[None])})

    counts_by_shard = counted.repartitionById(
        get_task_count(spark), "shard"
    ).sortWithinPartitions("shard")
    mixer_inputs = counts_by_shard.mapInArrow(
        assign_events_to_mixers, f"{COUNTS_SCHEMA}, states binary"
    )
    by_shard = mixer_inputs.repartitionById(
        min(num_mixers, get_task_count(spark)), "shard"
    ).groupBy("shard")
    trained_params = stored(
        by_shard.applyInArrow(train_on_shard, "parameters array<float>")
    )
    mean_params = np.array(
        combine_arrays(trained_params, [], "parameters", avg).first().parameters,
        np.float32,
    )
    levels_bc.destroy()
    weights, corrections = np.split(mean_params, [untrained.weights.size])
    return Mixer(weights.reshape(untrained.weights.shape), corrections)
