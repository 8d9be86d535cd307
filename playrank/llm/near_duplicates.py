"""Near-duplicate document clustering using weighted MinHash LSH over TF-IDF shingles.

1. Compute document frequencies over the whole corpus, so that boilerplate is weighted below distinctive content.
2. Compute a signature per document by consistent weighted sampling. Documents with a matching band share an LSH bucket.
3. Deduplicate documents with identical shingles, then compare the remaining members of each bucket with one leader.
4. Members that do not match the leader may still match another member. Compare them with all other members in tiles,
   so that no match within a bucket is missed and no bucket is truncated or collected into a single task.
5. Build clusters as the connected components of the verified pairs.

Only step 4 is superlinear: its cost per bucket is the number of unmatched members times the bucket size.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    struct,
    when,
)

from playrank.functions.hashing import hash_bucket
from playrank.functions.vectors import contiguous, from_matrix, run_starts, to_numpy
from playrank.llm.arrays import (
    MEBIBYTE,
    ROW_BYTES,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
)
from playrank.llm.corpus import Corpus, field_ddl, stored, materialize_result
from playrank.llm.weighted_minhash import (
    VECTOR_TYPE,
    Shingles,
    WeightedSets,
    WeightedSampler,
    jaccard,
    weighted_overlap,
)
from playrank.operators.components import connected_components
from playrank.operators.skew import adaptive_skew_join
from playrank.settings import get_task_count

# Shingle counts are keyed by the low bytes of the hash. The high bits already determine the partition.
COUNTED_SHINGLE_BYTES = 6
# Comparing two tiles costs the product of their member counts, so limit how many short texts share a tile.
MEMBERS_PER_TILE = 256
# Weights are stored as float32. Rounding error must not reject a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    With the default bands, a pair exactly at the threshold shares a bucket with probability 0.99995.
    ``block_bytes`` sets the amount of text per weighting block and ``tile_shingles`` the number of shingles per
    comparison tile. Neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    seed: int = 42
    block_bytes: int = 4 * MEBIBYTE
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and bands cannot be empty."
            )

    def is_similar(self, similarity: np.ndarray) -> np.ndarray:
        """Return a mask of the similarities that meet the threshold."""
        return similarity >= self.threshold - ROUNDING_TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` and ``kept`` for each input row.

    Two documents match if the weighted Jaccard similarity of their shingles meets the threshold. A shingle's weight
    is its term frequency times its ``smoothed_idf``. The first document in each cluster is marked as kept.

    A text with too few words becomes a single shingle, so null, empty and blank texts form one cluster. Texts are never
    truncated. Null ids sort first, and ties on id are broken by text hash. Rows with the same id and text are treated
    as one document and get the same result. Empty input returns no rows. Other columns are ignored.
    """
    corpus = Corpus.of(docs)
    clusters = materialize_result(
        docs.sparkSession, lambda: _build_clusters(corpus.texts, settings)
    )
    assignments = adaptive_skew_join(
        corpus.texts.select("doc"), clusters, ["doc"], "left"
    )
    return corpus.per_row(
        assignments.withColumn("first", coalesce("first", "doc")).select(
            "doc",
            corpus.id_of("first").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            (col("first") == col("doc")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``."""
    corpus = Corpus.of(docs)
    deduplicated = corpus.without(
        lambda texts: _build_clusters(texts, settings).where(col("first") != col("doc"))
    )
    return (
        deduplicated
        if corpus.unique_ids
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def smoothed_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Return the smoothed inverse document frequency of shingles found in ``doc_freqs`` of ``num_docs`` documents.

    A second logarithm dampens the result. Without it, the shingles of a heavily duplicated text would have so little
    weight relative to each copy's edits that the largest near-duplicate clusters would be missed.
    """
    return 1 + np.log1p(np.log((1 + num_docs) / (1.0 + doc_freqs)))


def _build_clusters(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return ``doc``, its cluster's ``first`` document and ``class_size``. Omitted documents are singletons."""
    sketches = stored(_compute_sketches(texts, settings))
    first_sketch = F.min(struct("doc", "rarity", "size", "buckets", "vector")).alias(
        "first"
    )
    distinct = stored(
        sketches.groupBy("digest").agg(first_sketch).select("digest", "first.*")
    )
    components = connected_components(_find_similar_pairs(distinct, settings))

    doc_nodes = adaptive_skew_join(
        sketches.select("doc", "digest"),
        distinct.select("digest", col("doc").alias("node")),
        ["digest"],
    )
    members = adaptive_skew_join(doc_nodes, components, ["node"], "left").select(
        "doc", coalesce("component", "node").alias("class")
    )
    clusters = members.groupBy("class").agg(
        F.min("doc").alias("first"), count("*").alias("class_size")
    )
    return adaptive_skew_join(members, clusters, ["class"]).drop("class")


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute TF-IDF weights and MinHash sketches for each block of documents.

    Each block sends its distinct shingles and local counts to their owning partitions and receives the corpus totals.
    A shingle is therefore shuffled once per block, regardless of its frequency.
    """
    num_docs, text_bytes = texts.agg(
        count("*"), F.sum(octet_length("text") + ROW_BYTES)
    ).first()
    num_tasks = get_task_count(texts.sparkSession)
    num_blocks = num_tasks * math.ceil(
        (text_bytes or 1) / settings.block_bytes / num_tasks
    )

    def partition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_tasks, id_col).groupBy(id_col)

    def group_by_block() -> GroupedData:
        """Group texts with fresh column ids, as both cogroup sides share this lineage. The shuffle runs only once."""
        return partition_and_group(
            texts.select("doc", "text", hash_bucket(num_blocks, "doc")).toDF(
                "doc", "text", "block"
            ),
            "block",
        )

    block_counts = group_by_block().applyInArrow(
        lambda block: _count_block_shingles(block, settings.shingle_words, num_blocks),
        "block int, owner int, shingles binary, holders binary",
    )
    corpus_counts = partition_and_group(block_counts, "owner").applyInArrow(
        _sum_corpus_counts, "block int, owner int, holders binary"
    )
    return (
        group_by_block()
        .cogroup(partition_and_group(corpus_counts, "block"))
        .applyInArrow(
            lambda block, totals: _sketch_block(block, totals, num_docs, settings),
            f"{field_ddl(texts, 'doc')}, digest binary, rarity double, size long, buckets array<long>, vector {VECTOR_TYPE}",
        )
    )


def _count_block_shingles(
    block: pa.Table, shingle_words: int, num_owners: int
) -> pa.Table:
    """Return the block's sorted shingles and their document frequencies, with one row per owning partition."""
    shingles, doc_freqs = np.unique(
        Shingles.of(block["text"], shingle_words).hashes, return_counts=True
    )
    owner_ids = ((shingles >> 32) * np.uint64(num_owners) >> 32).astype(np.int32)
    offsets = np.append(run_starts(owner_ids), len(owner_ids))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "owner": owner_ids[offsets[:-1]],
            "shingles": to_binary(
                shingles.view(np.uint8).reshape(-1, 8)[:, :COUNTED_SHINGLE_BYTES],
                offsets,
            ),
            "holders": to_binary(doc_freqs.astype(np.float32), offsets),
        }
    )


def _sum_corpus_counts(questions: pa.Table) -> pa.Table:
    """Sum per-block counts into corpus document frequencies, preserving each block's shingle order."""
    doc_freqs, offsets = from_binary(questions["holders"], np.float32)
    shingles = np.zeros((len(doc_freqs), 8), np.uint8)
    shingles[:, :COUNTED_SHINGLE_BYTES] = from_binary(questions["shingles"])[0].reshape(
        -1, COUNTED_SHINGLE_BYTES
    )
    codes, _ = pd.factorize(shingles.view(np.uint64).ravel())
    totals = np.bincount(codes, doc_freqs).astype(np.float32)[codes]
    return questions.select(["block", "owner"]).append_column(
        "holders", to_binary(totals, offsets)
    )


def _sketch_block(
    block: pa.Table,
    corpus_counts: pa.Table,
    num_docs: int,
    settings: NearDuplicateSettings,
) -> pa.Table:
    """Sketch documents that could have a match, using their shared shingle weight as an upper bound on overlap."""
    hashes, term_freqs, offsets = Shingles.of(block["text"], settings.shingle_words)
    unique_hashes, _ = np.unique(hashes, return_counts=True)
    corpus_freqs, _ = from_binary(corpus_counts.sort_by("owner")["holders"], np.float32)
    doc_freqs = np.append(corpus_freqs[corpus_freqs > 1], 1)[
        pd.Index(unique_hashes[corpus_freqs > 1]).get_indexer(hashes)
    ]
    weights = (term_freqs * smoothed_idf(doc_freqs, num_docs)).astype(np.float32)
    is_shared = doc_freqs > 1
    totals = segment_sums(weights, offsets)
    candidates = np.flatnonzero(
        settings.is_similar(segment_sums(weights * is_shared, offsets) / totals)
    )

    sampler = WeightedSampler(settings.bands, settings.band_size, settings.seed)
    spans = [slice(offsets[row], offsets[row + 1]) for row in candidates]
    buckets = np.array(
        [sampler.buckets(hashes[span], weights[span]) for span in spans], np.int64
    )
    shared_entries = (
        [values[span][is_shared[span]] for span in spans]
        for values in (hashes, weights)
    )
    digests = [
        hashlib.sha256(hashes[span].tobytes() + term_freqs[span].tobytes()).digest()
        for span in spans
    ]
    return pa.table(
        {
            "doc": block["doc"].take(candidates),
            "digest": pa.array(digests, pa.binary()),
            "rarity": (totals / segment_sums(term_freqs, offsets))[candidates],
            "size": np.diff(offsets)[candidates],
            "buckets": from_matrix(buckets.reshape(-1, settings.bands)),
            "vector": WeightedSets.column(*shared_entries, totals[candidates]),
        }
    )


def _find_similar_pairs(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) to connect all similar documents that share a bucket."""
    edge_schema = (
        f"{field_ddl(sketches, 'doc', 'a')}, {field_ddl(sketches, 'doc', 'b')}"
    )
    entries = sketches.select(
        "doc", "rarity", "size", posexplode("buckets").alias("band", "bucket")
    )
    # Use the member with the most common shingles as leader, since it is closest to the original text.
    leader = F.min(struct("rarity", "doc"))["doc"].alias("leader")
    leaders = (
        entries.groupBy("bucket")
        .agg(leader, count("*").alias("count"))
        .where("count > 1")
        .drop("count")
    )
    members = stored(adaptive_skew_join(entries.drop("rarity"), leaders, ["bucket"]))

    pairs = (
        members.where(col("doc") != col("leader"))
        .select("doc", "leader")
        .distinct()
        .toDF("a", "b")
    )
    for side in ("a", "b"):
        pairs = adaptive_skew_join(
            pairs, sketches.select("doc", "vector").toDF(side, f"{side}_vector"), [side]
        )
    checked = stored(
        pairs.mapInArrow(
            partial(_verify_pairs, settings=settings), f"{edge_schema}, similar boolean"
        )
    )

    unmatched = checked.where("NOT similar").select(
        col("a").alias("doc"), col("b").alias("leader"), "similar"
    )
    members = adaptive_skew_join(
        members, unmatched, ["doc", "leader"], "left"
    ).withColumn("stray", col("similar").isNotNull())
    tiled = _assign_tile_pairs(
        members.where(col("doc") != col("leader")), settings.tile_shingles
    )
    tiled = adaptive_skew_join(
        tiled, sketches.select("doc", "buckets", "vector"), ["doc"]
    )
    tile_pair_keys = ["bucket", "low_tile", "high_tile"]
    tile_pairs = tiled.repartition(
        get_task_count(sketches.sparkSession), *tile_pair_keys
    ).groupBy(*tile_pair_keys)
    tile_edges = tile_pairs.applyInArrow(
        lambda group: _link_tiles(group, settings), edge_schema
    )
    return checked.where("similar").select("a", "b").unionByName(tile_edges)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        a, b = WeightedSets(pairs["a_vector"]), WeightedSets(pairs["b_vector"])
        overlaps = np.array(
            [weighted_overlap(a[row], b[row]) for row in range(len(pairs))]
        )
        is_similar = settings.is_similar(jaccard(overlaps, a.totals, b.totals))
        yield pairs.select(["a", "b"]).append_column("similar", pa.array(is_similar))


def _assign_tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each bucket into tiles, unmatched members first, and replicate each member to its tile pairs.

    Members that matched the leader are already connected, so every pair includes a tile of unmatched members.
    """

    def count_tiles(condition: Column) -> Column:
        clamped_size = greatest(
            least("size", lit(tile_shingles)), lit(tile_shingles // MEMBERS_PER_TILE)
        )
        return ceil(F.sum(when(condition, clamped_size).otherwise(0)) / tile_shingles)

    is_unmatched = col("stray")
    unmatched_tiles = col("stray_tiles")
    matched_tiles = col("other_tiles")
    tile_counts = members.groupBy("bucket").agg(
        count_tiles(is_unmatched).alias("stray_tiles"),
        count_tiles(~is_unmatched).alias("other_tiles"),
        count("*").alias("count"),
    )
    members = adaptive_skew_join(
        members, tile_counts.where("stray_tiles > 0 AND count > 1"), ["bucket"]
    )
    tile_id = when(is_unmatched, hash_bucket(unmatched_tiles, "doc")).otherwise(
        unmatched_tiles + hash_bucket(matched_tiles, "doc")
    )
    partner_tiles = sequence(
        lit(0), unmatched_tiles + when(is_unmatched, matched_tiles).otherwise(0) - 1
    )
    paired = members.select(
        "bucket",
        "band",
        "doc",
        "stray",
        tile_id.alias("tile"),
        explode(partner_tiles).alias("partner"),
    )
    return paired.withColumns(
        {"low_tile": least("tile", "partner"), "high_tile": greatest("tile", "partner")}
    )


def _link_tiles(members: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Return a spanning forest of the similar pairs between two tiles.

    Skip pairs that are already connected, collide in an earlier band, or cannot meet the threshold given their weights.
    """
    vectors = WeightedSets(members["vector"])
    tile_ids = to_numpy(members["tile"])
    band, low_tile, high_tile = (
        members[name][0].as_py() for name in ("band", "low_tile", "high_tile")
    )
    earlier_buckets = to_numpy(contiguous(members["buckets"]).flatten()).reshape(
        len(tile_ids), -1
    )[:, :band]
    codes, unique_shingles = pd.factorize(vectors.shingles)
    offsets = vectors.bounds
    sizes = np.diff(vectors.bounds)
    totals = vectors.totals
    shared_weights = segment_sums(vectors.weights, offsets)
    dense_weights = np.zeros(len(unique_shingles), np.float32)
    components = np.where(to_numpy(members["stray"]), np.arange(len(tile_ids)), -1)
    edges = []
    for row in np.flatnonzero(tile_ids == low_tile):
        candidates = (
            np.arange(row + 1, len(tile_ids))
            if low_tile == high_tile
            else np.flatnonzero(tile_ids == high_tile)
        )
        may_match = settings.is_similar(
            jaccard(
                np.minimum(shared_weights[row], shared_weights[candidates]),
                totals[row],
                totals[candidates],
            )
        )
        candidates = candidates[may_match & (components[candidates] != components[row])]
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row]).all(axis=1)
        ]
        row_span = slice(offsets[row], offsets[row + 1])
        candidate_entries = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[codes[row_span]] = vectors.weights[row_span]
        overlaps = segment_sums(
            np.minimum(
                dense_weights[codes[candidate_entries]],
                vectors.weights[candidate_entries],
            ),
            lengths_to_offsets(sizes[candidates]),
        )
        dense_weights[codes[row_span]] = 0
        for neighbor in candidates[
            settings.is_similar(jaccard(overlaps, totals[row], totals[candidates]))
        ]:
            if components[neighbor] != components[row]:
                components[components == components[row]] = components[neighbor]
                edges.append((row, neighbor))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": members["doc"].take(a), "b": members["doc"].take(b)})
