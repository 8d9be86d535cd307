"""Find users with similar item sets using MinHash LSH (Broder, 1997), followed by exact Jaccard verification."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from playrank.functions.hashing import hash_bucket, splitmix64, set_digest
from playrank.functions.vectors import (
    contiguous,
    from_matrix,
    run_starts,
    to_numpy,
    rebatch_by_key,
)
from playrank.operators.frames import combine_arrays
from playrank.operators.skew import adaptive_skew_join, split_hot_keys
from playrank.settings import get_task_count
from playrank.sources.scratch import materialize

# Probability of missing a pair exactly at the similarity threshold. It drops sharply above the threshold.
FALSE_NEGATIVE_RATE = 0.005
BAND_LENGTH = 4
USERS_PER_TILE = 1_000


def find_similar_users(
    user_items: DataFrame,
    min_items: int,
    min_jaccard: float,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Return similar user pairs (``user_a`` < ``user_b``) with their exact ``shared_items`` and ``jaccard``.

    ``user_items`` must hold distinct (``user_id``, ``item_id``) rows and is scanned several times. Users with identical
    item sets are deduplicated before the search, so duplicates cost only the rows they add to the output.

    Whether a pair is found depends only on its two item sets. A larger ``band_length`` requires more bands but yields
    fewer false-positive candidates.
    """
    if not 0 < min_jaccard < 1:
        raise ValueError("min_jaccard must lie between 0 and 1.")
    users = user_items.groupBy("user_id").agg(
        count("*").alias("size"), set_digest("item_id").alias("digest")
    )
    users = users.where(col("size") >= min_items)
    representatives = users.groupBy("digest").agg(F.min("user_id").alias("deputy"))
    users = materialize(
        adaptive_skew_join(users, representatives, ["digest"]).drop("digest")
    )
    representatives = users.where("user_id = deputy").drop("deputy")

    candidates = _find_candidate_pairs(
        _compute_band_keys(user_items, representatives, min_jaccard, band_length),
        "band_key",
    )
    candidates = candidates.where(
        least("size_a", "size_b") / greatest("size_a", "size_b") >= min_jaccard
    )
    matches = _verify_candidates(candidates.distinct(), user_items).where(
        col("jaccard") >= min_jaccard
    )
    for user_col in ("user_a", "user_b"):
        members = users.select(col("deputy").alias(user_col), "user_id")
        matches = (
            adaptive_skew_join(matches, members, [user_col])
            .drop(user_col)
            .withColumnRenamed("user_id", user_col)
        )
    matches = matches.select(
        least("user_a", "user_b"),
        greatest("user_a", "user_b"),
        "shared_items",
        "jaccard",
    )
    identical_pairs = _find_candidate_pairs(users, "deputy").select(
        "user_a", "user_b", "size_a", lit(1.0)
    )
    return matches.union(identical_pairs).toDF(
        "user_a", "user_b", "shared_items", "jaccard"
    )


def _compute_band_keys(
    user_items: DataFrame, users: DataFrame, min_jaccard: float, band_length: int
) -> DataFrame:
    """Compute one ``band_key`` row per user and LSH band, with enough bands to meet ``FALSE_NEGATIVE_RATE``."""
    bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(min_jaccard**band_length))
    )
    compute_minhashes = partial(_compute_minhashes, hashes=bands * band_length)
    hash_bands = partial(_hash_bands, bands=bands)
    signature_schema = "user_id long, minima array<long>"
    band_schema = "user_id long, band_keys array<long>"

    def hash_and_repartition(df: DataFrame, partition_col: str) -> DataFrame:
        df = adaptive_skew_join(df, users, ["user_id"], "left_semi").select(
            "user_id", xxhash64("item_id").alias("item")
        )
        return df.repartition(
            get_task_count(df.sparkSession), partition_col
        ).sortWithinPartitions("user_id")

    regular_rows, hot_rows = split_hot_keys(user_items, "user_id")
    band_keys = hash_and_repartition(regular_rows, "user_id").mapInArrow(
        lambda batches: hash_bands(
            compute_minhashes(rebatch_by_key(batches, "user_id"))
        ),
        band_schema,
    )
    if hot_rows is not None:
        partial_signatures = hash_and_repartition(hot_rows, "item").mapInArrow(
            compute_minhashes, signature_schema
        )
        band_keys = band_keys.union(
            combine_arrays(partial_signatures, ["user_id"], "minima", F.min).mapInArrow(
                hash_bands, band_schema
            )
        )
    return materialize(
        band_keys.join(users, "user_id").select(
            "user_id", "size", explode("band_keys").alias("band_key")
        )
    )


def _compute_minhashes(
    batches: Iterator[pa.RecordBatch | pa.Table], hashes: int
) -> Iterator[pa.RecordBatch]:
    multipliers = splitmix64(np.arange(hashes)) | np.uint64(1)
    for batch in filter(len, batches):
        starts, item_hashes = run_starts(batch["user_id"]), to_numpy(
            batch["item"]
        ).view(np.uint64)
        signatures = np.column_stack(
            [
                np.minimum.reduceat((item_hashes * multiplier).view(np.int64), starts)
                for multiplier in multipliers
            ]
        )
        yield pa.record_batch(
            {
                "user_id": contiguous(batch["user_id"]).take(starts),
                "minima": from_matrix(signatures),
            }
        )


def _hash_bands(
    batches: Iterator[pa.RecordBatch], bands: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        signatures = to_numpy(batch["minima"].flatten()).reshape(
            batch.num_rows, bands, -1
        )
        band_keys = splitmix64(signatures).sum(axis=2).view(np.int64)
        yield pa.record_batch(
            {"user_id": batch["user_id"], "band_keys": from_matrix(band_keys)}
        )


def _find_candidate_pairs(users: DataFrame, key: str) -> DataFrame:
    """Return user pairs that share a ``key``, with their set sizes. Large buckets are tiled across tasks."""
    buckets = users.groupBy(key).count().where(col("count") > 1)
    buckets = buckets.select(
        key, ceil(col("count") / USERS_PER_TILE).cast("int").alias("tiles")
    )
    user_tile = hash_bucket(col("tiles"), "user_id")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    members = adaptive_skew_join(users, buckets, [key]).select(
        key, user_tile, all_tiles, "user_id", "size"
    )
    left = members.toDF(key, "tile_a", "tile_b", "user_a", "size_a")
    right = members.toDF(key, "tile_b", "tile_a", "user_b", "size_b")
    pairs = left.join(right, [key, "tile_a", "tile_b"]).where("user_a < user_b")
    return pairs.select("user_a", "user_b", "size_a", "size_b")


def _verify_candidates(candidates: DataFrame, user_items: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity with row-level joins, to avoid collecting a user's history in one task."""
    user_a_items = adaptive_skew_join(
        user_items.withColumnRenamed("user_id", "user_a"), candidates, ["user_a"]
    )
    shared_items = user_a_items.join(
        user_items.withColumnRenamed("user_id", "user_b"),
        ["user_b", "item_id"],
        "left_semi",
    )
    overlaps = shared_items.groupBy(*candidates.columns).agg(
        count("*").alias("shared_items")
    )
    union_size = col("size_a") + col("size_b") - col("shared_items")
    return overlaps.select(
        "user_a",
        "user_b",
        "shared_items",
        (col("shared_items") / union_size).alias("jaccard"),
    )
