"""Deterministic hash expressions. They depend only on input values, so retried tasks produce the same results."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

FRACTION_BITS = 53


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Return a bucket ID from 0 to ``num_buckets`` - 1, independent of Spark's partitioning hash."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def hash_uniform(value: Column | str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic for a given value and seed."""
    return shiftrightunsigned(xxhash64(lit(seed), value), 64 - FRACTION_BITS) / float(
        2**FRACTION_BITS
    )


def set_digest(*columns: Column | str) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit digest without collecting them."""
    return struct(
        *(
            bit_xor(xxhash64(lit(half), *columns)).alias(half)
            for half in ("low", "high")
        )
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers in NumPy using the published SplitMix64 constants."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hash_bucket_numpy(num_buckets: int, values: np.ndarray) -> np.ndarray:
    """Compute ``hash_bucket`` for 64-bit integers in NumPy using the published xxHash constants and Spark's seed."""
    prime1, prime2, prime3 = np.uint64(
        [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]
    )
    hashes = values.astype(np.uint64) * prime2
    hashes = (hashes << 31 | hashes >> 33) * prime1 ^ np.uint64(
        0x27D4EB2F165667C5 + 42 + 8
    )
    hashes = (hashes << 27 | hashes >> 37) * prime1 + np.uint64(0x85EBCA77C2B2AE63)
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return (hashes ^ hashes >> 32).view(np.int64) % num_buckets
