"""Ranking metrics as column expressions.

All metrics use ``positions``: the sorted, 1-based ranks of the recommended items that the user listened to (hits).
The array size is bounded by the recommendation list length, regardless of user history. Null is treated as no hits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    collect_set,
    get,
    greatest,
    lit,
    log2,
    sort_array,
    transform,
)


def hit_positions(pos: Column | str) -> Column:
    """Aggregate a user's hit ranks into a sorted ``positions`` array, ignoring duplicates and nulls."""
    return sort_array(collect_set(pos))


def hit_count(positions: Column | str) -> Column:
    """Return the number of hits."""
    return coalesce(array_size(positions), lit(0)).cast("long")


def precision_sum(positions: Column | str) -> Column:
    """Sum precision@k over all hit positions k."""
    return _array_sum(
        transform(positions, lambda pos, prior_hits: (prior_hits + 1) / pos)
    )


def average_precision(positions: Column | str) -> Column:
    """Return the mean precision at the hit positions, or 0 if there are no hits.

    The denominator is the number of hits. Spark's ``RankingMetrics`` uses the size of the ground truth set instead.
    """
    return precision_sum(positions) / greatest(hit_count(positions), lit(1))


def reciprocal_rank(positions: Column | str) -> Column:
    """Return the reciprocal rank of the first hit, or 0 if there are no hits."""
    return coalesce(1 / get(positions, 0), lit(0.0))


def discounted_gain(positions: Column | str) -> Column:
    """Return the discounted cumulative gain (DCG): the sum of 1 / log2(position + 1) over all hits."""
    return _array_sum(transform(positions, lambda pos: 1 / log2(pos + 1)))


def hits_within_cutoff(positions: Column | str, cutoff: Column) -> Column:
    """Return the hit positions within the top ``cutoff`` entries."""
    return F.filter(positions, lambda pos: pos <= cutoff)


def positions_after_removal(
    positions: Column | str, removed_positions: Column | str
) -> Column:
    """Recompute hit positions after removing the list entries at ``removed_positions``."""
    return transform(
        positions,
        lambda pos: pos - hit_count(F.filter(removed_positions, lambda x: x < pos)),
    )


def _array_sum(values: Column) -> Column:
    return coalesce(aggregate(values, lit(0.0), lambda acc, x: acc + x), lit(0.0))
