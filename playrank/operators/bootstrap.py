"""Distributed bootstrap confidence intervals for a mean over users."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, percentile, posexplode, size, sort_array

from playrank.functions.hashing import hash_bucket
from playrank.functions.vectors import from_matrix, to_numpy
from playrank.settings import HEAVY_KEY_ROWS, get_task_count


def bootstrap_mean_intervals(
    scores: DataFrame,
    label: str,
    user_count: int,
    resample_count: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    """Compute ``ci_low`` and ``ci_high`` for each ``label``'s mean ``score`` over ``user_count`` users.

    Users without a row score 0. Resampling uses two stages that are exactly equivalent to sampling with replacement:
    a multinomial draw allocates the sample across blocks of users, then users are sampled within each block. The second
    stage does most of the work and runs independently per block.
    """
    block_count = max(1, math.ceil(user_count / HEAVY_KEY_ROWS.of(scores.sparkSession)))
    block_scores = scores.groupBy(
        label, hash_bucket(block_count, "user_id").alias("block")
    )
    block_scores = block_scores.agg(sort_array(collect_list("score")).alias("scores"))

    def allocate_draws(block_sizes: pa.Table) -> pa.Table:
        block_sizes = block_sizes.sort_by("block")
        users_per_block = to_numpy(block_sizes["members"])
        probabilities = (
            np.append(users_per_block, user_count - users_per_block.sum()) / user_count
        )
        draws = np.random.default_rng(seed).multinomial(
            user_count, probabilities, resample_count
        )[:, :-1]
        return block_sizes.drop_columns("members").append_column(
            "draws", from_matrix(draws.T)
        )

    def resample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            totals = []
            for block, values, draws in zip(
                *(to_numpy(batch[name]) for name in ("block", "scores", "draws"))
            ):
                rng = np.random.default_rng([seed, block + 1])
                totals.append(
                    [
                        values[rng.integers(len(values), size=count)].sum()
                        for count in draws
                    ]
                )
            yield pa.record_batch(
                {label: batch[label], "totals": from_matrix(np.array(totals))}
            )

    block_sizes = block_scores.select(label, "block", size("scores").alias("members"))
    draws = block_sizes.groupBy(label).applyInArrow(
        allocate_draws, f"{label} string, block int, draws array<long>"
    )
    joined = block_scores.join(draws, [label, "block"]).repartition(
        get_task_count(scores.sparkSession), label, "block"
    )
    totals = joined.mapInArrow(resample_blocks, f"{label} string, totals array<double>")
    totals = totals.select(label, posexplode("totals").alias("resample", "total"))
    means = totals.groupBy(label, "resample").agg(
        (F.sum("total") / user_count).alias("mean")
    )
    tail_prob = (1 - confidence) / 2
    return means.groupBy(label).agg(
        percentile("mean", tail_prob).alias("ci_low"),
        percentile("mean", 1 - tail_prob).alias("ci_high"),
    )
