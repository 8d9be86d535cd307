"""Split listens chronologically per user or by calendar period, and sample them by user."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, percent_rank, when

from playrank.functions.hashing import hash_uniform
from playrank.functions.times import epoch_hours, timestamp_ntz_literal
from playrank.operators.skew import (
    adaptive_skew_join,
    broadcast_or_salted_join,
    split_hot_keys,
)
from playrank.sources.scratch import materialize

TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class Periods:
    """Period boundaries: history is ``[history_from, test_from)`` and test is ``[test_from, test_until)``."""

    history_from: datetime = datetime(2015, 1, 1)
    test_from: datetime = datetime(2019, 1, 1)
    test_until: datetime = datetime(2020, 1, 1)


PERIODS = Periods()


def split_by_time(listens: DataFrame, train_share: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split_name``: 'train' where a listen's percent rank is at most ``train_share``, else 'val'.

    The percent rank is the fraction of the user's other listens that are strictly earlier, so listens with the same
    timestamp land in the same split. Null timestamps sort first, and all null user IDs are treated as one user.

    Non-skewed users need one shuffle and a window. Listens of hot users (too large for one task) are materialized once
    and compared with a broadcast of each user's last train timestamp, which avoids shuffling them into one partition.
    """
    regular_df, hot_df = split_hot_keys(listens, "user_id")
    split_df = regular_df.withColumn(
        "split_name", _split_name(_percent_rank() <= train_share)
    )
    if hot_df is None:
        return split_df
    hot_df = materialize(hot_df)
    with_cutoffs = adaptive_skew_join(
        hot_df, broadcast(_find_train_cutoffs(hot_df, train_share)), ["user_id"]
    )
    is_train = col("listened_at").isNull() | (
        col("listened_at") <= col("last_train_at")
    )
    return split_df.unionByName(
        with_cutoffs.withColumn("split_name", _split_name(is_train)).drop(
            "last_train_at"
        )
    )


def split_with_ranks(
    listens: DataFrame, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Split like ``split_by_time`` and also add ``percent_rank``. Hot users are ranked in hourly windows to limit skew."""
    regular_df, hot_df = split_hot_keys(listens, "user_id")
    ranked_df = regular_df.withColumn("percent_rank", _percent_rank())
    if hot_df is not None:
        hot_df = materialize(hot_df)
        ranks = materialize(
            _rank_timestamps(
                adaptive_skew_join(
                    _count_by_timestamp(hot_df),
                    _compute_hourly_offsets(hot_df),
                    ["user_id", "hour"],
                )
            )
        )
        ranked_df = ranked_df.unionByName(
            broadcast_or_salted_join(hot_df, ranks, ["user_id", "listened_at"])
        )
    return ranked_df.withColumn(
        "split_name", _split_name(col("percent_rank") <= train_share)
    )


def _percent_rank() -> Column:
    return percent_rank().over(Window.partitionBy("user_id").orderBy("listened_at"))


def _split_name(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("val")


def _hour() -> Column:
    return epoch_hours(col("listened_at")).alias("hour")


def _compute_hourly_offsets(listens: DataFrame) -> DataFrame:
    """Compute the prior listen count (``before_hour``) and percent rank denominator (``others``) per user and hour."""
    user_window = Window.partitionBy("user_id")
    offset = F.sum("count").over(user_window.orderBy("hour")) - col("count")
    denominator = greatest(F.sum("count").over(user_window) - 1, lit(1))
    hourly_counts = listens.groupBy("user_id", _hour()).count()
    return hourly_counts.select(
        "user_id", "hour", offset.alias("before_hour"), denominator.alias("others")
    )


def _count_by_timestamp(listens: DataFrame) -> DataFrame:
    return listens.groupBy("user_id", "listened_at").count().select("*", _hour())


def _rank_timestamps(timestamp_counts: DataFrame) -> DataFrame:
    """Compute percent ranks from timestamp counts joined with hourly offsets, partitioning by user and hour."""
    hour_window = Window.partitionBy("user_id", "hour").orderBy("listened_at")
    prior_count = col("before_hour") + F.sum("count").over(hour_window) - col("count")
    return timestamp_counts.select(
        "user_id", "listened_at", (prior_count / col("others")).alias("percent_rank")
    )


def _find_train_cutoffs(listens: DataFrame, train_share: float) -> DataFrame:
    """Return each user's last train timestamp, ranking only the timestamps of the last hour that starts in train."""
    train_hours = _compute_hourly_offsets(listens).where(
        col("before_hour") / col("others") <= train_share
    )
    cutoff_hours = train_hours.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in ("hour", "before_hour", "others"))
    )
    cutoff_hour_listens = adaptive_skew_join(
        listens.select("*", _hour()), broadcast(cutoff_hours), ["user_id", "hour"]
    )
    ranks = _rank_timestamps(
        cutoff_hour_listens.groupBy(*cutoff_hours.columns, "listened_at").count()
    )
    train_ranks = ranks.where(col("percent_rank") <= train_share)
    return train_ranks.groupBy("user_id").agg(
        F.max("listened_at").alias("last_train_at")
    )


def split_by_period(listens: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Add ``period_name``: 'history', 'test', or 'rejected' for null and out-of-range timestamps."""
    timestamp = col("listened_at")
    period_name = (
        when(
            (timestamp >= timestamp_ntz_literal(periods.history_from))
            & (timestamp < timestamp_ntz_literal(periods.test_from)),
            "history",
        )
        .when(
            (timestamp >= timestamp_ntz_literal(periods.test_from))
            & (timestamp < timestamp_ntz_literal(periods.test_until)),
            "test",
        )
        .otherwise("rejected")
    )
    return listens.withColumn("period_name", period_name)


def sample_users(listens: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all listens for a ``fraction`` of non-null users, sampled by ID hash for consistency across tables."""
    return listens.where(
        col("user_id").isNotNull() & (hash_uniform("user_id", seed) < fraction)
    )
