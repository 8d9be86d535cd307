"""Skew-resistant joins for data where one user, recording or timestamp accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from playrank.functions.hashing import hash_bucket
from playrank.settings import BROADCAST_BYTES, HEAVY_KEY_ROWS
from playrank.sources.scratch import materialize
from playrank.sources.tables import create_literal_df

# Any key ranked below this cutoff holds under 0.002% of the rows, which a single task can handle.
MAX_HOT_KEYS = 50_000
# Per-row memory overhead of a hash table.
ROW_OVERHEAD_BYTES = 32


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on null-safe keys so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step relies on its
    partitioning. A plain join to a table just grouped by the same key does not qualify. Null-safe keys are shuffled on
    derived expressions, so this join always does. Spark may still broadcast ``lookup_df`` if it is small enough.
    """
    aliases = {key: f"table_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Like ``adaptive_skew_join``, but for raw listens and streams, where skew is worst and AQE may be unavailable.

    Broadcasts ``lookup_df`` if it fits. Otherwise hot keys are salted by input partition id, which spreads even
    identical rows, and their lookup rows are replicated per salt. Hot keys are detected in ``counted``, if given:
    a DataFrame with the same keys that is cheaper to scan or, for a stream, the rows received so far.
    """
    if df.isStreaming:
        # Avoid recomputing the lookup table for every micro-batch.
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return adaptive_skew_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how, counted)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Like ``broadcast_or_salted_join``, but never broadcasts ``lookup_df``, regardless of its size."""

    def add_key_hash(side: DataFrame) -> DataFrame:
        return side.withColumn(
            "key_hash",
            F.hash(
                *(col(key).try_cast(lookup_df.schema[key].dataType) for key in keys)
            ),
        )

    # Hashes are much smaller than ids. A collision with a hot key only causes unnecessary salting.
    hot_keys = find_hot_keys(
        add_key_hash(df if counted is None else counted), ["key_hash"]
    )

    def add_salt_count(side: DataFrame) -> DataFrame:
        if hot_keys is None:
            return side.withColumn("pieces", lit(1))
        return (
            adaptive_skew_join(add_key_hash(side), hot_keys, ["key_hash"], "left")
            .drop("key_hash")
            .fillna({"pieces": 1})
        )

    # Sorting makes equal keys adjacent, so they compress well in the shuffle output.
    df = (
        add_salt_count(df)
        if df.isStreaming
        else add_salt_count(df).sortWithinPartitions(*keys)
    )
    df = df.withColumn("piece", spark_partition_id() % col("pieces"))
    lookup_df = add_salt_count(lookup_df).withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    # The merge hint stops Spark from auto-broadcasting the lookup table based on its on-disk size.
    return adaptive_skew_join(
        df.drop("pieces"), lookup_df.drop("pieces").hint("merge"), [*keys, "piece"], how
    ).drop("piece")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that exceed the per-task row limit, with their salt counts in ``pieces``, or None if there are none.

    Requires one partially aggregated pass over the key columns. The result is capped at ``MAX_HOT_KEYS`` and broadcast.
    """
    hot_keys = _collect_hot_keys(df, keys)
    schema = df.select(*keys, lit(1).alias("pieces")).schema
    return (
        broadcast(create_literal_df(df.sparkSession, hot_keys, schema))
        if hot_keys
        else None
    )


def _collect_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    salt_count = (
        ceil(count("*") / HEAVY_KEY_ROWS.of(df.sparkSession))
        .cast("int")
        .alias("pieces")
    )
    hot_keys = df.groupBy(*keys).agg(salt_count).where(col("pieces") > 1)
    return hot_keys.orderBy(desc("pieces"), *keys).limit(MAX_HOT_KEYS).collect()


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (or None). Both filters support predicate pushdown."""
    hot_keys = [row[key] for row in _collect_hot_keys(df, [key])]
    if not hot_keys:
        return df, None
    is_null = col(key).isNull()
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    if None in hot_keys:
        return df.where(~is_null & ~is_hot), df.where(is_null | is_hot)
    return df.where(is_null | ~is_hot), df.where(is_hot)


def add_salt(df: DataFrame, key: str, by: str) -> DataFrame:
    """Add a salt column, ``piece``, splitting hot keys into task-sized buckets by hashing ``by``. Other keys get 0."""
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return df.withColumn("piece", lit(0))
    salt = hash_bucket(coalesce("pieces", lit(1)), key, by)
    return (
        adaptive_skew_join(df, hot_keys, [key], "left")
        .withColumn("piece", salt)
        .drop("pieces")
    )


def repartition_with_salt(df: DataFrame, key: str, by: str) -> DataFrame:
    """Repartition by salted key so that any grouping that includes ``piece`` needs no further shuffle."""
    return (
        add_salt(df, key, by)
        .withColumn("piece", F.hash(key, "piece"))
        .repartition("piece")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. Rows are measured because file size can understate memory use."""
    return _fits_size_limit(df, BROADCAST_BYTES.of(df.sparkSession))


def fits_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` fits the broadcast limit and Spark's auto-broadcast threshold."""
    spark = df.sparkSession
    auto_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return _fits_size_limit(df, min(BROADCAST_BYTES.of(spark), auto_threshold))


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    plan_size_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return plan_size_bytes <= max_bytes and estimate_size_bytes(df) <= max_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` as an in-memory hash table. Return 0 only if it is empty."""
    row_bytes = octet_length(to_json(struct(*df.columns))) + ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0
