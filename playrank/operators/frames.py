"""Generic DataFrame transformations: unions, top-k selection, and conversions between rows and arrays."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    named_struct,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame] | Mapping[int, DataFrame], label_col: str
) -> DataFrame:
    """Union the DataFrames by name, recording each row's source label in ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, lit(label)) for label, df in dfs_by_label.items()),
    )


def cross_join_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``labels``, which must be small (configurations or models, never users or items)."""
    return rows.select(
        "*", inline(labels.agg(collect_list(struct(*labels.columns))).scalar())
    )


def top_k(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, with a 1-based ``pos``. Each task emits only its local top ``k``."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("pos"), "*")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``pos``.

    Spark applies the limit in every task before the shuffle, so no single task receives all rows of a large group.
    """
    pos = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("pos", pos).where(col("pos") <= k)


def collect_sorted(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by``."""
    return sort_array(
        collect_list(named_struct(lit("order"), order_by, lit("value"), value))
    )["value"]


def explode_recommendations(recs: DataFrame) -> DataFrame:
    """Explode the ``recommendations`` and ``scores`` arrays into rows of ``pos``, ``item_id`` and ``score``."""
    other_cols = [
        column for column in recs.columns if column not in ("recommendations", "scores")
    ]
    exploded = recs.select(
        *other_cols,
        posexplode(arrays_zip("recommendations", "scores")).alias("place", "entry"),
    )
    return exploded.select(
        *other_cols,
        (col("place") + 1).alias("pos"),
        col("entry.recommendations").alias("item_id"),
        col("entry.scores").alias("score"),
    )


def combine_arrays(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """Aggregate equal-length arrays element-wise per key, with partial aggregation before the shuffle."""
    elements = rows.select(*keys, posexplode(column).alias("place", "element"))
    aggregated = elements.groupBy(*keys, "place").agg(
        aggregate("element").alias("element")
    )
    return aggregated.groupBy(*keys).agg(
        collect_sorted("element", "place").alias(column)
    )
