"""Table profiling and summary statistics for skewed count distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    year,
)

# A listener sketch retains the 2^12 smallest user hashes: exact up to 4,096 users, about 1.6% error above that.
SKETCH_LG_NOM_ENTRIES = 12


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and per-column null counts, in a single pass without a wide shuffle."""
    null_counts = (
        count_if(col(column).isNull()).alias(f"null_{column}") for column in df.columns
    )
    return df.agg(count("*").alias("row_count"), *null_counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null and exact distinct counts, plus the table's row and duplicate counts."""

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    row_count = count_where(lit(True))
    profiles = (
        struct(
            lit(column).alias("column_name"),
            row_count.alias("row_count"),
            count_where(col(column).isNull()).alias("null_count"),
            count_distinct(column).alias("distinct_count"),
            (row_count - count("*")).alias("repeated_rows"),
        )
        for column in df.columns
    )
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return distinct_rows.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def compute_count_quantiles(
    counts: DataFrame, group_col: str, permilles: Sequence[int]
) -> DataFrame:
    """Compute the quantile of ``value`` (``est_value``) and the ``population`` per ``group_col`` and ``permille``.

    Counts that sum to n have fewer than sqrt(2n) distinct values, so their histogram is as compact as a sketch while
    remaining exact.
    """
    group_window = Window.partitionBy(group_col)
    histogram = counts.groupBy(group_col, "value").count()
    cumulative = histogram.select(
        group_col,
        "value",
        F.sum("count").over(group_window.orderBy("value")).alias("reached"),
        F.sum("count").over(group_window).alias("population"),
    )
    with_permilles = cumulative.withColumn("permille", explode(lit(list(permilles))))
    candidates = with_permilles.where(
        col("reached") * 1000 >= col("population") * col("permille")
    )
    return candidates.groupBy(group_col, "permille", "population").agg(
        F.min("value").alias("est_value")
    )


def compute_gini(counts: DataFrame, group_col: str, population: Column) -> DataFrame:
    """Compute the Gini coefficient of ``value`` per ``group_col``, treating missing ``population`` members as 0.

    Operates on a histogram of the counts; see ``compute_count_quantiles`` for why it stays small.
    """
    frequency = col("count")
    histogram = (
        counts.groupBy(group_col, "value").count().withColumn("population", population)
    )
    num_above = (
        F.sum(frequency).over(Window.partitionBy(group_col).orderBy(desc("value")))
        - frequency
    )
    num_below = col("population") - num_above - frequency
    terms = histogram.select(
        group_col,
        (col("value") * frequency).alias("mass"),
        ((num_below - num_above) / col("population")).alias("lead"),
    )
    return terms.groupBy(group_col).agg(
        try_divide(F.sum(col("mass") * col("lead")), F.sum("mass")).alias("gini")
    )


def build_listener_sketches(listens: DataFrame) -> DataFrame:
    """Count ``listens`` and sketch ``listeners`` per item and ``listen_year`` (null if the timestamp is missing).

    A theta sketch depends only on the set of input values, so duplicates and row order do not affect the estimate.
    """
    valid_listens = listens.dropna(subset=["user_id", "item_id"])
    return valid_listens.groupBy(
        "item_id", year("listened_at").alias("listen_year")
    ).agg(
        count("*").alias("listens"),
        theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("listeners"),
    )


def merge_listener_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of ``build_listener_sketches`` rows into ``listens`` and ``est_listeners`` per item."""
    est_listeners = theta_sketch_estimate(
        theta_union_agg("listeners", SKETCH_LG_NOM_ENTRIES)
    )
    return sketches.groupBy("item_id").agg(
        F.sum("listens").alias("listens"), est_listeners.alias("est_listeners")
    )
