"""Consecutive row numbering in sort order, without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from playrank.sources.scratch import materialize

MAX_INT32 = 2**31 - 1
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROW_INDEX_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> NumberedRows:
    """Add consecutive row numbers in ``output_col``, starting at ``first``. ``order_by`` must be unique per row.

    Rows are range-partitioned, then sorted and numbered within each partition. The result is materialized because Spark
    resamples the range boundaries on every execution. Only one row count per shuffle partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
    indexed = materialize(
        sorted_df.withColumns(
            {"range_no": spark_partition_id(), output_col: local_index}
        )
    )
    sizes = dict(indexed.groupBy("range_no").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=first,
    )
    offset = expr(f"array({', '.join(map(str, offsets))})")[col("range_no")]
    return NumberedRows(
        indexed.select(*df.columns, (offset + col(output_col)).alias(output_col)),
        sum(sizes.values()),
    )


def assign_dense_ids(
    df: DataFrame, key: str, output_col: str, first: int = 1
) -> NumberedRows:
    """Assign consecutive ids to the distinct non-null values of ``key`` in ascending order (byte order for strings)."""
    return number_rows(df.select(key).dropna().distinct(), [key], output_col, first)


def assign_int32_ids(
    df: DataFrame, key: str, output_col: str, first: int = 1
) -> NumberedRows:
    """Like ``assign_dense_ids``, but with the 32-bit ids that matrix libraries expect."""
    ids, size = assign_dense_ids(df, key, output_col, first)
    if first + size - 1 > MAX_INT32:
        raise OverflowError(
            f"{first + size - 1} values of {key} do not fit 32-bit ids."
        )
    return NumberedRows(ids.withColumn(output_col, col(output_col).cast("int")), size)
