"""Lossless conversion of source column names and types to a declared schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    timestamp_add,
    try_multiply,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, NullType, TimestampType

from playrank.sources.schemas import LONG, TIME, Table
from playrank.sources.tables import SchemaMismatchError

MICROSECONDS_PER_UNIT = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}


def conform_to_schema(
    source_df: DataFrame,
    table: Table,
    columns: Mapping[str, str],
    time_unit: str = "seconds",
) -> DataFrame:
    """Convert ``source_df`` to the schema of ``table``. ``columns`` maps target column names to source column names.

    Narrower integers are widened. Timestamp columns accept dates, time-zone-aware timestamps (converted to UTC) and
    integer Unix times in ``time_unit``. A missing column or unsupported type raises ``SchemaMismatchError``.
    """
    if time_unit not in MICROSECONDS_PER_UNIT:
        raise ValueError(
            f"The time unit must be one of {', '.join(MICROSECONDS_PER_UNIT)}, not {time_unit!r}."
        )
    projection = []
    for field in table.schema:
        name = columns.get(field.name, field.name)
        if name not in source_df.columns:
            raise SchemaMismatchError(
                f"A delivery of {table.name} lacks the column {name}."
            )
        source_type = source_df.schema[name].dataType
        converted = _convert_column(
            source_df[f"`{name}`"],
            source_type,
            field.dataType,
            MICROSECONDS_PER_UNIT[time_unit],
        )
        if converted is None:
            mismatch = f"{source_type.simpleString()}, which does not fit {field.dataType.simpleString()} without loss"
            raise SchemaMismatchError(
                f"A delivery of {table.name} has {name} as {mismatch}."
            )
        projection.append(converted.alias(field.name))
    return source_df.select(*projection)


def _convert_column(
    column: Column, source_type: DataType, target_type: DataType, micros_per_unit: int
) -> Column | None:
    is_integral = isinstance(source_type, IntegralType)
    is_widening = (target_type == LONG and is_integral) or (
        target_type == TIME and source_type == DateType()
    )
    if is_widening or source_type in (target_type, NullType()):
        return column.cast(target_type)
    if target_type == TIME and source_type == TimestampType():
        return _timestamp_from_epoch_micros(unix_micros(column))
    if target_type == TIME and is_integral:
        micros = try_multiply(column.cast(LONG), lit(micros_per_unit))
        overflow = raise_error(
            concat(lit("This time is out of range: "), column.cast("string"))
        )
        return _timestamp_from_epoch_micros(
            when(micros.isNull() & column.isNotNull(), overflow).otherwise(micros)
        )
    return None


def _timestamp_from_epoch_micros(microseconds: Column) -> Column:
    """Convert epoch microseconds to a timestamp arithmetically, since a cast would apply the session time zone."""
    return timestamp_add("MICROSECOND", microseconds, lit("1970-01-01").cast(TIME))
