"""Test helpers for writing small tables, querying them with SQL and comparing rows."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playrank.sources import schemas
from playrank.statements import with_definitions

INPUT_TABLES = (
    *schemas.INTERACTIONS.values(),
    *schemas.TRACKS.values(),
    schemas.EXTERNAL_LISTS,
    schemas.USER_FACTORS,
    schemas.ITEM_FACTORS,
)
MAX_CONCURRENT_JOBS = 6


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def write_rows(path: Path, table: schemas.Table, rows: Iterable[Sequence]) -> None:
    records = [dict(zip(table.schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a query in DuckDB over the input tables in ``folder``."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def select(folder: str, query: str) -> list[tuple]:
    """Return the sorted rows of a query, which may reference the library's shared SQL definitions."""
    return to_sorted_rows(run_sql(folder, with_definitions(query)))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, rounding floats in the sort key so small differences do not affect order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 8) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence],
    expected: DataFrame | pa.Table | list,
) -> None:
    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


@contextmanager
def started(
    calls: Mapping[Hashable, Callable[[], DataFrame]],
) -> Iterator[dict[Hashable, Future]]:
    """Run jobs concurrently, since they are mostly idle on small tables. Each future resolves to an Arrow table."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {
            name: pool.submit(lambda job=job: job().toArrow())
            for name, job in calls.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
