"""Parquet table I/O. Reads validate the schema, and writes return the stored table."""

import json
import posixpath
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playrank.runtime import log, run_concurrently
from playrank.sources import files, scratch
from playrank.sources.schemas import Table


class SchemaMismatchError(ValueError):
    """A declared column is missing from a stored table or has the wrong type."""


class RowCountMismatchError(RuntimeError):
    """A job wrote an unexpected number of rows."""


class IncompleteWriteError(RuntimeError):
    """A table group was only partially written and may mix output from different runs."""


class StaleTablesError(RuntimeError):
    """Tables are out of date with their inputs and cannot be rebuilt by the current job."""


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables on any file system that Spark supports."""

    spark: SparkSession
    path: str
    _written: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> "Folder":
        """Return the folder at ``path``, or a new scratch folder if the caller only needs the returned DataFrame."""
        return cls(spark, path or scratch.new_scratch_path(spark))

    def child(self, *names: str) -> str:
        """Join ``names`` onto this folder's path."""
        return posixpath.join(self.path, *names)

    def path_of(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return self.child(f"{name}.parquet")

    def paths_of(self, tables: Iterable[Table]) -> list[str]:
        """Return the paths of ``tables``."""
        return [self.path_of(table.name) for table in tables]

    def require_apart_from(self, source: "Folder") -> None:
        """Raise if this folder is the same as ``source``, so outputs cannot overwrite inputs of the same name."""
        if files.qualify_path(self.spark, self.path) == files.qualify_path(
            self.spark, source.path
        ):
            raise ValueError(
                f"Writing to {self.path} would replace this job's input. Choose another output folder."
            )

    def has(self, *tables: Table) -> bool:
        """Return whether all ``tables`` are committed in this folder."""
        return all(
            files.is_committed(self.spark, self.path_of(table.name)) for table in tables
        )

    @contextmanager
    def writing(self, group: str, inputs: Sequence[str] = ()) -> Iterator[None]:
        """Mark a table group as unfinished until the ``with`` block succeeds, and record fingerprints of ``inputs``."""
        fingerprints = {
            files.qualify_path(self.spark, path): files.fingerprint(self.spark, [path])
            for path in inputs
        }
        files.write_text_file(self.spark, self.child("_groups", group), "unfinished")
        yield
        files.write_text_file(
            self.spark, self.child("_origins", group), json.dumps(fingerprints)
        )
        files.write_text_file(self.spark, self.child("_groups", group), "finished")

    def is_finished(self, group: str) -> bool:
        """Return False if the last write of ``group`` did not complete, so it may mix old and new tables."""
        return files.read_text_file(self.spark, self.child("_groups", group)) in (
            None,
            "finished",
        )

    def require_finished(self, group: str) -> None:
        """Raise ``IncompleteWriteError`` if the last write of ``group`` did not complete."""
        if not self.is_finished(group):
            raise IncompleteWriteError(
                f"The {group} tables in {self.path} were not written to the end."
            )

    def is_stale(self, group: str, current_inputs: Sequence[str] = ()) -> bool:
        """Return whether a recorded input of ``group`` has changed or ``current_inputs`` includes an unrecorded one.

        Inputs that no longer exist are ignored, and tables written by external systems are never considered stale.
        """
        fingerprints = json.loads(
            files.read_text_file(self.spark, self.child("_origins", group)) or "{}"
        )
        paths = (
            {
                *fingerprints,
                *(files.qualify_path(self.spark, path) for path in current_inputs),
            }
            if fingerprints
            else ()
        )
        existing_paths = (path for path in paths if files.exists(self.spark, path))
        return any(
            fingerprints.get(path) != files.fingerprint(self.spark, [path])
            for path in existing_paths
        )

    def read(self, table: Table, path: str | None = None) -> DataFrame:
        """Read the declared columns of ``table`` from this folder, or from ``path`` if given.

        The stored schema is validated first, because Spark would silently fill a missing column with nulls.
        """
        reuse_written = table.name in self._written and not path
        path = path or self.path_of(table.name)
        df = (
            self._written[table.name]
            if reuse_written
            else self.spark.read.parquet(path)
        )
        actual = dict(df.dtypes)
        expected = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        mismatches = [
            f"{name} should be {data_type} but is {actual.get(name, 'missing')}"
            for name, data_type in expected.items()
            if actual.get(name) != data_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
        return df.select(*table.schema.names)

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and return a DataFrame that reads the written table."""
        write_committed(rows, self.path_of(name), partition_by)
        self._written[name] = self.spark.read.schema(rows.schema).parquet(
            self.path_of(name)
        )
        return self._written[name]

    def write_parts(
        self,
        rows: DataFrame,
        split_col: str,
        table_names: Mapping[str, str],
        partition_by: str | None = None,
    ) -> dict[str, DataFrame]:
        """Write one table per value of ``split_col``, computing ``rows`` once.

        ``table_names`` maps each value to its table name. Returns the written tables, keyed by value.
        """

        def write_subset(value: str) -> DataFrame:
            subset_df = rows.where(rows[split_col] == value).drop(split_col)
            if partition_by:
                subset_df = subset_df.hint("rebalance", partition_by)
            return self.write(table_names[value], subset_df, partition_by)

        with cached(rows):
            return dict(
                zip(
                    table_names, run_concurrently(self.spark, write_subset, table_names)
                )
            )


def write_committed(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Overwrite the Parquet table at ``path``, writing the commit marker even if the cluster disables it."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def check_count(label: str, actual: int, expected: int) -> None:
    """Raise ``RowCountMismatchError`` unless ``actual`` equals ``expected``."""
    if actual != expected:
        raise RowCountMismatchError(f"{label}: found {actual}, expected {expected}")
    log.info("%s: %d, as expected", label, actual)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a parameter grid, whose rows are inlined in the plan to avoid Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
