"""Versioned Parquet tables with atomic writes."""

import posixpath
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructField, StructType

from playrank.functions.hashing import hash_bucket
from playrank.operators.frames import union_with_label
from playrank.operators.skew import repartition_with_salt, adaptive_skew_join
from playrank.settings import USER_PARTITIONS
from playrank.sources import files
from playrank.sources.schemas import Table
from playrank.sources.tables import Folder, create_literal_df, write_committed

FULL = "full"
MERGED = "merged"
CHANGES = "changes"
CHANGES_PER_FULL_COPY = 16


class Version(NamedTuple):
    """A committed write: a full snapshot, compacted snapshots of some partitions, or a delta of changed rows."""

    number: int
    kind: str


class VersionedTable:
    """A merge-on-read table stored as numbered directories: a full snapshot followed by deltas.

    A version is visible only once Spark commits it, so an interrupted write leaves the previous version intact. An
    update writes only a delta; deltas are periodically compacted into a new snapshot to keep reads fast. A changed row
    replaces all older rows with the same ``keys``; without keys the table is append-only. Rewriting a version number
    overwrites the earlier attempt, so micro-batch replays are idempotent. Concurrent writers are not supported.

    ``part`` is a low-cardinality integer partition expression, which must be determined by the keys. It enables
    partition pruning on reads and limits compaction to the partitions that changed.
    """

    def __init__(
        self,
        folder: Folder,
        table: Table,
        keys: Sequence[str] = (),
        part: Column | None = None,
    ) -> None:
        self._spark = folder.spark
        self._path = folder.child(table.name)
        self._names = table.schema.names
        self._schema = StructType(
            [*table.schema, StructField("deleted", BooleanType())]
        )
        self._keys = list(keys)
        self._part = lit(0) if part is None else part
        self._copy_kind = FULL if part is None else MERGED

    @classmethod
    def by_user(
        cls, folder: Folder, table: Table, keys: Sequence[str]
    ) -> "VersionedTable":
        """Open a table hash-partitioned by ``user_id``. The partition count is fixed when it is first opened."""
        metadata_path = folder.child("_user_parts", table.name)
        if not files.read_text_file(folder.spark, metadata_path):
            files.write_text_file(
                folder.spark, metadata_path, str(USER_PARTITIONS.of(folder.spark))
            )
        return cls(
            folder,
            table,
            keys,
            hash_bucket(
                int(files.read_text_file(folder.spark, metadata_path)), "user_id"
            ),
        )

    def next_version(self) -> int:
        """Return the number after the latest committed version, or 0 for a new table."""
        return max((version.number + 1 for version in self._versions()), default=0)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those before version ``before``, pruned to the partitions of ``near`` if given."""
        parts = (
            None
            if near is None
            else {part for (part,) in near.select(self._part).distinct().collect()}
        )
        snapshots, deltas = self._live_folders(before, parts)
        return self._merge(snapshots, deltas).where("NOT deleted").select(*self._names)

    def written(self, since: int, before: int) -> DataFrame:
        """Return the merged rows written from version ``since`` (inclusive) to ``before`` (exclusive)."""
        paths = {
            version: [self._folder(version)]
            for version in self._versions()
            if since <= version.number < before
        }
        return self._merge({}, paths).where("NOT deleted").select(*self._names)

    def gather(self, rows: DataFrame, by: str) -> DataFrame:
        """Repartition ``rows`` for writing and add a ``piece`` column. Large partitions are salted on column ``by``.

        Aggregations that also group by ``piece`` keep this partitioning, so ``replace`` needs no further shuffle.
        """
        return repartition_with_salt(
            rows.withColumn("part", self._part), "part", by
        ).drop("part")

    def replace(
        self, rows: DataFrame, version: int | None = None, gathered: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back. Set ``gathered`` if ``gather`` repartitioned them."""
        new_version = Version(self.next_version() if version is None else version, FULL)
        self._write(
            rows.select(*self._names, lit(False).alias("deleted")),
            new_version,
            gathered,
        )
        return self._load([self._folder(new_version)]).select(*self._names)

    def update(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``rows`` by key. Keys of rows matching ``delete_if`` are deleted instead."""
        number = self.next_version() if version is None else version
        updates = rows.select(
            *self._names,
            (lit(False) if delete_if is None else delete_if).alias("deleted"),
        )
        snapshots, deltas = self._live_folders(before=number)
        if Version(number, FULL) in self._versions() or not (snapshots or deltas):
            self._write(self._merge(snapshots, deltas, updates), Version(number, FULL))
        elif len(deltas) < CHANGES_PER_FULL_COPY:
            self._write(updates, Version(number, CHANGES))
        else:
            changed_partitions = {
                part for (part,) in updates.select(self._part).distinct().collect()
            }
            snapshots, _ = self._live_folders(
                number, changed_partitions.union(*map(self._parts, deltas))
            )
            self._write(
                self._merge(snapshots, deltas, updates),
                Version(number, self._copy_kind),
            )

    def superseded_folders(self) -> list[str]:
        """List directories that neither the current nor the previous version needs, for a retention job to delete."""
        live_versions = set().union(
            *self._live_folders(), *self._live_folders(before=self.next_version() - 1)
        )
        return [
            self._folder(version)
            for version in self._versions()
            if version not in live_versions
        ]

    def _versions(self) -> list[Version]:
        names = (
            name.split("-")
            for name in files.list_committed_children(self._spark, self._path)
        )
        return sorted(Version(int(number), kind) for number, kind in names)

    def _folder(self, version: Version) -> str:
        return posixpath.join(self._path, f"{version.number:08d}-{version.kind}")

    def _parts(self, version: Version) -> dict[int, str]:
        partition_paths = files.glob_paths(
            self._spark, posixpath.join(self._folder(version), "part=*")
        )
        return {
            int(name.removeprefix("part=")): path
            for name, path in partition_paths.items()
        }

    def _live_folders(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> tuple[dict[Version, list[str]], dict[Version, list[str]]]:
        """Return the paths of each requested partition's latest snapshot and of later deltas, keyed by version."""
        snapshots, deltas, seen = {}, {}, set()
        for version in reversed(
            [
                version
                for version in self._versions()
                if before is None or version.number < before
            ]
        ):
            if snapshots and version.kind == CHANGES:
                continue
            partitions = self._parts(version)
            paths = [
                path
                for part, path in partitions.items()
                if part not in seen and (parts is None or part in parts)
            ]
            (deltas if version.kind == CHANGES else snapshots)[version] = (
                [self._folder(version)] if len(paths) == len(partitions) else paths
            )
            if version.kind == FULL:
                break
            if version.kind == MERGED:
                seen.update(partitions)
        return snapshots, deltas

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, version: Version, gathered: bool = False) -> None:
        with_partition = rows.withColumn("part", self._part)
        output_df = (
            with_partition
            if gathered or self._copy_kind == FULL
            else with_partition.hint("rebalance", "part")
        )
        write_committed(output_df, self._folder(version), "part")

    def _merge(
        self,
        snapshots: dict[Version, list[str]],
        deltas: dict[Version, list[str]],
        updates: DataFrame | None = None,
    ) -> DataFrame:
        """Apply deltas to snapshots, keeping new tombstones so that an emptied partition still gets a directory."""
        base_df = self._load(
            [path for paths in snapshots.values() for path in paths]
        ).where("NOT deleted")
        delta_dfs = [self._load(deltas[version]) for version in sorted(deltas)] + (
            [] if updates is None else [updates]
        )
        if not (self._keys and delta_dfs):
            return reduce(DataFrame.unionByName, delta_dfs, base_df)
        changes = union_with_label(dict(enumerate(delta_dfs)), "layer")
        base_df = adaptive_skew_join(
            base_df, changes.select(*self._keys).distinct(), self._keys, "left_anti"
        )
        if len(delta_dfs) == 1:
            return base_df.unionByName(delta_dfs[0])
        latest_delta = F.max("layer").over(Window.partitionBy(*self._keys))
        return base_df.unionByName(
            changes.withColumn("top", latest_delta)
            .where("layer = top")
            .select(*self._schema.names)
        )
