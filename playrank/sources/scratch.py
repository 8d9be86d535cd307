"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, outlives the executors that made it and gives the optimiser true sizes.
"""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playrank.settings import overriding
from playrank.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_owned_folders: set[str] = set()
_temporary_folders: ContextVar[set[str]] = ContextVar("temporary_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_scratch_root(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_scratch_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    path = tempfile.mkdtemp(prefix="playrank-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root and register it for cleanup."""
    path = posixpath.join(get_scratch_root(spark), f"playrank-{uuid.uuid4().hex}")
    _owned_folders.add(path)
    _temporary_folders.get(set()).add(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _write(df, new_scratch_path(df.sparkSession))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate scratch tables it created."""
    return LoopState().advance_by(spark, step)


def release_all(spark: SparkSession) -> None:
    """Delete all scratch directories created by this process. DataFrames that read from them become unusable."""
    for path in list(_owned_folders):
        _release(spark, path)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created by the ``with`` block and its concurrent actions."""
    created_paths: set[str] = set()
    token = _temporary_folders.set(created_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in created_paths:
            _release(spark, path)


def bind_scratch_scope(step: Callable) -> Callable:
    """Bind ``step`` to the current scratch scope, so its tables outlive any other ``temporary`` block that calls it."""
    return partial(copy_context().run, step)


class LoopState:
    """Checkpointed state of an iterative computation. Only the latest checkpoint is kept."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous checkpoint, then delete the previous one."""
        return self.advance_by(df.sparkSession, lambda: df)

    def advance_by(
        self, spark: SparkSession, step: Callable[[], DataFrame]
    ) -> DataFrame:
        """Checkpoint the result of ``step``, then delete its intermediate scratch tables and the previous checkpoint."""
        previous_path, self._folder = self._folder, new_scratch_path(spark)
        with temporary(spark):
            state_df = _write(step(), self._folder)
        if previous_path:
            _release(spark, previous_path)
        return state_df


def _write(df: DataFrame, path: str) -> DataFrame:
    # Clean up shuffle files eagerly; Spark would otherwise keep them until the next garbage collection.
    with overriding(df.sparkSession, CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _release(spark: SparkSession, path: str) -> None:
    if path in _owned_folders:
        _owned_folders.discard(path)
        fs, hadoop_path = files.resolve_path(spark, path)
        fs.delete(hadoop_path, True)
