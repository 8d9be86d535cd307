"""Size limits that control how operators partition their work.

Each limit is a Spark setting, so it can be raised on clusters with larger executors. The limits never affect results.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

LIST_LENGTH = 100

_lock = threading.Lock()
# Maps (session, config key) to (number of active overrides, original value).
_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum in-memory size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES = IntSetting("spark.playrank.broadcastBytes", 256 * 2**20)
# Row count above which a key is treated as skewed and split across tasks.
HEAVY_KEY_ROWS = IntSetting("spark.playrank.heavyKeyRows", 100_000)
# Item vectors held per task during scoring.
BLOCK_VECTORS = IntSetting("spark.playrank.blockVectors", 2**17)
# Matrix entries held per task during training or counting.
TASK_ENTRIES = IntSetting("spark.playrank.taskEntries", 8_000_000)
# Disk budget, in bytes, for vectors shuffled during training. Exceeded only if a single model needs more.
MESSAGE_BYTES = IntSetting("spark.playrank.messageBytes", 2 * 2**30)
# Rows per task when grouping by nearly unique keys.
GROUPED_ROWS = IntSetting("spark.playrank.groupedRows", 500_000)
# Number of partitions for a new table that is updated per user.
USER_PARTITIONS = IntSetting("spark.playrank.userParts", 16)
# Maximum number of new files per streaming micro-batch.
STREAM_FILES_PER_BATCH = IntSetting("spark.playrank.stream.filesPerBatch", 1_000)
# Polling interval for new files, in seconds. At 0 the stream processes the available files and stops.
STREAM_POLL_SECONDS = IntSetting("spark.playrank.stream.pollSeconds", 0)


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-bound stage that AQE would otherwise coalesce due to its small input."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. If overrides overlap, the last one to exit restores the original value."""
    with _lock:
        ref_count, original_value = _overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        spark.conf.set(key, value)
        _overrides[spark, key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _lock:
            ref_count, _ = _overrides.pop((spark, key))
            if ref_count > 1:
                _overrides[spark, key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism enough to aggregate the given number of ``rows`` in memory.

    Unlike ``repartition``, this preserves partial aggregation before the shuffle.
    """
    num_tasks = rows // GROUPED_ROWS.of(spark)
    with ExitStack() as overrides:
        for key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
            if num_tasks > int(
                spark.conf.get(key) or spark.sparkContext.defaultParallelism
            ):
                overrides.enter_context(overriding(spark, key, str(num_tasks)))
        yield
