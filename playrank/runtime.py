"""Shared job utilities for logging, timing and running Spark actions concurrently."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

log = logging.getLogger("playrank")

MAX_CONCURRENT_ACTIONS = 6

Argument = TypeVar("Argument")
Result = TypeVar("Result")


@dataclass
class Elapsed:
    """Wall-clock duration of a step, set when the step completes."""

    seconds: float = 0.0


@contextmanager
def timed(step: str) -> Iterator[Elapsed]:
    """Log the duration of a step. Usable as a context manager or a decorator."""
    elapsed = Elapsed()
    start_time = time.perf_counter()
    yield elapsed
    elapsed.seconds = time.perf_counter() - start_time
    log.info("%s took %.2f s", step, elapsed.seconds)


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Collect, log and return the rows of a summary. Its row count must not depend on the data."""
    rows = summary.collect()
    for row in rows:
        log.info("%s: %s", title, row.asDict())
    return rows


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently to use idle cores, and return their results in input order.

    ``max_workers`` is clamped between 1 and ``MAX_CONCURRENT_ACTIONS``.
    """
    with ThreadPoolExecutor(min(max(max_workers, 1), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
