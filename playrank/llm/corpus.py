"""A document corpus with a safe join key, and helpers shared by several operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from playrank.operators.skew import adaptive_skew_join
from playrank.sources import scratch

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class Corpus:
    """A DataFrame with ``doc_id`` and ``text``, plus a sortable join key ``doc`` that identifies each document.

    The key is ``doc_id`` if that is unique and non-null. Otherwise it is a composite of the id (nulls first) and a text
    hash: different texts with the same id are separate documents, and rows with the same id and text are one document.
    """

    docs: DataFrame
    unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Create a corpus and choose its join key. This runs one pre-aggregated pass over the ids."""
        limit_arrow_batches(docs.sparkSession)
        return cls(
            docs,
            docs.select("doc_id")
            .groupBy("doc_id")
            .count()
            .where("count > 1 OR doc_id IS NULL")
            .isEmpty(),
        )

    @property
    def key(self) -> Column:
        """The join key, as an expression over the input columns."""
        composite_key = struct("doc_id", xxhash64("text").alias("text_hash"))
        return (col("doc_id") if self.unique_ids else composite_key).alias("doc")

    @property
    def texts(self) -> DataFrame:
        """One row of ``doc`` and ``text`` per document, with null text replaced by an empty string."""
        texts = self.docs.select(self.key, text_or_empty())
        return texts if self.unique_ids else texts.distinct()

    @property
    def rows(self) -> DataFrame:
        """``doc`` and the full input ``row``, nested in a struct to avoid name collisions with operator columns."""
        return self.docs.select(self.key, struct("*").alias("row"))

    def id_of(self, key_col: str) -> Column:
        """Extract ``doc_id`` from a join key column."""
        return col(key_col) if self.unique_ids else col(key_col)["doc_id"]

    def per_row(self, results: DataFrame) -> DataFrame:
        """Expand one result per ``doc`` to one per input row, identified by ``doc_id``."""
        if self.unique_ids:
            return results.select(
                col("doc").alias("doc_id"), *results.drop("doc").columns
            )
        return adaptive_skew_join(
            self.docs.select("doc_id", self.key), results, ["doc"]
        ).drop("doc")

    def without(self, find_rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Anti-join the input rows against the ``doc`` keys that ``find_rejected`` returns for ``texts``."""
        rejected = materialize_result(
            self.docs.sparkSession, lambda: find_rejected(self.texts).select("doc")
        )
        return adaptive_skew_join(self.rows, rejected, ["doc"], "left_anti").select(
            "row.*"
        )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit("")).alias("text")


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def field_ddl(rows: DataFrame, column: str, alias: str | None = None) -> str:
    """Return the DDL for a column, optionally renamed, for the output schema of a UDF that passes it through."""
    return StructType(
        [StructField(alias or column, rows.schema[column].dataType)]
    ).toDDL()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it per element in higher-order functions."""
    return transform(array(value), body)[0]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's default, unless the session already sets one.

    Each Python operator in a task buffers a few batches off-heap, in both the executor and its Python worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Enable zstd compression and eager shuffle file cleanup for writes inside the ``with`` block.

    Spark otherwise keeps shuffle files until garbage collection, so an operator would need enough disk space for all
    of its steps at once.
    """
    previous_conf = {key: spark.conf.get(key) for key in _LOW_DISK_CONF}
    try:
        for key, value in _LOW_DISK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, so that it survives executor loss."""
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``build_result`` and delete the intermediate results it wrote."""
    with sparing_disk(spark):
        return scratch.materialize_step(spark, build_result)
