"""Corpus pipeline: filter toxic text, near-duplicates, repeated passages and benchmark contamination, then tokenize.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other input tables. All
stages except the last preserve their input columns. Null and empty texts are processed like any other text, so one of
them is retained as the first document in its duplicate cluster. Empty input produces empty output. See each operator
for how it handles other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from playrank.llm.corpus import sparing_disk
from playrank.llm.decontamination import drop_contaminated
from playrank.llm.jobs import train_toxicity_model
from playrank.llm.near_duplicates import drop_near_duplicates
from playrank.llm.repeats import remove_repeats
from playrank.llm.schemas import BENCHMARK, DOCUMENTS
from playrank.llm.sentence_pieces import encode_pieces
from playrank.llm.toxicity import drop_toxic
from playrank.sources import scratch
from playrank.sources.tables import Folder


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``data_dir`` and drop the documents it classifies as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, data_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen passages and update ``n_chars``. Drop documents whose words are all removed."""
    metadata = struct("*").withField("text", lit("")).alias("others")
    deduplicated = remove_repeats(docs.select("doc_id", "text", metadata))
    row = col("others").withField("text", col("text"))
    is_modified = col("n_removed") > 0
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_modified, length("text")).otherwise(col("others.n_chars")),
        )
    return (
        deduplicated.where(~is_modified | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the benchmark in ``data_dir``."""
    return drop_contaminated(docs, Folder(spark, data_dir).read(BENCHMARK))


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, the token ``ids``, their ``decoded`` text and ``n_tokens``."""
    return encode_pieces(docs, and_decode=True).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("sentence_pieces", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared storage, so losing an executor recomputes at most part of one stage.
    A stage's scratch tables and the previous checkpoint are deleted as soon as the stage finishes.
    """
    docs, checkpoints = Folder(spark, sf_dir).read(DOCUMENTS), scratch.LoopState()
    for _, stage in STAGES:
        with sparing_disk(spark):
            docs = checkpoints.advance_by(spark, lambda: stage(spark, docs, sf_dir))
    return docs
