"""Jobs that run each text operator on its input table in a data directory and return a compact summary.

Large outputs, such as deduplicated texts and token ids, are reported as SHA-256 digests. Call the operators directly
for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from playrank.llm import archive, warc
from playrank.llm.corpus import sparing_disk, text_or_empty, split_words
from playrank.llm.decontamination import ContaminationRule, find_contamination
from playrank.llm.language_model import score_documents
from playrank.llm.near_duplicates import NearDuplicateSettings, cluster_near_duplicates
from playrank.llm.quality import score_quality
from playrank.llm.repeats import RepeatSettings, remove_repeats
from playrank.llm.schemas import BENCHMARK, DOCUMENT_TEXTS, PAGES, TOXICITY_LABELS
from playrank.llm.sentence_pieces import encode_pieces
from playrank.llm.token_counts import (
    ByteVocabulary,
    count_tokens_by_section,
    sentence_sections,
)
from playrank.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
)
from playrank.settings import get_task_count
from playrank.sources.tables import Folder

# (number of folds, index of the fold held out from training) for each model.
LANGUAGE_MODEL_HOLDOUT = (10, 0)
TOXICITY_HOLDOUT = (3, 1)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``, using CRC32 so other systems can reproduce it. Nulls are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a context-mixing model and a unigram baseline on 90% of the documents, then score all documents."""
    return score_documents(
        _read_documents(spark, data_dir), in_fold(*LANGUAGE_MODEL_HOLDOUT)
    )


def train_toxicity_model(
    docs: DataFrame, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out third."""
    labels = Folder(docs.sparkSession, data_dir).read(TOXICITY_LABELS)
    is_training = ~in_fold(*TOXICITY_HOLDOUT)
    return fit_toxicity(docs.where(is_training), labels.where(is_training), settings)


def toxicity_scores(
    spark: SparkSession, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Learn abusive terms from two thirds of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir, settings))
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
        "hits",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the number of words removed per document."""
    deduplicated = remove_repeats(_read_documents(spark, data_dir), settings)
    text_digest = _digest(split_words(text_or_empty()), " ").alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir), settings)


def sentence_token_counts(
    spark: SparkSession,
    data_dir: str,
    rule: str = "majority",
    vocabulary: ByteVocabulary = ByteVocabulary(),
) -> DataFrame:
    """Count the tokens of every document and attribute them to its sentences."""
    return count_tokens_by_section(
        _read_documents(spark, data_dir), sentence_sections(), rule, vocabulary
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report each document's overlap with benchmark text and the number of benchmark items it matches."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), Folder(spark, data_dir).read(BENCHMARK), rule
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    items_digest = _digest(
        sort_array(col("item_ids").cast("array<string>")), ","
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_digest, "contaminated"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a content-addressed store, rebuild WARC files from it and summarize their records."""
    output = Folder.for_output(spark, output_dir)
    archive.store_records(
        warc.build_page_records(Folder(spark, data_dir).read(PAGES)),
        output.child("store"),
    )
    with sparing_disk(spark):
        warc.write_warc(
            archive.restore_records(spark, output.child("store")), output.child("warc")
        )
    return warc.describe_records(warc.read_warc(spark, output.child("warc")))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir), model_file, and_decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _digest(col("ids").cast("array<string>"), ",").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document from the quality rules' votes and flag the likely good ones as ``kept``."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning single-file inputs.

    Parquet splits only at row group boundaries, so a single file might otherwise use just one core.
    """
    docs = Folder(spark, data_dir).read(DOCUMENT_TEXTS)
    return (
        docs.repartition(get_task_count(spark), "doc_id")
        if len(docs.inputFiles()) == 1
        else docs
    )


def _digest(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)


JOBS = {
    job.__name__: job
    for job in (
        language_model_scores,
        toxicity_scores,
        repeated_passages,
        near_duplicates,
        sentence_token_counts,
        benchmark_contamination,
        archive_pages,
        piece_round_trip,
        quality_verdicts,
    )
}
