"""Unigram language model with additive smoothing, used as a baseline for other language models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10, size

from playrank.functions.vectors import to_list_array, to_numpy
from playrank.llm.arrays import MEBIBYTE, iter_blocks, segment_sums
from playrank.llm.corpus import field_ddl, stored
from playrank.llm.vocabulary import TermIndex, count_terms, find_frequency_cutoff
from playrank.llm.words import Words
from playrank.operators.skew import adaptive_skew_join


def unigram_scores(
    texts: DataFrame,
    train_texts: DataFrame,
    smoothing: float = 0.1,
    frequent_words: int = 2**19,
) -> DataFrame:
    """Score ``texts`` (``doc``, ``text``) with a unigram model fitted on ``train_texts``, ignoring ASCII case.

    Each text is tokenized into its words plus an end token, so a null or empty text has one token. A token seen c times
    among N training tokens with vocabulary size V has probability (c + smoothing) / (N + smoothing * (V + 1)). Returns
    ``n_tokens``, ``n_known`` (c > 0), ``train_tokens`` (N) and ``base_score``, the log10 probability of the text.

    Up to ``frequent_words`` term counts are broadcast and the rest are joined. This limit does not affect the result.
    """
    counts = count_terms(
        train_texts, lambda block: Words.of(pc.ascii_lower(block)).strings()
    )
    distinct_words, total_words = counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_end_tokens = train_texts.count()
    train_tokens = total_words + n_end_tokens
    vocab_size = distinct_words + (n_end_tokens > 0)
    is_frequent = col("count") > find_frequency_cutoff(counts, frequent_words)
    terms, frequencies = counts.where(is_frequent).toArrow().sort_by("count").columns
    vocab_bc = texts.sparkSession.sparkContext.broadcast(
        (tuple(TermIndex.of(terms)), to_numpy(frequencies))
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the ``gain`` of each text's frequent words: their log10 probability ratio to an unseen word."""
        index = TermIndex(*vocab_bc.value[0])
        gains = np.append(np.log10(1 + vocab_bc.value[1] / smoothing), 0)
        for block in iter_blocks(batches, MEBIBYTE):
            words = Words.of(pc.ascii_lower(block["text"]))
            tokens = words.strings()
            term_ids = index.find(tokens)
            rare_words = to_list_array(
                tokens.filter(term_ids < 0), segment_sums(term_ids < 0, words.bounds)
            )
            gain = segment_sums(gains[term_ids], words.bounds)
            yield pa.record_batch(
                {
                    "doc": block["doc"],
                    "n_words": words.counts,
                    "gain": gain,
                    "rare": rare_words,
                }
            )

    schema = f"{field_ddl(texts, 'doc')}, n_words long, gain double, rare array<string>"
    partial_scores = stored(
        texts.select("doc", "text").mapInArrow(score_frequent_words, schema)
    )
    rare_counts = adaptive_skew_join(
        partial_scores.select("doc", explode("rare").alias("term")),
        counts.where(~is_frequent),
        ["term"],
    )
    rare_scores = rare_counts.groupBy("doc").agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
    )
    n_tokens = col("n_words") + 1
    oov_log_prob = math.log10(smoothing / (train_tokens + smoothing * (vocab_size + 1)))
    gain = (
        col("gain")
        + coalesce("rare_gain", lit(0.0))
        + math.log10(1 + n_end_tokens / smoothing)
    )
    return (
        partial_scores.withColumn("frequent", col("n_words") - size("rare"))
        .join(rare_scores, "doc", "left")
        .select(
            "doc",
            n_tokens.alias("n_tokens"),
            (
                col("frequent") + coalesce("rare_known", lit(0)) + int(n_end_tokens > 0)
            ).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (gain + n_tokens * oov_log_prob).alias("base_score"),
        )
    )
