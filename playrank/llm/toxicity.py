"""Toxicity scoring with a lexicon that tolerates misspellings and distinguishes quoted from direct use.

The lexicon is learnt from labelled documents, so it works for any language the labels cover. ``fuzzy_lexicon``
fuzzy-matches words to its terms, ``abuse_context`` weights each match by its context, and a logistic regression turns
the summed weights into a probability. Scoring needs only the text and does not shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from playrank.functions.hashing import hash_uniform
from playrank.functions.vectors import from_matrix, to_list_array, to_matrix, to_numpy
from playrank.llm.abuse_context import Reading
from playrank.llm.arrays import MEBIBYTE, iter_blocks
from playrank.llm.corpus import field_ddl, stored, text_or_empty
from playrank.llm.fuzzy_lexicon import EDIT_LENGTH_THRESHOLDS, ShardedTrie
from playrank.llm.weighted_minhash import Shingles, jaccard
from playrank.operators.skew import broadcast_or_salted_join
from playrank.sources import scratch

# Priors: the expected number of abusive terms in a vocabulary, the fraction of documents containing a term that are
# toxic, and the factor applied to a term's weight per edit.
EXPECTED_TERMS = 100
TERM_PRECISION = 0.97
EDIT_DISCOUNT = 0.85
MIN_WEIGHT = 0.05
MAX_TERM_LENGTH = 40
# Cap on a word's document frequency per class. Higher counts add no information about the fraction of terms.
MAX_EVIDENCE_COUNT = 50
# A word in more training documents than this is classified by its own label counts, not as a possible misspelling.
RARE_WORD_DOCUMENTS = 2
# The regression is initialised at, and regularised towards, this intercept and these context feature weights.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 1.0, 2.0, 0.0)
PRIOR_STRENGTH = 0.5
ESTIMATION_STEPS = 50
# Words per shingle for comparing texts, and the number of lowest shingle hashes in the sketch used to sort them.
SHINGLE_WORDS, SKETCH_HASHES = 5, 16
HITS_TYPE = "array<struct<position: long, word: string, term: string, edits: long, quoted: boolean>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The lexicon contains all ``seed_terms`` plus every term learnt from the labelled documents.

    All benign words that fuzzy-match those terms are allowlisted. The lexicon is learnt from all deduplicated texts;
    only the five regression coefficients are fitted on a hash-based sample of at most ``max_fit_rows``. A text is a
    duplicate if its Jaccard similarity to a retained text with the same label is at least ``copy_similarity``.
    """

    seed_terms: Sequence[str] = ()
    max_fit_rows: int = 100_000
    copy_similarity: float = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Terms and their match ``weights[view, term, edits]``. Words in the ``harmless`` allowlist only match exactly.

    To keep a training document's label from leaking into its own features, views 0 and 1 are leave-one-out estimates
    that exclude one clean or one toxic document respectively. The last view uses all documents.
    """

    terms: list[str]
    weights: np.ndarray
    harmless: list[str]

    def best_matches(
        self, trie: ShardedTrie, forms: pa.Array, view: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each word form's best match, along with that match's term index and edit distance."""
        words, terms, edits = trie.match(forms)
        is_allowlisted = (edits > 0) & to_numpy(
            pc.is_in(forms.take(words), pa.array(self.harmless, pa.string()))
        )
        weights = np.where(is_allowlisted, 0, self.weights[view, terms, edits])
        order = np.lexsort((terms, edits, -weights, words))
        best = order[np.diff(words[order], prepend=-1) > 0]
        form_weights = np.zeros(len(forms))
        form_matches = np.zeros((2, len(forms)), np.int64)
        form_weights[words[best]], form_matches[:, words[best]] = weights[best], (
            terms[best],
            edits[best],
        )
        return form_weights, form_matches


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, plus the intercept and weights that map a text's context features to log-odds."""

    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. Exact duplicates and most
    near duplicates are removed; otherwise every rare word in a heavily duplicated text would look like a term. Unless
    both classes are present, the lexicon contains only the seed terms.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1) AND doc_id IS NOT NULL"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = broadcast_or_salted_join(
        _select_valid_text(docs, "doc_id"), doc_labels, ["doc_id"]
    ).select("toxic", "text")
    with scratch.temporary(docs.sparkSession):
        examples = stored(_deduplicate_examples(labelled, settings.copy_similarity))
        lexicon = _learn_lexicon(examples, settings)
        schema = "text_hash long, toxic int, features array<double>"
        features = examples.mapInArrow(
            partial(_extract_training_features, lexicon=lexicon), schema
        )
        fraction = settings.max_fit_rows / max(examples.count(), 1)
        sampled_df = features.withColumn(
            "lot", hash_uniform("text_hash", seed=0)
        ).where(col("lot") < fraction)
        sample = (
            sampled_df.orderBy("lot", "toxic").limit(settings.max_fit_rows).toArrow()
        )
    return ToxicityModel(lexicon, _fit_logistic_regression(sample))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``hits`` for each row.

    Null and empty texts have no hits and get the score of a clean text. Long texts are never truncated, and an abusive
    passage counts regardless of document length. Rows are processed independently, regardless of id. Empty input
    returns no rows. Other columns are ignored.
    """
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return _score_texts(_select_valid_text(docs, "doc_id"), model).select(
        "doc_id", "score", predicted, "hits"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with all their columns."""
    return (
        _score_texts(_select_valid_text(docs, struct("*").alias("row")), model)
        .where(col("score") < threshold)
        .select("row.*")
    )


def _select_valid_text(docs: DataFrame, carried: Column | str) -> DataFrame:
    return docs.select(carried, make_valid_utf8(text_or_empty()).alias("text"))


def _score_texts(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    passthrough_col = texts.columns[0]
    lexicon = model.lexicon

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ShardedTrie(lexicon.terms)
        term_strings = pa.array(lexicon.terms, pa.string())
        for block in iter_blocks(batches, 4 * MEBIBYTE):
            parsed = Reading.of(block["text"])
            weights, (terms, edits) = lexicon.best_matches(trie, parsed.forms)
            hits, is_quoted, features = parsed.judge(weights)
            doc_indexes = parsed.words.owners(hits)
            form_ids = parsed.codes[hits]
            fields = {
                "position": hits - parsed.words.bounds[doc_indexes],
                "word": parsed.forms.take(form_ids),
            }
            fields |= {
                "term": term_strings.take(terms[form_ids]),
                "edits": edits[form_ids],
                "quoted": is_quoted,
            }
            hits_by_doc = to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.bincount(doc_indexes, minlength=len(block)),
            )
            scores = _sigmoid(model.coefficients[0] + features @ model.coefficients[1:])
            yield pa.record_batch(
                {
                    passthrough_col: block[passthrough_col],
                    "score": scores,
                    "hits": hits_by_doc,
                }
            )

    return texts.mapInArrow(
        score_batches,
        f"{field_ddl(texts, passthrough_col)}, score double, hits {HITS_TYPE}",
    )


def _deduplicate_examples(labelled: DataFrame, threshold: float) -> DataFrame:
    """Sort by sketch to make near duplicates adjacent, then drop a text only if it duplicates the last retained one."""

    def drop_near_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retained_group, retained_hashes = None, None
        for block in iter_blocks(batches, 2 * MEBIBYTE):
            shingles = Shingles.of(block["text"], SHINGLE_WORDS)
            retained_indexes = []
            groups = zip(block["family"].to_pylist(), block["toxic"].to_pylist())
            for i, (group, hashes) in enumerate(
                zip(groups, np.split(shingles.hashes, shingles.bounds[1:-1]))
            ):
                if (
                    group != retained_group
                    or _jaccard_similarity(hashes, retained_hashes) < threshold
                ):
                    retained_group, retained_hashes = group, hashes
                    retained_indexes.append(i)
            yield block.select(["toxic", "text"]).take(
                np.array(retained_indexes, np.int64)
            )

    sketched_df = labelled.distinct().mapInArrow(
        _with_minhash_sketch, "toxic int, text string, family long, sketch binary"
    )
    sorted_df = sketched_df.repartition("family", "toxic").sortWithinPartitions(
        "family", "toxic", "sketch", "text"
    )
    return sorted_df.mapInArrow(
        drop_near_duplicates, "toxic int, text string"
    ).withColumn("text_hash", xxhash64("text"))


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    return jaccard(
        len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
    )


def _with_minhash_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a bottom-k MinHash sketch. Two texts share a min hash with probability equal to their Jaccard similarity."""
    for block in iter_blocks(batches, 2 * MEBIBYTE):
        hashes, _, offsets = Shingles.of(block["text"], SHINGLE_WORDS)
        sketches = [
            doc_hashes[:SKETCH_HASHES].astype(">u8").tobytes()
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        with_min_hash = block.append_column(
            "family", pa.array(hashes[offsets[:-1]].view(np.int64))
        )
        yield with_min_hash.append_column("sketch", pa.array(sketches))


def _iter_blocks_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, Reading]]:
    for block in iter_blocks(batches, 4 * MEBIBYTE):
        for label in block["toxic"].unique().to_pylist():
            rows = block.filter(pc.equal(block["toxic"], label))
            yield label, rows, Reading.of(rows["text"])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for label, rows, parsed in _iter_blocks_by_label(batches):
        pairs = np.sort(
            parsed.codes.astype(np.int64) * len(rows)
            + np.arange(len(rows)).repeat(parsed.words.counts)
        )
        doc_freqs = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // len(rows))
        yield pa.record_batch(
            {
                "word": parsed.forms,
                "clean": doc_freqs * (1 - label),
                "toxic": doc_freqs * label,
            }
        )


class _Evidence(NamedTuple):
    """Prior log-odds that a word is a term, and the log-likelihood ratio per clean or toxic document containing it."""

    prior: float
    per_clean: float
    per_toxic: float

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "_Evidence":
        """Estimate the parameters from document frequencies, capping the prior at ``EXPECTED_TERMS`` terms."""
        capped_counts = (
            least(label, lit(MAX_EVIDENCE_COUNT)) for label in ("clean", "toxic")
        )
        histogram = (
            vocabulary.groupBy(*capped_counts)
            .agg(count("*"), F.sum("clean"), F.sum("toxic"))
            .collect()
        )
        n_clean, n_toxic, n_words, clean_totals, toxic_totals = (
            np.array(sorted(histogram), float).reshape(-1, 5).T
        )
        max_prior = min(EXPECTED_TERMS / (n_words.sum() + 1), MIN_WEIGHT / 2)
        base_rate = toxic_totals.sum() / max(clean_totals.sum() + toxic_totals.sum(), 1)
        if not 0 < base_rate < TERM_PRECISION:
            return cls(math.log(max_prior), 0.0, 0.0)
        evidence = cls(
            math.log(max_prior),
            math.log((1 - TERM_PRECISION) / (1 - base_rate)),
            math.log(TERM_PRECISION / base_rate),
        )
        n_frequent = n_words * (n_clean + n_toxic > RARE_WORD_DOCUMENTS)
        for _ in range(ESTIMATION_STEPS):
            term_fraction = (
                n_frequent @ _sigmoid(evidence.log_odds(n_clean, n_toxic)) + 1
            ) / (n_frequent.sum() + 1)
            evidence = evidence._replace(prior=math.log(min(term_fraction, max_prior)))
        return evidence

    def log_odds(
        self, n_clean: Column | np.ndarray, n_toxic: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return the posterior log-odds that a word is a term, given its clean and toxic document frequencies."""
        return self.prior + self.per_clean * n_clean + self.per_toxic * n_toxic


def _learn_lexicon(examples: DataFrame, settings: ToxicitySettings) -> Lexicon:
    """Build the lexicon from words that occur in toxic documents far more often than expected by chance."""
    sum_exprs = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    doc_freqs = examples.mapInArrow(
        _count_document_frequencies, "word string, clean long, toxic long"
    )
    vocabulary = stored(doc_freqs.groupBy("word").agg(*sum_exprs))
    evidence = _Evidence.of(vocabulary)
    log_odds = evidence.log_odds(greatest(col("clean") - 1, lit(0)), col("toxic"))
    candidates = vocabulary.where(
        (log_odds > math.log(MIN_WEIGHT)) & (col("toxic") > col("clean"))
    )
    ranked = candidates.where(length("word") <= MAX_TERM_LENGTH).orderBy(
        log_odds.desc(), "word"
    )
    seeds = Reading.of(pa.array([" ".join(settings.seed_terms)])).forms.to_pylist()
    terms = list(dict.fromkeys(seeds + [row.word for row in ranked.collect()]))

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ShardedTrie(terms)
        for block in iter_blocks(batches, 8 * MEBIBYTE, "word"):
            matches = trie.match(block["word"])
            matched_rows = block.take(matches.words).append_column(
                "term", pa.array(matches.terms)
            )
            yield matched_rows.append_column("edits", pa.array(matches.edits))

    matches_df = stored(
        vocabulary.mapInArrow(
            match_terms, "word string, clean long, toxic long, term long, edits long"
        )
    )
    is_rare = col("clean") + col("toxic") <= RARE_WORD_DOCUMENTS
    is_allowlisted = ~is_rare & (col("clean") > col("toxic")) & (col("edits") > 0)
    allowlist = (
        matches_df.where(is_allowlisted)
        .select("word", "clean")
        .distinct()
        .orderBy(desc("clean"), "word")
    )
    match_counts = np.zeros((2, len(terms), len(EDIT_LENGTH_THRESHOLDS) + 1))
    for term, edits, *label_counts in (
        matches_df.where(~is_allowlisted)
        .groupBy("term", "edits")
        .agg(*sum_exprs)
        .collect()
    ):
        match_counts[:, term, edits] = label_counts
    views = (
        np.maximum(match_counts - np.reshape(held_out, (2, 1, 1)), 0)
        for held_out in ((1, 0), (0, 1), (0, 0))
    )
    weights = np.stack(
        [_estimate_term_weights(*view, evidence, len(seeds)) for view in views]
    )
    return Lexicon(terms, weights, [row.word for row in allowlist.collect()])


def _estimate_term_weights(
    n_clean: np.ndarray, n_toxic: np.ndarray, evidence: _Evidence, n_seeds: int
) -> np.ndarray:
    """Return each term's posterior probability times its smoothed toxic-minus-clean margin at each edit distance."""
    posterior = _sigmoid(evidence.log_odds(n_clean[:, :1], n_toxic[:, :1]))
    posterior[:n_seeds] = 1
    margin = (n_toxic - n_clean + 2 * EDIT_DISCOUNT ** np.arange(n_clean.shape[1])) / (
        n_toxic + n_clean + 2
    )
    return np.where(posterior * margin >= MIN_WEIGHT, posterior * margin, 0)


def _extract_training_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    trie = ShardedTrie(lexicon.terms)
    for label, rows, parsed in _iter_blocks_by_label(batches):
        *_, features = parsed.judge(
            lexicon.best_matches(trie, parsed.forms, view=label)[0]
        )
        yield rows.select(["text_hash", "toxic"]).append_column(
            "features", from_matrix(features)
        )


def _fit_logistic_regression(sample: pa.Table) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, clipping the step norm to 1 to avoid overshooting."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    labels = to_numpy(sample["toxic"])
    if len(np.unique(labels)) < 2:
        return coefficients
    design = np.column_stack([np.ones(len(labels)), to_matrix(sample["features"])])
    for _ in range(ESTIMATION_STEPS):
        scores = _sigmoid(design @ coefficients)
        gradient = design.T @ (labels - scores) - PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (design.T * scores * (1 - scores)) @ design + PRIOR_STRENGTH * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.linalg.norm(step))
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
