"""Test that the context-mixing model is normalized and learns, and that the unigram baseline matches reference counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from playrank.functions.hashing import hash_bucket, hash_bucket_numpy
from playrank.functions.vectors import from_compressed
from playrank.llm import bit_mixing, jobs, language_model
from playrank.llm.arrays import from_binary
from playrank.llm.bit_mixing import Levels, Mixer, Predictors, TextScorer
from playrank.llm.language_model import (
    apply_context_model,
    fit_context_model,
    score_documents,
)
from playrank.llm.unigram import unigram_scores
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents,
    odd_rows,
    generate_text,
    run_statement,
    read_stored_rows,
)
from tests.stage_metrics import collect_stage_metrics
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def texts(medium_dir):
    return [
        brute_force.ascii_lower(text)
        for (text,) in read_stored_rows(medium_dir, "documents", "text")
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(language_model, "EVENTS_PER_MIXER", 100_000)
        return collect_model(
            fit_context_model(make_documents(spark, enumerate(texts[100:])))
        )


def collect_model(model):
    """Collect the counts to the driver and return a copy of the model with levels for every context order."""
    counts_table = model.counts.toArrow()
    events = from_binary(counts_table["events"], np.uint64)[0]
    counts = from_binary(counts_table["counts"], np.int64)[0]
    return replace(
        model,
        levels=[
            Levels.of(events, counts, order) for order in bit_mixing.CONTEXT_ORDERS
        ],
    )


def compute_code_lengths(model, texts, mixer=None) -> np.ndarray:
    return TextScorer(Predictors(model.levels), mixer or model.mixer).code_lengths(
        pa.array(texts)
    )


def test_baseline_matches_reference_sql_and_model_beats_zlib_on_held_out_text(
    spark, small_dir
):
    actual = jobs.language_model_scores(spark, small_dir).toArrow()
    expected = run_statement(small_dir, "unigram_scores")
    assert_same_rows(actual.select(expected.column_names), expected)
    held_out_scores = {
        row["doc_id"]: row["score"] for row in actual.to_pylist() if row["held_out"]
    }
    assert held_out_scores.keys() == {
        doc_id
        for doc_id in actual["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    text = "".join(
        text
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
        if doc_id in held_out_scores
    )
    assert -sum(held_out_scores.values()) / math.log10(2) < 8 * len(
        zlib.compress(brute_force.ascii_lower(text).encode(), 9)
    )


def test_next_byte_probabilities_sum_to_one(model):
    events = np.frombuffer(
        b"".join(b"\0\0\0\0 th" + bytes([byte]) for byte in range(256)), np.uint64
    )
    mixed = model.mixer.mix(*Predictors(model.levels).predict(events, counted=False))
    log_odds, _, _ = model.mixer.refine(mixed, np.arange(256))
    signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    probabilities = (1 / (1 + np.exp(-signs * log_odds))).prod(axis=1)
    assert (
        probabilities.sum() == pytest.approx(1) and chr(probabilities.argmax()) == "e"
    )


def test_unseen_contexts_produce_zero_mixer_inputs(model):
    # These bytes are invalid in UTF-8, so they cannot appear in the training data.
    events = (
        np.random.default_rng(0).integers(0xF5, 0xFE, 8_000, np.uint8).view(np.uint64)
    )
    inputs, _ = Predictors(model.levels).predict(events, counted=False)
    assert not inputs.any()


def test_per_context_counts_match_brute_force():
    rows = np.random.default_rng(0).choice(np.uint8([32, 97, 98, 226]), (600, 8))
    events = rows.view(np.uint64).ravel()
    counts = np.arange(1, 301)
    actual = Predictors(
        [Levels.of(events[:300], counts, order) for order in bit_mixing.CONTEXT_ORDERS]
    ).states_of(events)
    for states, order in zip(actual, bit_mixing.CONTEXT_ORDERS):
        bit_strings, prefix_counts = [
            "".join(f"{byte:08b}" for byte in row[-order - 1 :]) for row in rows
        ], Counter()
        for bits, count in zip(bit_strings, counts):
            prefix_counts.update(
                {bits[: 8 * order + position + 1]: count for position in range(8)}
            )
        expected = [
            prefix_counts[bits[: 8 * order + position] + bit]
            for bits in bit_strings
            for position in range(8)
            for bit in "01"
        ]
        assert (
            states.ravel().view(np.uint8)
            == bit_mixing.quantize_counts(np.array(expected))
        ).all()


@pytest.mark.parametrize("table_bits", [14, 23])
def test_sharded_scores_match_local_model(spark, texts, table_bits):
    train_df = make_documents(spark, enumerate(texts[20:60]))
    eval_df = make_documents(spark, enumerate(texts[:30]))
    scored_df = apply_context_model(
        eval_df.select("doc_id", "text"),
        fit_context_model(train_df, table_bits),
        table_bits,
    )
    expected = -math.log10(2) * compute_code_lengths(
        collect_model(fit_context_model(train_df)), texts[:30]
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)


def test_code_length_matches_byte_by_byte_reference(model, texts):
    text = texts[0][:400].encode()
    predictors = Predictors(model.levels)
    weights = np.array([1.0, 0.0])
    gradient = 0
    bits = 0.0
    history = bytes([bit_mixing.PADDING] * 7)
    for position, byte in enumerate(text + bytes([bit_mixing.END]), start=1):
        event = np.frombuffer(history[-7:] + bytes([byte]), np.uint64)
        inputs, gates = predictors.predict(event, counted=False)
        refined, _, _ = model.mixer.refine(
            model.mixer.mix(inputs, gates), np.array([byte])
        )
        log_odds = np.vstack([refined, inputs[0]]) * [
            1 if bit == "1" else -1 for bit in f"{byte:08b}"
        ]
        probabilities = 1 / (1 + np.exp(-weights @ log_odds))
        bits = bits - np.log2(probabilities).sum()
        gradient = gradient + log_odds @ (1 - probabilities)
        history = history + bytes([byte])
        if position % bit_mixing.SEGMENT_BYTES == 0:
            weights = weights + bit_mixing.READING_RATE * gradient
            gradient = 0
    assert compute_code_lengths(model, [texts[1].encode(), text, b""])[
        1
    ] == pytest.approx(bits, rel=1e-4)


def test_mixer_training_and_online_learning_both_reduce_code_length(
    model, texts, monkeypatch
):
    trained_bits = compute_code_lengths(model, texts[:100]).sum()
    assert (
        trained_bits < compute_code_lengths(model, texts[:100], Mixer.untrained()).sum()
    )
    monkeypatch.setattr(bit_mixing, "READING_RATE", 0)
    assert trained_bits < compute_code_lengths(model, texts[:100]).sum()


def test_cache_eviction_does_not_change_code_lengths(model, texts, monkeypatch):
    expected = compute_code_lengths(model, texts[:50])
    for name, size in {
        "REMEMBERED_EVENTS": 4_096,
        "MEMORY_HASH_BITS": 8,
        "SEGMENTS_PER_WAVE": 16,
    }.items():
        monkeypatch.setattr(bit_mixing, name, size)
    assert compute_code_lengths(model, texts[:50]) == pytest.approx(expected)


def test_shuffled_characters_greatly_increase_code_length(model, texts):
    # Synthetic data: real texts with their characters shuffled.
    shuffled = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts[:20]
    ]
    assert (
        compute_code_lengths(model, shuffled)
        > 1.5 * compute_code_lengths(model, texts[:20])
    ).all()


def test_shuffled_words_increase_code_length(model, texts):
    # Synthetic data: real texts with their words shuffled.
    ordered = [text.split() for text in texts[:100]]
    shuffled = [random.Random(0).sample(words, len(words)) for words in ordered]
    assert (
        compute_code_lengths(model, list(map(" ".join, shuffled))).sum()
        > compute_code_lengths(model, list(map(" ".join, ordered))).sum()
    )


def test_context_extends_beyond_last_two_letters_of_previous_word(spark):
    fitted_model = collect_model(
        fit_context_model(
            make_documents(spark, enumerate(["walking home", "singing loud"] * 50))
        )
    )
    seen_bits = compute_code_lengths(fitted_model, ["walking home", "singing loud"])
    swapped_bits = compute_code_lengths(fitted_model, ["walking loud", "singing home"])
    assert swapped_bits.sum() > seen_bits.sum() + 2


def test_excludes_held_out_texts_from_training_and_scores_edge_case_rows(spark):
    def compute_scores(held_out_text: str) -> list[tuple]:
        docs_df = make_documents(spark, [*odd_rows(20_000), (200, held_out_text)])
        return [
            row
            for row in to_sorted_rows(
                score_documents(docs_df, col("doc_id") == 200, table_bits=18)
            )
            if row[0] != 200
        ]

    actual = compute_scores(generate_text(2, 40))
    assert_same_rows(actual, compute_scores("something else"))
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, False, len(brute_force.words(text)) + 1)
        for doc_id, text in odd_rows(20_000)
    )
    assert actual[0][1:] == actual[1][1:] and all(
        -math.inf < row[6] < 0 < row[7] for row in actual
    )


@pytest.mark.parametrize("frequent_words", [0, 3])
def test_unigram_scores_are_independent_of_broadcast_size(spark, frequent_words):
    train_df = make_documents(spark, [(0, "a a a b B c d"), (1, "")])
    eval_df = make_documents(spark, [(0, "A d unseen")]).select(
        col("doc_id").alias("doc"), "text"
    )
    expected = sum(math.log10((count + 0.1) / (9 + 0.1 * 6)) for count in (3, 1, 0, 2))
    assert_same_rows(
        unigram_scores(eval_df, train_df, frequent_words=frequent_words),
        [(0, 4, 3, 9, expected)],
    )


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    (row,) = score_documents(
        make_documents(spark, [(1, "abc")]), lit(True), table_bits=12
    ).collect()
    assert (row.n_known, row.train_tokens, row.bits_per_byte) == (
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(
        make_documents(spark, []), lit(False), table_bits=12
    ).isEmpty()


def test_documents_are_scored_in_bounded_batches(spark, texts, monkeypatch):
    docs_df = make_documents(
        spark, enumerate(text[:500] for text in texts[:100])
    ).select("doc_id", "text")
    batches = []
    fitted_model = fit_context_model(docs_df)
    original_stored = language_model.stored
    monkeypatch.setattr(
        language_model,
        "stored",
        lambda df: batches.append(original_stored(df)) or batches[-1],
    )
    assert apply_context_model(docs_df, fitted_model, table_bits=12).count() == 100
    batch_sizes = [batch_df.count() for batch_df in batches]
    assert sum(batch_sizes) == 100 and max(batch_sizes) < 50


def test_frequent_events_are_not_shuffled_with_every_block(spark, texts):
    # Synthetic data: a few passages repeated many times.
    passages = [text[:600] for text in texts[:20]] * 40
    docs_df = make_documents(spark, enumerate(passages)).select("doc_id", "text")
    fitted_model = fit_context_model(docs_df)
    stages = collect_stage_metrics(
        spark, lambda: apply_context_model(docs_df, fitted_model, table_bits=16)
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2 * sum(
        map(len, passages)
    )


@pytest.mark.parametrize("frequent_events", [0, 500, 100_000])
def test_context_model_scores_are_independent_of_broadcast_size(
    spark, texts, frequent_events
):
    # Synthetic data: two frequent passages with different frequencies.
    train_texts = [texts[0][:300]] * 80 + [texts[1][:900]] * 40 + texts[2:12]
    fitted_model = fit_context_model(
        make_documents(spark, enumerate(train_texts)), 16, frequent_events
    )
    num_broadcast_events = len(
        from_binary(fitted_model.frequent.toArrow()["events"], np.uint64)[0]
    )
    assert min(frequent_events, 1) <= num_broadcast_events <= frequent_events
    eval_texts = [*texts[:20], "", None]
    scored_df = apply_context_model(
        make_documents(spark, enumerate(eval_texts)).select("doc_id", "text"),
        fitted_model,
        17,
    )
    expected = -math.log10(2) * compute_code_lengths(
        collect_model(fitted_model), eval_texts
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("size", [0, 1, 3, 800])
def test_event_index_finds_only_indexed_events(size, monkeypatch):
    monkeypatch.setattr(bit_mixing, "EVENTS_PER_LOOKUP", 300)
    events = np.random.default_rng(0).integers(0, 2**64, 2_000, np.uint64)
    positions = bit_mixing.EventIndex.of(events[:size]).find(events)
    assert positions.tolist() == [*range(size), *[-1] * (len(events) - size)]


def test_mixer_count_scales_with_distinct_events(spark, texts, monkeypatch):
    num_distinct_events = len(bit_mixing.count_events(pa.array(texts[:10]))[0])
    original_combine = language_model.combine_arrays
    mixer_counts = []

    def count_and_combine(mixers_df, *args):
        mixer_counts.append(mixers_df.count())
        return original_combine(mixers_df, *args)

    monkeypatch.setattr(
        language_model, "EVENTS_PER_MIXER", math.ceil(num_distinct_events / 4)
    )
    monkeypatch.setattr(language_model, "combine_arrays", count_and_combine)
    fit_context_model(make_documents(spark, enumerate(texts[:10])))
    assert mixer_counts == [4]


def test_partial_counts_compress_losslessly_to_under_half_size(texts):
    compressed = language_model._count_events_by_shard(pa.array(texts), 7)
    events = from_compressed(compressed["events"], np.uint64)[0]
    counts = from_compressed(compressed["counts"], np.int64)[0]
    assert all(
        map(
            np.array_equal,
            bit_mixing.sum_counts_by_key(events, counts),
            bit_mixing.count_events(pa.array(texts)),
        )
    )
    assert compressed.nbytes < (events.nbytes + counts.nbytes) / 2


def test_numpy_hash_buckets_match_spark(spark):
    bucketed = (
        spark.range(-(2**62), 2**62, 2**55 + 12_345)
        .select("id", hash_bucket(37, "id"))
        .toArrow()
    )
    assert (
        hash_bucket_numpy(37, bucketed["id"].to_numpy()).tolist()
        == bucketed[1].to_pylist()
    )
