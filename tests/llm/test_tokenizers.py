"""Test SentencePiece ids against the library, and token attribution against a character-level reference."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from playrank.llm import jobs, sentence_pieces
from playrank.llm.sentence_pieces import decode_pieces, encode_pieces
from playrank.llm.token_counts import (
    ALLOCATION_RULES,
    ByteVocabulary,
    count_tokens_by_section,
    concat_fields,
    sentence_sections,
)
from playrank.sources.tables import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    digest,
    make_documents,
    odd_rows,
    read_stored_rows,
)
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, sections array<struct<name: string, length: int>>"
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def encoding():
    vocabulary = ByteVocabulary()
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )


@pytest.mark.parametrize("frequent_chunks", [0, 50, 10**6])
def test_ids_and_decoded_texts_match_sentencepiece(spark, library, frequent_chunks):
    rng = random.Random(1)
    fragments = [" ", " ", " " * 17, "▁", "\n", "\r", "the", "ing", "{", "é", "🙂", "7"]
    rows = odd_rows() + [
        (200 + doc_id, "".join(rng.choices(fragments, k=doc_id % 30)))
        for doc_id in range(300)
    ]
    result_df = decode_pieces(
        encode_pieces(make_documents(spark, rows), frequent_chunks=frequent_chunks)
    )
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        result_df, [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    )


def test_round_trip_job_digests_match_sentencepiece(spark, library, small_dir):
    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert_same_rows(jobs.piece_round_trip(spark, small_dir), expected)


def test_invalid_ids_decode_to_null(spark, library):
    id_arrays = [
        None,
        [],
        [1, 272, 2],
        [272, None],
        [-1],
        [32_000],
        [library.piece_to_id("<0xE2>")],
    ]
    result_df = decode_pieces(
        create_literal_df(
            spark, [(ids, 0) for ids in id_arrays], "ids array<int>, decoded int"
        )
    )
    assert_same_rows(
        result_df, list(zip(id_arrays, ["", "", "the", None, None, None, "�"]))
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, model_file, tmp_path
):
    # Synthetic model: the real model with one piece's word boundary marker moved to the end.
    (tmp_path / "model").write_bytes(
        model_file.read_bytes().replace("▁because".encode(), "because▁".encode())
    )
    with pytest.raises(ValueError, match="word by word"):
        encode_pieces(make_documents(spark, []), str(tmp_path / "model"))


def attributed(
    encoding, text: str, section_lengths: list[int], rule: str
) -> tuple[Counter, Counter]:
    char_to_section = [
        section
        for section, length in enumerate([*section_lengths, len(text)])
        for _ in range(length)
    ]
    byte_to_char = [
        position for position, character in enumerate(text) for _ in character.encode()
    ]
    token_counts, crossing_counts, start = Counter(), Counter(), 0
    for token_bytes in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        overlaps = Counter(
            char_to_section[position]
            for position in sorted(set(byte_to_char[start : start + len(token_bytes)]))
        )
        start += len(token_bytes)
        crossing_counts.update(overlaps.keys() if len(overlaps) > 1 else ())
        if rule == "proportional":
            token_counts.update(
                {
                    section: overlap / overlaps.total()
                    for section, overlap in overlaps.items()
                }
            )
        else:
            token_counts[
                min(overlaps) if rule == "first" else max(overlaps, key=overlaps.get)
            ] += 1
    return token_counts, crossing_counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_crossing_section_boundaries_follow_allocation_rule(
    spark, encoding, rule
):
    rng, rows, expected = random.Random(2), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS[1:], *["internationalisation of unbelievable things"] * 30]
    ):
        section_lengths = [rng.randrange(5) for _ in range(rng.randrange(14))]
        rows.append(
            (
                doc_id,
                text,
                [{"name": "part", "length": length} for length in section_lengths],
            )
        )
        token_counts, crossing_counts = attributed(
            encoding, text, section_lengths, rule
        )
        sections = range(
            max(1, len(section_lengths) + (sum(section_lengths) < len(text)))
        )
        expected += [
            (
                doc_id,
                n,
                float(token_counts[n]),
                crossing_counts[n],
                len(encoding.encode_ordinary(text)),
            )
            for n in sections
        ]
    result_df = count_tokens_by_section(
        create_literal_df(spark, rows, SECTIONED_DOCUMENT_SCHEMA), col("sections"), rule
    )
    assert_same_rows(result_df.drop("section", "start", "end"), expected)


def test_edge_case_sentence_token_counts_sum_to_total_without_shuffle(spark, encoding):
    result_df = count_tokens_by_section(
        make_documents(spark, odd_rows()), sentence_sections()
    )
    expected = Counter()
    for doc_id, text in odd_rows():
        expected[doc_id] += len(encoding.encode_ordinary(text or ""))
    assert dict(to_sorted_rows(result_df.groupBy("doc_id").sum("n_tokens"))) == dict(
        expected
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_fields_and_sentences_become_sections(spark):
    row = (1, "Hello world", None, "It works. It does!")
    docs_df = create_literal_df(
        spark, [row], "doc_id int, a string, b string, c string"
    )
    text, fields = concat_fields(["a", "b", "c"])
    result_df = count_tokens_by_section(docs_df.withColumn("text", text), fields).drop(
        "doc_id", "section_no"
    )
    assert to_sorted_rows(result_df) == [
        ("a", 0, 12, 3, 0, 10),
        ("b", 12, 13, 1, 0, 10),
        ("c", 13, 31, 6, 0, 10),
    ]
    result_df = count_tokens_by_section(
        docs_df.withColumnRenamed("c", "text"), sentence_sections(), "first"
    )
    assert to_sorted_rows(
        result_df.select("start", "end", "n_tokens", "n_crossing")
    ) == [(0, 10, 4, 1), (10, 18, 2, 1)]


def test_handles_missing_sections_and_long_whitespace_runs(spark):
    rows = [
        (1, "a" + " " * 1_100_000 + "b", None),
        (2, "a b", [None, {"name": "x", "length": -3}]),
    ]
    result_df = count_tokens_by_section(
        create_literal_df(spark, rows, SECTIONED_DOCUMENT_SCHEMA), col("sections")
    )
    expected = [
        (1, 0, None, 1_100_001),
        (2, 0, None, 0),
        (2, 1, "x", 0),
        (2, 2, None, 2),
    ]
    assert (
        to_sorted_rows(result_df.select("doc_id", "section_no", "section", "n_tokens"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(make_documents(spark, []))).isEmpty()
    assert count_tokens_by_section(
        make_documents(spark, []), sentence_sections()
    ).isEmpty()
