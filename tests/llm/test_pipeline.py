"""Test that each corpus pipeline stage is applied and clean documents are preserved, using synthetic texts."""

import pytest

import corpus_pipeline
from playrank.llm.schemas import BENCHMARK, DOCUMENTS, TOXICITY_LABELS
from playrank.sources.scratch import materialize
from playrank.sources.tables import create_literal_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    odd_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, write_rows

ITEM = generate_text(901, 30)
PASSAGE = generate_text(902, 60)


def to_document_rows(rows):
    return [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in rows
    ]


def write_input_tables(data_dir, texts=(), labels=(), benchmark_items=()) -> str:
    for table, rows in (
        (DOCUMENTS, to_document_rows(texts)),
        (TOXICITY_LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        write_rows(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def test_removes_injected_bad_content_and_encodes_clean_text_unchanged(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(150)} | {
        150: f"{generate_text(150, 80)} {PASSAGE}",
        151: None,
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 80)} grobnik grobnik"
        for doc_id in range(200, 240)
    }
    injected = {
        300: clean[1],
        301: clean[2] + " more",
        302: f"{generate_text(302, 80)} {ITEM}",
        303: PASSAGE,
        304: "",
    }
    texts = clean | toxic | injected | {305: f"{PASSAGE}\n{generate_text(305, 80)}"}
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in texts if doc_id < 230]
    result_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, texts.items(), labels, [(1, ITEM)])
    )
    assert dict(to_sorted_rows(result_df.select("doc_id", "decoded"))) == clean | {
        151: "",
        305: generate_text(305, 80),
    }


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd rows", "no rows"])
def test_stages_preserve_input_columns(spark, tmp_path, rows):
    docs_df = add_conflicting_columns(
        create_literal_df(spark, to_document_rows(rows), DOCUMENTS.schema)
    )
    data_dir = write_input_tables(tmp_path)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    expected = {
        (doc_id, "again " if doc_id == 11 else text)
        for doc_id, text in rows
        if doc_id not in range(4)
    }
    assert_same_rows(
        docs_df,
        [
            (*row, *["extra"] * len(CONFLICTING_COLUMNS))
            for row in to_document_rows(expected)
        ],
    )
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).count() == len(
        expected
    )
