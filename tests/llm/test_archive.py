"""Test lossless round trips through WARC files and the content-addressed store, using synthetic pages and records."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from playrank.llm import archive, jobs, warc
from playrank.llm.schemas import PAGES
from playrank.sources.tables import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows

RECORD_SCHEMA = "header binary, payload binary"


def make_record(
    payload: bytes, http_header: bytes = b"", note: bytes = b"x"
) -> tuple[bytes, bytes]:
    content_type = b"application/http" if http_header else b"text/plain"
    content_length = len(http_header + payload)
    warc_header = (
        b"WARC/1.0\r\nNote:  %s\r\ncontent-type: %s\r\ncontent-length:%d\r\n\r\n"
        % (note, content_type, content_length)
    )
    return warc_header + http_header, payload


def serialize_records(records) -> bytes:
    return b"".join(header + payload + b"\r\n\r\n" for header, payload in records)


def run_archive_job(spark, rows, data_dir):
    add_conflicting_columns(create_literal_df(spark, rows, PAGES.schema)).write.parquet(
        str(data_dir / "pages.parquet")
    )
    return jobs.archive_pages(spark, str(data_dir), str(data_dir / "out"))


def test_duplicate_pages_become_revisits_of_first_occurrence(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        serialize_records([make_record(b"inner")]).decode(),
        "é" * 3_000_000,
        *["same"] * 500,
    ]
    rows = [
        (page_id, None if page_id % 2 else "http://a.example/ \r\nWARC-Type: x", html)
        for page_id, html in enumerate(texts)
    ]
    rows += [rows[4], (None, "", "no id")]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference, True))
    assert_same_rows(
        run_archive_job(spark, reversed(rows), tmp_path).drop("url"), expected
    )
    assert spark.read.parquet(
        str(tmp_path / "out/store/payloads.parquet")
    ).count() == len(first_id_by_payload)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    rows = [
        (page_id, "u", html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = create_literal_df(spark, rows, PAGES.schema)
    result_df = warc.describe_records(
        warc.build_page_records(pages_df, min_revisit_bytes=3)
    ).select("page_id", "refers_to")
    assert to_sorted_rows(result_df) == [(0, None), (1, None), (2, None), (3, 2)]


def test_external_warc_files_round_trip_through_store(spark, tmp_path):
    payload = bytes(range(256)) * 3 + b"\r\n\r\n"
    http_header = b"HTTP/1.0 200 OK\nContent-Length: 1\n\n"
    records = [
        make_record(payload, http_header),
        make_record(payload, note=b"\xff\r\n folded"),
        make_record(b""),
        make_record(b"", http_header),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(serialize_records(records))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(gzip.compress(serialize_records([record])) for record in records)
    )
    archive.store_records(
        warc.read_warc(spark, str(tmp_path / "in")), str(tmp_path / "store")
    )
    assert spark.read.parquet(str(tmp_path / "store/payloads.parquet")).count() == 2

    warc.write_warc(
        archive.restore_records(spark, str(tmp_path / "store")),
        str(tmp_path / "out"),
        records_per_file=1,
    )
    written = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    ]
    assert sorted(filter(None, written)) == sorted(
        serialize_records([record]) for record in records * 2
    )


def test_restore_raises_on_corrupt_payload(spark, tmp_path):
    archive.store_records(
        create_literal_df(spark, [make_record(b"true"), (None, None)], RECORD_SCHEMA),
        str(tmp_path / "good"),
    )
    assert_same_rows(
        archive.restore_records(spark, str(tmp_path / "good")),
        [make_record(b"true"), (b"", b"")],
    )
    for table in ("headers.parquet", "payloads.parquet"):
        corrupt_df = spark.read.parquet(str(tmp_path / "good" / table)).withColumn(
            "payload", lit(b"false")
        )
        corrupt_df.write.parquet(str(tmp_path / "bad" / table))
    with pytest.raises(PySparkException, match="no intact payload"):
        archive.restore_records(spark, str(tmp_path / "bad")).collect()


@pytest.mark.parametrize(
    "content", [serialize_records([make_record(b"cut short")])[:-8], b"not an archive"]
)
def test_read_warc_raises_on_corrupt_file(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="damaged record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_archive_job_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert run_archive_job(spark, [], tmp_path).isEmpty()
    with pytest.raises(PySparkException, match="already exists"):
        jobs.archive_pages(spark, str(tmp_path), str(tmp_path / "out"))
