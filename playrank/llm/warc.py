"""Build, write and read web archive records (WARC 1.1, ISO 28500).

A record is a row with two binary columns. ``header`` holds the exact bytes preceding the payload: the WARC fields and,
for an HTTP message, its status line and headers. ``payload`` holds the rest of the record's content block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    translate,
    when,
)

from playrank.llm.arrays import MEBIBYTE
from playrank.llm.corpus import let, stored
from playrank.operators.skew import adaptive_skew_join, broadcast_or_salted_join

LINE_END = "\r\n"
RECORD_END = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
GZIP_MAGIC = b"\x1f\x8b"
# Base32 alphabets used by Spark and by RFC 4648, respectively.
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_records(
    pages: DataFrame, captured_at: datetime = UNKNOWN_TIME, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``), with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The first page by ID, then URL, becomes a
    response record. The rest become revisit records, which reference it and have no payload.

    Null HTML is treated as empty, and pages are never truncated. A null ID sorts first and is omitted from the header.
    A null URL becomes "about:blank", and whitespace in URLs is percent-encoded. Duplicate rows produce identical
    records, and empty input produces no records. Other columns are ignored.
    """
    url = coalesce("url", lit("about:blank"))
    for char in "\r\n\t ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(struct("page_id", url.alias("url")).alias("page"), payload)
    captures = captures.withColumn("digest", sha2("payload", 256))

    by_digest = captures.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    is_revisit = coalesce(col("page") != col("original"), lit(False))
    return broadcast_or_salted_join(
        captures, stored(originals), ["digest"], "left"
    ).select(
        _build_header(is_revisit, captured_at).cast("binary").alias("header"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Extract each record's metadata and verify its payload digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url`` and
    ``verified``. Size and digest are computed from the payload. A revisit uses the payload of the record it references,
    and both are null if that record is missing. ``verified`` is true if the digest matches the one in the header.
    """
    metadata = stored(
        records.select(
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
            header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Payload-Digest").alias("declared"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1_base32("payload").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_info = struct("payload_bytes", "payload_digest", "page_id")
    payload_records = metadata.where(~is_revisit & col("record_id").isNotNull())
    originals = payload_records.groupBy("record_id").agg(
        F.min(payload_info).alias("held")
    )
    revisits = metadata.where(is_revisit).withColumn("record_id", col("original_id"))
    resolved = adaptive_skew_join(revisits, originals, ["record_id"], "left")
    return resolved.unionByName(
        metadata.where(~is_revisit).withColumn("held", payload_info)
    ).select(
        "page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "record_type",
        when(is_revisit, col("held.page_id")).alias("refers_to"),
        "url",
        (col("declared") == concat(lit("sha1:"), "held.payload_digest"))
        .eqNullSafe(True)
        .alias("verified"),
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if absent. HTTP headers are not searched."""
    warc_header = substring_index(col("header").cast("string"), RECORD_END, 1)
    return get(
        regexp_extract_all(
            warc_header, lit(rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def sha1_base32(data: Column | str) -> Column:
    """Return the Base32 SHA-1 digest used in WARC files. Every ten hex digits map to eight Base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(digest.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 40, 10)
            )
        )

    return translate(let(sha1(data), hex_to_base32), *BASE32_DIGITS)


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write gzipped WARC files to a new directory at ``path``.

    Uses Spark's text writer, which preserves bytes and commits each task's files only once. Files are named
    ``part-*.txt.gz`` and are compressed per file rather than per record.
    """
    lines = records.select(concat("header", "payload").cast("string"))
    writer = lines.write.option("maxRecordsPerFile", records_per_file).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(path, compression="gzip", lineSep=RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all WARC files at ``path``, whether uncompressed, gzipped per file or gzipped per record.

    Each task loads a raw file into memory and decompresses it incrementally. A corrupt or truncated file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_path, content in (
            row for batch in batches for row in zip(batch["path"], batch["content"])
        ):
            stream = pa.BufferReader(content.as_buffer())
            is_gzipped = stream.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
            for header, payload in _parse_records(
                gzip.open(stream) if is_gzipped else io.BufferedReader(stream),
                file_path.as_py(),
            ):
                buffer.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= 4 * MEBIBYTE:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "header binary, payload binary")


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) pairs. Records are split by Content-Length, so payloads may contain WARC-like content."""
    for version_line in filter(bytes.strip, stream):
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not version_line.startswith(b"WARC/")
            or not length_match
            or len(block) < int(length_match[1])
        ):
            raise ValueError(
                f"{file_path} has a damaged record that begins with {warc_header[:100]!r}"
            )
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", warc_header)
        blank_line = re.search(rb"\r?\n\r?\n", block) if is_http else None
        payload_start = blank_line.end() if blank_line else 0
        yield warc_header + block[:payload_start], block[payload_start:]


def _build_header(is_revisit: Column, captured_at: datetime) -> Column:
    def format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
        field_lines = (
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        )
        return concat_ws(LINE_END, lit(start_line), *field_lines, lit(LINE_END))

    def build_record_id(page_col: str) -> Column:
        """Derive a deterministic UUID from the content, so task retries write the same ID."""
        hex_digest = sha2(
            concat_ws(" ", f"{page_col}.page_id", f"{page_col}.url", "digest"), 256
        )
        return regexp_replace(
            hex_digest,
            "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
            "<urn:uuid:$1-$2-8$3-8$4-$5>",
        )

    payload_bytes = length("payload")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": col("page.url"),
        "WARC-Page-ID": col("page.page_id"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32("payload")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_bytes),
    }
    return concat(format_header("WARC/1.1", fields), http_header)
