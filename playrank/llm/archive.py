"""A content-addressed store for web archive records that deduplicates payloads and preserves every header exactly.

Crawls often fetch identical payloads with different headers. The store has two Parquet tables: ``payloads``, keyed by
SHA-256 digest, and ``headers``, which references each payload by digest. Joining on the digest restores the records.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    first,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from playrank.llm.corpus import sparing_disk
from playrank.operators.skew import adaptive_skew_join

TABLE_SCHEMAS = {
    "payloads": "digest binary, payload binary",
    "headers": "digest binary, header binary",
}


def store_records(records: DataFrame, path: str) -> None:
    """Write ``header`` and ``payload`` records to a new store at ``path``. The store must not already exist.

    The job fails if payloads with the same digest differ in length or checksum. Map-side aggregation deduplicates
    payloads, so even one that appears in a third of all records is shuffled only once per task. Null headers and
    payloads are stored as empty bytes, duplicate records are preserved, and empty input creates an empty store. Other
    columns are ignored.
    """
    non_null = records.select(
        *(coalesce(name, lit(b"")).alias(name) for name in ("header", "payload"))
    )
    with_digest = non_null.withColumn("digest", _payload_digest("payload"))
    fingerprint = struct(length("payload"), crc32("payload"))
    payload = when(
        F.min(fingerprint) == F.max(fingerprint), first("payload")
    ).otherwise(_raise_digest_error("Different payloads share"))
    with sparing_disk(records.sparkSession):
        with_digest.groupBy("digest").agg(payload.alias("payload")).write.parquet(
            _table_path(path, "payloads")
        )
        with_digest.select("digest", "header").write.parquet(
            _table_path(path, "headers")
        )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Restore the records byte for byte. The job fails if a payload is missing or does not match its digest."""
    payloads, headers = (
        spark.read.schema(schema).parquet(_table_path(path, name))
        for name, schema in TABLE_SCHEMAS.items()
    )
    verified_payload = when(_payload_digest("payload") == col("digest"), col("payload"))
    payload = verified_payload.otherwise(
        _raise_digest_error("The store has no intact payload for")
    )
    return adaptive_skew_join(headers, payloads, ["digest"], "left").select(
        "header", payload.alias("payload")
    )


def _table_path(path: str, name: str) -> str:
    return posixpath.join(path, f"{name}.parquet")


def _payload_digest(payload: str) -> Column:
    return unhex(sha2(payload, 256))


def _raise_digest_error(message_prefix: str) -> Column:
    return raise_error(concat(lit(f"{message_prefix} the digest "), F.hex("digest")))
