"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

SentencePiece replaces whitespace with a marker. If no piece contains a marker after a non-marker character, no piece
can span two marker-prefixed words, or *chunks*. Each distinct chunk in the corpus can then be tokenized once, and the
token ids of a text are the concatenated ids of its chunks.

The lookup table has two parts. A bounded number of frequent chunks is broadcast, so hot keys are never shuffled. The
remaining rare chunks are repartitioned by chunk, tokenized, and joined back by document and position.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array, struct
from sentencepiece import SentencePieceProcessor

from playrank.functions.vectors import (
    contiguous,
    to_list_array,
    to_numpy,
    rebatch_by_key,
)
from playrank.llm.arrays import (
    MEBIBYTE,
    iter_blocks,
    from_binary,
    lengths_to_offsets,
    segment_sums,
    to_binary,
)
from playrank.llm.corpus import Corpus, field_ddl, limit_arrow_batches, stored
from playrank.llm.vocabulary import TermIndex, count_terms, find_frequency_cutoff
from playrank.settings import get_task_count
from playrank.sources import scratch

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    frequent_chunks: int = 2**20,
    and_decode: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the SentencePiece token ``ids`` for each input row, without BOS and EOS ids.

    ``model_file`` is read on the driver and defaults to a model in ``TOKENIZER_DIR``. Models whose pieces can span a
    space marker are rejected. ``frequent_chunks`` does not affect the result. ``and_decode`` adds the same column as
    ``decode_pieces`` without needing a second Python worker per task.

    Null and empty texts produce no token ids, and long texts are never truncated. Each row is encoded from its own
    text, even if its ``doc_id`` is null or duplicated. Empty input returns no rows. Other columns are ignored.
    """
    model = _load(docs.sparkSession, model_file)
    corpus = Corpus.of(docs)
    _get_segmenter(model).require_separable_chunks()
    spark = docs.sparkSession
    doc_ddl = field_ddl(corpus.texts, "doc")
    index, frequent_ids = map(
        spark.sparkContext.broadcast,
        _build_frequent_table(corpus.texts, model, frequent_chunks),
    )

    # Scan the texts twice so the rare-chunk shuffle files are released before the packed indexes need the disk space.
    def map_chunks(map_func: Callable, columns_ddl: str) -> DataFrame:
        return corpus.texts.mapInArrow(
            lambda batches: map_func(_lookup_chunks(batches, model, index)),
            f"{doc_ddl}, {columns_ddl}",
        )

    rare_chunks = _with_token_ids(
        map_chunks(_extract_rare_chunks, "position int, chunk string"), model
    ).drop("chunk")
    ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"].alias(
        "rare_ids"
    )
    rare_ids_by_doc = stored(
        rare_chunks.repartition(get_task_count(spark), "doc")
        .groupBy("doc")
        .agg(ordered_ids)
    )
    packed_indexes = map_chunks(_pack_chunk_indexes, "outline binary").repartition(
        get_task_count(spark), "doc"
    )
    joined = packed_indexes.join(rare_ids_by_doc.hint("merge"), "doc", "left")

    def build_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _get_segmenter(model)
        for block in _assemble_token_ids(
            batches, frequent_ids.value, segmenter.id_type
        ):
            yield (
                block.append_column("decoded", segmenter.decode(block["ids"]))
                if and_decode
                else block
            )

    return corpus.per_row(
        joined.mapInArrow(
            build_output, f"{doc_ddl}, ids array<int>" + ", decoded string" * and_decode
        )
    )


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column with the text that SentencePiece decodes from ``ids``.

    Null and empty arrays decode to an empty string. An array containing a null or an out-of-vocabulary id decodes to
    null. Rows are processed independently and keep all their columns.
    """
    model = _load(encoded.sparkSession, model_file)
    df = encoded.withColumn("decoded", lit(None).cast("string"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _get_segmenter(model)
        for block in iter_blocks(batches, MEBIBYTE, "ids"):
            yield block.set_column(
                block.schema.get_field_index("decoded"),
                "decoded",
                segmenter.decode(block["ids"]),
            )

    return df.mapInArrow(decode, df.schema)


def _load(spark: SparkSession, model_file: str | None) -> Broadcast:
    path = (
        Path(model_file)
        if model_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    limit_arrow_batches(spark)
    return spark.sparkContext.broadcast({"file": path.read_bytes()})


def _get_segmenter(model: Broadcast) -> "_Segmenter":
    """Return the cached segmenter. Workers reuse broadcast values across tasks, so each parses the model only once."""
    if "segmenter" not in model.value:
        model.value["segmenter"] = _Segmenter(model.value["file"])
    return model.value["segmenter"]


def _build_frequent_table(
    texts: DataFrame, model: Broadcast, max_chunks: int
) -> tuple[tuple, pa.Array]:
    """Return the index and token ids of up to ``max_chunks`` chunks, most frequent first to keep row indexes small."""
    with scratch.temporary(texts.sparkSession):
        counts = count_terms(
            texts, lambda block: _split_chunks(_get_segmenter(model).marked(block))[0]
        )
        frequent = counts.where(
            col("count") > find_frequency_cutoff(counts, max_chunks)
        ).withColumnRenamed("term", "chunk")
        table = (
            stored(_with_token_ids(frequent, model))
            .orderBy(desc("count"), "chunk")
            .drop("count")
            .toArrow()
        )
    return tuple(TermIndex.of(table["chunk"])), contiguous(table["ids"])


def _split_chunks(normalized_texts: Iterable[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks (a run of markers plus the following word). Return the chunks and per-text offsets."""
    data, offsets = from_binary(pa.array(normalized_texts, pa.binary()))
    is_start = data == ord(" ")
    is_start[1:] &= data[:-1] != ord(" ")
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    return to_binary(data, np.append(starts, len(data))).view(
        pa.string()
    ), np.searchsorted(starts, offsets)


def _lookup_chunks(
    batches: Iterator[pa.RecordBatch], model: Broadcast, index: Broadcast
) -> Iterator[tuple]:
    """Yield each block's documents, chunks, per-document offsets and frequent-table indexes (-1 for rare chunks)."""
    for block in iter_blocks(batches, MEBIBYTE):
        chunks, offsets = _split_chunks(_get_segmenter(model).marked(block["text"]))
        yield block["doc"], chunks, offsets, TermIndex(*index.value).find(chunks)


def _extract_rare_chunks(looked_up: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Yield the chunks missing from the frequent table, each with its ``position`` in its document."""
    for docs, chunks, offsets, table_indexes in looked_up:
        rare_indexes = np.flatnonzero(table_indexes < 0)
        doc_indexes = np.searchsorted(offsets, rare_indexes, "right") - 1
        positions = (rare_indexes - offsets[doc_indexes]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc": docs.take(doc_indexes),
                "position": positions,
                "chunk": chunks.take(rare_indexes),
            }
        )


def _pack_chunk_indexes(looked_up: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Compress each text's frequent-table indexes. Split into byte planes, they compress to half what the text does."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for docs, _, offsets, table_indexes in looked_up:
        planes = (
            indexes.view(np.uint8).reshape(-1, 4).T.tobytes()
            for indexes in np.split(table_indexes + 1, offsets[1:-1])
        )
        yield pa.record_batch(
            {"doc": docs, "outline": pa.array(map(compress, planes), pa.binary())}
        )


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], frequent_ids: pa.Array, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Resolve packed chunk indexes to token ids, using ``frequent_ids`` and the joined ``rare_ids`` column."""
    decompress = zstandard.ZstdDecompressor().decompress
    for block in iter_blocks(batches, MEBIBYTE // 2, "outline"):
        planes = [
            np.frombuffer(decompress(packed), np.uint8).reshape(4, -1)
            for packed in block["outline"].to_pylist()
        ]
        table_indexes = np.hstack(planes).T.ravel().view(np.int32) - 1
        rare_ids = block["rare_ids"].flatten()
        table_indexes[table_indexes < 0] = len(frequent_ids) + np.arange(len(rare_ids))
        ids, offsets = from_binary(
            pa.concat_arrays([frequent_ids, rare_ids]).take(table_indexes), id_type
        )
        counts = np.diff(
            offsets[lengths_to_offsets([doc_planes.shape[1] for doc_planes in planes])]
        )
        yield pa.record_batch(
            {"doc": block["doc"], "ids": to_list_array(ids.astype(np.int32), counts)}
        )


def _with_token_ids(df: DataFrame, model: Broadcast) -> DataFrame:
    """Add the packed token ``ids`` for the ``chunk`` column, tokenizing each distinct chunk once."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _get_segmenter(model)
        for table in rebatch_by_key(batches, "chunk"):
            chunks = contiguous(table["chunk"]).dictionary_encode()
            yield from table.append_column(
                "ids", segmenter.segment(chunks.dictionary).take(chunks.indices)
            ).to_batches()

    partitioned = df.repartition(
        get_task_count(df.sparkSession), "chunk"
    ).sortWithinPartitions("chunk")
    return partitioned.mapInArrow(tokenize, df.withColumn("ids", lit(b"")).schema)


class _Segmenter:
    """SentencePiece model wrapper for use in tasks. Chunks are normalised text with markers replaced by spaces."""

    def __init__(self, model_proto: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self.id_type = np.min_scalar_type(self._processor.get_piece_size())

    def require_separable_chunks(self) -> None:
        """Raise ``ValueError`` unless the model prefixes every text with a marker and no piece can span one."""
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        spans_marker = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        )
        if (
            spans_marker
            or self._processor.normalize("a b") != f"{SPACE_MARKER}a{SPACE_MARKER}b"
        ):
            raise ValueError(
                "This model does not start a new piece at every word, so it cannot encode word by word."
            )

    def marked(self, texts: pa.Array) -> Iterator[bytes]:
        """Apply the model's normalisation to each text and replace the markers with spaces."""
        normalized = map(self._processor.normalize, texts.cast(pa.binary()).to_pylist())
        return (text.replace(SPACE_MARKER.encode(), b" ") for text in normalized)

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's packed token ids. The first marker is stripped because SentencePiece prepends its own."""
        ids = self._processor.encode(
            [chunk[1:] for chunk in chunks.to_pylist()], num_threads=1
        )
        marker_ids = [self._processor.piece_to_id(SPACE_MARKER)]
        id_lists = pa.array(
            [chunk_ids or marker_ids for chunk_ids in ids],
            pa.list_(pa.from_numpy_dtype(self.id_type)),
        )
        return to_binary(to_numpy(id_lists.values), to_numpy(id_lists.offsets))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each array of token ids to text, or to null if it contains an invalid id."""
        ids = to_numpy(encoded.flatten().fill_null(-1))
        offsets = lengths_to_offsets(
            to_numpy(pc.list_value_length(encoded).fill_null(0))
        )
        invalid_counts = segment_sums(
            (ids < 0) | (ids >= self._processor.get_piece_size()), offsets
        )
        rows = zip(np.split(ids.astype(np.int32), offsets[1:-1]), invalid_counts)
        texts = (
            None if n_invalid else self._processor.decode(tokens) if len(tokens) else ""
            for tokens, n_invalid in rows
        )
        return pa.array(texts, pa.string())
