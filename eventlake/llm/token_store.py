"""Store a corpus as one compressed sequence of token ids, in files that can be read in parallel.

Texts are range-partitioned by id in a single shuffle. Each task tokenizes its partition one segment
at a time, builds a frequency table per segment, and uses it to encode blocks of whole documents
(see ``rans``). A store is a directory with two Parquet tables:

``blocks``  One row per block: its ``part``, its token ``offset`` within that part, the ids and
            lengths of its documents with their ``checksum``, and its ``frequencies``,
            ``checkpoints`` and ``words``. Parquet dictionary encoding deduplicates frequency tables
            shared between blocks.
``parts``   The start position of each part. Written last, so its presence marks the store as
            complete.

Files are written by Spark's own writer, so any file system works and failed tasks can be retried.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.llm import rans
from eventlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    slice_batches,
)
from eventlake.llm.corpus import ROW_KEY, with_row_key
from eventlake.llm.tokenizing import Vocabulary

BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "checksum": pa.int64(),
        "frequencies": pa.binary(),
        "checkpoints": pa.binary(),
        "words": pa.binary(),
    }
)

# Approximate number of bytes of rANS words decoded per batch.
DECODE_BATCH_BYTES = 8 << 20


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    block_tokens: int = 1 << 16,
    segment_bytes: int = 16 << 20,
) -> TokenStore:
    """Tokenize ``docs`` and write them in ``doc_id`` order to ``path``, which must not hold a store.

    A null or empty text is encoded as just the end id. Null ids sort last, rows with the same id are
    ordered by text hash, and duplicate rows are kept. Texts are never split or truncated: a block or
    segment grows to fit an oversized one. Empty input gives an empty store, and other columns are
    not stored.
    """
    spark = docs.sparkSession
    encoder_cls = vocabulary.encoder_class()
    end_id = vocabulary.end_id
    # Unlike task closures, broadcasts do not ship class definitions, so broadcast a plain string.
    broadcast_definition = spark.sparkContext.broadcast(vocabulary.definition)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_cls(Vocabulary(broadcast_definition.value, end_id))
        tokens_written = 0
        for segment in _rebatch_into_segments(batches, segment_bytes):
            ids, offsets = encoder.encode(segment["text"])
            yield _build_block_batch(
                segment, ids, offsets, tokens_written, block_tokens
            )
            tokens_written += len(ids)

    sort_keys = [asc_nulls_last(name) for name in ROW_KEY]
    partitioned_df = (
        with_row_key(docs).select(*ROW_KEY, "text").repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "part", spark_partition_id()
    )
    blocks = sorted_df.drop("text_hash").mapInArrow(
        encode_partition, from_arrow_schema(BLOCK_SCHEMA)
    )
    blocks.write.parquet(f"{path}/blocks", compression="none")

    store = TokenStore(spark, path)
    part_sizes = store.blocks().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )
    return store


class TokenStore:
    """Reader for a store created by ``write_tokens``. Corrupt data raises ``rans.CorruptBlock``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.folder = spark, path

    def blocks(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(
            f"{self.folder}/blocks"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and token ``ids``.

        If ``packed``, ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
        """

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, rows in _group_by_frequency_table(batches):
                for row, ids in zip(
                    rows, rans.decode([_row_to_block(row) for row in rows], table)
                ):
                    offsets = lengths_to_offsets(row["lengths"])
                    columns = {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": (
                            _pack_ids(ids, offsets)
                            if packed
                            else _to_list_array(ids, offsets)
                        ),
                    }
                    yield pa.record_batch(columns)

        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
        return self._placed().mapInArrow(decode_documents, schema)

    def between(self, start: int, end: int) -> DataFrame:
        """Return the token ids at positions ``[start, end)``, as one ``start, ids`` row per block.

        Only spans that overlap the range are decoded, each from its own checkpoint.
        """

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, rows in _group_by_frequency_table(batches):
                first_spans = [
                    max(start - row["start"], 0) // rans.SYMBOLS_PER_SPAN
                    for row in rows
                ]
                sliced_blocks = [
                    _row_to_block(row).spans(
                        first_span, -((row["start"] - end) // rans.SYMBOLS_PER_SPAN)
                    )
                    for row, first_span in zip(rows, first_spans)
                ]
                for row, first_span, ids in zip(
                    rows, first_spans, rans.decode(sliced_blocks, table)
                ):
                    span_start = row["start"] + first_span * rans.SYMBOLS_PER_SPAN
                    ids = ids[max(start - span_start, 0) : end - span_start]
                    list_array = _to_list_array(ids, np.array([0, len(ids)]))
                    yield pa.record_batch(
                        {"start": [max(start, span_start)], "ids": list_array}
                    )

        block_end = col("start") + col("n_tokens")
        overlaps_range = greatest("start", lit(start)) < least(block_end, lit(end))
        return (
            self._placed()
            .where(overlaps_range)
            .mapInArrow(decode_range, "start bigint, ids array<int>")
        )

    def _placed(self) -> DataFrame:
        """Return blocks with their global ``start``. The broadcast table has one row per write task."""
        reader = self.spark.read.schema("part int, part_start bigint")
        blocks = self.blocks().join(
            broadcast(reader.parquet(f"{self.folder}/parts")), "part"
        )
        return blocks.withColumn("start", col("part_start") + col("offset"))


def _rebatch_into_segments(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``, regardless of the input batch sizes."""
    buffer, n_bytes = [], 0
    for chunk in slice_batches(batches, "text", max(target_bytes // 8, 1)):
        buffer.append(chunk)
        n_bytes += chunk.nbytes
        if n_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_block_batch(
    segment: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    base_offset: int,
    block_tokens: int,
) -> pa.RecordBatch:
    table = rans.FrequencyTable.of(ids)
    block_bounds = find_run_offsets(offsets[:-1] // block_tokens)
    encoded_blocks = rans.encode(np.split(ids, offsets[block_bounds[1:-1]]), table)
    shared_fields = {
        "part": segment["part"][0].as_py(),
        "frequencies": table.to_bytes(),
    }
    rows = [
        {
            "offset": base_offset + int(offsets[start]),
            "n_tokens": block.n_symbols,
            "doc_ids": segment["doc_id"][start:end].to_pylist(),
            "lengths": np.diff(offsets[start : end + 1]).tolist(),
            "checkpoints": block.checkpoints.tobytes(),
            "words": block.words.tobytes(),
            **shared_fields,
        }
        for start, end, block in zip(block_bounds, block_bounds[1:], encoded_blocks)
    ]
    return pa.RecordBatch.from_pylist(
        [row | {"checksum": _metadata_checksum(row)} for row in rows], BLOCK_SCHEMA
    )


def _metadata_checksum(row: dict) -> int:
    """Checksum what the span checksums do not cover: document ids, positions and checkpoints."""
    metadata = [
        row[name] for name in ("part", "offset", "n_tokens", "doc_ids", "lengths")
    ]
    return zlib.crc32(repr(metadata).encode() + row["checkpoints"])


def _group_by_frequency_table(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[rans.FrequencyTable, list[dict]]]:
    for batch in slice_batches(batches, "words", DECODE_BATCH_BYTES):
        for table_bytes, rows in groupby(
            batch.to_pylist(), lambda row: row["frequencies"]
        ):
            yield rans.FrequencyTable.from_bytes(table_bytes), list(rows)


def _row_to_block(row: dict) -> rans.EncodedBlock:
    if (
        _metadata_checksum(row) != row["checksum"]
        or len(row["words"]) % rans.WORD_DTYPE.itemsize
    ):
        raise rans.CorruptBlock(
            f"The block at {row['offset']} of part {row['part']} is damaged"
        )
    checkpoints = np.frombuffer(row["checkpoints"], rans.CHECKPOINT_DTYPE)
    return rans.EncodedBlock(
        row["n_tokens"], checkpoints, np.frombuffer(row["words"], rans.WORD_DTYPE)
    )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids, offsets * rans.WORD_DTYPE.itemsize)


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
