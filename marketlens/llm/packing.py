"""Packing documents into training sequences by the sum-of-squares rule.

Documents longer than a sequence are cut into full pieces and a rest. The other pieces are placed from
the longest to the shortest: each goes to the open sequence whose choice leaves the smallest sum of
squared counts of open sequences per residual gap, which keeps many different gaps at hand. A new
sequence is opened only when the piece fits nowhere.

Pieces are dealt at random into groups of a bounded expected size that are packed side by side, so no task
sees more than its group; what a group leaves open at its end is a few sequences of tens of thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.store import read_documents, record_batch, slices, stored, whole_text
from marketlens.llm.word_tokens import library_encoder, read_definition

SEQUENCE = 2048
GROUP = 50_000  # pieces packed together

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])
PACKED = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64())])


class SumOfSquares:
    """Places items of at most ``capacity`` into numbered bins."""

    def __init__(self, capacity: int = SEQUENCE):
        self.capacity, self.bins = capacity, 0
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by residual gap
        self.counts = np.zeros(capacity + 1, np.int64)

    def place(self, size: int) -> tuple[int, int]:
        """The bin and the offset of an item of ``size``."""
        gaps = self.counts[size:self.capacity]  # those that the item fits into
        if gaps.any():
            left = self.counts[:len(gaps)].copy()
            change = 2 * (left - gaps)
            change[0] = -2 * gaps[0] - 1  # a bin that is filled up has no gap to count
            gap = size + int(np.where(gaps > 0, change, np.iinfo(np.int64).max).argmin())
            number = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, number = self.capacity, self.bins
            self.bins += 1
        if gap > size:
            self.open[gap - size].append(number)
            self.counts[gap - size] += 1
        return number, self.capacity - gap


def cut_documents(docs: DataFrame, definition: str, end_id: int, id_column: str = "doc_id",
                  text: str = "text", capacity: int = SEQUENCE) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and the CRC-32 of its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        for batch in slices(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"))
            rows = []
            for doc, own in zip(batch.column("doc_id").to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
                own = np.append(own, np.uint32(end_id)).astype("<u4")
                rows += [(doc, at // capacity, at, len(part := own[at:at + capacity]), zlib.crc32(part))
                         for at in range(0, len(own), capacity)]
            yield record_batch(rows, PIECES)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text).alias("text")).mapInArrow(
        cut, from_arrow_schema(PIECES))


def pack(pieces: DataFrame, capacity: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (as ``cut_documents`` gives them, from stored files)."""
    groups = max(1, round(pieces.count() / group))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, packer = None, None
        for batch in batches:
            sequences, offsets = [], []
            for key, size in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if key != current:
                    current, packer = key, SumOfSquares(capacity)
                number, offset = packer.place(size)
                sequences.append((key << 32) + number)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in PIECES.names), pa.array(sequences, pa.int64()),
                                              pa.array(offsets, pa.int64())], schema=PACKED)

    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("group", key).repartition(groups, "group")
            .sortWithinPartitions("group", F.desc("length"), "doc_id", "piece", "ids_crc32")
            .mapInArrow(run, from_arrow_schema(PACKED)))


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0) -> DataFrame:
    """Every piece of ``docs`` with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is one piece that holds the end id. Repeated rows are packed as often as they
    occur. An empty table gives no pieces."""
    return pack(stored(cut_documents(docs, definition, end_id), "pieces"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, folder), read_definition("word_bpe_49k.json"))
