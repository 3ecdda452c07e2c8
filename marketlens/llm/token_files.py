"""Token files: the ids of a corpus in Arrow's file format, as equal-length sequences.

The documents' ids follow each other in id order and are cut into sequences of one length, stored as
fixed-size lists with a mask that is false on the padding of a file's last sequence. A reader maps the
file into memory and reaches any sequence, or the ids of any document, without parsing or copying.

Every task attempt writes a file of its own name, and only files of finished attempts enter the index.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.store import new_folder, open_folder, read_documents, slices, stored, whole_text
from marketlens.llm.word_tokens import library_encoder, load_tokenizer, read_definition

SEQUENCE = 2048
BATCH = 256  # sequences in a record batch

INDEX = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("first", pa.int64()), ("n_tokens", pa.int64())])
TOKENS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


class SequenceWriter:
    """Appends ids to a token file of sequences of ``length`` ids."""

    def __init__(self, sink, kind: np.dtype, length: int = SEQUENCE):
        self.kind, self.length = kind, length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink, self.file = sink, pa.ipc.new_file(sink, self.schema)
        self.waiting, self.size, self.total = [], 0, 0

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def add(self, ids: np.ndarray) -> int:
        """Write ``ids`` and return where they start in this file."""
        start = self.total
        self.waiting.append(ids.astype(self.kind))
        self.size += len(ids)
        self.total += len(ids)
        room = BATCH * self.length
        if self.size >= room:
            flat = np.concatenate(self.waiting)
            for at in range(0, len(flat) - room + 1, room):
                self._write(flat[at:at + room], room)
            self.waiting = [flat[len(flat) // room * room:]]
            self.size = len(self.waiting[0])
        return start

    def close(self) -> None:
        if self.size:
            padding = np.zeros(-self.size % self.length, self.kind)
            self._write(np.concatenate([*self.waiting, padding]), self.size)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to a token file; the arrays are views of the mapped file."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.at, self.flat = -1, None

    def batch(self, k: int) -> np.ndarray:
        if k != self.at:
            self.at, self.flat = k, self.file.get_batch(k).column("ids").flatten().to_numpy()
        return self.flat

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file."""
        room = BATCH * self.file.schema.field("ids").type.list_size
        parts = [self.batch(k)[max(0, start - k * room):start + count - k * room]
                 for k in range(start // room, (start + count - 1) // room + 1)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_tokens(docs: DataFrame, definition: str, folder: str, end_id: int, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and write token files below ``folder`` in id order.

    Returns the index: doc_id, file, first (position in the file), n_tokens, and start (ids of all
    documents before it). A null text is empty and has only the end id; null ids come first; documents
    with the same id follow each other by content. An empty table gives no files."""
    kind = np.dtype(np.uint16 if max(load_tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        end = np.array([end_id], np.uint32)
        system, path = open_folder(folder)
        writer = None
        for batch in slices(batches, "text"):
            if writer is None:
                system.create_dir(path)
                name = f"tokens-{uuid.uuid4().hex}.arrow"
                writer = SequenceWriter(system.open_output_stream(f"{path}/{name}", compression=None), kind)
            ids, counts = encoder.encode(batch.column("text"))
            first = [writer.add(np.concatenate([own, end])) for own in np.split(ids, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([name] * len(first)), pa.array(first),
                                              pa.array(counts + 1)], schema=INDEX)
        if writer is not None:
            writer.close()

    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    index = stored(ordered.mapInArrow(write, from_arrow_schema(INDEX)), "token-index")
    # one row per file, of which there are as many as write tasks
    before = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("least"), F.sum("n_tokens").alias("size"))
             .select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier")))
    return index.join(F.broadcast(files), "file").select(*INDEX.names, (F.col("earlier") + F.col("first")).alias("start"))


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """Read each document's ids back: doc_id, start, n_tokens and the CRC-32 of the ids (little-endian uint32)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        opened, reader = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != opened:
                    opened, reader = file, SequenceReader(system.open_input_file(f"{path}/{file}"))
                sums.append(zlib.crc32(reader.ids(first, count).astype("<u4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                                              pa.array(sums, pa.int64())], schema=TOKENS)

    return index.mapInArrow(read, from_arrow_schema(TOKENS))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list each document's place, length and checksum read from them."""
    target = new_folder(spark, "tokens")
    index = write_tokens(read_documents(spark, folder), read_definition("word_bpe_49k.json"), target, end_id=1)
    return read_tokens(index, target)
