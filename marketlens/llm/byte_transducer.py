"""Byte-level BPE with a finite-state transducer that is determinised while it is used.

A text is split by the vocabulary's pattern, and each piece is encoded alone. Byte-pair encoding keeps two
neighbouring tokens apart exactly if it does so when nothing else surrounds them. So every beginning of a piece has one
encoding, and its last token is one that may follow the encoding of what lies before. A state of the transducer holds
the places at which a token can have begun that is still unfinished, each with the token before it; an arc reads a byte
and names the token that ends with it. Tokens are emitted once all open places agree on them, which takes no longer
than the longest tokens. States and arcs are made when a text first needs them.

Decoding emits characters as soon as their last byte has arrived.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.store import read_documents, slices, whole_text

# How the vocabulary's authors split texts before merging
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_ARCS = 300_000  # then the transducer is forgotten and made anew
BLOCK = 4096  # bytes of a piece after which the tokens that are certain are emitted
MOST_PIECES = 250_000  # encoded pieces that a worker remembers
TOKENS_AT_ONCE = 1 << 16

LOW = 0xFFFFFFFF  # states and arcs are pairs of numbers, packed as high << 32 | low
START = LOW  # in the place of a token before the first one


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """The content of a rank file (a token in base64 and its id on each line) in ``folder``, by default the folder
    that TOKENIZER_DIR names. Jobs read it on the driver and send it along."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Transducer:
    """Encodes pieces by a table of token bytes and ids; the smaller an id, the earlier its merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.labels = {i: token for token, i in ranks.items()}
        self.sizes = {i: len(token) for i, token in self.labels.items()}
        self.next_node: dict[int, int] = {}  # of the trie of all tokens, by 256 * node + byte
        self.token_at: dict[int, int] = {}
        self.depth = {0: 0}
        for token, i in ranks.items():
            node = 0
            for k, byte in enumerate(token):
                node = self.next_node.setdefault(node << 8 | byte, len(self.next_node) + 1)
                self.depth[node] = k + 1
            self.token_at[node] = i
        self.inner = {key >> 8 for key in self.next_node}
        self.edges: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        self.forget()

    def forget(self) -> None:
        """Start over with the state before the first byte."""
        self.apart: dict[int, bool] = {}
        self.states = [array("Q", [START << 32]).tobytes()]  # open places: the token before each, and its trie node
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[int, int] = {}  # by 256 * state + byte: the next state, and the token that ends here

    def merged(self, piece: bytes, most: int = 1) -> list[bytes]:
        """Byte-pair encoding by its definition, down to ``most`` tokens: the pair with the smallest id merges first,
        from the left."""
        parts, none = [piece[k:k + 1] for k in range(len(piece))], len(self.ranks)
        while len(parts) > most:
            ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            if (least := min(ranks)) == none:
                break
            k = ranks.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens that stand at the left (0) or right (-1) edge of ``token`` while it is merged: the id of each, and
        the ids of the merges that make it and that take it up."""
        if (token, side) not in self.edges:
            found, here, taken = [], token, len(self.ranks)
            while True:
                label = self.labels[here]
                found.append((here, here if len(label) > 1 else -1, taken))
                if len(label) == 1:
                    break
                here, taken = self.ranks[self.merged(label, 2)[side]], here
            self.edges[token, side] = found
        return self.edges[token, side]

    def follows(self, before: int, token: int) -> bool:
        """Whether byte-pair encoding keeps ``before`` and ``token`` apart: no two tokens that stand at their common
        border at one time merge before one of them is taken up by its own side."""
        for left, left_made, left_taken in self.edge(before, -1):
            for right, right_made, right_taken in self.edge(token, 0):
                if left_made < right_taken and right_made < left_taken:
                    joint = self.ranks.get(self.labels[left] + self.labels[right])
                    if joint is not None and joint < left_taken and joint <= right_taken:
                        return False
        return True

    def _arc(self, state: int, byte: int) -> int:
        """Make the arc for ``byte``: open places go on, and exactly one of them ends a token here."""
        places, ended = [], None
        for place in array("Q", self.states[state]):
            node = self.next_node.get((place & LOW) << 8 | byte)
            if node is None:
                continue
            before = place >> 32
            if node in self.inner:
                places.append(before << 32 | node)
            if ended is None and (token := self.token_at.get(node)) is not None:
                pair = before << 32 | token
                if before != START and pair not in self.apart:
                    self.apart[pair] = self.follows(before, token)
                if before == START or self.apart[pair]:
                    ended = token
        key = array("Q", [*places, ended << 32]).tobytes()
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key] << 32 | ended

    def _agreed(self, state: int, ended: list[int]) -> int:
        """How many of the bytes read belong to tokens that all open places of ``state`` agree on."""
        ways = {len(ended) - self.depth[place & LOW] for place in array("Q", self.states[state])}
        while len(ways) > 1:  # the place that is farthest on goes back by a token
            ways.remove(last := max(ways))
            ways.add(last - self.sizes[ended[last - 1]])
        return ways.pop()

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece as uint32. A piece that is a token itself is never split."""
        if (token := self.ranks.get(piece)) is not None:
            return array("I", (token,)).tobytes()
        if len(self.arcs) > MOST_ARCS:
            self.forget()
        state, arcs, ended, out = 0, self.arcs, [], []
        for start in range(0, len(piece), BLOCK):
            for byte in piece[start:start + BLOCK]:
                key = state << 8 | byte
                if (arc := arcs.get(key)) is None:
                    arc = arcs[key] = self._arc(state, byte)
                state = arc >> 32
                ended.append(arc & LOW)
            at = sure = len(ended) if start + BLOCK >= len(piece) else self._agreed(state, ended)
            ids = array("I")
            while at:
                ids.append(ended[at - 1])
                at -= self.sizes[ended[at - 1]]
            ids.reverse()
            out.append(ids.tobytes())
            del ended[:sure]
        return b"".join(out)


class Pieces(dict):
    """Ids of pieces that a worker has met; others are encoded when they are looked up."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.transducer.encode(piece.encode())
        return ids


@functools.lru_cache(maxsize=2)
def load_pieces(ranks: bytes) -> Pieces:
    """The worker's encoder for the content of a rank file."""
    return Pieces(Transducer({base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}))


def encode_text(text: str, pieces: Pieces) -> bytes:
    """Ids of a whole text as little-endian uint32."""
    return b"".join(map(pieces.__getitem__, regex.findall(PATTERN, text)))


def decode_stream(tokens: Iterable[bytes]) -> Iterator[str]:
    """Text from tokens as they arrive, by an incremental UTF-8 state machine.

    The bytes of an unfinished character wait for the next token; bytes that are no UTF-8 give U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for token in tokens:
        yield machine.decode(token)
    yield machine.decode(b"", final=True)


def decode_text(ids: bytes, labels: dict[int, bytes]) -> str:
    """The text of packed ``ids``, read in blocks; ids without a label fail."""
    known = array("I", ids)
    blocks = (known[k:k + TOKENS_AT_ONCE] for k in range(0, len(known), TOKENS_AT_ONCE))
    return "".join(decode_stream(b"".join(map(labels.__getitem__, block)) for block in blocks))


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text: str = "text",
                 decode: bool = False) -> DataFrame:
    """One row per input row: doc_id and ids, the token ids of the whole text as little-endian uint32. With ``decode``
    also text, read back from the ids.

    A null or empty text has no ids. Strings of special tokens are ordinary text. Each row is encoded alone, so that
    repeated rows give repeated results and null ids stay."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", "ids", *(["text"] if decode else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(shared.value)
        for batch in slices(batches, "text", 4 << 20):
            if len(pieces) > MOST_PIECES:
                pieces.clear()
            ids = [encode_text(text, pieces) for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([decode_text(x, pieces.transducer.labels) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text).alias("text")).mapInArrow(
        run, "doc_id long, ids binary" + (", text string" if decode else ""))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``encode_texts`` with their text: doc_id, ids, text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = load_pieces(shared.value).transducer.labels
        for batch in slices(batches, "ids", 4 << 20):
            texts = pa.array([decode_text(x, labels) for x in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    decoded = encode_texts(read_documents(spark, folder), ranks, decode=True)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
