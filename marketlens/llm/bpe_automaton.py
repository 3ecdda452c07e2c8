"""Byte-pair encoding with a deterministic automaton over tokens.

The automaton accepts a sequence of tokens exactly if byte-pair encoding produces it. It starts with one
state that loops on every single symbol; each merge (u, v) -> w then adds a gadget, in merge order:

* the state after ``w`` starts as a copy of the state after ``v``,
* the state after ``u`` loses its arc ``v``,
* every state with an arc ``u`` gets an arc ``w``.

A word has one accepted path. It is found from left to right by table look-ups: each position is reached
by exactly one token whose arc leaves the state of the position where that token starts. Decoding emits
the arc labels of the ids.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.store import read_documents, slices, whole_text
from marketlens.llm.word_tokens import ChunkEncoder, load_tokenizer, read_definition

WORD_END = "</w>"
CODES_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class TokenAutomaton:
    """Compiled merges. ``arcs`` holds, for each token, a bit set of the states with an arc for it; the states
    are the start of a word and every token that another can follow."""

    def __init__(self, labels: list[str], merges: list[tuple[str, str]]):
        self.labels = labels
        ids = {label: i for i, label in enumerate(labels)}
        self.inner = {x: i for x, i in ids.items() if not x.endswith(WORD_END)}
        self.final = {x.removesuffix(WORD_END): i for x, i in ids.items() if x.endswith(WORD_END)}
        self.longest = max(map(len, labels), default=0)
        self.state = {i: k + 1 for k, i in enumerate(self.inner.values())}  # state 0: the start of a word
        arcs = self._compile(ids, merges)
        self.width, self.arcs = arcs.shape[1], arcs.tobytes()

    def _compile(self, ids: dict[str, int], merges: list[tuple[str, str]]) -> np.ndarray:
        made = {u + v for u, v in merges}
        order = [i for x, i in ids.items() if x not in made]  # symbols first, then tokens as they are made
        place = {i: k for k, i in enumerate(order)}
        arcs = np.zeros((len(ids), len(self.state) // 8 + 1), np.uint8, order="F")
        arcs[:len(order), 0] = 1
        for i in order:
            if i in self.state:
                arcs[:len(order), self.state[i] >> 3] |= np.uint8(1 << (self.state[i] & 7))
        for u, v in merges:
            a, b, w = ids[u], ids[v], ids[u + v]
            if w in place:  # a token that an earlier merge has made
                continue
            n = len(place)
            if w in self.state:
                of, to = self.state[b], self.state[w]
                arcs[:n, to >> 3] |= ((arcs[:n, of >> 3] >> (of & 7)) & 1) << (to & 7)
            arcs[place[b], self.state[a] >> 3] &= np.uint8(255 ^ (1 << (self.state[a] & 7)))
            place[w] = n
            arcs[n] = arcs[place[a]]
        rows = np.zeros(len(ids), np.int64)
        rows[list(place)] = list(place.values())
        return arcs[rows]

    def encode(self, word: str) -> list[int]:
        """Ids of one pre-split word, given in the vocabulary's alphabet."""
        size, arcs, width = len(word), self.arcs, self.width
        states: list[int | None] = [0] + [None] * size
        tokens: list[tuple[int, int] | None] = [None] * (size + 1)
        for start in range(size):
            state = states[start]
            if state is None:
                continue
            byte, bit = state >> 3, state & 7
            for end in range(start + 1, min(size, start + self.longest) + 1):
                token = (self.inner if end < size else self.final).get(word[start:end])
                if token is not None and states[end] is None and arcs[token * width + byte] >> bit & 1:
                    tokens[end] = (token, start)
                    states[end] = self.state.get(token, 0)
        path, end = [], size
        while end:
            token, end = tokens[end]
            path.append(token)
        return path[::-1]

    def decode(self, ids: list[int]) -> str:
        """The labels of ``ids``, separated by spaces."""
        return " ".join(self.labels[i] for i in ids)


@functools.lru_cache(maxsize=2)
def compile_automaton(definition: str) -> TokenAutomaton:
    """The automaton for a BPE tokenizer definition with end-of-word tokens."""
    model = json.loads(definition)
    vocabulary = model["model"]["vocab"] | {t["content"]: t["id"] for t in model["added_tokens"]}
    labels = [x for x, _ in sorted(vocabulary.items(), key=lambda item: item[1])]
    return TokenAutomaton(labels, [tuple(m) for m in model["model"]["merges"]])


def automaton_words(automaton: TokenAutomaton, definition: str):
    """Ids of white-space free chunks. The library only normalises and pre-splits; special tokens in a
    text are taken whole, as the library takes them."""
    splitter = load_tokenizer(definition)
    special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
    around = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def ids_of(chunk: str) -> list[int]:
        if chunk.isascii() and chunk.isalpha():
            return automaton.encode(chunk.lower())
        ids: list[int] = []
        for part in around.split(chunk) if around else [chunk]:
            if part in special:
                ids.append(special[part])
            elif part:
                for word, _ in splitter.pre_tokenizer.pre_tokenize_str(splitter.normalizer.normalize_str(part)):
                    ids += automaton.encode(word)
        return ids

    return lambda chunks: [array("I", ids_of(c)).tobytes() for c in chunks]


_ENCODERS: dict[str, tuple[TokenAutomaton, ChunkEncoder]] = {}


def encode_and_decode(docs: DataFrame, definition: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: doc_id, n_tokens, and the SHA-256 of the ids (little-endian
    uint32) and of the decoded text.

    A null or empty text has no tokens. Rows are handled alone, so repeated rows give repeated results."""
    spark = docs.sparkSession
    key = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast((definition, compile_automaton(definition)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            source, automaton = shared.value
            _ENCODERS[key] = automaton, ChunkEncoder(automaton_words(automaton, source))
        automaton, encoder = _ENCODERS[key]
        labels = np.array([x.encode() + b" " for x in automaton.labels], object)
        for batch in slices(batches, "text", 4 << 20):
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            own = [ids[e - n:e] for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own],
                "decoded_sha256": [hashlib.sha256(b"".join(labels[x].tolist())[:-1]).hexdigest() for x in own]})

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text).alias("text")).mapInArrow(
        run, CODES_SCHEMA)


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = read_definition("word_bpe_49k.json")
    return encode_and_decode(read_documents(spark, folder), definition)
