"""Token ids of whole texts through a vocabulary whose tokens never cross white space.

The word-level BPE vocabularies normalise each character alone and drop white space, so the tokens of a
text are the tokens of its white-space separated chunks in order. Texts are split with Arrow, and each
distinct chunk is encoded once per worker; the cache is emptied at a fixed size, so memory stays bounded
whatever the corpus holds.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_CHUNKS = 800_000
# Latin letters, then ASCII punctuation other than the apostrophe, which opens contractions: such a chunk
# splits between the two, and its letters may be lower-cased beforehand.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
WORDS_AT_ONCE = 1000

# Gives the ids of each word as bytes (uint32).
EncodeWords = Callable[[list[str]], list[bytes]]


def read_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names.

    Jobs read it on the driver and send it along, so executors need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


class ChunkEncoder:
    """Token ids of texts. ``encode_words`` gives the ids of each of some words or other chunks."""

    def __init__(self, encode_words: EncodeWords):
        self.encode_words = encode_words
        self.chunks: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {"": b""}

    def _learn(self, chunks: list[str]) -> None:
        """Fill the cache with ``chunks``, encoding each distinct word and mark among them once."""
        parts = [(m[1].lower(), m[2]) if (m := LETTERS_THEN_MARKS.fullmatch(c)) else (c, "") for c in chunks]
        new = list(dict.fromkeys(p for pair in parts for p in pair if p not in self.words))
        self.words.update(zip(new, self.encode_words(new)))
        self.chunks.update((c, self.words[a] + self.words[b]) for c, (a, b) in zip(chunks, parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (no nulls) one after another as uint32, and the number of each text."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else a special token might be among them
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks, self.words = {"": b""}, {"": b""}
        if missing := [c for c in chunks if c not in self.chunks]:
            self._learn(missing)
        found = [self.chunks[c] for c in chunks]
        pool = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy(zero_copy_only=False)
        taken = sizes[codes]
        ends = np.cumsum(taken)
        ids = pool[np.repeat(starts[codes] - (ends - taken), taken) + np.arange(taken.sum())]
        upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
        return ids, np.diff(upto)


def library_words(tokenizer: Tokenizer) -> EncodeWords:
    """Encode words with the tokenizers library, plain words many at a time.

    A word of letters ends in exactly one end-of-word token, which separates the words again."""
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(words: list[str]) -> list[bytes]:
        out: dict[str, bytes] = {}
        plain = [w for w in words if w.isalpha()]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[at:at + WORDS_AT_ONCE]
            ids = ids_of(" ".join(some))
            stops = (4 * np.flatnonzero(ends[ids]) + 4).tolist()
            if len(stops) == len(some):
                flat = ids.tobytes()
                out.update((w, flat[a:b]) for w, a, b in zip(some, [0, *stops], stops))
        return [out[w] if w in out else ids_of(w).tobytes() for w in words]

    return encode


@functools.lru_cache(maxsize=2)
def library_encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer definition (the JSON text of its file)."""
    tokenizer = load_tokenizer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkEncoder(library_words(tokenizer))
