"""The byte-level transducer against tiktoken and against byte-pair encoding by its definition."""
import hashlib
import random
from array import array

import pytest
import tiktoken

from marketlens.llm import byte_transducer as bt

SCHEMA = "doc_id long, text string, ids string, kept int"  # with columns named like results
PARTS = ["a", "b", "th", "e", "ing", "tion", " ", "  ", "\n", "\t", "1", "23", "'s", "'", "é", "ß", "中", "😀", "ع", " ",
         "　", "\x00", "--", "=", "x", "X", "(", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return bt.read_ranks("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bt.PATTERN, mergeable_ranks=bt.load_pieces(ranks).transducer.ranks,
                             special_tokens={})


def odd_texts() -> list[str]:
    """Made up for the tests: mixed scripts, marks and long runs."""
    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(40))) for _ in range(3000)]
    return [*texts, "x" * 70_000, "ab" * 20_000, "-_" * 9_999, "=" * 20_001, " " * 30_000, "aaaaab" * 5_000, "中" * 9_000]


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_ids_equal_the_library(ranks, library, monkeypatch, block):
    monkeypatch.setattr(bt, "BLOCK", block)
    pieces = bt.Pieces(bt.load_pieces(ranks).transducer)
    for text in odd_texts():
        assert list(array("I", bt.encode_text(text, pieces))) == library.encode_ordinary(text)


def test_a_forgotten_transducer_is_made_anew(ranks, library, monkeypatch):
    monkeypatch.setattr(bt, "MOST_ARCS", 50)
    pieces = bt.Pieces(bt.load_pieces(ranks).transducer)
    text = " ".join(odd_texts()[:200])
    assert list(array("I", bt.encode_text(text, pieces))) == library.encode_ordinary(text)
    assert len(pieces.transducer.arcs) < 1000


def test_tokens_stay_apart_as_merging_keeps_them(ranks):
    transducer, draw = bt.load_pieces(ranks).transducer, random.Random(8)
    short = [i for i, label in transducer.labels.items() if len(label) < 5]
    for _ in range(20_000):
        pair = draw.choices(short, k=2)
        labels = [transducer.labels[i] for i in pair]
        assert transducer.follows(*pair) == (transducer.merged(b"".join(labels)) == labels)


def test_characters_leave_with_their_last_byte():
    euro, face = "€".encode(), "😀".encode()
    assert list(bt.decode_stream([b"a", euro[:1], euro[1:], face[:3], face[3:] + b"b", b"\xff", b"\xe2"])) == [
        "a", "", "€", "", "😀b", "�", "", "�"]


def test_documents_round_trip(spark, ranks, library, monkeypatch):
    monkeypatch.setattr(bt, "TOKENS_AT_ONCE", 3)  # cuts characters
    rows = [(k, text, "s", 1) for k, text in enumerate(odd_texts()[-200:])]
    rows += [(500, None, "s", 1), (501, "", "s", 1), (None, "no id", "s", 1), (3, rows[3][1], "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = bt.decode_ids(bt.encode_texts(docs, ranks), ranks).collect()
    key = lambda r: (r[0] is None, r[0])
    want = [(i, library.encode_ordinary(text or ""), text or "") for i, text, *_ in rows]
    assert sorted(((r.doc_id, list(array("I", r.ids)), r.text) for r in found), key=key) == sorted(want, key=key)
    assert bt.decode_ids(bt.encode_texts(docs.limit(0), ranks), ranks).count() == 0


def test_digests_of_a_table(spark, sf0001, library):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = {}
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        want[doc_id] = (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(),
                        hashlib.sha256((text or "").encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in bt.document_codes(spark, sf0001).collect()} == want
