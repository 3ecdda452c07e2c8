"""Document operators against plain Python versions. All texts are made up for the tests."""
import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import (bpe_automaton, exact_dedup, jaccard_join, language_id, packing, store, token_files,
                            word_tokens)

SCHEMA = "doc_id long, text string, score string, kept int"  # with columns named like results
WORDS = [f"w{k}" for k in range(300)]


def made_up_texts() -> list[tuple]:
    draw = random.Random(5)
    source = [draw.choice(WORDS) for _ in range(120)]
    rows = [(k, " ".join(draw.choice(WORDS) for _ in range(draw.choice([3, 40, 90])))) for k in range(40)]
    for k in range(40, 100):  # near copies: a few words of one source changed
        copy = list(source)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(len(copy))] = draw.choice(WORDS)
        rows.append((k, " ".join(copy)))
    rows += [(100, None), (101, ""), (102, " \t\n"), (103, "one"), (104, "One"), (105, "x " * 30_000), (106, "x" * 70_000),
             (107, "x" * 70_000 + "y"), (108, " ".join(source).upper()), (7, rows[7][1]), (7, rows[7][1]),
             (109, "É a b c d e"), (110, "é a b c d e"), (111, "a b c d"), (112, "1 2 3, !?")]
    return [(*r, "s", 1) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return word_tokens.read_definition("word_bpe_49k.json")


def test_exact_copies(docs, nothing):
    rows = made_up_texts()
    plain = [re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows]
    groups = {}
    for row, text in zip(rows, plain):
        groups.setdefault(text, []).append((-len(row[1] or ""), row[0]))
    want = sorted((row[0], min(groups[t])[1], len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for row, t in zip(rows, plain))
    found = exact_dedup.find_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.find_copies(docs, keep_documents=True).where("kept").select("document.*")
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(nothing).count() == 0


def shingle_sets(rows):
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return sets


def brute_components(rows):
    sets = shingle_sets(rows)
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    return sorted((rows[k][0], len(sets[k]), min(rows[j][0] for j in range(len(rows)) if root[j] == root[k]))
                  for k in range(len(rows)))


def test_near_duplicates(docs, nothing):
    found = jaccard_join.near_duplicates(docs)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == brute_components(made_up_texts())
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_small_blocks(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    monkeypatch.setattr(jaccard_join, "BUCKET", 50)
    found = jaccard_join.near_duplicates(docs)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == brute_components(made_up_texts())


def test_rearranged_texts_do_not_link(spark):
    """All texts hold the same words and begin and end alike, so that their shingles add up alike."""
    draw = random.Random(11)
    ends, middle = WORDS[:5], WORDS[5:60]
    rows = [(k, " ".join([*ends, *draw.sample(middle, len(middle)), *ends]), "s", 1) for k in range(400)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), count_links=True).collect()
    assert all(r.component_id == r.doc_id and r.links == 0 for r in found) and len(found) == 400


@pytest.mark.parametrize("block", [3, 256])
def test_every_link_counts(docs, nothing, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = made_up_texts()
    sets = shingle_sets(rows)
    want = sorted((row[0], sum(100 * len(own & x) >= 80 * len(own | x) for x in sets) - 1 if own else 0)
                  for row, own in zip(rows, sets))
    found = jaccard_join.near_duplicates(docs, count_links=True).collect()
    assert sorted((r.doc_id, r.links) for r in found) == want
    assert jaccard_join.near_duplicates(nothing, count_links=True).count() == 0


def library_ids(definition, text):
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_automaton_encodes_and_decodes_as_the_library(docs, nothing, definition):
    tokenizer = Tokenizer.from_str(definition)
    want = set()
    for row in made_up_texts():
        ids = library_ids(definition, row[1])
        want.add((row[0], len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(),
                  hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert set(map(tuple, bpe_automaton.encode_and_decode(docs, definition).collect())) == want
    assert bpe_automaton.encode_and_decode(nothing, definition).count() == 0


def test_chunks_encode_as_whole_texts(definition):
    import numpy as np
    import pyarrow as pa

    draw = random.Random(3)
    letters = "aAbß'éÉ1٢ \n\t\x0b\x1c\u0085 .,!sStreİΣσﬁ中ǅक़́😀_-"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(40))) for _ in range(3000)]
    texts += ["x<|endoftext|>Y <|ENDOFTEXT|>", "don't I'LL we'd", "aaaa aaaaaaa"]
    automaton = bpe_automaton.compile_automaton(definition)
    own = word_tokens.ChunkEncoder(bpe_automaton.automaton_words(automaton, definition))
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    for encoder in (word_tokens.library_encoder(definition), own):
        ids, counts = encoder.encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_token_files_round_trip(spark, docs, nothing, definition):
    folder = store.new_folder(spark, "test-tokens")
    found = token_files.read_tokens(token_files.write_tokens(docs, definition, folder, end_id=1), folder).collect()
    start = 0
    texts = sorted(made_up_texts(), key=lambda r: r[0])
    for row, (_, text, *_) in zip(sorted(found, key=lambda r: r.start), texts, strict=True):
        ids = [*library_ids(definition, text), 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(nothing, definition, folder, 1), folder).count() == 0


def test_packing_has_no_gaps(docs, nothing, definition):
    found = packing.pack_documents(docs, definition).collect()
    assert sum(r.length for r in found) == sum(len(library_ids(definition, r[1])) + 1 for r in made_up_texts())
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert len(sequences) <= -(-sum(r.length for r in found) // packing.SEQUENCE) + 1
    assert packing.pack_documents(nothing, definition).count() == 0


def test_a_document_can_mix_many_languages():
    import numpy as np
    import pyarrow as pa

    draw = random.Random(8)
    alphabets = ["abcde", "fghij", "klmno", "pqrst", "uvwxy"]  # one for each made-up language
    texts = [" ".join("".join(draw.choices(letters, k=5)) for _ in range(400)) for letters in alphabets]
    counts = language_id.gram_counts(pa.array(texts)) + 0.5
    noise = np.ones((1, language_id.GRAMS))
    chances = np.concatenate([counts, noise])
    model = language_id.LanguageModel(alphabets, chances / chances.sum(1, keepdims=True))
    shares = language_id.infer_shares(language_id.gram_counts(pa.array([" ".join(texts), texts[2]])), model)
    assert (abs(shares[0, :-1] - 0.2) < 0.02).all()
    assert shares[1, 2] > 0.95
    assert (shares[1, [0, 1, 3, 4]] == 0).all()


def test_languages_of_unseen_documents(spark, sf001, docs, nothing):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).join(truth, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    model = language_id.fit_languages(truth.join(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(
        "doc_id", "text"), "doc_id"))
    unknown = language_id.identify(docs, model).where("lang_pred = 'und'")
    assert {r.document.doc_id for r in unknown.collect()} == {100, 101, 102, 112}
    assert language_id.identify(nothing, model).count() == 0
    empty = language_id.fit_languages(nothing.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}
