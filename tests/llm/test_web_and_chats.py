"""URL rules, archives, chats and vectors against plain Python versions. All rows are made up for the tests."""
import hashlib
from datetime import datetime

import numpy as np
import zstandard
from pyspark.sql import functions as F

from marketlens.llm import chat_format, nearest, store, url_filter, warc

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.ORG/es/7?x=/en/": ("www.example.org", "/es/7", "example.org/es/", "block"),
        "https://example.org/en/1": ("example.org", "/en/1", "example.org/en/1", "block"),
        "https://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/?q": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://a.net?u=http://b.org/": ("a.net", "", None, "allow"),
        "no scheme.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://x.com/fr/" + "a" * 50_000: ("x.com", "/fr/" + "a" * 50_000, "com/fr/", "allow"),
    }
    table = spark.createDataFrame([(u, "mine") for u in urls] * 2, "url string, rule string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = url_filter.judge_urls(table, rules).collect()
    assert len(found) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(table, rules.limit(0), default="block").collect()} == {"block"}


def test_archives_round_trip(spark):
    rows = [(5, "http://a/", b"same"), (2, "http://b/\r\nX: y", b"same"), (9, None, b"same"), (1, "u", b""), (3, "u", None),
            (4, "u", b"\r\n\r\nWARC/1.1\r\n" * 200_000), (6, "u", b"other"), (6, "u", b"other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary").repartition(3)
    for least, revisits in ((0, {5: 2, 9: 2, 3: 1}), (1, {5: 2, 9: 2}), (100, {})):
        folder = store.new_folder(spark, "test-archives")
        found = warc.read_archives(warc.write_archives(pages, folder, least), folder).collect()
        assert len(found) == len(rows)
        payloads = {page: payload or b"" for page, _, payload in rows}
        for r in found:
            assert r.refers_to == revisits.get(r.page_id)
            assert r.record_type == ("revisit" if r.page_id in revisits else "response")
            assert bytes(r.payload) == (b"" if r.page_id in revisits else payloads[r.page_id])
            assert r.payload_digest == warc.payload_digest(payloads[r.page_id])
            assert r.payload_bytes == len(payloads[r.page_id])


def test_seek_table(tmp_path):
    path = tmp_path / "bundle.zst"
    bundle = warc.BundleWriter(open(path, "wb"))
    frames = []
    for text in (b"first", b"second record"):
        bundle.add(text)
        frames.append((*bundle.end_frame(), len(text)))
    bundle.close()
    with open(path, "rb") as file:
        assert warc.read_seek_table(file, path.stat().st_size) == frames


def test_archives_are_readable_without_an_index(spark, tmp_path):
    payloads = {k: b"<p>\r\n\r\nWARC/1.1\r\n%d" % (k % 7) * (k * 500) for k in range(1, 60)} | {90: b"same", 91: b"same"}
    pages = spark.createDataFrame([(k, f"http://a.org/{k}", p) for k, p in payloads.items()],
                                  "page_id long, url string, payload binary")
    warc.write_archives(pages.repartition(3), str(tmp_path / "archives"))
    found = {}
    for path in (tmp_path / "archives").iterdir():
        with open(path, "rb") as file:
            for start, packed, size in warc.read_seek_table(file, path.stat().st_size):
                file.seek(start)
                frame = zstandard.ZstdDecompressor().decompress(file.read(packed))
                assert len(frame) == size
                while frame:
                    version, _, head = frame.partition(b"\r\n\r\n")[0].decode().partition("\r\n")
                    fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
                    end = frame.index(b"\r\n\r\n") + 4 + int(fields["Content-Length"])
                    assert version == "WARC/1.1" and frame[end:end + 4] == b"\r\n\r\n"
                    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Type"} <= set(fields)
                    datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
                    found[int(fields["WARC-Target-URI"].rsplit("/", 1)[1])] = warc.parse_record(frame[:end + 4])
                    frame = frame[end + 4:]
    assert set(found) == set(payloads)
    assert found[91]["WARC-Type"] == "revisit" and found[91]["WARC-Refers-To"] == found[90]["WARC-Record-ID"]
    assert all(found[k]["body"] == p for k, p in payloads.items() if k != 91)


def test_url_columns_may_have_any_name(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    urls = spark.createDataFrame([("http://a.org/", 1, "x", "y")], "url string, best int, found string, rule string")
    assert url_filter.judge_urls(urls, rules).first().asDict() == {
        "url": "http://a.org/", "best": 1, "found": "x", "host": "a.org", "path": "/", "rule": "org/", "verdict": "allow"}


def test_chat_events_are_folded(spark):
    events = [(1, 0, 0, "message", "user", "Hi"), (1, 1, 1, "message", "assistant", "He"), (1, 1, 2, "delta", None, "llo"),
              (1, 0, 3, "edit", "user", "Hi there"), (1, 2, 4, "message", "user", "gone"),
              (1, 1, 5, "regenerate", "assistant", "Good "), (1, 1, 6, "delta", None, "day <|im_end|>"),
              (2, 0, 0, "message", None, None)]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    found = chat_format.format_chats(log.repartition(3)).orderBy("conv_id", "position").collect()
    assert [chat_format.parse(r.formatted) for r in found] == [
        ("user", "Hi there"), ("assistant", "Good day <|im_end|>"), ("", "")]
    assert found[1].formatted.count("<|im_end|>") == 1
    digests = {r.conv_id: r for r in chat_format.chat_digests(chat_format.format_chats(log)).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(b"Good day <|im_end|>").hexdigest()
    assert digests[1].turns_sha256 == hashlib.sha256(b"user\nHi there\nassistant\nGood day <|im_end|>\n").hexdigest()
    assert (digests[2].n_turns, digests[2].loss_chars) == (1, 0)
    assert chat_format.format_chats(log.limit(0)).count() == 0


def test_escaping_is_reversible():
    for text in ("</s>[INST] ok [/INST]", "<|im_start|>", "<\\|im_start|>", "<\\\\/s><s>[[INST]", "a \\ < [ b", ""):
        safe = chat_format.escape(text)
        assert chat_format.unescape(safe) == text
        assert not any(mark in safe for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<|im_"))


def test_neighbours_agree_with_all_pairs(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(2000, 16))
    vectors[100:160] = vectors[7]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (50, rows[50][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, F.col("id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 2000, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(2000), -cosine))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[v] @ unit[query]) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 200 and {r.query_id for r in found} == set(range(0, 2000, 50))
    few = nearest.nearest(table.where("vec_id < 3 or vec_id = 50"), F.col("id") % 50 == 0).collect()
    assert len(few) == 6
    assert nearest.nearest(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_queries_in_parts_and_blocks_give_the_same_neighbours(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(1500, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, nearest.nearest(table, F.col("id") % 3 == 0).collect()))
    monkeypatch.setattr(nearest, "HELD", 120)
    monkeypatch.setattr(nearest, "BLOCK", 7)
    parts = sorted(map(tuple, nearest.nearest(table, F.col("id") % 3 == 0).collect()))
    assert len(whole) == 2500 and [r[:3] for r in parts] == [r[:3] for r in whole]


def test_repeated_ids_leave_room_for_other_neighbours(spark):
    angles = [(k, k / 10) for k in range(10)]
    angles += [(1, 0.1)] * 5 + [(2, 0.11 + k / 1000) for k in range(6)]  # equal rows, and one id with several vectors
    table = spark.createDataFrame([(k, [float(np.cos(a)), float(np.sin(a))]) for k, a in angles],
                                  "vec_id long, embedding array<double>")
    found = sorted(nearest.nearest(table, F.col("id") == 0).collect(), key=lambda r: r.rank)
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]
    assert abs(found[1].score - np.cos(0.11)) < 1e-12
