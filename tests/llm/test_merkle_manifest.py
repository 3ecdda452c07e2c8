"""The manifest against trees that are built in plain Python. All rows are made up for the tests."""
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.merkle_manifest import build_manifest, folded_root, proof_digest, row_digest

SCHEMA = "doc_id long, lang string, text string, parent int, children string"  # with columns named like inner ones


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The top, and the siblings of each leaf from the bottom up."""
    level, at, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 8 * 8
            proofs[k] += [d for j, d in enumerate(level[first:first + 8], first) if j != i]
        level = [sha(*level[k:k + 8]) for k in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], proofs


def wanted(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    out, tops = {}, []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
        top, proofs = tree([leaf(*r[:3]) for r in members])
        tops.append(top)
        out[name] = (top, members, proofs)
    root, upper = tree(tops)
    return sorted((leaf(*r[:3]), out[name][0], root, sha(*own, *upper[k]))
                  for k, name in enumerate(names) for r, own in zip(out[name][1], out[name][2]))


def made_up_rows(count, langs):
    draw = random.Random(count)
    return [(k, draw.choice(langs), draw.choice(["", "Ä text", None, "some words " * 50]), 1, "x") for k in range(count)]


@pytest.mark.parametrize("rows", [
    made_up_rows(700, ["en"] * 9 + ["de", None, "é", "z", ""]), made_up_rows(1, ["en"]), made_up_rows(9, [None]),
    made_up_rows(40, [f"l{k}" for k in range(30)]),
    [*made_up_rows(20, ["en", "fr"]), *made_up_rows(20, ["en", "fr"]), (None, "en", "no id", 1, "x"), (3, "en", "other", 1, "x")]])
def test_manifest_equals_plain_trees(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = build_manifest(docs.withColumn("digest", row_digest("doc_id", "lang", "text")))
    got = found.select("digest", "subroot", "root", proof_digest().alias("p"), folded_root("digest").alias("f"), *docs.columns)
    got = got.collect()
    assert sorted((r.digest, r.subroot, r.root, r.p) for r in got) == wanted(rows)
    assert all(r.f == r.root for r in got)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(made_up_rows(100, ["en", "de"]), SCHEMA)
    rows = docs.select("doc_id", "lang", row_digest("doc_id", "text").alias("digest"),
                       row_digest("doc_id", F.concat("text", F.lit("."))).alias("changed"))
    found = build_manifest(rows).select("digest", "changed", "root", folded_root("changed").alias("f")).collect()
    assert len(found) == 100 and all((r.f == r.root) == (r.digest == r.changed) for r in found)


def test_an_empty_table_has_no_manifest(spark):
    none = spark.createDataFrame([], SCHEMA).withColumn("digest", row_digest("doc_id"))
    assert build_manifest(none).count() == 0
