"""Hard negatives against a search that compares all pairs. All rows are made up for the tests."""
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives
from marketlens.llm.hard_negatives import inner_products, mine_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, team int"  # with columns named like inner ones


def made_up_rows():
    draw = random.Random(6)
    rows = [(k, draw.randrange(3), [draw.choice([-1, 0, 1, 2]) / 4 + draw.choice([0, 0.001]) for _ in range(4)])
            for k in range(400)]
    rows += [(400 + k, 1, [0.5] * 4) for k in range(60)]  # many equal vectors
    rows += [(500, None, [1.0] * 4), (510, 1, None), (520, 1, [1.0, None, 1.0, 1.0]), (530, 1, [math.nan] * 4),
             (540, 2, [math.inf] * 4), (550, 2, [1.0] * 3), (560, 9, [3.0] * 4), (None, 1, [1.0] * 4),
             (570, -4, [0.0] * 4), (580, 2, [1e6] * 4), rows[10], rows[10], (20, 7, rows[20][2])]
    return [(*r, "s", 1) for r in rows]


def brute_force(rows, is_anchor, percent=80):
    usable = {}
    for i, label, v, *_ in rows:
        if None not in (i, label, v) and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    found = []
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(a, i, k, s[1], -p, -s[0]) for k, s in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("held, at_once", [(1024, 4096), (7, 11)])
def test_negatives_equal_a_full_search(spark, monkeypatch, held, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", held)
    monkeypatch.setattr(hard_negatives, "AT_ONCE", at_once)
    rows = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    found = mine_negatives(rows, F.col("id") % 10 == 0).collect()
    want = brute_force(made_up_rows(), lambda i: i % 10 == 0)
    assert len(want) > 300 and sorted(map(tuple, found)) == want


def test_no_rows_no_anchors_no_positives(spark):
    rows = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert mine_negatives(rows.limit(0), F.col("id") % 10 == 0).count() == 0
    assert mine_negatives(rows, F.col("id") < 0).count() == 0
    assert mine_negatives(rows.where("vec_id in (560, 580)"), F.col("id") > 0).count() == 0


def test_inner_products_are_exact():
    a = np.array([[2.0**40, 1.0], [2.0**70, 0.0], [3.0, 4.0]])
    assert inner_products(a, a)[2].tolist() == [3 * 2**40 + 4, 2**63 - 1, 25]
    assert inner_products(a[:1], a[:1])[0, 0] == 2**63 - 1
    assert inner_products(a[:1] / 2**10, a[:1] / 2**10 + [[0, 1]])[0, 0] == 2**60
