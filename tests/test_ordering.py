import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators.ordering import (average_rank, equal_tile, exact_quantiles,
                                           with_global_position)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    # many ties on the value, one value holding a third of the rows
    data = [(f"id{i:05d}", float(rnd.choice([1, 2, 2, 3, 5, 8, 13]) if i % 3 else 7.0), rnd.randint(0, 9))
            for i in range(3000)]
    return data


@pytest.mark.parametrize("partitions", [None, 1, 4096])
def test_positions_and_running_sum_match_sorted_order(spark, rows, partitions):
    df = spark.createDataFrame(rows, "id string, v double, w int").repartition(7)
    out = with_global_position(df, [("v", False), ("id", True)], running={"cum": "w"},
                               partitions=partitions).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "v", "w"]).sort_values(["v", "id"], ascending=[False, True])
    pdf["pos"] = range(1, len(pdf) + 1)
    pdf["cum"] = pdf["w"].cumsum()
    merged = out.merge(pdf, on="id", suffixes=("", "_x"))
    assert (merged["_pos"] == merged["pos"]).all()
    assert (merged["cum"] == merged["cum_x"]).all()


@pytest.mark.parametrize("partitions", [None, 1, 97])
def test_exact_quantiles_match_numpy(spark, rows, partitions):
    df = spark.createDataFrame(rows, "id string, v double, w int")
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, "v", probs, partitions=partitions)
    want = pd.Series([r[1] for r in rows]).quantile(probs).tolist()
    assert got == pytest.approx(want)
    ids = spark.createDataFrame([(float(i) * 0.37,) for i in range(1001)], "v double")
    got = exact_quantiles(ids, "v", probs, partitions=partitions)
    assert got == pytest.approx(pd.Series([i * 0.37 for i in range(1001)]).quantile(probs).tolist())


def test_equal_tile_matches_ntile(spark):
    for n in (1, 4, 5, 7, 13, 101):
        df = spark.range(1, n + 1).select(F.col("id").alias("pos"))
        got = [r.t for r in df.select(equal_tile(F.col("pos"), n).alias("t")).orderBy("pos").collect()]
        q, r = divmod(n, 5)
        want = []
        for tile in range(1, 6):
            want += [tile] * (q + (1 if tile <= r else 0))
        assert got == want


def test_average_rank_truncates_mean_position(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 1.0), ("d", None), ("e", 2.0), ("f", 3.0)],
                               "id string, s double")
    got = {r.id: r.rank for r in average_rank(df, "s", False, "id").collect()}
    assert got == {"a": 2, "b": 2, "f": 2, "e": 4, "c": 5, "d": None}
