"""Repurchase curves against a hand-worked example and an independent query."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.plans import repurchase
from tests.conftest import assert_same_rows


def test_curve_by_hand(spark):
    """Orders made up for the test: a returns after 2 days, b after 5, c is observed for 3 days and d for 9.

    After 2 days 1 of 4 has returned, 3/4 are left. c is no longer observed on day 5, so 1 of 2 returns: 3/8."""
    placed = [("a", "X", 0), ("a", "Y", 2), ("a", "X", 3), ("b", "Y", 1), ("b", "Y", 1), ("b", "Y", 6), ("c", "Y", 6), ("d", "Y", 0),
              ("e", "Z", 9)]
    orders = spark.createDataFrame([(p, s, str(k), dt.datetime(2023, 1, 1 + d, k)) for k, (p, s, d) in enumerate(placed)],
                                   "person string, state string, order_id string, ordered_at timestamp_ntz")
    last = F.lit(dt.date(2023, 1, 10))
    waited = repurchase.waits(orders, last)
    assert sorted(map(tuple, waited.collect())) == [("X", 2, True), ("Y", 3, False), ("Y", 5, True), ("Y", 9, False), ("Z", 0, False)]
    got = sorted(map(tuple, repurchase.curve(waited).collect()))
    assert got == [("X", 2, 1, 1, 0.0), ("Y", 5, 2, 1, 0.5), ("all", 2, 4, 1, 0.75), ("all", 5, 2, 1, 0.375)]
    assert repurchase.curve(repurchase.waits(orders.limit(0), last)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_curve_equals_the_query(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(repurchase.repurchase_curve(spark, path), path, repurchase.REPURCHASE_CURVE_SQL)
