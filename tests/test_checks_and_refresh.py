"""Data checks, product suggestions, trade rankings and the scheduled refreshes."""

import os

from pyspark.sql import functions as F

from marketlens.plans import census, quality
from marketlens.sources.catalog import Tables


def test_repeated_rows_keep_every_copy(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_A_ROW", 3)
    df = spark.createDataFrame([("a", None)] * 8 + [("b", 1)] + [("c", 2)] * 2, "k string, v int")
    got = quality.repeated_rows(df).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"a": 7, "c": 1}


def test_data_checks_quarantine_failing_rows(spark, odd, tmp_path):
    report = quality.marketplace_data_checks(spark, odd, str(tmp_path / "q")).collect()
    t = Tables(spark, odd)
    orders, buyers = t.market_orders.toPandas(), set(t.order_buyers.toPandas().customer_id)
    failed = {r.check_name: r.rows_failed for r in report}
    assert len(report) == 13 and failed["unknown_buyer"] == int((~orders.customer_id.isin(buyers)).sum())
    late = orders.order_delivered_customer_date < orders.order_delivered_carrier_date
    assert failed["delivered_before_carrier"] == int(late.sum())
    assert failed["review_repeated"] == t.order_reviews.count() - t.order_reviews.distinct().count()
    kept = spark.read.parquet(str(tmp_path / "q" / "market_orders"))
    assert kept.count() == sum(r.rows_failed for r in report if r.table_name == "market_orders")
    assert set(t.market_orders.columns) < set(kept.columns)


def test_trade_rankings_extend_the_region_ranking(spark, sf0001):
    rankings = census.region_trade_rankings(spark, sf0001)
    same = rankings.where((F.col("industry_code") == "I") & (F.col("unit") == "number of establishments")).drop(
        "industry_code", "unit")
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, census.region_ranking(spark, sf0001).collect()))
    assert rankings.groupBy("industry_code", "unit").count().count() == 6
