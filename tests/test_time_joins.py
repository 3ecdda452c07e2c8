"""As-of joins, overlaps, cubes, summaries and revisions against plain or independent versions."""
import datetime as dt
import random

import pytest

from marketlens.operators.asof import asof_join
from marketlens.plans import activity, fulfilment, offers, returns, revisions
from marketlens.streaming import summaries
from tests.conftest import assert_same_rows


def day(n):
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("allow_equal", [False, True])
@pytest.mark.parametrize("partitions", [1, 16])
def test_asof_join_equals_a_search(spark, partitions, allow_equal):
    """Most rows have one key, which then spreads over several partitions."""
    draw = random.Random(partitions)
    keys = ["hot"] * 8 + ["a", "b", None]
    left = [(k, draw.choice(keys), draw.choice([None, *map(day, range(60))])) for k in range(400)]
    right = {(draw.choice(keys), draw.choice([None, *map(day, range(0, 60, 7))])): k for k in range(60)}
    found = asof_join(spark.createDataFrame(left, "previous_id int, k string, t timestamp_ntz"),
                      spark.createDataFrame([(*kt, v) for kt, v in right.items()], "k string, at timestamp_ntz, v int"),
                      ["k"], "t", "at", ["v"], allow_equal=allow_equal, partitions=partitions)

    def latest(key, time):
        fits = [(at, v) for (k, at), v in right.items() if None not in (k, at, time) and k == key
                and (at < time or allow_equal and at == time)]
        return max(fits, default=None)

    got = {r.previous_id: r.previous and tuple(r.previous) for r in found.collect()}
    assert got == {i: latest(k, t) for i, k, t in left}


@pytest.mark.parametrize("allow_equal", [False, True])
@pytest.mark.parametrize("partitions", [1, 16])
def test_asof_join_of_earlier_rows_of_the_same_table(spark, partitions, allow_equal):
    """Of several rows at one moment the least value counts, and null only where there is no other."""
    draw = random.Random(partitions)
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [(k, draw.choice(keys), draw.choice([None, *map(day, range(90))]), draw.choice([None, None, 1, 2, 3])) for k in range(400)]
    frame = spark.createDataFrame(rows, "id int, k string, t timestamp_ntz, v int")
    found = asof_join(frame, None, ["k"], "t", "t", ["v"], allow_equal=allow_equal, partitions=partitions)

    def latest(key, time):
        fits = [(t, v) for _, k, t, v in rows if None not in (k, t, time) and k == key and (t < time or allow_equal and t == time)]
        last = max((t for t, _ in fits), default=None)
        return last and (last, min((v for t, v in fits if t == last and v is not None), default=None))

    got = {r.id: r.previous and tuple(r.previous) for r in found.collect()}
    assert got == {i: latest(k, t) for i, k, t, _ in rows}


def test_price_changes_read_the_order_lines_once(spark, sf001, monkeypatch):
    plans, join = [], offers.asof_join

    def noted(left, right, *args, **kw):
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in (left, right) if df)
        return join(left, right, *args, **kw)

    monkeypatch.setattr(offers, "asof_join", noted)
    assert offers.offer_price_changes(spark, sf001).count() == spark.read.parquet(f"{sf001}/order_items.parquet").count()
    assert sum("price" in plan for plan in plans) == 1


def test_peak_overlap_by_hand(spark):
    """a: two hold on day 2, three on day 4; an interval that ends on day 4 is over by then."""
    rows = [("a", day(1), day(4)), ("a", day(2), day(9)), ("a", day(4), None), ("a", day(4), day(5)), ("b", day(7), day(8)),
            ("b", day(8), day(9))]
    found = fulfilment.peak_overlap(spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz"), "k", "s", "e")
    assert sorted(map(tuple, found.collect())) == [("a", 4, 1, 3, day(4)), ("b", 2, 0, 1, day(7))]


CHECKED = [
    (offers.offer_price_changes, offers.OFFER_PRICE_CHANGES_SQL), (offers.seller_growth, offers.SELLER_GROWTH_SQL),
    (returns.shop_returns, returns.SHOP_RETURNS_SQL), (fulfilment.overdue_orders, fulfilment.OVERDUE_ORDERS_SQL),
    (fulfilment.seller_backlog, fulfilment.SELLER_BACKLOG_SQL),
    (fulfilment.delivery_promise_bias, fulfilment.DELIVERY_PROMISE_BIAS_SQL), (activity.revenue_cube, activity.REVENUE_CUBE_SQL),
    (revisions.index_revisions, revisions.INDEX_REVISIONS_SQL),
    (summaries.payment_reconciliation, summaries.PAYMENT_RECONCILIATION_SQL),
    (summaries.shop_buying_occasions, summaries.SHOP_BUYING_OCCASIONS_SQL)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", CHECKED, ids=[q.__name__ for q, _ in CHECKED])
def test_analysis_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql, rel=1e-7, abs_=1e-7)


def test_active_persons_are_close_to_the_exact_count(spark, sf001):
    import duckdb

    exact = duckdb.sql(f"""
        WITH o AS (SELECT order_purchase_timestamp::DATE AS day, customer_unique_id AS p
                   FROM '{sf001}/market_orders.parquet' JOIN '{sf001}/order_buyers.parquet' USING (customer_id)),
        d AS (SELECT unnest(generate_series((SELECT min(day) FROM o), (SELECT max(day) FROM o), INTERVAL 1 DAY))::DATE AS day)
        SELECT d.day, count(p), count(DISTINCT p) FROM d LEFT JOIN o ON o.day BETWEEN d.day - 29 AND d.day GROUP BY 1""").fetchall()
    found = {r.day: r for r in activity.active_persons_rolling(spark, sf001).collect()}
    assert len(found) == len(exact)
    for when, orders, persons in exact:
        assert found[when].orders == orders and abs(found[when].persons_approx - persons) <= 0.05 * persons


def test_streams_join_what_arrives_apart_and_resume(spark, tmp_path):
    """Made-up amounts: a payment before its order, one long after it, and a restart in between."""
    source, state = tmp_path / "in", str(tmp_path / "state")
    items = spark.createDataFrame([("a", 1, "10.00"), ("b", 1, "5.00"), ("a", 2, "1.50")], "order_id string, order_item_id int, p string")
    items = items.selectExpr("order_id", "order_item_id", "'x' product_id", "'y' seller_id", "timestamp_ntz'2023-01-01' shipping_limit_date",
                             "cast(p as decimal(12,2)) price", "cast(1 as decimal(12,2)) freight_value")
    pays = spark.createDataFrame([("c", "7.00"), ("a", "13.50")], "order_id string, v string").selectExpr(
        "order_id", "1 payment_sequential", "'card' payment_type", "1 payment_installments", "cast(v as decimal(12,2)) payment_value")
    items.where("order_item_id = 1").write.parquet(f"{source}/order_items.parquet")
    pays.where("order_id = 'c'").write.parquet(f"{source}/order_payments.parquet")
    run = lambda: {r[0]: tuple(None if x is None else float(x) for x in r[1:])
                   for r in summaries.payment_reconciliation(spark, str(source), state, 1).collect()}
    assert run() == {"a": (11.0, None, -11.0), "b": (6.0, None, -6.0), "c": (None, 7.0, 7.0)}
    items.where("order_item_id = 2").write.mode("append").parquet(f"{source}/order_items.parquet")
    pays.where("order_id = 'a'").write.mode("append").parquet(f"{source}/order_payments.parquet")
    expected = {"a": (13.5, 13.5, 0.0), "b": (6.0, None, -6.0), "c": (None, 7.0, 7.0)}
    assert run() == expected and run() == expected


def test_a_late_line_joins_two_occasions(spark):
    rows = [("k", day(0), "1", 2, 4.0), ("k", day(14), "2", 1, 1.0), ("k", day(7), "3", 1, 2.0), ("m", day(0), "4", 1, 1.0),
            ("m", day(8), "5", 1, 1.0)]
    schema = "customer_code string, invoice_date timestamp_ntz, invoice string, lines long, revenue double"
    early = summaries.occasions(spark.createDataFrame(rows[:2], schema), 7)
    assert early.count() == 2
    found = sorted(map(tuple, summaries.occasions(spark.createDataFrame(rows, schema), 7).collect()))
    assert found == [("k", day(0), day(14), 3, 4, 7.0), ("m", day(0), day(0), 1, 1, 1.0), ("m", day(8), day(8), 1, 1, 1.0)]
