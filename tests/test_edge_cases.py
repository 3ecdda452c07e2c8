"""Hand-worked expectations on tiny tables built here (all rows are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from marketlens.plans import census, price_index
from marketlens.sources import stat_payloads as sp
from marketlens.sources.schemas import SCHEMAS

D = Decimal
T0 = dt.datetime(2023, 1, 10, 12, 0)


def ts(y, m, d=10, h=12):
    return dt.datetime(y, m, d, h, 0)


def frames(spark, **tables):
    """DataFrames with the fixed schemas; rows give the leading columns, the rest are null."""
    out = {}
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        width = len(schema.fields)
        out[name] = spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)
    return out


def order(oid, cust, status, bought, delivered=None, estimated=None):
    return (oid, cust, status, bought, None, None, delivered, estimated)


def _rfm_tables(spark, people):
    orders, buyers, pays = [], [], []
    for i, (pid, n_orders, last_day, value) in enumerate(people):
        for k in range(n_orders):
            oid = f"{pid}-{k}"
            orders.append(order(oid, f"c{oid}", "delivered", ts(2023, 12, last_day) - dt.timedelta(days=30 * k)))
            buyers.append((f"c{oid}", pid, "01000", "x", "AA"))
            pays.append((oid, 1, "boleto", 1, D(value)))
    return frames(spark, market_orders=orders, order_buyers=buyers, order_payments=pays)


def _payload(rid, sid, values, fetched=dt.datetime(2026, 1, 1), year=None, classes=None):
    sd = {}
    if values is not None:
        sd["DATA_INF"] = {"VALUE": values}
    if classes is not None:
        sd["CLASS_INF"] = {"CLASS_OBJ": classes}
    body = json.dumps({"GET_STATS_DATA": {"STATISTICAL_DATA": sd}})
    return (rid, sid, None, year, fetched, body)


def _month(y, m):
    return f"{y}00{m:02d}{m:02d}"


def test_index_yoy_counts_rows_and_eras_overlap(spark):
    values = [{"@tab": "1", "@cat01": "0001", "@area": "00000", "@time": _month(2019 + (k // 12), 1 + k % 12),
               "$": str(100 + k)} for k in range(13)]
    values.append({"@tab": "1", "@cat01": "0001", "@area": "00000", "@time": "2019000000", "$": "1.0"})  # annual row
    values.append({"@tab": "1", "@cat01": "0001", "@area": "00000", "@time": _month(2021, 5), "$": "***"})
    t = frames(spark, stat_payloads=[_payload(1, sp.PRICE_INDEX, values)],
               eras=[("A", dt.date(2019, 1, 1), dt.date(2019, 12, 31)), ("B", dt.date(2019, 12, 1), dt.date(2020, 6, 30)),
                     ("C", dt.date(2030, 1, 1), dt.date(2030, 12, 31))])
    yoy = sorted((r.date, r.yoy_pct) for r in price_index.index_yoy(spark, t).collect())
    assert len(yoy) == 13 and all(v is None for _, v in yoy[:12])
    assert yoy[12] == (dt.date(2020, 1, 1), pytest.approx(12.0))
    eras = {r.era: r for r in price_index.index_era_stats(spark, t).collect()}
    assert set(eras) == {"A", "B"} and eras["A"].months == 12 and eras["B"].months == 2
    assert eras["B"].avg_yoy_pct == 12.0 and eras["B"].months_above_2 == 1 and eras["A"].avg_yoy_pct is None
    assert eras["A"].period == "2019-01 → 2019-12"


def test_region_rule_drops_odd_codes(spark):
    vals = [{"@tab": "110", "@cat01": "I", "@area": code, "@time": "2021000000", "@unit": "number of establishments",
             "$": str(v)} for code, v in (("01000", 30), ("13000", 10), ("00000", 40), ("48000", 5), ("1000", 7),
                                          ("01100", 3), ("AB000", 2))]
    vals.append({"@tab": "110", "@cat01": "I1", "@area": "13000", "@time": "2021000000",
                 "@unit": "number of establishments", "$": "4"})
    t = frames(spark, stat_payloads=[_payload(1, sp.REGION_CENSUS, vals, year=2021)])
    rows = {r.area_code: r for r in census.region_ranking(spark, t).collect()}
    assert set(rows) == {"01000", "13000"}
    assert (rows["01000"].rank_desc, rows["01000"].rank_asc, rows["01000"].share_pct) == (1, 2, 75.0)
    split = {(r.area_code, r.trade): r.establishments for r in census.region_trade_split(spark, t).collect()}
    assert split == {("13000", "Wholesale"): 4.0}
