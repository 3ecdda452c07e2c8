import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.plans import census, price_index
from marketlens.sources import stat_payloads as sp
from tests.conftest import assert_same_rows

CASES = [
    (price_index.index_series_ingest, price_index.INDEX_SERIES_INGEST_SQL),
    (price_index.index_yoy, price_index.INDEX_YOY_SQL),
    (price_index.index_peak_inflation, price_index.INDEX_PEAK_INFLATION_SQL),
    (price_index.index_latest_comparison, price_index.INDEX_LATEST_COMPARISON_SQL),
    (price_index.index_era_stats, price_index.INDEX_ERA_STATS_SQL),
    (price_index.index_era_label, price_index.INDEX_ERA_LABEL_SQL),
    (price_index.index_trend_forecast, price_index.INDEX_TREND_FORECAST_SQL),
    (census.region_census_ingest, census.REGION_CENSUS_INGEST_SQL),
    (census.industry_census_ingest, census.INDUSTRY_CENSUS_INGEST_SQL),
    (census.wholesale_retail_totals, census.WHOLESALE_RETAIL_TOTALS_SQL),
    (census.region_ranking, census.REGION_RANKING_SQL),
    (census.stat_class_labels, census.STAT_CLASS_LABELS_SQL),
    (census.industry_sales_yoy, census.INDUSTRY_SALES_YOY_SQL),
    (census.industry_growth_extremes, census.INDUSTRY_GROWTH_EXTREMES_SQL),
    (census.region_trade_split, census.REGION_TRADE_SPLIT_SQL),
    (price_index.index_item_coverage, price_index.INDEX_ITEM_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql, rel=1e-7, abs_=1e-7)


def _payload(rid, sid, fetched, body, area=None, year=None):
    return (rid, sid, area, year, fetched, body)


SCHEMA = "response_id bigint, stats_data_id string, area_param string, year_param int, fetched_at timestamp_ntz, body string"


def _body(values, classes=None):
    import json

    data = {"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {}}}
    sd = data["GET_STATS_DATA"]["STATISTICAL_DATA"]
    if classes is not None:
        sd["CLASS_INF"] = {"CLASS_OBJ": classes}
    if values is not None:
        sd["DATA_INF"] = {"VALUE": values}
    return json.dumps(data)


def test_one_or_many_values_and_revisions(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    v = lambda time, val, item="0001": {"@tab": "1", "@cat01": item, "@area": "00000", "@time": time, "$": val}
    rows = [
        _payload(1, sp.PRICE_INDEX, t0, _body([v("2020000101", "100.0"), v("2020000202", "101.5"),
                                                v("2020000000", "100.7"), v("2020000303", "-")])),
        _payload(2, sp.PRICE_INDEX, t1, _body(v("2020000202", "102.0"))),  # a single object, a later revision
        _payload(3, sp.PRICE_INDEX, t0, _body(None)),  # no values at all
        _payload(4, sp.PRICE_INDEX, t1, _body([v("2020000101", "X")])),  # later fetch, unparsable
    ]
    tables = {"stat_payloads": spark.createDataFrame(rows, SCHEMA)}
    got = {(r.date, r.value) for r in price_index.index_series_ingest(spark, tables).collect()}
    assert got == {(dt.date(2020, 2, 1), 102.0)}


def test_class_labels_single_and_list(spark):
    classes = [{"@id": "cat01", "@name": "item", "CLASS": [{"@code": "0001", "@name": "All items"},
                                                           {"@code": "0004", "@name": "Rice"}]},
               {"@id": "area", "@name": "area", "CLASS": {"@code": "00000", "@name": "national"}}]
    newer = {"@id": "cat01", "@name": "item", "CLASS": {"@code": "0004", "@name": "Rice (new)"}}
    rows = [_payload(1, sp.PRICE_INDEX, dt.datetime(2026, 1, 1), _body([], classes)),
            _payload(2, sp.PRICE_INDEX, dt.datetime(2026, 1, 2), _body([], newer))]
    tables = {"stat_payloads": spark.createDataFrame(rows, SCHEMA)}
    got = {(r.class_id, r.code): r.code_name for r in census.stat_class_labels(spark, tables).collect()}
    assert got == {("cat01", "0001"): "All items", ("cat01", "0004"): "Rice (new)", ("area", "00000"): "national"}


def test_industry_and_region_views(spark, sf001):
    yoy = {r.industry_code: r for r in census.industry_sales_yoy(spark, sf001).collect()}
    assert set(yoy) <= set(census.RETAIL_GROUPS)
    for r in yoy.values():
        if r.sales_from and r.sales_to is not None:
            assert r.yoy_growth_pct == pytest.approx(round((r.sales_to - r.sales_from) * 100 / r.sales_from, 2))
    ext = {r.extreme: r for r in census.industry_growth_extremes(spark, sf001).collect()}
    valid = [r for r in yoy.values() if r.yoy_growth_pct is not None]
    if valid:
        assert ext["fastest"].yoy_growth_pct == max(r.yoy_growth_pct for r in valid)
        assert ext["slowest"].yoy_growth_pct == min(r.yoy_growth_pct for r in valid)
    ranking = census.region_ranking(spark, sf001).collect()
    assert sum(r.share_pct for r in ranking) == pytest.approx(100.0)
    top = {r.area_code for r in ranking if r.rank_desc <= 15}
    split = census.region_trade_split(spark, sf001).collect()
    assert {r.area_code for r in split} <= top and {r.trade for r in split} <= {"Wholesale", "Retail"}


def test_coverage_has_labels(spark, sf001):
    rows = price_index.index_item_coverage(spark, sf001).collect()
    assert rows and all(r.months >= 1 and r.first_date <= r.last_date for r in rows)
    assert any(r.item_name == "All items" for r in rows if r.item_code == "0001")
