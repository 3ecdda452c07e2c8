"""Price-index series: ingest from raw responses, coverage, YoY inflation, eras and trend.

The series table has one value per (item, area, tabulation, month). All per-series windows are
partitioned by (item, area), so a window holds one series (a few hundred months at most) and
series are spread over tasks. The era table is fixed and tiny, so its range join is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import round_even
from marketlens.plans.census import stat_class_labels
from marketlens.sources import stat_payloads as sp
from marketlens.sources.catalog import as_tables, reusable

NATIONAL_AREA = "00000"
ALL_ITEMS = "0001"
INDEX_TAB = "1"

# Fixed break dates of the economic periods used to colour the national history.
PERIOD_BREAKS = [
    (dt.date(1976, 1, 1), "Oil shock"),
    (dt.date(1990, 1, 1), "Stable growth"),
    (dt.date(2012, 1, 1), "Deflation"),
    (dt.date(2020, 1, 1), "Reflation"),
    (dt.date(2022, 1, 1), "Pandemic"),
]
LAST_PERIOD = "Post-pandemic surge"


def index_entries(payloads: DataFrame) -> DataFrame:
    """Monthly price-index entries with their source response (annual rows dropped)."""
    e = sp.value_entries(payloads, sp.PRICE_INDEX)
    e = e.select("response_id", "fetched_at", "pos", F.col("cat01").alias("item_code"), "area", "tab",
                 sp.time_year().alias("year"), sp.time_month().alias("month"), "raw_value")
    return e.where(F.col("month").between(1, 12) & F.col("year").isNotNull())


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per (item, area, tab, year, month) the entry of the latest fetch (tie: larger response id)."""
    return sp.latest_by(entries, ["item_code", "area", "tab", "year", "month"],
                        ["raw_value", "response_id", "fetched_at"], ["fetched_at", "response_id", "pos"])


def series_rows(latest: DataFrame) -> DataFrame:
    parsed = sp.with_parsed_value(latest).where(F.col("value").isNotNull())
    return parsed.select("item_code", "area", "tab", F.make_date("year", "month", F.lit(1)).alias("date"),
                         "year", "month", "value", F.col("response_id").alias("source_response_id"))


@reusable("index_series_ingest")
def index_series(spark: SparkSession, source) -> DataFrame:
    """Monthly series rows from raw responses (lazy; see ``index_series_ingest`` for the stored table)."""
    payloads = as_tables(spark, source).stat_payloads
    return series_rows(latest_entries(index_entries(payloads))).drop("source_response_id")


def index_series_ingest(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the monthly series table (replacing an earlier one) and return the stored table."""
    from marketlens.session import stored_result_path

    output = output or stored_result_path(spark, "index_series")
    index_series(spark, source).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def _index(spark, source) -> DataFrame:
    return index_series(spark, source).where(F.col("tab") == INDEX_TAB)


def index_item_coverage(spark: SparkSession, source) -> DataFrame:
    """Months, first and last month and mean value of each index series, with the item label."""
    labels = (stat_class_labels(spark, source)
              .where((F.col("stats_data_id") == sp.PRICE_INDEX) & (F.col("class_id") == "cat01"))
              .select(F.col("code").alias("item_code"), F.col("code_name").alias("item_name")))
    per = _index(spark, source).groupBy("item_code", "area").agg(
        F.count(F.lit(1)).alias("months"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("value").alias("mean_value"))
    return per.join(labels, "item_code", "left").select(
        "item_code", "area", "item_name", F.col("months").cast("long"), "first_date", "last_date", "mean_value")


def yoy(series: DataFrame, start: dt.date | None = None) -> DataFrame:
    if start is not None:
        series = series.where(F.col("date") >= F.lit(start))
    w = Window.partitionBy("item_code", "area").orderBy("date")
    change = (F.try_divide(F.col("value"), F.lag("value", 12).over(w)) - 1) * 100
    return series.select("item_code", "area", "date", "value", change.alias("yoy_pct")).withColumn(
        "above_target", F.coalesce(F.col("yoy_pct") > 2, F.lit(False)))


@reusable("index_yoy")
def index_yoy(spark: SparkSession, source, start: dt.date | None = None) -> DataFrame:
    """Change against the value twelve rows earlier in each series, and whether it exceeds 2 %."""
    return yoy(_index(spark, source), start)


def index_peak_inflation(spark: SparkSession, source, recent_from: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Peak YoY change and its month, whole-history mean and mean since ``recent_from``, per series."""
    y = index_yoy(spark, source).where(F.col("yoy_pct").isNotNull())
    return y.groupBy("item_code", "area").agg(
        F.max("yoy_pct").alias("peak_yoy_pct"),
        F.min_by("date", F.struct(-F.col("yoy_pct"), F.col("date"))).alias("peak_date"),
        F.avg("yoy_pct").alias("mean_yoy_pct"),
        F.avg(F.when(F.col("date") >= F.lit(recent_from), F.col("yoy_pct"))).alias("recent_mean_yoy_pct"))


def index_latest_comparison(spark: SparkSession, source, area: str = NATIONAL_AREA,
                            base_date: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Latest value of each item in ``area`` and its change since ``base_date``."""
    s = _index(spark, source).where(F.col("area") == area)
    per = s.groupBy("item_code").agg(
        F.max("date").alias("latest_date"), F.max_by("value", "date").alias("latest_value"),
        F.max(F.when(F.col("date") == F.lit(base_date), F.col("value"))).alias("base_value"))
    return per.select("item_code", "latest_date", "latest_value", "base_value",
                      ((F.try_divide(F.col("latest_value"), F.col("base_value")) - 1) * 100)
                      .alias("change_since_base_pct"))


def _national_yoy(spark, source) -> DataFrame:
    return index_yoy(spark, source).where((F.col("item_code") == ALL_ITEMS) & (F.col("area") == NATIONAL_AREA))


def index_era_stats(spark: SparkSession, source) -> DataFrame:
    """Inflation statistics of the national all-items index within each named era."""
    eras = F.broadcast(as_tables(spark, source).eras)
    y = _national_yoy(spark, source)
    joined = y.join(eras, (y["date"] >= eras["start_date"]) & (y["date"] <= eras["end_date"]))
    per = joined.groupBy("era", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("months"), F.avg("yoy_pct").alias("a"), F.max("yoy_pct").alias("p"),
        F.min("yoy_pct").alias("m"), F.count(F.when(F.col("yoy_pct") > 2, True)).alias("months_above_2"))
    period = F.concat(F.date_format("start_date", "yyyy-MM"), F.lit(" → "), F.date_format("end_date", "yyyy-MM"))
    return per.select("era", period.alias("period"), F.col("months").cast("long"),
                      round_even("a", 2).alias("avg_yoy_pct"), round_even("p", 2).alias("peak_yoy_pct"),
                      round_even("m", 2).alias("min_yoy_pct"), F.col("months_above_2").cast("long"))


def index_era_label(spark: SparkSession, source) -> DataFrame:
    """National all-items months labelled with their economic period by fixed break dates."""
    label = None
    for bound, name in PERIOD_BREAKS:
        cond = F.col("date") < F.lit(bound)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return _national_yoy(spark, source).select("date", "yoy_pct", label.otherwise(F.lit(LAST_PERIOD))
                                               .alias("period_label"))


def index_trend_forecast(spark: SparkSession, source, fit_from: dt.date = dt.date(2024, 1, 1),
                         horizon: int = 6, band: float = 0.8) -> DataFrame:
    """Least-squares line of the national all-items index since ``fit_from`` and its forecast."""
    s = _index(spark, source).where((F.col("item_code") == ALL_ITEMS) & (F.col("area") == NATIONAL_AREA)
                                    & (F.col("date") >= F.lit(fit_from)))
    t = (F.row_number().over(Window.partitionBy("item_code", "area").orderBy("date")) - 1).cast("double")
    pts = s.select("date", "value", t.alias("t"))
    line = pts.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("value", "t").alias("slope"),
                   F.regr_intercept("value", "t").alias("intercept"), F.max("date").alias("last"))
    line = line.where(F.col("n") > 0)
    steps = line.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    tt = F.col("n") - 1 + F.col("k")
    forecast = F.col("intercept") + F.col("slope") * tt
    return steps.select(F.add_months("last", F.col("k")).alias("date"), tt.cast("int").alias("t"),
                        forecast.alias("forecast"), (forecast - band).alias("lower"), (forecast + band).alias("upper"),
                        "slope", "intercept")


_INDEX_ENTRIES_SQL = """
WITH p AS (SELECT response_id, fetched_at, json_extract(body, '$.GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE') AS v
           FROM stat_payloads WHERE stats_data_id = '0009901001'),
e AS (SELECT response_id, fetched_at, unnest(CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]')
                                                  WHEN v IS NULL THEN [] ELSE [v] END) AS x FROM p),
f AS (SELECT response_id, fetched_at, x->>'@cat01' AS item_code, x->>'@area' AS area, x->>'@tab' AS tab,
             TRY_CAST(substr(x->>'@time', 1, 4) AS INT) AS year, TRY_CAST(substr(x->>'@time', 7, 2) AS INT) AS month,
             x->>'$."$"' AS raw FROM e)
SELECT * FROM f WHERE month BETWEEN 1 AND 12
"""

INDEX_SERIES_INGEST_SQL = f"""
WITH f AS ({_INDEX_ENTRIES_SQL}),
l AS (SELECT item_code, area, tab, year, month, arg_max(raw, (fetched_at, response_id)) AS raw
      FROM f GROUP BY ALL)
SELECT item_code, area, tab, make_date(year, month, 1) AS date, year, month, TRY_CAST(trim(raw) AS DOUBLE) AS value
FROM l WHERE regexp_matches(raw, '^\\s*[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$')
"""

INDEX_YOY_SQL = f"""
SELECT item_code, area, date, value,
       (value / lag(value, 12) OVER (PARTITION BY item_code, area ORDER BY date) - 1) * 100 AS yoy_pct,
       coalesce((value / lag(value, 12) OVER (PARTITION BY item_code, area ORDER BY date) - 1) * 100 > 2, false) AS above_target
FROM ({INDEX_SERIES_INGEST_SQL}) WHERE tab = '1'
"""

INDEX_PEAK_INFLATION_SQL = f"""
SELECT item_code, area, max(yoy_pct) AS peak_yoy_pct, arg_min(date, (-yoy_pct, date)) AS peak_date,
       avg(yoy_pct) AS mean_yoy_pct, avg(yoy_pct) FILTER (WHERE date >= DATE '2022-01-01') AS recent_mean_yoy_pct
FROM ({INDEX_YOY_SQL}) WHERE yoy_pct IS NOT NULL GROUP BY item_code, area
"""

INDEX_LATEST_COMPARISON_SQL = f"""
SELECT item_code, max(date) AS latest_date, arg_max(value, date) AS latest_value,
       max(value) FILTER (WHERE date = DATE '2020-01-01') AS base_value,
       (arg_max(value, date) / max(value) FILTER (WHERE date = DATE '2020-01-01') - 1) * 100 AS change_since_base_pct
FROM ({INDEX_SERIES_INGEST_SQL}) WHERE tab = '1' AND area = '00000' GROUP BY item_code
"""

INDEX_ERA_STATS_SQL = f"""
WITH y AS (SELECT * FROM ({INDEX_YOY_SQL}) WHERE item_code = '0001' AND area = '00000')
SELECT e.era, strftime(e.start_date, '%Y-%m') || ' → ' || strftime(e.end_date, '%Y-%m') AS period,
       count(*)::BIGINT AS months, round_even(avg(yoy_pct), 2) AS avg_yoy_pct, round_even(max(yoy_pct), 2) AS peak_yoy_pct,
       round_even(min(yoy_pct), 2) AS min_yoy_pct, count(*) FILTER (WHERE yoy_pct > 2)::BIGINT AS months_above_2
FROM y JOIN eras e ON y.date BETWEEN e.start_date AND e.end_date
GROUP BY e.era, e.start_date, e.end_date
"""

INDEX_ERA_LABEL_SQL = f"""
SELECT date, yoy_pct,
       CASE WHEN date < DATE '1976-01-01' THEN 'Oil shock' WHEN date < DATE '1990-01-01' THEN 'Stable growth'
            WHEN date < DATE '2012-01-01' THEN 'Deflation' WHEN date < DATE '2020-01-01' THEN 'Reflation'
            WHEN date < DATE '2022-01-01' THEN 'Pandemic' ELSE 'Post-pandemic surge' END AS period_label
FROM ({INDEX_YOY_SQL}) WHERE item_code = '0001' AND area = '00000'
"""

INDEX_TREND_FORECAST_SQL = f"""
WITH s AS (SELECT date, value, (row_number() OVER (ORDER BY date) - 1)::DOUBLE AS t
           FROM ({INDEX_SERIES_INGEST_SQL}) WHERE tab = '1' AND item_code = '0001' AND area = '00000'
             AND date >= DATE '2024-01-01'),
f AS (SELECT count(*) AS n, regr_slope(value, t) AS slope, regr_intercept(value, t) AS intercept, max(date) AS last FROM s)
SELECT (last + to_months(k::INT))::DATE AS date, (n - 1 + k)::INT AS t, intercept + slope * (n - 1 + k) AS forecast,
       intercept + slope * (n - 1 + k) - 0.8 AS lower, intercept + slope * (n - 1 + k) + 0.8 AS upper, slope, intercept
FROM f, range(1, 7) r(k) WHERE n > 0
"""

INDEX_ITEM_COVERAGE_SQL = f"""
WITH s AS (SELECT * FROM ({INDEX_SERIES_INGEST_SQL}) WHERE tab = '1'),
p AS (SELECT response_id, fetched_at, json_extract(body, '$.GET_STATS_DATA.STATISTICAL_DATA.CLASS_INF.CLASS_OBJ') AS v
      FROM stat_payloads WHERE stats_data_id = '0009901001'),
o AS (SELECT response_id, fetched_at,
             unnest(CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') WHEN v IS NULL THEN [] ELSE [v] END) AS o
      FROM p),
c AS (SELECT response_id, fetched_at, json_extract(o, '$.CLASS') AS cl FROM o WHERE o->>'@id' = 'cat01'),
e AS (SELECT response_id, fetched_at,
             unnest(CASE WHEN json_type(cl) = 'ARRAY' THEN json_extract(cl, '$[*]') WHEN cl IS NULL THEN [] ELSE [cl] END) AS x
      FROM c),
l AS (SELECT x->>'@code' AS code, arg_max(x->>'@name', (fetched_at, response_id)) AS item_name FROM e GROUP BY 1)
SELECT s.item_code, s.area, l.item_name, count(*)::BIGINT AS months, min(s.date) AS first_date, max(s.date) AS last_date,
       avg(s.value) AS mean_value
FROM s LEFT JOIN l ON l.code = s.item_code GROUP BY s.item_code, s.area, l.item_name
"""
