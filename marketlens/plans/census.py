"""Regional and industry census: ingest from raw responses and the comparisons built on them.

Census results are small (regions x industries x measures), but they are still computed as
plain aggregations over the parsed entries, so the same jobs run unchanged on many years of
responses. Regional windows span at most one row per region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import pct, round_even
from marketlens.sources import stat_payloads as sp
from marketlens.sources.catalog import as_tables, reusable

ESTABLISHMENTS_UNIT = "number of establishments"
PERSONS_UNIT = "persons"
ANNUAL_SALES_TAB = "103"
# Retail industry groups of the industry census.
RETAIL_GROUPS = [f"02{i:02d}" for i in range(1, 14)]
TRADE_TOTALS = {"01": "Wholesale", "02": "Retail"}
REGION_TRADES = {"I1": "Wholesale", "I2": "Retail"}
ALL_TRADE = "I"


def _store(spark, df: DataFrame, name: str, source, output: str | None) -> DataFrame:
    from marketlens.session import stored_result_path

    output = output or stored_result_path(spark, name)
    df.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


@reusable("region_census_ingest")
def region_census_rows(spark: SparkSession, source) -> DataFrame:
    """Rows of year, area, trade type, tabulation, unit and value from regional census responses."""
    e = sp.with_parsed_value(sp.value_entries(as_tables(spark, source).stat_payloads, sp.REGION_CENSUS))
    rows = e.where(F.col("value").isNotNull()).select(
        sp.time_year().alias("year"), F.col("area").alias("area_code"), F.col("cat01").alias("industry_code"),
        "tab", "unit", "value")
    return rows


def region_census_ingest(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the regional census table (replacing an earlier one) and return the stored table."""
    return _store(spark, region_census_rows(spark, source), "region_census", source, output)


@reusable("industry_census_ingest")
def industry_census_rows(spark: SparkSession, source) -> DataFrame:
    """Industry census responses of several years stacked, labelled with the requested year."""
    e = sp.with_parsed_value(sp.value_entries(as_tables(spark, source).stat_payloads, sp.INDUSTRY_CENSUS))
    rows = e.where(F.col("value").isNotNull()).select(
        F.col("year_param").cast("int").alias("year"), F.col("area").alias("area_code"),
        F.col("cat01").alias("industry_code"), "tab", "value")
    return rows


def industry_census_ingest(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the stacked industry census table (replacing an earlier one) and return it."""
    return _store(spark, industry_census_rows(spark, source), "industry_census", source, output)


@reusable("stat_class_labels")
def stat_class_labels(spark: SparkSession, source) -> DataFrame:
    """Code-to-label dictionaries of all responses (latest response wins)."""
    return sp.class_labels(as_tables(spark, source).stat_payloads)


@reusable("industry_sales_yoy")
def industry_sales_yoy(spark: SparkSession, source, year_from: int = 2021, year_to: int = 2023,
                       tab: str = ANNUAL_SALES_TAB) -> DataFrame:
    """A measure (default annual sales) of each retail industry group in two census years and its growth.

    ``tab`` picks the measure: 101 establishments, 102 persons employed, 103 annual sales,
    104 sales floor area."""
    t = as_tables(spark, source)
    rows = industry_census_rows(spark, t).where(
        (F.col("tab") == tab) & F.col("industry_code").isin(*RETAIL_GROUPS)
        & F.col("year").isin(year_from, year_to))
    per = rows.groupBy("industry_code").agg(
        F.avg(F.when(F.col("year") == year_from, F.col("value"))).alias("sales_from"),
        F.avg(F.when(F.col("year") == year_to, F.col("value"))).alias("sales_to"))
    labels = (stat_class_labels(spark, t)
              .where((F.col("stats_data_id") == sp.INDUSTRY_CENSUS) & (F.col("class_id") == "cat01"))
              .select(F.col("code").alias("industry_code"), F.col("code_name").alias("industry_name")))
    growth = round_even(F.try_divide((F.col("sales_to") - F.col("sales_from")) * 100.0, F.col("sales_from")), 2)
    return per.join(labels, "industry_code", "left").select(
        "industry_code", "industry_name", "sales_from", "sales_to", growth.alias("yoy_growth_pct"))


def industry_growth_extremes(spark: SparkSession, source, **kw) -> DataFrame:
    """The fastest-growing and the most-declining retail industry group."""
    g = industry_sales_yoy(spark, source, **kw).where(F.col("yoy_growth_pct").isNotNull())
    cols = F.struct("industry_code", "industry_name", "yoy_growth_pct")
    picked = g.agg(
        F.min_by(cols, F.struct(-F.col("yoy_growth_pct"), F.col("industry_code"))).alias("fastest"),
        F.min_by(cols, F.struct(F.col("yoy_growth_pct"), F.col("industry_code"))).alias("slowest"))
    out = picked.selectExpr("stack(2, 'fastest', fastest, 'slowest', slowest) as (extreme, s)").where("s is not null")
    return out.select("extreme", "s.industry_code", "s.industry_name", "s.yoy_growth_pct")


def wholesale_retail_totals(spark: SparkSession, source) -> DataFrame:
    """Total annual sales of wholesale and of retail trade per census year (source in thousands)."""
    rows = industry_census_rows(spark, source).where(
        (F.col("tab") == ANNUAL_SALES_TAB) & F.col("industry_code").isin(*TRADE_TOTALS))
    trade = F.when(F.col("industry_code") == "01", "Wholesale").otherwise("Retail")
    per = rows.groupBy("year", "industry_code").agg(F.sum("value").alias("value"))
    return per.select("year", "industry_code", trade.alias("trade"), "value",
                      round_even(F.col("value") / 1e9, 3).alias("value_tn"))


def _regions(spark, source, year: int, *units: str) -> DataFrame:
    rows = region_census_rows(spark, source).where((F.col("year") == year) & F.col("unit").isin(*units))
    code = F.col("area_code")
    prefix = F.substring(code, 1, 2)
    is_region = ((F.length(code) == 5) & code.endswith("000") & (code != "00000")
                 & prefix.rlike("^[0-9]{2}$") & prefix.try_cast("int").between(1, 47))
    return rows.where(is_region)


@reusable("region_ranking")
def region_ranking(spark: SparkSession, source, year: int = 2021, unit: str = ESTABLISHMENTS_UNIT) -> DataFrame:
    """Regions ranked by wholesale-and-retail establishments (or another ``unit``, e.g. 'persons'),
    with the share of the sum over all regions."""
    per = (_regions(spark, source, year, unit).where(F.col("industry_code") == "I")
           .groupBy("area_code").agg(F.sum("value").alias("establishments")))
    desc = Window.orderBy(F.col("establishments").desc(), F.col("area_code"))
    asc = Window.orderBy(F.col("establishments").asc(), F.col("area_code"))
    return per.select("area_code", "establishments",
                      F.row_number().over(desc).cast("int").alias("rank_desc"),
                      F.row_number().over(asc).cast("int").alias("rank_asc"),
                      pct("establishments", F.sum("establishments").over(Window.partitionBy())).alias("share_pct"))


def region_trade_rankings(spark: SparkSession, source, year: int = 2021) -> DataFrame:
    """Regions ranked by establishments and by persons employed, for all trade, wholesale and retail."""
    per = (_regions(spark, source, year, ESTABLISHMENTS_UNIT, PERSONS_UNIT)
           .where(F.col("industry_code").isin(ALL_TRADE, *REGION_TRADES) & F.col("value").isNotNull())
           .groupBy("industry_code", "unit", "area_code").agg(F.sum("value").alias("value")))
    ranking = Window.partitionBy("industry_code", "unit")
    return per.select(
        "industry_code", "unit", "area_code", "value",
        F.row_number().over(ranking.orderBy(F.col("value").desc(), "area_code")).cast("int").alias("rank_desc"),
        F.row_number().over(ranking.orderBy("value", "area_code")).cast("int").alias("rank_asc"),
        pct("value", F.sum("value").over(ranking)).alias("share_pct"))


def region_trade_split(spark: SparkSession, source, year: int = 2021, top: int = 15,
                       unit: str = ESTABLISHMENTS_UNIT) -> DataFrame:
    """Wholesale against retail establishments (or ``unit``) for the ``top`` regions of the ranking."""
    best = region_ranking(spark, source, year, unit).where(F.col("rank_desc") <= top).select("area_code")
    rows = _regions(spark, source, year, unit).where(F.col("industry_code").isin(*REGION_TRADES))
    trade = F.when(F.col("industry_code") == "I1", "Wholesale").otherwise("Retail")
    return (rows.join(best, "area_code", "left_semi").groupBy("area_code", trade.alias("trade"))
            .agg(F.sum("value").alias("establishments")))


_ENTRIES_SQL = """
WITH p AS (SELECT response_id, year_param, json_extract(body, '$.GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE') AS v
           FROM stat_payloads WHERE stats_data_id = '{sid}'),
e AS (SELECT response_id, year_param, unnest(CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]')
                                                   WHEN v IS NULL THEN [] ELSE [v] END) AS x FROM p)
SELECT year_param, x->>'@tab' AS tab, x->>'@cat01' AS cat01, x->>'@area' AS area, x->>'@time' AS time,
       x->>'@unit' AS unit, x->>'$."$"' AS raw
FROM e WHERE regexp_matches(x->>'$."$"', '^\\s*[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$')
"""

REGION_CENSUS_INGEST_SQL = f"""
SELECT TRY_CAST(substr(time, 1, 4) AS INT) AS year, area AS area_code, cat01 AS industry_code, tab, unit,
       TRY_CAST(trim(raw) AS DOUBLE) AS value
FROM ({_ENTRIES_SQL.format(sid='0009902002')})
"""

INDUSTRY_CENSUS_INGEST_SQL = f"""
SELECT year_param::INT AS year, area AS area_code, cat01 AS industry_code, tab, TRY_CAST(trim(raw) AS DOUBLE) AS value
FROM ({_ENTRIES_SQL.format(sid='0009903003')})
"""

WHOLESALE_RETAIL_TOTALS_SQL = f"""
SELECT year, industry_code, CASE WHEN industry_code = '01' THEN 'Wholesale' ELSE 'Retail' END AS trade,
       sum(value) AS value, round_even(sum(value) / 1e9, 3) AS value_tn
FROM ({INDUSTRY_CENSUS_INGEST_SQL}) WHERE tab = '103' AND industry_code IN ('01', '02') GROUP BY 1, 2
"""

REGION_RANKING_SQL = f"""
WITH r AS (
  SELECT area_code, sum(value) AS establishments FROM ({REGION_CENSUS_INGEST_SQL})
  WHERE year = 2021 AND unit = 'number of establishments' AND industry_code = 'I'
    AND length(area_code) = 5 AND ends_with(area_code, '000') AND area_code <> '00000'
    AND regexp_matches(substr(area_code, 1, 2), '^[0-9]{{2}}$') AND substr(area_code, 1, 2)::INT BETWEEN 1 AND 47
  GROUP BY area_code)
SELECT area_code, establishments,
       (row_number() OVER (ORDER BY establishments DESC, area_code))::INT AS rank_desc,
       (row_number() OVER (ORDER BY establishments, area_code))::INT AS rank_asc,
       establishments * 100.0 / sum(establishments) OVER () AS share_pct
FROM r
"""

STAT_CLASS_LABELS_SQL = """
WITH p AS (SELECT response_id, stats_data_id, fetched_at,
                  json_extract(body, '$.GET_STATS_DATA.STATISTICAL_DATA.CLASS_INF.CLASS_OBJ') AS v FROM stat_payloads),
o AS (SELECT response_id, stats_data_id, fetched_at,
             unnest(CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') WHEN v IS NULL THEN [] ELSE [v] END) AS o
      FROM p),
c AS (SELECT response_id, stats_data_id, fetched_at, o->>'@id' AS class_id, o->>'@name' AS class_name,
             json_extract(o, '$.CLASS') AS cl FROM o),
e AS (SELECT response_id, stats_data_id, fetched_at, class_id, class_name,
             unnest(CASE WHEN json_type(cl) = 'ARRAY' THEN json_extract(cl, '$[*]') WHEN cl IS NULL THEN [] ELSE [cl] END) AS x
      FROM c)
SELECT stats_data_id, class_id, arg_max(class_name, (fetched_at, response_id)) AS class_name, x->>'@code' AS code,
       arg_max(x->>'@name', (fetched_at, response_id)) AS code_name
FROM e GROUP BY stats_data_id, class_id, x->>'@code'
"""

INDUSTRY_SALES_YOY_SQL = f"""
WITH i AS ({INDUSTRY_CENSUS_INGEST_SQL}),
l AS (SELECT code, code_name FROM ({STAT_CLASS_LABELS_SQL}) WHERE stats_data_id = '0009903003' AND class_id = 'cat01'),
a AS (SELECT industry_code, avg(value) FILTER (WHERE year = 2021) AS sales_from, avg(value) FILTER (WHERE year = 2023) AS sales_to
      FROM i WHERE tab = '103' AND year IN (2021, 2023)
        AND industry_code IN ('0201','0202','0203','0204','0205','0206','0207','0208','0209','0210','0211','0212','0213')
      GROUP BY industry_code)
SELECT a.industry_code, l.code_name AS industry_name, sales_from, sales_to,
       round_even((sales_to - sales_from) * 100.0 / nullif(sales_from, 0), 2) AS yoy_growth_pct
FROM a LEFT JOIN l ON l.code = a.industry_code
"""

INDUSTRY_GROWTH_EXTREMES_SQL = f"""
WITH g AS (SELECT * FROM ({INDUSTRY_SALES_YOY_SQL}) WHERE yoy_growth_pct IS NOT NULL)
SELECT * FROM (SELECT 'fastest' AS extreme, industry_code, industry_name, yoy_growth_pct FROM g
               ORDER BY yoy_growth_pct DESC, industry_code LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'slowest', industry_code, industry_name, yoy_growth_pct FROM g
               ORDER BY yoy_growth_pct, industry_code LIMIT 1)
"""

REGION_TRADE_SPLIT_SQL = f"""
WITH r AS (SELECT * FROM ({REGION_CENSUS_INGEST_SQL})
           WHERE year = 2021 AND unit = 'number of establishments'
             AND length(area_code) = 5 AND ends_with(area_code, '000') AND area_code <> '00000'
             AND regexp_matches(substr(area_code, 1, 2), '^[0-9]{{2}}$') AND substr(area_code, 1, 2)::INT BETWEEN 1 AND 47),
top AS (SELECT area_code FROM ({REGION_RANKING_SQL}) WHERE rank_desc <= 15)
SELECT area_code, CASE WHEN industry_code = 'I1' THEN 'Wholesale' ELSE 'Retail' END AS trade, sum(value) AS establishments
FROM r WHERE industry_code IN ('I1', 'I2') AND area_code IN (SELECT area_code FROM top)
GROUP BY 1, 2
"""
