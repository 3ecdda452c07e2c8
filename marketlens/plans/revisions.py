"""Differences between successive fetches of the price index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.price_index import index_entries
from marketlens.session import checkpointed
from marketlens.sources import stat_payloads as sp
from marketlens.sources.catalog import as_tables


def version_changes(values: DataFrame, versions: DataFrame, version: str, keys: Sequence[str], value: str) -> DataFrame:
    """What each version of a table changed: version, keys, change, old_value and new_value.

    ``values`` holds one value per version and key, ``versions`` the columns ``version`` and ``previous`` (null for a
    first version, which has no changes). Each row counts once as new in its own version and once as old in the next, so
    that a grouping finds values that were revised, added or withdrawn."""
    known = versions.where("previous is not null")
    new = values.join(known.select(version), version).select(version, *keys, F.col(value).alias("new_value"))
    old = values.withColumnRenamed(version, "previous").join(known, "previous").select(
        version, *keys, F.col(value).alias("old_value"))
    both = (new.unionByName(old, allowMissingColumns=True).groupBy(version, *keys)
            .agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")))
    change = (F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "withdrawn")
              .when(F.col("old_value") != F.col("new_value"), "revised"))
    return both.select(version, *keys, change.alias("change"), "old_value", "new_value").where("change is not null")


def index_revisions(spark: SparkSession, source) -> DataFrame:
    """Values that a response changed against the response before it for the same requested area."""
    payloads = as_tables(spark, source).stat_payloads
    keys = ["item_code", "area", "tab", "date"]
    values = checkpointed(sp.with_parsed_value(index_entries(payloads)).where("value is not null").groupBy(
        "response_id", "item_code", "area", "tab", F.make_date("year", "month", F.lit(1)).alias("date"))
        .agg(F.max("value").alias("value")))
    fetched = payloads.select("response_id", "area_param", "fetched_at").join(values.select("response_id").distinct(), "response_id")
    before = F.lag("response_id").over(Window.partitionBy("area_param").orderBy("fetched_at", "response_id"))
    return version_changes(values, fetched.select("response_id", before.alias("previous")), "response_id", keys, "value")


INDEX_REVISIONS_SQL = """
WITH p AS (SELECT response_id, area_param, fetched_at,
                  json_extract(body, '$.GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE') AS v
           FROM stat_payloads WHERE stats_data_id = '0009901001'),
e AS (SELECT response_id, unnest(CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') WHEN v IS NULL THEN [] ELSE [v] END) AS x
      FROM p),
f AS (SELECT response_id, x->>'@cat01' AS item_code, x->>'@area' AS area, x->>'@tab' AS tab,
             TRY_CAST(substr(x->>'@time', 1, 4) AS INT) AS year, TRY_CAST(substr(x->>'@time', 7, 2) AS INT) AS month,
             x->>'$."$"' AS raw FROM e),
k AS (SELECT response_id, item_code, area, tab, make_date(year, month, 1) AS date, max(TRY_CAST(trim(raw) AS DOUBLE)) AS value
      FROM f WHERE month BETWEEN 1 AND 12
        AND regexp_matches(raw, '^\\s*[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$') GROUP BY ALL),
r AS (SELECT response_id, lag(response_id) OVER (PARTITION BY area_param ORDER BY fetched_at, response_id) AS previous
      FROM p WHERE response_id IN (SELECT response_id FROM k)),
n AS (SELECT k.* FROM k JOIN r USING (response_id) WHERE previous IS NOT NULL),
o AS (SELECT r.response_id, item_code, area, tab, date, value FROM r JOIN k ON r.previous = k.response_id)
SELECT coalesce(n.response_id, o.response_id) AS response_id, coalesce(n.item_code, o.item_code) AS item_code,
       coalesce(n.area, o.area) AS area, coalesce(n.tab, o.tab) AS tab, coalesce(n.date, o.date) AS date,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       o.value AS old_value, n.value AS new_value
FROM n FULL JOIN o ON n.response_id = o.response_id AND n.item_code = o.item_code AND n.area = o.area AND n.tab = o.tab
                  AND n.date = o.date
WHERE n.value IS DISTINCT FROM o.value
"""
