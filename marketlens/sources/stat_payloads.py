"""Raw responses of the public statistics service, turned into rows.

A response body holds ``GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE`` (a list of entries, a
single entry, or nothing) and ``...CLASS_INF.CLASS_OBJ`` (class objects, each with a ``CLASS``
that is again one entry or a list). ``get_json_object`` extracts the sub-document as text and
``from_json`` with an *array* schema reads both shapes (a lone object becomes a one-element
array); a missing part gives no rows. Every response is parsed independently, so the work
spreads over all tasks; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import parse_decimal_text

PRICE_INDEX = "0009901001"
REGION_CENSUS = "0009902002"
INDUSTRY_CENSUS = "0009903003"

VALUE_PATH = "$.GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE"
CLASS_PATH = "$.GET_STATS_DATA.STATISTICAL_DATA.CLASS_INF.CLASS_OBJ"
VALUE_SCHEMA = ("array<struct<`@tab`:string,`@cat01`:string,`@area`:string,`@time`:string,"
                "`@unit`:string,`$`:string>>")
CLASS_OBJ_SCHEMA = "array<struct<`@id`:string,`@name`:string,`CLASS`:string>>"
CLASS_SCHEMA = "array<struct<`@code`:string,`@name`:string>>"


def spread(payloads: DataFrame) -> DataFrame:
    """Spread responses over all task slots before parsing when the input has fewer partitions.

    A few large responses in one file would otherwise be parsed by one task; with many input
    files (the large-data case) the input is already spread and nothing is shuffled."""
    slots = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < slots:
        return payloads.repartition(slots)
    return payloads


def value_entries(payloads: DataFrame, stats_data_id: str | None = None) -> DataFrame:
    """One row per VALUE entry with the response's metadata; ``raw_value`` is the text of ``$``."""
    if stats_data_id is not None:
        payloads = payloads.where(F.col("stats_data_id") == stats_data_id)
    payloads = spread(payloads)
    arr = F.from_json(F.get_json_object("body", VALUE_PATH), VALUE_SCHEMA)
    rows = payloads.select("response_id", "stats_data_id", "area_param", "year_param", "fetched_at",
                           F.posexplode(arr).alias("pos", "e"))
    return rows.select(
        "response_id", "stats_data_id", "area_param", "year_param", "fetched_at", "pos",
        F.col("e.`@tab`").alias("tab"), F.col("e.`@cat01`").alias("cat01"), F.col("e.`@area`").alias("area"),
        F.col("e.`@time`").alias("time"), F.col("e.`@unit`").alias("unit"), F.col("e.`$`").alias("raw_value"))


def with_parsed_value(entries: DataFrame) -> DataFrame:
    """Parse ``raw_value`` as a decimal number; unparsable or empty values become null."""
    return entries.withColumn("value", parse_decimal_text("raw_value"))


def time_year(col="time"):
    return F.substring(F.col(col), 1, 4).try_cast("int")


def time_month(col="time"):
    return F.substring(F.col(col), 7, 2).try_cast("int")


def class_entries(payloads: DataFrame) -> DataFrame:
    """One row per (response, class, code) from CLASS_INF, both levels one-or-many."""
    objs = F.from_json(F.get_json_object("body", CLASS_PATH), CLASS_OBJ_SCHEMA)
    level1 = spread(payloads).select("response_id", "stats_data_id", "fetched_at", F.explode(objs).alias("o"))
    level2 = level1.select(
        "response_id", "stats_data_id", "fetched_at", F.col("o.`@id`").alias("class_id"),
        F.col("o.`@name`").alias("class_name"),
        F.explode(F.from_json(F.col("o.CLASS"), CLASS_SCHEMA)).alias("c"))
    return level2.select("response_id", "stats_data_id", "fetched_at", "class_id", "class_name",
                         F.col("c.`@code`").alias("code"), F.col("c.`@name`").alias("code_name"))


def latest_by(df: DataFrame, keys: list[str], values: list[str], order: list[str]) -> DataFrame:
    """Per key, the values of the row that is largest in ``order`` (a map-side-combined max_by)."""
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def class_labels(payloads: DataFrame) -> DataFrame:
    """Code-to-label rows per (statistic, class, code); the latest response wins."""
    entries = class_entries(payloads)
    return latest_by(entries, ["stats_data_id", "class_id", "code"], ["class_name", "code_name"],
                     ["fetched_at", "response_id"]).select(
        "stats_data_id", "class_id", "class_name", "code", "code_name")
