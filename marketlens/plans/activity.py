"""Figures at every level and for any period: a revenue cube, and active persons from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import day_of, month_start
from marketlens.session import checkpointed, stored_result_path
from marketlens.sources.catalog import as_tables

SKETCH_BITS = 13  # registers of a daily sketch, as a power of two: a standard error of about 1.2 %


def revenue_cube(spark: SparkSession, source) -> DataFrame:
    """Revenue, orders and distinct persons by customer state, product category and month, with totals at all levels.

    A null dimension is totalled over. Lines are first reduced to one row per order and category. An order has one state
    and one month, so orders add up over those, and only totals over categories need a count of their own. Persons are
    the only figure that is counted anew at each level."""
    t = as_tables(spark, source)
    orders = (t.market_orders.where(F.col("order_status") == "delivered")
              .select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("month"))
              .join(t.order_buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))
    products = t.market_products.select("product_id", "product_category_name").join(
        F.broadcast(t.category_names), "product_category_name", "left")
    category = F.coalesce("product_category_name_english", F.lit("Unknown"))
    levels = ["customer_state", "category", "month"]
    sold = checkpointed(t.order_items.select("order_id", "product_id", "price").join(products, "product_id", "left")
                        .groupBy("order_id", category.alias("category")).agg(F.sum("price").alias("revenue"))
                        .join(orders, "order_id"))

    cells = sold.groupBy(*levels).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    by_category = cells.cube(*levels).agg(
        F.sum("revenue").alias("revenue"), F.when(F.grouping("category") == 0, F.sum("orders")).alias("orders"))
    over_categories = (sold.select("order_id", "customer_state", "month").distinct().groupBy("customer_state", "month").count()
                       .cube("customer_state", "month").agg(F.sum("count").alias("orders")))
    persons = sold.select(*levels, "customer_unique_id").distinct().cube(*levels).agg(
        F.countDistinct("customer_unique_id").alias("persons"))
    parts = by_category.unionByName(over_categories, allowMissingColumns=True).unionByName(persons, allowMissingColumns=True)
    return parts.groupBy(*levels).agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                                      F.sum("orders").alias("orders"), F.sum("persons").alias("persons"))


def daily_persons(spark: SparkSession, source) -> DataFrame:
    """One row per day with orders: their number, and a sketch of the persons who ordered."""
    t = as_tables(spark, source)
    orders = t.market_orders.select("customer_id", day_of("order_purchase_timestamp").alias("day"))
    return (orders.join(t.order_buyers.select("customer_id", "customer_unique_id"), "customer_id").groupBy("day")
            .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("persons")))


def active_persons(days: DataFrame, window_days: int) -> DataFrame:
    """For every calendar day: orders, and about how many persons ordered, in the ``window_days`` days up to it.

    Each stored day counts towards the days that its window reaches, where the sketches are merged."""
    ends = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    reached = days.select(F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("day"), "orders", "persons")
    merged = reached.groupBy("day").agg(F.sum("orders").alias("orders"),
                                        F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("persons_approx"))
    return calendar.join(merged, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("persons_approx", F.lit(0)).alias("persons_approx"))


def active_persons_rolling(spark: SparkSession, source, window_days: int = 30, output: str | None = None) -> DataFrame:
    """About how many distinct persons ordered in the last ``window_days`` days, for every day.

    The daily summaries are stored in ``output``; ``active_persons`` answers any other period from them alone."""
    output = output or stored_result_path(spark, "daily_persons")
    daily_persons(spark, source).write.mode("overwrite").parquet(output)
    return active_persons(spark.read.parquet(output), window_days)


REVENUE_CUBE_SQL = """
SELECT customer_state, coalesce(product_category_name_english, 'Unknown') AS category,
       date_trunc('month', order_purchase_timestamp)::DATE AS month, sum(price)::DECIMAL(22,2) AS revenue,
       count(DISTINCT o.order_id)::BIGINT AS orders, count(DISTINCT customer_unique_id)::BIGINT AS persons
FROM order_items i JOIN market_orders o ON i.order_id = o.order_id JOIN order_buyers b ON o.customer_id = b.customer_id
LEFT JOIN market_products p ON i.product_id = p.product_id
LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
WHERE order_status = 'delivered'
GROUP BY CUBE (customer_state, coalesce(product_category_name_english, 'Unknown'),
               date_trunc('month', order_purchase_timestamp)::DATE)
"""
