"""What sellers charge and earn over time: price changes of each offer and revenue by quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import pct
from marketlens.operators.asof import asof_join
from marketlens.sources.catalog import as_tables

AMOUNT = "decimal(22,2)"


def offer_price_changes(spark: SparkSession, source) -> DataFrame:
    """Every order line with the price at which its seller last sold the same product before.

    Of several lines at that earlier moment the cheapest counts. The time of purchase decides, not the order of rows."""
    t = as_tables(spark, source)
    orders = t.market_orders.select("order_id", F.col("order_purchase_timestamp").alias("sold_at"))
    lines = t.order_items.join(orders, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "sold_at", "price")
    found = asof_join(lines, None, ["product_id", "seller_id"], "sold_at", "sold_at", ["price"])
    return found.select(*lines.columns, F.col("previous.price").alias("previous_price"),
                        F.col("previous.time").alias("previous_sold_at"),
                        pct(F.col("price") - F.col("previous.price"), "previous.price").alias("change_pct"))


def seller_growth(spark: SparkSession, source) -> DataFrame:
    """Delivered revenue of each seller per quarter against the quarter before.

    A seller has a row for every quarter from the first with a sale to the last of all sellers, also without sales."""
    t = as_tables(spark, source)
    orders = t.market_orders.where(F.col("order_status") == "delivered").select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "quarter").alias("quarter"))
    sales = (t.order_items.join(orders, "order_id").groupBy("seller_id", "quarter", "order_id").agg(F.sum("price").alias("price"))
             .groupBy("seller_id", "quarter").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue")))
    last = sales.agg(F.max("quarter")).first()[0]
    every = sales.groupBy("seller_id").agg(F.min("quarter").alias("first")).select(
        "seller_id", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 3 months"))).alias("quarter"))
    before = F.lag("revenue").over(Window.partitionBy("seller_id").orderBy("quarter"))
    return (every.join(sales, ["seller_id", "quarter"], "left")
            .select("seller_id", "quarter", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"))
            .withColumn("previous_revenue", before)
            .withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast(AMOUNT))
            .withColumn("change_pct", pct("change", "previous_revenue")))


OFFER_PRICE_CHANGES_SQL = """
WITH l AS (SELECT i.order_id, order_item_id, product_id, seller_id, order_purchase_timestamp AS sold_at, price
           FROM order_items i JOIN market_orders o ON i.order_id = o.order_id),
m AS (SELECT product_id, seller_id, sold_at, min(price) AS price FROM l GROUP BY ALL),
p AS (SELECT product_id, seller_id, sold_at, lag(price) OVER w AS previous_price, lag(sold_at) OVER w AS previous_sold_at
      FROM m WINDOW w AS (PARTITION BY product_id, seller_id ORDER BY sold_at))
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.sold_at, l.price, previous_price, previous_sold_at,
       CASE WHEN previous_price <> 0 THEN (l.price - previous_price)::DOUBLE * 100 / previous_price::DOUBLE END AS change_pct
FROM l JOIN p ON l.product_id = p.product_id AND l.seller_id = p.seller_id AND l.sold_at = p.sold_at
"""

SELLER_GROWTH_SQL = """
WITH s AS (SELECT seller_id, date_trunc('quarter', order_purchase_timestamp)::DATE AS quarter, order_id, price
           FROM order_items JOIN market_orders USING (order_id) WHERE order_status = 'delivered'),
f AS (SELECT seller_id, min(quarter) AS first FROM s GROUP BY 1),
q AS (SELECT seller_id, unnest(generate_series(first, (SELECT max(quarter) FROM s), INTERVAL 3 MONTH))::DATE AS quarter FROM f),
r AS (SELECT q.seller_id, q.quarter, count(DISTINCT s.order_id)::BIGINT AS orders,
             coalesce(sum(s.price), 0)::DECIMAL(22,2) AS revenue
      FROM q LEFT JOIN s ON q.seller_id = s.seller_id AND q.quarter = s.quarter GROUP BY 1, 2),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY seller_id ORDER BY quarter) AS previous_revenue FROM r)
SELECT *, revenue - previous_revenue AS change,
       CASE WHEN previous_revenue <> 0 THEN (revenue - previous_revenue)::DOUBLE * 100 / previous_revenue::DOUBLE END AS change_pct
FROM p
"""
