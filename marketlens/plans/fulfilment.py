"""Orders on their way: overdue orders, the backlog of each seller, and how far off delivery promises are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import day_of, days_between, pct
from marketlens.operators.ordering import with_global_position
from marketlens.sources.catalog import as_tables

CLOSED = ("delivered", "canceled", "unavailable")
STEPS = [("order_delivered_carrier_date", "handed over"), ("order_approved_at", "approved"),
         ("order_purchase_timestamp", "purchased")]  # the furthest first


def _open_status():
    return ~F.lower(F.trim("order_status")).isin(*CLOSED)


def overdue_orders(spark: SparkSession, source, as_of: dt.date | str = "2024-01-01") -> DataFrame:
    """Open orders whose promised delivery date lies before ``as_of``, and the step that they are stuck in."""
    today = F.lit(str(as_of)).cast("date")
    orders = as_tables(spark, source).market_orders
    late = orders.where(_open_status() & F.col("order_delivered_customer_date").isNull()
                        & (day_of("order_estimated_delivery_date") < today))
    step = F.coalesce(*(F.when(F.col(c).isNotNull(), F.lit(name)) for c, name in STEPS))
    reached = F.coalesce(*(F.col(c) for c, _ in STEPS))
    return late.select("order_id", "order_status", day_of("order_estimated_delivery_date").alias("promised_date"),
                       F.datediff(today, day_of("order_estimated_delivery_date")).alias("days_overdue"),
                       step.alias("last_step"), reached.alias("last_step_at"),
                       F.datediff(today, day_of(reached)).alias("days_in_step"))


def peak_overlap(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key``: intervals, open_ended (without an end), peak (the most that hold at one moment) and peak_at (the
    earliest such moment). Starts belong to an interval and ends do not.

    Each start counts up and each end counts down. The running count is taken over all keys at once, in the order of
    key and time, so a key with many intervals spreads over many tasks; what earlier keys leave over is taken off."""
    steps = (intervals.select(key, F.col(start).alias("_at"), F.lit(1).alias("_step"))
             .unionByName(intervals.where(F.col(end).isNotNull()).select(key, F.col(end).alias("_at"), F.lit(-1).alias("_step"))))
    moments = steps.groupBy(key, "_at").agg(
        F.sum("_step").alias("_step"), F.sum(F.when(F.col("_step") > 0, 1).otherwise(0)).alias("_starts"))
    running = with_global_position(moments, [(key, True), ("_at", True)], running={"_open": "_step"})
    return running.groupBy(key).agg(
        F.sum("_starts").alias("intervals"), F.sum("_step").alias("open_ended"),
        (F.max("_open") - F.min_by(F.col("_open") - F.col("_step"), "_pos")).alias("peak"),
        F.max_by("_at", F.struct("_open", -F.col("_pos"))).alias("peak_at"))


def seller_backlog(spark: SparkSession, source) -> DataFrame:
    """Peak number of orders that waited at a seller for handover to the carrier at the same time, and when."""
    t = as_tables(spark, source)
    handover = F.coalesce("order_delivered_carrier_date", "order_delivered_customer_date")
    orders = t.market_orders.select("order_id", F.col("order_purchase_timestamp").alias("bought"), handover.alias("handed"),
                                    _open_status().alias("open"))
    waits = orders.where(F.when(F.col("handed").isNull(), F.col("open")).otherwise(F.col("handed") > F.col("bought")))
    at_sellers = t.order_items.select("order_id", "seller_id").distinct().join(waits, "order_id")
    return peak_overlap(at_sellers, "seller_id", "bought", "handed").select(
        "seller_id", F.col("intervals").alias("orders"), F.col("open_ended").alias("still_waiting"),
        F.col("peak").alias("peak_waiting"), "peak_at")


def delivery_promise_bias(spark: SparkSession, source, target_pct: float = 90) -> DataFrame:
    """Days between promised and actual delivery for each pair of seller state and customer state.

    ``correction_days`` is the largest number of days by which promises could have been shorter with still
    ``target_pct`` percent of the orders on time; a negative one says how many more days they needed."""
    t = as_tables(spark, source)
    early = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    orders = (t.market_orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id", early.alias("early"))
              .dropna().join(t.order_buyers.select("customer_id", "customer_state"), "customer_id"))
    lines = t.order_items.select("order_id", "seller_id").join(t.market_sellers.select("seller_id", "seller_state"), "seller_id")
    pair = ["seller_state", "customer_state"]
    days = (lines.select("order_id", "seller_state").distinct().join(orders, "order_id").groupBy(*pair, "early")
            .agg(F.count(F.lit(1)).alias("n")))  # one row per pair and number of days
    least = Window.partitionBy(*pair).orderBy(F.desc("early"))
    whole = Window.partitionBy(*pair)
    enough = F.sum("n").over(least) * 100 >= F.sum("n").over(whole) * F.lit(target_pct)
    return days.withColumn("enough", enough).groupBy(*pair).agg(
        F.sum("n").alias("orders"), (F.sum(F.col("n") * F.col("early")) / F.sum("n")).alias("avg_days_early"),
        pct(F.sum(F.when(F.col("early") >= 0, F.col("n")).otherwise(0)), F.sum("n")).alias("on_time_pct"),
        F.max(F.when(F.col("enough"), F.col("early"))).alias("correction_days"))


OVERDUE_ORDERS_SQL = """
WITH o AS (SELECT *, order_estimated_delivery_date::DATE AS promised_date FROM market_orders
           WHERE lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable')
             AND order_delivered_customer_date IS NULL AND order_estimated_delivery_date::DATE < DATE '2024-01-01'),
s AS (SELECT *, CASE WHEN order_delivered_carrier_date IS NOT NULL THEN 'handed over'
                     WHEN order_approved_at IS NOT NULL THEN 'approved' ELSE 'purchased' END AS last_step,
             coalesce(order_delivered_carrier_date, order_approved_at, order_purchase_timestamp) AS last_step_at FROM o)
SELECT order_id, order_status, promised_date, (DATE '2024-01-01' - promised_date)::INT AS days_overdue, last_step,
       last_step_at, (DATE '2024-01-01' - last_step_at::DATE)::INT AS days_in_step
FROM s
"""

SELLER_BACKLOG_SQL = """
WITH w AS (SELECT DISTINCT seller_id, o.order_id, order_purchase_timestamp AS a,
                  coalesce(order_delivered_carrier_date, order_delivered_customer_date) AS b, order_status
           FROM order_items i JOIN market_orders o ON i.order_id = o.order_id),
k AS (SELECT * FROM w WHERE CASE WHEN b IS NULL THEN lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable')
                                 ELSE b > a END),
p AS (SELECT x.seller_id, x.a, count(*) AS waiting
      FROM (SELECT DISTINCT seller_id, a FROM k) x JOIN k y ON x.seller_id = y.seller_id AND y.a <= x.a AND (y.b IS NULL OR y.b > x.a)
      GROUP BY ALL),
m AS (SELECT seller_id, max(waiting) AS peak, arg_max(a, (waiting, -epoch(a))) AS peak_at FROM p GROUP BY 1)
SELECT seller_id, count(*)::BIGINT AS orders, count(*) FILTER (WHERE b IS NULL)::BIGINT AS still_waiting,
       any_value(peak)::BIGINT AS peak_waiting, any_value(peak_at) AS peak_at
FROM k JOIN m USING (seller_id) GROUP BY 1
"""

DELIVERY_PROMISE_BIAS_SQL = """
WITH d AS (SELECT DISTINCT seller_state, customer_state, o.order_id,
                  order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE AS early
           FROM market_orders o JOIN order_buyers USING (customer_id) JOIN order_items i ON o.order_id = i.order_id
           JOIN market_sellers USING (seller_id)
           WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
             AND order_estimated_delivery_date IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY seller_state, customer_state ORDER BY early DESC) AS at_least,
             count(*) OVER (PARTITION BY seller_state, customer_state) AS n FROM d)
SELECT seller_state, customer_state, count(*)::BIGINT AS orders, avg(early) AS avg_days_early,
       count(*) FILTER (WHERE early >= 0) * 100.0 / count(*) AS on_time_pct,
       (max(early) FILTER (WHERE at_least * 100 >= n * 90))::INT AS correction_days
FROM r GROUP BY 1, 2
"""
