"""When persons buy again: repurchase curves that allow for persons who may still return.

Most persons of a marketplace have ordered once, many of them only recently. Counting them as lost makes every young
month look bad. The Kaplan-Meier estimate lets each person count for as long as they have been observed.

Orders are reduced to one row per person, and those to one row per state and number of days, so that the running
products go over as many rows as there are days, however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import day_of
from marketlens.sources.catalog import as_tables

ALL_STATES = "all"


def waits(orders: DataFrame, last: Column) -> DataFrame:
    """customer_state, days and returned for each person of ``orders`` (person, state, order_id, ordered_at).

    ``days`` lie between the first day with an order and the next one (returned), or else the day ``last``, up to which persons are observed.
    The state is that of the first order; a person has one entry for each day, so the calendar bounds their number."""
    days = orders.groupBy("person", day_of("ordered_at").alias("day")).agg(
        F.min(F.struct("ordered_at", "order_id", "state")).alias("first"))
    persons = days.groupBy("person").agg(F.min("first").getField("state").alias("customer_state"),
                                         F.sort_array(F.collect_list("day")).alias("days"))
    second = F.get("days", F.lit(1))
    return persons.select("customer_state", F.datediff(F.coalesce(second, last), F.get("days", F.lit(0))).alias("days"),
                          second.isNotNull().alias("returned"))


def curve(waited: DataFrame) -> DataFrame:
    """The share of persons still to return after each number of days on which someone did, by state and for all."""
    ended = waited.groupBy("customer_state", "days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("returned").alias("returned"))
    levels = F.explode(F.array("customer_state", F.lit(ALL_STATES)))
    ended = ended.withColumn("customer_state", levels).groupBy("customer_state", "days").agg(
        F.sum("ended").alias("ended"), F.sum("returned").alias("returned"))
    by_state = Window.partitionBy("customer_state")
    at_risk = ended.withColumn("at_risk", F.sum("ended").over(by_state.orderBy(F.desc("days"))))
    stays = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_state.orderBy("days"))
    return at_risk.select("customer_state", "days", "at_risk", "returned", stays.alias("not_returned_share")).where("returned > 0")


def repurchase_curve(spark: SparkSession, source) -> DataFrame:
    """How long persons take to order again after their first delivered order, by customer state."""
    t = as_tables(spark, source)
    orders = t.market_orders.where(F.col("order_status") == "delivered").select(
        "customer_id", "order_id", F.col("order_purchase_timestamp").alias("ordered_at"))
    buyers = t.order_buyers.select("customer_id", F.col("customer_unique_id").alias("person"), F.col("customer_state").alias("state"))
    last = orders.agg(F.max(day_of("ordered_at"))).scalar()  # from the orders alone, so that the join runs once
    return curve(waits(orders.join(buyers, "customer_id"), last))


REPURCHASE_CURVE_SQL = """
WITH o AS (SELECT customer_unique_id AS person, customer_state, order_id, order_purchase_timestamp AS moment,
                  order_purchase_timestamp::DATE AS day
           FROM market_orders JOIN order_buyers USING (customer_id) WHERE order_status = 'delivered'),
f AS (SELECT person, min(day) AS day, arg_min(customer_state, (moment, order_id)) AS customer_state FROM o GROUP BY person),
n AS (SELECT f.person, min(o.day) AS day FROM f JOIN o ON o.person = f.person AND o.day > f.day GROUP BY f.person),
l AS (SELECT max(order_purchase_timestamp)::DATE AS day FROM market_orders WHERE order_status = 'delivered'),
w AS (SELECT customer_state, coalesce(n.day, (SELECT day FROM l)) - f.day AS days, n.day IS NOT NULL AS returned
      FROM f LEFT JOIN n ON n.person = f.person),
a AS (SELECT * FROM w UNION ALL SELECT 'all', days, returned FROM w),
r AS (SELECT customer_state, days, (SELECT count(*) FROM a b WHERE b.customer_state = a.customer_state AND b.days >= a.days) AS at_risk,
             count(*) AS returned
      FROM a WHERE returned GROUP BY customer_state, days)
SELECT customer_state, days::INT AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS not_returned_share
FROM r
"""
