"""Streaming marketplace jobs: monthly delivered revenue, daily deliveries, cleaned invoice lines.

The aggregations keep their running totals in Spark's checkpointed state store and publish
the complete result after every micro-batch by replacing the stored table, so a restart
from the saved progress neither loses nor repeats rows. No watermark is set: late orders
(purchase month long past) must still count, and the state is bounded by the number of
months / days, not by the number of orders. The invoice cleaner appends through the file
sink, which commits each micro-batch exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import day_of, month_start, ratio
from marketlens.plans.basket import clean_condition
from marketlens.session import checkpointed
from marketlens.sources.catalog import as_tables
from marketlens.streaming.common import current_run, job_folder, read_table_stream


def _run_complete(agg: DataFrame, output: str, checkpoint: str) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (agg.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def orders_stream_revenue_monthly(spark: SparkSession, source, folder: str | None = None,
                                  max_files_per_trigger: int = 100) -> DataFrame:
    """Monthly delivered revenue kept up to date while order rows stream in; payments are stored."""
    t = as_tables(spark, source)
    folder = current_run(spark, folder or job_folder(spark, "orders-revenue-monthly", t), t.path("market_orders"))
    orders = read_table_stream(spark, t, "market_orders", max_files_per_trigger)
    pays = checkpointed(t.order_payments.groupBy("order_id").agg(  # added up once, not for every batch
        F.count(F.lit(1)).alias("n_pay"), F.sum("payment_value").alias("s_pay")))
    delivered = (orders.where(F.col("order_status") == "delivered")
                 .select("order_id", month_start("order_purchase_timestamp").alias("month")))
    agg = delivered.join(pays, "order_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("s_pay").alias("revenue"), F.sum("n_pay").alias("payments"))
    output = os.path.join(folder, "result")
    _run_complete(agg, output, os.path.join(folder, "checkpoint"))
    stored = spark.read.parquet(output)
    return stored.select("month", F.col("orders").cast("long"), F.col("revenue").cast("double").alias("revenue"),
                         ratio("revenue", "payments").alias("aov"))


def delivery_stream_daily(spark: SparkSession, source, folder: str | None = None,
                          max_files_per_trigger: int = 100) -> DataFrame:
    """Running daily counts of delivered orders and on-time deliveries as order rows stream in."""
    t = as_tables(spark, source)
    folder = current_run(spark, folder or job_folder(spark, "delivery-daily", t), t.path("market_orders"))
    orders = read_table_stream(spark, t, "market_orders", max_files_per_trigger)
    rows = orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull())
    on_time = day_of("order_delivered_customer_date") <= day_of("order_estimated_delivery_date")
    agg = rows.groupBy(day_of("order_delivered_customer_date").alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count(F.when(on_time, True)).alias("on_time_orders"))
    output = os.path.join(folder, "result")
    _run_complete(agg, output, os.path.join(folder, "checkpoint"))
    stored = spark.read.parquet(output)
    return stored.select("delivery_day", F.col("delivered_orders").cast("long"), F.col("on_time_orders").cast("long"),
                         (F.col("on_time_orders") * 100.0 / F.col("delivered_orders")).alias("on_time_pct"))


def invoice_stream_clean_append(spark: SparkSession, source, folder: str | None = None,
                                max_files_per_trigger: int = 100) -> DataFrame:
    """Clean streaming invoice lines with the basket rules and append kept rows to the cleaned table."""
    t = as_tables(spark, source)
    folder = current_run(spark, folder or job_folder(spark, "invoice-clean", t), t.path("invoice_lines"))
    lines = read_table_stream(spark, t, "invoice_lines", max_files_per_trigger)
    output = os.path.join(folder, "cleaned")
    query = (lines.where(clean_condition()).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True)
             .start(output))
    query.awaitTermination()
    return spark.read.parquet(output)


ORDERS_STREAM_REVENUE_MONTHLY_SQL = """
SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, count(DISTINCT o.order_id)::BIGINT AS orders,
       sum(p.payment_value)::DOUBLE AS revenue, avg(p.payment_value)::DOUBLE AS aov
FROM market_orders o JOIN order_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered' GROUP BY 1
"""

DELIVERY_STREAM_DAILY_SQL = """
SELECT order_delivered_customer_date::DATE AS delivery_day, count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE)::BIGINT
         AS on_time_orders,
       count(*) FILTER (WHERE order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE) * 100.0
         / count(*) AS on_time_pct
FROM market_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

INVOICE_STREAM_CLEAN_APPEND_SQL = """
SELECT * FROM invoice_lines
WHERE NOT starts_with(invoice, 'C') AND country = 'United Kingdom' AND quantity > 0 AND price > 0
  AND customer_code IS NOT NULL AND description IS NOT NULL
  AND stock_code NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'PADS', 'D', 'C2')
"""
