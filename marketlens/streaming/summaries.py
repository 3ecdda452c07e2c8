"""Streaming jobs over rows that may arrive in any order and any time late.

Each micro-batch is reduced to a summary that adds up with those of other batches, and the summary is stored under the
number of the batch. A batch that is repeated after a stop replaces its own summary, so no row is lost or counts twice.
The stored summaries take the place of state in memory: nothing has to be dropped for coming late, and one order or
customer may hold any share of the rows. Results are read from all summaries together.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.catalog import as_tables
from marketlens.sources.fs import child_dirs
from marketlens.streaming.common import current_run, job_folder, read_table_stream

AMOUNT = "decimal(22,2)"


def stored_summaries(spark: SparkSession, stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Bring the summaries below ``folder`` up to date with ``stream``, and return all of them."""
    path = os.path.join(folder, "summaries")

    def store(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", os.path.join(folder, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = summarise(spark.createDataFrame([], stream.schema)).schema
    if not child_dirs(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def payment_reconciliation(spark: SparkSession, source, folder: str | None = None, max_files_per_trigger: int = 100) -> DataFrame:
    """What the lines of each order cost against what was paid, while lines and payments arrive as streams.

    Both streams feed one table of sums per order, so a payment meets its order however far apart the two arrive. A
    negative difference is still owed."""
    t = as_tables(spark, source)
    folder = folder or job_folder(spark, "payment-reconciliation", t)
    for name in ("order_items", "order_payments"):  # a replaced file of either table starts a new run
        folder = current_run(spark, os.path.join(folder, name), t.path(name))
    lines, payments = (read_table_stream(spark, t, name, max_files_per_trigger) for name in ("order_items", "order_payments"))
    none = F.lit(None).cast("decimal(13,2)")
    amounts = lines.select("order_id", (F.col("price") + F.col("freight_value")).alias("billed"), none.alias("paid")).unionByName(
        payments.select("order_id", none.alias("billed"), F.col("payment_value").cast("decimal(13,2)").alias("paid")))

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(*(F.sum(c).cast(AMOUNT).alias(c) for c in ("billed", "paid")))

    owed = F.coalesce("paid", F.lit(0)) - F.coalesce("billed", F.lit(0))
    return totals(stored_summaries(spark, amounts, totals, folder)).withColumn("difference", owed.cast(AMOUNT))


def _invoice_moments(lines: DataFrame) -> DataFrame:
    counted = (F.col("customer_code").isNotNull() & ~F.col("invoice").startswith("C") & (F.col("quantity") > 0) & (F.col("price") > 0))
    return lines.where(counted).groupBy("customer_code", "invoice_date", "invoice").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("price")).alias("revenue"))


def occasions(moments: DataFrame, gap_days: int) -> DataFrame:
    """Buying occasions from rows of customer, moment and invoice.

    The window sees each moment of a customer once; invoices carry minutes, so the calendar bounds their number."""
    times = moments.select("customer_code", "invoice_date").distinct()
    order = Window.partitionBy("customer_code").orderBy("invoice_date")
    before = F.lag("invoice_date").over(order)
    opens = before.isNull() | (F.col("invoice_date") > before + F.make_dt_interval(F.lit(gap_days)))
    started = times.withColumn("opened", F.when(opens, F.col("invoice_date"))).withColumn(
        "started_at", F.last("opened", ignorenulls=True).over(order)).drop("opened")
    return (moments.join(started, ["customer_code", "invoice_date"]).groupBy("customer_code", "started_at", "invoice")
            .agg(F.max("invoice_date").alias("ended_at"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
            .groupBy("customer_code", "started_at")
            .agg(F.max("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("invoices"), F.sum("lines").alias("lines"),
                 F.sum("revenue").alias("revenue")))


def shop_buying_occasions(spark: SparkSession, source, gap_days: int = 7, folder: str | None = None,
                          max_files_per_trigger: int = 100) -> DataFrame:
    """Purchases of each shop customer that follow one another within ``gap_days`` days, as invoice lines stream in.

    A late line may prolong an occasion or join two, because occasions are formed from all stored moments."""
    t = as_tables(spark, source)
    folder = current_run(spark, folder or job_folder(spark, "buying-occasions", t), t.path("invoice_lines"))
    lines = read_table_stream(spark, t, "invoice_lines", max_files_per_trigger)
    return occasions(stored_summaries(spark, lines, _invoice_moments, folder), gap_days)


PAYMENT_RECONCILIATION_SQL = """
WITH b AS (SELECT order_id, sum(price + freight_value) AS billed FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1)
SELECT coalesce(b.order_id, p.order_id) AS order_id, billed, paid, coalesce(paid, 0) - coalesce(billed, 0) AS difference
FROM b FULL JOIN p ON b.order_id = p.order_id
"""

SHOP_BUYING_OCCASIONS_SQL = """
WITH l AS (SELECT *, lag(invoice_date) OVER (PARTITION BY customer_code ORDER BY invoice_date) AS before FROM invoice_lines
           WHERE customer_code IS NOT NULL AND NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0),
n AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR invoice_date > before + INTERVAL 7 DAY)
                  OVER (PARTITION BY customer_code ORDER BY invoice_date) AS occasion FROM l)
SELECT customer_code, min(invoice_date) AS started_at, max(invoice_date) AS ended_at, count(DISTINCT invoice)::BIGINT AS invoices,
       count(*)::BIGINT AS lines, sum(quantity * price) AS revenue
FROM n GROUP BY customer_code, occasion
"""
