"""Returned shop lines and the purchases that they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import days_between
from marketlens.operators.asof import asof_join
from marketlens.plans.basket import SERVICE_CODES
from marketlens.sources.catalog import as_tables


def shop_returns(spark: SparkSession, source) -> DataFrame:
    """Every returned line with the latest purchase of the same customer and product that is not after it.

    Lines of that customer, product and moment are one purchase. Without a customer code nothing matches."""
    lines = as_tables(spark, source).invoice_lines.where(~F.col("stock_code").isin(*SERVICE_CODES))
    cancelled = F.col("invoice").startswith("C")
    back = lines.where(cancelled & (F.col("quantity") < 0)).select(
        "invoice", "stock_code", "customer_code", "invoice_date", (-F.col("quantity")).alias("returned"))
    bought = lines.where(~cancelled & (F.col("quantity") > 0) & (F.col("price") > 0) & F.col("customer_code").isNotNull())
    purchases = bought.groupBy("customer_code", "stock_code", "invoice_date").agg(F.sum("quantity").alias("purchased"))
    found = asof_join(back, purchases, ["customer_code", "stock_code"], "invoice_date", "invoice_date", ["purchased"],
                      into="purchase", allow_equal=True)
    return found.select(*back.columns, F.col("purchase.time").alias("purchased_at"),
                        F.col("purchase.purchased").alias("purchased"),
                        days_between("invoice_date", "purchase.time").alias("days_kept"))


SHOP_RETURNS_SQL = """
WITH l AS (SELECT * FROM invoice_lines WHERE stock_code NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'PADS', 'D', 'C2')),
r AS (SELECT invoice, stock_code, customer_code, invoice_date, -quantity AS returned
      FROM l WHERE starts_with(invoice, 'C') AND quantity < 0),
p AS (SELECT customer_code, stock_code, invoice_date AS purchased_at, sum(quantity)::BIGINT AS purchased
      FROM l WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0 GROUP BY ALL)
SELECT r.*, p.purchased_at, p.purchased, (r.invoice_date::DATE - p.purchased_at::DATE)::INT AS days_kept
FROM r ASOF LEFT JOIN p
  ON r.customer_code = p.customer_code AND r.stock_code = p.stock_code AND r.invoice_date >= p.purchased_at
"""
