"""Checks of the marketplace tables before they are analysed; failing rows go to a quarantine.

Each table is read once: ids are looked up in the distinct ids of the table they refer to, every
row gets the names of the checks it fails, and failing rows are written per table, once for each
of these names. The sources stay as they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import work_path
from marketlens.sources.catalog import as_tables

ORDER_STATUSES = ("created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable")
# check: (table, column, table that must hold the value)
REFERENCES = {
    "unknown_buyer": ("market_orders", "customer_id", "order_buyers"),
    "unpaid": ("market_orders", "order_id", "order_payments"),
    "item_unknown_order": ("order_items", "order_id", "market_orders"),
    "item_unknown_product": ("order_items", "product_id", "market_products"),
    "item_unknown_seller": ("order_items", "seller_id", "market_sellers"),
    "payment_unknown_order": ("order_payments", "order_id", "market_orders"),
    "review_unknown_order": ("order_reviews", "order_id", "market_orders"),
    "untranslated_category": ("market_products", "product_category_name", "category_names"),
}
COPIES_A_ROW = 10_000  # copies that one intermediate row stands for


def order_conditions() -> dict[str, Column]:
    delivered = F.col("order_delivered_customer_date")
    return {
        "unknown_status": ~F.coalesce(F.col("order_status").isin(*ORDER_STATUSES), F.lit(False)),
        "undated_delivery": (F.col("order_status") == "delivered") & delivered.isNull(),
        "delivered_before_carrier": delivered < F.col("order_delivered_carrier_date"),
        "delivered_before_purchase": delivered < F.col("order_purchase_timestamp"),
    }


def failing_rows(t, table: str) -> DataFrame:
    """Rows of ``table`` with ``check_name``, once for each check that they fail."""
    rows = t[table]
    columns = rows.columns
    conditions = order_conditions() if table == "market_orders" else {}
    for check, (owner, column, target) in REFERENCES.items():
        if owner == table:
            known = t[target].select(F.col(column).alias(f"_{check}")).where(F.col(column).isNotNull()).distinct()
            rows = rows.join(known, rows[column] == known[f"_{check}"], "left")
            conditions[check] = F.col(f"_{check}").isNull()
            if check == "untranslated_category":
                conditions[check] &= F.col(column).isNotNull()
    failed = F.array_compact(F.array(*[F.when(c, F.lit(check)) for check, c in conditions.items()]))
    return rows.select(*columns, F.explode(failed).alias("check_name"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """The copies beyond the first of rows that are equal in every column."""
    groups = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_copies")).where("_copies > 0")
    blocks = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_A_ROW))).alias("_from"))
    last = F.least(F.col("_copies") - 1, F.col("_from") + COPIES_A_ROW - 1)
    return blocks.select(*df.columns, F.explode(F.sequence("_from", last)).alias("_copy")).drop("_copy")


def marketplace_data_checks(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Rows checked and failed per check; failing rows are kept in ``output/<table>``.

    Without ``output`` each run writes to a new folder of the shared work folder."""
    t = as_tables(spark, source)
    output = output or work_path(spark, "quarantine", uuid.uuid4().hex)
    tables = {check: owner for check, (owner, _, _) in REFERENCES.items()}
    tables |= dict.fromkeys(order_conditions(), "market_orders") | {"review_repeated": "order_reviews"}
    report = []
    for table in dict.fromkeys(tables.values()):
        failing = failing_rows(t, table)
        if table == "order_reviews":
            failing = failing.unionByName(repeated_rows(t[table]).withColumn("check_name", F.lit("review_repeated")))
        path = os.path.join(output, table)
        failing.write.mode("overwrite").parquet(path)
        failed = dict(spark.read.schema(failing.schema).parquet(path).groupBy("check_name").count().collect())
        rows = t[table].count()
        report += [(check, table, rows, failed.get(check, 0)) for check, owner in tables.items() if owner == table]
    return spark.createDataFrame(report, "check_name string, table_name string, rows_checked bigint, rows_failed bigint")
