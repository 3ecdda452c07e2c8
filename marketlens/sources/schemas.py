"""Fixed schemas of the source tables.

Every table is read with its schema here: ids, codes, zip prefixes and states stay text
(leading zeros kept), money is ``decimal(12,2)``, counts and scores are ``int``. Source
timestamps carry no time zone, so they are read as ``timestamp_ntz`` and every calendar
computation is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
INT = T.IntegerType()
LONG = T.LongType()
DBL = T.DoubleType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MARKET_ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
    ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS))

ORDER_BUYERS = _struct(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S))

ORDER_ITEMS = _struct(
    ("order_id", S), ("order_item_id", INT), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY))

ORDER_PAYMENTS = _struct(
    ("order_id", S), ("payment_sequential", INT), ("payment_type", S),
    ("payment_installments", INT), ("payment_value", MONEY))

ORDER_REVIEWS = _struct(
    ("review_id", S), ("order_id", S), ("review_score", INT), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS))

MARKET_SELLERS = _struct(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S))

MARKET_PRODUCTS = _struct(
    ("product_id", S), ("product_category_name", S), ("product_name_length", INT),
    ("product_description_length", INT), ("product_photos_qty", INT), ("product_weight_g", INT),
    ("product_length_cm", INT), ("product_height_cm", INT), ("product_width_cm", INT))

CATEGORY_NAMES = _struct(("product_category_name", S), ("product_category_name_english", S))

INVOICE_LINES = _struct(
    ("invoice", S), ("stock_code", S), ("description", S), ("quantity", INT),
    ("invoice_date", TS), ("price", DBL), ("customer_code", S), ("country", S))

STAT_PAYLOADS = _struct(
    ("response_id", LONG), ("stats_data_id", S), ("area_param", S), ("year_param", INT),
    ("fetched_at", TS), ("body", S))

ERAS = _struct(("era", S), ("start_date", DATE), ("end_date", DATE))

MARKETPLACE_TABLES = (
    "market_orders", "order_buyers", "order_items", "order_payments", "order_reviews",
    "market_sellers", "market_products", "category_names",
)

SCHEMAS: dict[str, T.StructType] = {
    "market_orders": MARKET_ORDERS,
    "order_buyers": ORDER_BUYERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "market_sellers": MARKET_SELLERS,
    "market_products": MARKET_PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "invoice_lines": INVOICE_LINES,
    "stat_payloads": STAT_PAYLOADS,
    "eras": ERAS,
}
