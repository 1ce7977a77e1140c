"""Declared schemas of the shop's tables.

Every reader checks a delivered file against these before reading it, so a
missing or mistyped column fails the job instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEBSITE_SESSIONS = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]
)

WEBSITE_PAGEVIEWS = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("pageview_url", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("primary_product_id", T.IntegerType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("is_primary_item", T.IntegerType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField("cogs_usd", T.DecimalType(12, 2)),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
    ]
)

SESSION_USERS = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
    ]
)

ORDER_ITEM_REFUNDS = T.StructType(
    [
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("refund_amount_usd", T.DecimalType(12, 2)),
    ]
)

# Table name -> declared schema.
SCHEMAS: dict[str, T.StructType] = {
    "session_users": SESSION_USERS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
}

# Table name -> the column that identifies a row; rows equal in it are copies.
ROW_KEYS: dict[str, str] = {
    "session_users": "website_session_id",
    "order_item_refunds": "order_item_refund_id",
    "website_sessions": "website_session_id",
    "website_pageviews": "website_pageview_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "products": "product_id",
}
