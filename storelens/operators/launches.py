"""Products over time: sales around their launches, and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import ratio
from storelens.operators.base import distinct_by, sessions_with_orders

_MONEY = "decimal(22,2)"


def product_launch_sales(products: DataFrame, sessions: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """For every product, one row per month with a session: the shop's sessions, orders,
    revenue and conversion, the product's own orders and revenue, and the months since
    its launch (negative before it).  Orders count in the month of their session."""
    per_session = sessions_with_orders(sessions, orders, "created_at")
    months = per_session.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").alias("orders"),
        F.sum("revenue").cast(_MONEY).alias("revenue"),
    )
    # The product list is a short dimension table; as one array it joins each month without a cross join.
    launch = F.struct("product_id", "product_name", F.col("created_at").alias("launched_at"))
    listed = products.distinct().agg(F.collect_list(launch)).scalar()
    rows = months.withColumn("p", F.explode(listed)).select("p.*", *months.columns)

    # One row per order and product, so that distinct orders are a row count.
    sold = (
        distinct_by(items, "order_item_id", "order_id", "product_id", "price_usd")
        .groupBy("order_id", "product_id")
        .agg(F.sum("price_usd").alias("product_revenue"))
    )
    own = (
        sold.join(distinct_by(orders, "order_id", "website_session_id"), "order_id")
        .join(distinct_by(sessions, "website_session_id", "created_at"), "website_session_id")
        .groupBy("product_id", F.year("created_at").alias("yr"), F.month("created_at").alias("mo"))
        .agg(F.count(F.lit(1)).alias("product_orders"), F.sum("product_revenue").alias("product_revenue"))
    )
    since = (F.col("yr") - F.year("launched_at")) * 12 + F.col("mo") - F.month("launched_at")
    return rows.join(own, ["product_id", "yr", "mo"], "left").select(
        "product_id",
        "product_name",
        "yr",
        "mo",
        since.alias("months_from_launch"),
        "sessions",
        "orders",
        "revenue",
        ratio("orders", "sessions").alias("conv_rate"),
        F.coalesce("product_orders", F.lit(0)).alias("product_orders"),
        F.col("product_revenue").cast(_MONEY).alias("product_revenue"),
    )


def monthly_product_refund_rates(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per month of sale and product: items sold, those refunded at least in part, their
    share, and the money paid back (NULL without an amount)."""
    per_item = (
        distinct_by(refunds, "order_item_refund_id", "order_item_id", "refund_amount_usd")
        .groupBy("order_item_id")
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount_usd").alias("refunded"))
    )
    sold = distinct_by(items, "order_item_id", "created_at", "product_id").join(per_item, "order_item_id", "left")
    agg = sold.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo"), "product_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count("refunds").alias("refunded_items"),
        F.sum("refunded").cast(_MONEY).alias("refunded_usd"),
    )
    return agg.select(
        "yr",
        "mo",
        "product_id",
        "items_sold",
        "refunded_items",
        ratio("refunded_items", "items_sold").alias("refund_rate"),
        "refunded_usd",
    )
