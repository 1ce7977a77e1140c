"""Product revenue, margin and cross-sell reports over orders and order items.

Item reports de-duplicate on ``order_item_id`` (a unique key, so the shuffle
is balanced) and then aggregate with partial aggregation.  Cross-sell reduces
add-ons to one row of 0/1 flags per order and sums the flags, instead of one
distinct count per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import params as P
from storelens.functions.expressions import count_if, ratio, sum_if, ts
from storelens.operators.base import distinct_by

Labels = tuple[tuple[int, str], ...]


def _margin() -> F.Column:
    return F.col("price_usd") - F.col("cogs_usd")


def monthly_product_revenue_margin(items: DataFrame, products: Labels = P.PRODUCT_LABELS) -> DataFrame:
    """Per month of sale: revenue and margin per listed product, and totals over all items.

    A product without sales in a month gives NULL, not 0; NULL costs give NULL
    margins that add nothing."""
    distinct_items = distinct_by(items, "order_item_id", "created_at", "product_id", "price_usd", "cogs_usd")
    monthly = distinct_items.withColumn("yr", F.year("created_at")).withColumn("mo", F.month("created_at"))
    aggs = []
    for product_id, label in products:
        is_p = F.col("product_id") == product_id
        aggs.append(sum_if(is_p, "price_usd").alias(f"{label}_rev"))
        aggs.append(sum_if(is_p, _margin()).alias(f"{label}_marg"))
    aggs.append(F.sum("price_usd").alias("total_revenue"))
    aggs.append(F.sum(_margin()).alias("total_margin"))
    return monthly.groupBy("yr", "mo").agg(*aggs)


def orders_since(orders: DataFrame, since: str = P.CROSS_SELL_SINCE) -> DataFrame:
    """Distinct orders placed strictly after ``since``."""
    return distinct_by(
        orders.where(F.col("created_at") > ts(since)), "order_id", "primary_product_id", "created_at"
    )


def order_cross_sell_pairs(orders: DataFrame, items: DataFrame, since: str = P.CROSS_SELL_SINCE) -> DataFrame:
    """Each order after ``since`` with each distinct add-on item's product, or one NULL row.

    Two add-ons of one product give two equal rows."""
    addons = distinct_by(items.where(F.col("is_primary_item") == 0), "order_item_id", "order_id", "product_id")
    return orders_since(orders, since).join(addons, "order_id", "left").select(
        "order_id",
        "primary_product_id",
        "created_at",
        F.col("product_id").alias("cross_sell_product_id"),
    )


def addon_flags(items: DataFrame, products: Labels = P.PRODUCT_LABELS) -> DataFrame:
    """Per order with add-ons: 1 if it sold product N as an add-on, per listed product."""
    addons = items.where(F.col("is_primary_item") == 0)
    return addons.groupBy("order_id").agg(
        *[F.max(F.when(F.col("product_id") == pid, 1).otherwise(0)).alias(f"has_p{pid}") for pid, _ in products]
    )


def cross_sell_matrix(orders: DataFrame, items: DataFrame, products: Labels = P.PRODUCT_LABELS,
                      since: str = P.CROSS_SELL_SINCE) -> DataFrame:
    """Per primary product since ``since``: orders, orders with each add-on product and attach rates.

    Orders without add-ons stay in ``total_orders``; a product may be its own add-on."""
    flags = addon_flags(items, products)
    joined = orders_since(orders, since).join(flags, "order_id", "left")
    counts = joined.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.coalesce(F.sum(f"has_p{pid}"), F.lit(0)).cast("bigint").alias(f"cross_sold_p{pid}") for pid, _ in products],
    )
    return counts.select(
        "primary_product_id",
        "total_orders",
        *[f"cross_sold_p{pid}" for pid, _ in products],
        *[ratio(f"cross_sold_p{pid}", "total_orders").alias(f"p{pid}_cross_sell_rt") for pid, _ in products],
    )


def order_addon_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every distinct order with its number of distinct add-on items (0 if none) and their revenue."""
    addons = (
        distinct_by(items.where(F.col("is_primary_item") == 0), "order_item_id", "order_id", "price_usd")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("addon_items"), F.sum("price_usd").alias("addon_revenue"))
    )
    order_ids = orders.select("order_id").distinct()
    return order_ids.join(addons, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("addon_items"), F.lit(0)).cast("bigint").alias("addon_items"),
        "addon_revenue",
    )


def product_revenue_totals(items: DataFrame, product_names: DataFrame) -> DataFrame:
    """Per product sold: name, distinct items and orders, revenue, margin and primary items."""
    distinct_items = distinct_by(
        items, "order_item_id", "order_id", "product_id", "is_primary_item", "price_usd", "cogs_usd"
    )
    # Items per (product, order) first: the distinct order count becomes a row count.
    per_order = distinct_items.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price_usd").alias("revenue"),
        F.sum(_margin()).alias("margin"),
        count_if(F.col("is_primary_item") == 1).alias("primary_items"),
    )
    totals = per_order.groupBy("product_id").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("margin").cast("decimal(23,2)").alias("margin"),
        F.sum("primary_items").cast("bigint").alias("primary_items"),
    )
    # The product list is a small dimension keyed by product id.
    names = distinct_by(product_names, "product_id", "product_name")
    return totals.join(names, "product_id", "left").select(
        "product_id", "product_name", "items", "orders", "revenue", "margin", "primary_items"
    )


def yearly_product_order_counts(items: DataFrame) -> DataFrame:
    """Per year of sale and product: distinct orders holding it, as primary item and as add-on."""
    per_order = items.groupBy(F.year("created_at").alias("yr"), "product_id", "order_id").agg(
        F.max(F.when(F.col("is_primary_item") == 1, 1).otherwise(0)).alias("as_primary"),
        F.max(F.when(F.col("is_primary_item") == 0, 1).otherwise(0)).alias("as_addon"),
    )
    return per_order.groupBy("yr", "product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("as_primary").cast("bigint").alias("as_primary"),
        F.sum("as_addon").cast("bigint").alias("as_addon"),
    )


def repeat_order_sessions(orders: DataFrame) -> DataFrame:
    """Sessions with two or more distinct orders: count, first and last order time, revenue."""
    per_session = distinct_by(orders, "order_id", "website_session_id", "created_at", "price_usd").groupBy(
        "website_session_id"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.sum("price_usd").alias("revenue"),
    )
    return per_session.where(F.col("orders") >= 2)


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header disagrees with their items.

    An order is listed when the sum of its distinct items' prices differs from
    its price (NULL on either side counts as a difference), when it has not
    exactly one primary item, or when no primary item is its primary product.
    Items are first reduced to one row per (order, product), so the join with
    the headers never carries more rows per order than it has products."""
    headers = distinct_by(orders, "order_id", "primary_product_id", "price_usd")
    per_product = distinct_by(
        items, "order_item_id", "order_id", "product_id", "is_primary_item", "price_usd"
    ).groupBy("order_id", "product_id").agg(
        F.sum("price_usd").alias("item_price"),
        F.count(F.lit(1)).alias("n_items"),
        count_if(F.col("is_primary_item") == 1).alias("n_primary"),
    )
    joined = headers.join(per_product, "order_id", "left")
    per_order = joined.groupBy("order_id").agg(
        F.first("price_usd").alias("price_usd"),
        F.sum("item_price").cast("decimal(22,2)").alias("item_total"),
        F.coalesce(F.sum("n_primary"), F.lit(0)).cast("bigint").alias("primary_items"),
        F.coalesce(
            F.max((F.col("n_primary") > 0) & (F.col("product_id") == F.col("primary_product_id"))), F.lit(False)
        ).alias("primary_match"),
    )
    differs = ~F.coalesce(F.col("item_total") == F.col("price_usd"), F.lit(False))
    return per_order.where(differs | (F.col("primary_items") != 1) | ~F.col("primary_match"))
