"""Resolving one row per order id among delivered order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.schemas import SHOP_ORDERS

ORDER_COLUMNS = [f.name for f in SHOP_ORDERS.fields]


def latest_order_row(orders: DataFrame) -> DataFrame:
    """Per order id, the row with the latest ``created_at``, then the greatest
    ``price_usd`` with NULL lowest (then the greatest session and product id,
    so the choice is deterministic).

    A ``max_by`` aggregate: partial aggregation, no window over a hot id, and
    usable as a streaming aggregation."""
    rank = F.struct(
        F.col("created_at"),
        F.col("price_usd").isNotNull(),
        F.col("price_usd"),
        F.col("website_session_id"),
        F.col("primary_product_id"),
    )
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by(F.struct(*ORDER_COLUMNS[1:]), rank).alias("row"))
        .select("order_id", *[F.col(f"row.{c}").alias(c) for c in ORDER_COLUMNS[1:]])
    )
