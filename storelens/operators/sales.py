"""Sales by where the buyers came from and what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.channels import THREE_YEAR_CHANNELS, first_review_channel, matching_channels
from storelens.functions.expressions import ratio
from storelens.operators.base import distinct_by


def sales_subtotals(sessions: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders and revenue by channel, device and product, with all subtotals.

    An order counts once per product, and once in all where products are totalled, so one
    line of every order is marked.  The sales shrink to one row per channel, device and
    product before the subtotals are formed from them."""
    lines = distinct_by(items, "order_item_id", "order_id", "product_id", "price_usd").groupBy("order_id", "product_id").agg(
        F.sum("price_usd").alias("revenue")
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id")) == 1
    buyers = distinct_by(sessions, "website_session_id", "device_type", "utm_source", "http_referer").select(
        "website_session_id", "device_type", first_review_channel().alias("channel")
    )
    sums = (
        lines.withColumn("first", first.cast("int"))
        .join(distinct_by(orders, "order_id", "website_session_id"), "order_id")
        .join(buyers, "website_session_id")
        .groupBy("channel", "device_type", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("first").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    totalled = [F.grouping(c).cast("int").alias(f"{n}_total") for c, n in (("channel", "channel"), ("device_type", "device"), ("product_id", "product"))]
    cube = sums.cube("channel", "device_type", "product_id").agg(
        *totalled, F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    # Without any sale there is no grand total either.
    return cube.where("lines > 0").withColumn("orders", F.when(F.col("product_total") == 1, F.col("orders")).otherwise(F.col("lines"))).drop("lines")


def channel_session_profit(sessions: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame,
                           channels=THREE_YEAR_CHANNELS) -> DataFrame:
    """Per quarter and channel: sessions, revenue, margin, refunds, profit and profit per session.

    Sales and refunds count in the quarter of their session.  A session counts in every
    channel it matches."""
    paid_back = distinct_by(refunds, "order_item_refund_id", "order_item_id", "refund_amount_usd").groupBy("order_item_id").agg(
        F.sum("refund_amount_usd").alias("refunds")
    )
    per_session = (
        distinct_by(items, "order_item_id", "order_id", "price_usd", "cogs_usd")
        .join(paid_back, "order_item_id", "left")
        .join(distinct_by(orders, "order_id", "website_session_id"), "order_id")
        .groupBy("website_session_id")
        .agg(
            F.sum("price_usd").alias("revenue"),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin"),
            F.sum("refunds").alias("refunds"),
        )
    )
    visits = distinct_by(sessions, "website_session_id", "created_at", "utm_source", "utm_campaign", "http_referer")
    agg = (
        visits.join(per_session, "website_session_id", "left")
        .withColumn("channel", F.explode(matching_channels(channels)))
        .groupBy(F.year("created_at").alias("yr"), F.quarter("created_at").alias("qtr"), "channel")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            *(
                F.coalesce(F.sum(c), F.lit(0)).cast(money).alias(c)
                for c, money in (("revenue", "decimal(22,2)"), ("margin", "decimal(23,2)"), ("refunds", "decimal(22,2)"))
            ),
        )
        .withColumn("profit", (F.col("margin") - F.col("refunds")).cast("decimal(24,2)"))
    )
    return agg.withColumn("profit_per_session", ratio("profit", "sessions"))
