"""Approximate versions of the traffic reports for very large histories.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): they are
partial aggregates that never gather a group's ids in one task, repeated rows
cannot raise them, and small groups stay in the sketch's exact list mode.
Quantiles use ``percentile_approx``, which returns values that occur in the
data.  Rows that are only counted approximately are not de-duplicated first,
which saves the shuffle on the row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import params as P
from storelens.functions.expressions import ratio, ts
from storelens.operators.base import distinct_by

# log2 of the HLL sketch's bucket count: about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_monthly_source_conversion(sessions: DataFrame, orders: DataFrame, source: str = P.SOURCE,
                                     cutoff: str = P.CUTOFF) -> DataFrame:
    """Monthly sessions of one source before ``cutoff`` and their orders, as sketch estimates."""
    s = sessions.where((F.col("utm_source") == source) & (F.col("created_at") < ts(cutoff))).select(
        "website_session_id", F.year("created_at").alias("yr"), F.month("created_at").alias("mo")
    )
    session_counts = s.groupBy("yr", "mo").agg(approx_distinct("website_session_id").alias("sessions"))
    # Copies of a session or an order only repeat ids, which a sketch ignores.
    paired = orders.select("order_id", "website_session_id").join(s, "website_session_id", "inner")
    order_counts = paired.groupBy("yr", "mo").agg(approx_distinct("order_id").alias("orders"))
    joined = session_counts.join(order_counts, ["yr", "mo"], "left")
    return joined.select(
        "yr",
        "mo",
        "sessions",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        ratio(F.coalesce(F.col("orders"), F.lit(0)), "sessions").alias("conv_rate"),
    )


def approx_daily_url_sessions(pageviews: DataFrame) -> DataFrame:
    """Per day and page (NULL a page of its own): exact distinct views, estimated distinct sessions."""
    views = pageviews.select(
        "website_pageview_id", "website_session_id", F.to_date("created_at").alias("day"), "pageview_url"
    )
    return views.distinct().groupBy("day", "pageview_url").agg(
        F.count(F.lit(1)).alias("views"), approx_distinct("website_session_id").alias("sessions")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per quarter of order time: distinct priced orders and approximate median and 90th percentile."""
    priced = distinct_by(orders.where(F.col("price_usd").isNotNull()), "order_id", "created_at", "price_usd")
    q = priced.groupBy(F.year("created_at").alias("yr"), F.quarter("created_at").alias("qtr")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("price_usd").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("yr", "qtr", "orders", F.col("q")[0].alias("p50_price_usd"), F.col("q")[1].alias("p90_price_usd"))
