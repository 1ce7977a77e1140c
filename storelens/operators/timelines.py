"""Reports that follow views and orders in time order.

One crawler session holds a large share of all views, so no window runs over a whole
session.  Views are ordered within (session, hour).  What an hour needs from those
before it, such as the last view, comes from a second window over one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import hour_start
from storelens.operators.base import distinct_by

_SESSION_HOUR = ("website_session_id", "hour")


def order_last_page(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order, the last view of its session at or before it, and the seconds since.

    All three columns are NULL if the session had no view yet.  Of views at the same
    time the one with the highest id is the last."""
    sold = distinct_by(orders, "order_id", "website_session_id", "created_at")
    views = pageviews.join(sold.select("website_session_id"), "website_session_id", "left_semi")
    view = F.struct("created_at", "website_pageview_id", "pageview_url").alias("view")
    events = views.select("website_session_id", "created_at", "website_pageview_id", view).unionByName(
        sold.select("website_session_id", "created_at", "order_id"), allowMissingColumns=True
    )
    # An order comes after the views of its own second.
    in_hour = Window.partitionBy(*_SESSION_HOUR).orderBy(
        "created_at", F.col("order_id").isNotNull(), "website_pageview_id", "order_id"
    )
    seen = events.withColumn("hour", hour_start("created_at")).select(
        *_SESSION_HOUR,
        "order_id",
        "created_at",
        F.last("view", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("view"),
        F.lead("created_at").over(in_hour).isNull().alias("ends_hour"),
    )
    earlier = Window.partitionBy("website_session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = seen.where("ends_hour").select(
        *_SESSION_HOUR, F.last("view", ignorenulls=True).over(earlier).alias("view_before")
    )
    last = F.coalesce("view", "view_before")
    return (
        seen.where(F.col("order_id").isNotNull())
        .join(before, list(_SESSION_HOUR))
        .withColumn("last", last)
        .select(
            "order_id",
            "website_session_id",
            F.col("created_at").alias("ordered_at"),
            F.col("last.website_pageview_id").alias("last_pageview_id"),
            F.col("last.pageview_url").alias("last_page"),
            (F.col("created_at") - F.col("last.created_at")).cast("interval second").cast("bigint").alias("seconds_since_view"),
        )
    )


def split_idle_sessions(pageviews: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions cut into visits wherever over ``idle_minutes`` passed between two views."""
    idle = F.make_dt_interval(mins=F.lit(idle_minutes))
    in_hour = Window.partitionBy(*_SESSION_HOUR).orderBy("created_at", "website_pageview_id")
    views = distinct_by(pageviews, "website_pageview_id", "website_session_id", "created_at", "pageview_url")
    gap = F.col("created_at") - F.lag("created_at").over(in_hour)
    marked = (
        views.withColumn("hour", hour_start("created_at"))
        .withColumn("begins", F.coalesce(gap > idle, F.lit(False)).cast("int"))
        .withColumn("begun", F.sum("begins").over(in_hour))
    )
    # Whether an hour's first view begins a visit depends on the last hour with views.
    hours = Window.partitionBy("website_session_id").orderBy("hour")
    gap_before = F.col("first_at") - F.lag("last_at").over(hours)
    numbered = (
        marked.groupBy(*_SESSION_HOUR)
        .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.sum("begins").alias("inside"))
        .withColumn("at_start", F.coalesce(gap_before > idle, F.lit(True)).cast("int"))
        .select(*_SESSION_HOUR, (F.sum(F.col("inside") + F.col("at_start")).over(hours) - F.col("inside")).alias("visits"))
    )
    order = F.struct("created_at", "website_pageview_id")
    return (
        marked.join(numbered, list(_SESSION_HOUR))
        .groupBy("website_session_id", (F.col("visits") + F.col("begun")).cast("int").alias("visit_no"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count(F.lit(1)).alias("pageviews"),
            F.min_by("pageview_url", order).alias("entry_page"),
            F.max_by("pageview_url", order).alias("exit_page"),
        )
    )


def open_sessions_peak(pageviews: DataFrame) -> DataFrame:
    """Per hour with a view, the most sessions open at one instant and when that was first so.

    A session is open from its first view to its last, both included.  Openings and
    closings are added up per instant, then per hour.  So the only running sum over the
    whole history has one row per hour, and each hour continues from it on its own."""
    spans = pageviews.groupBy("website_session_id").agg(F.min("created_at").alias("opened"), F.max("created_at").alias("closed"))
    changes = (
        spans.select(F.col("opened").alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes"))
        .union(spans.select("closed", F.lit(0), F.lit(1)))
        # The start of an hour counts too: sessions of earlier hours may be open then.
        .union(pageviews.select(hour_start("created_at"), F.lit(0), F.lit(0)).distinct())
        .groupBy("at")
        .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
        .withColumn("hour", hour_start("at"))
    )
    net = F.sum(F.col("opens") - F.col("closes"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        changes.groupBy("hour")
        .agg(net.alias("net"))
        .select("hour", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried"))
    )
    so_far = Window.partitionBy("hour").orderBy("at")
    # A session that closes at this instant is still open.
    now = F.col("carried") + net.over(so_far) + F.col("closes")
    return (
        changes.join(carried, "hour")
        .select("hour", "at", now.alias("open"))
        .withColumn("peak_sessions", F.max("open").over(Window.partitionBy("hour")))
        .where("open = peak_sessions")
        .groupBy("hour", "peak_sessions")
        .agg(F.min("at").alias("peak_at"))
    )
