"""Page-level reports over the clickstream: launches, entry pages,
click-through and page-to-page transitions.

Sessions can be very long (a crawler session may hold a large share of all
views), so nothing here puts a whole session into one task.  Per-session
facts come from partial aggregates (``min``, ``max``, ``min_by``), and the
ordered "next view" relation is computed inside (session, id stretch) groups
of bounded size, with a small stitching step between stretches of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import params as P
from storelens.functions.expressions import canonical_path, ratio
from storelens.operators.base import distinct_by, order_totals
from storelens.operators.sessions import view_totals


def page_launch_catalog(pageviews: DataFrame) -> DataFrame:
    """Per page path: first and last view id and time, distinct views and sessions."""
    views = distinct_by(
        pageviews.where(F.col("pageview_url").isNotNull()),
        "website_pageview_id",
        "website_session_id",
        "created_at",
        "pageview_url",
    )
    # One row per (url, session) first, so distinct sessions become a row count.
    # Every buffer is fixed-width (ids and timestamps), so both levels are hash
    # aggregates, and the partial step collapses a hot session before the shuffle.
    ids = F.col("website_pageview_id")
    per_session = views.groupBy("pageview_url", "website_session_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.min(ids).alias("first_id"),
        F.min_by("created_at", ids).alias("first_at"),
        F.max(ids).alias("last_id"),
        F.max_by("created_at", ids).alias("last_at"),
    )
    per_url = per_session.groupBy("pageview_url").agg(
        F.min("first_id").alias("first_pageview_id"),
        F.max("last_id").alias("last_pageview_id"),
        F.min_by("first_at", "first_id").alias("first_seen_at"),
        F.max_by("last_at", "last_id").alias("last_seen_at"),
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return per_url


def session_landing_pages(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per session present in ``sessions`` and having a view: its start and the
    url of its lowest-id view (NULL when that url is NULL)."""
    first_view = pageviews.groupBy("website_session_id").agg(
        F.min_by("pageview_url", "website_pageview_id").alias("landing_page")
    )
    starts = distinct_by(sessions, "website_session_id", "created_at")
    return starts.join(first_view, "website_session_id", "inner")


def landing_page_sessions(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per month of session start and landing page: distinct sessions."""
    landed = session_landing_pages(sessions, pageviews)
    return landed.groupBy(
        F.year("created_at").alias("yr"), F.month("created_at").alias("mo"), "landing_page"
    ).agg(F.count(F.lit(1)).alias("sessions"))


def landing_page_bounce_rates(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per month of session start and landing page: distinct sessions, the bounced
    ones (exactly one distinct view) and bounced / sessions.

    The landing page is the url of a session's lowest-id view (NULL when that
    url is NULL); sessions without a view, or missing from ``sessions``, drop."""
    starts = distinct_by(sessions, "website_session_id", "created_at")
    landed = starts.join(view_totals(pageviews), "website_session_id", "inner")
    agg = landed.groupBy(
        F.year("created_at").alias("yr"), F.month("created_at").alias("mo"), "landing_page"
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("pageviews") == 1, 1)).alias("bounced_sessions"),
    )
    return agg.withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))


def product_page_clickthrough(pageviews: DataFrame, orders: DataFrame, url: str = P.PRODUCTS_PAGE) -> DataFrame:
    """Per month of an anchor view of ``url``: sessions with an anchor, those with any
    later view, their orders (placed at any time), and both as rates.

    A session clicked through in a month exactly when its highest view id
    overall exceeds its lowest anchor id in that month, which replaces the
    quadratic self-join of anchors with later views."""
    anchors = pageviews.where(F.col("pageview_url") == url).groupBy(
        "website_session_id", F.year("created_at").alias("yr"), F.month("created_at").alias("mo")
    ).agg(F.min("website_pageview_id").alias("first_anchor_id"))
    last_view = pageviews.groupBy("website_session_id").agg(F.max("website_pageview_id").alias("last_view_id"))
    per_session = (
        anchors.join(last_view, "website_session_id", "inner")
        .join(order_totals(orders), "website_session_id", "left")
    )
    agg = per_session.groupBy("yr", "mo").agg(
        F.count(F.lit(1)).alias("sessions_to_product_page"),
        F.count(F.when(F.col("last_view_id") > F.col("first_anchor_id"), 1)).alias("clicked_to_next_page"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return agg.select(
        "yr",
        "mo",
        "sessions_to_product_page",
        "clicked_to_next_page",
        ratio("clicked_to_next_page", "sessions_to_product_page").alias("clickthrough_rt"),
        "orders",
        ratio("orders", "sessions_to_product_page").alias("products_to_order_rt"),
    )


def next_views(pageviews: DataFrame, stretch: int = 1 << 20) -> DataFrame:
    """Each distinct view with the url of the next view of its session, in id order.

    Columns: ``website_session_id``, ``website_pageview_id``, ``from_url``,
    ``to_url``, ``has_next``.  View ids are cut into stretches of ``stretch``
    consecutive ids and the ordering window runs per (session, stretch).  Ids
    are unique, so no (session, stretch) group holds more than ``stretch``
    views however large or bursty a session is.  The last view of a stretch
    is then linked to the first view of the session's next stretch with views
    by a second window over the stretches' first and last views only: at most
    two rows per stretch a session touches."""
    ids = F.col("website_pageview_id")
    # Copies of a view share its stretch, so one shuffle on (session, stretch)
    # serves both the de-duplication and the ordering window.
    views = (
        pageviews.select("website_pageview_id", "website_session_id", "pageview_url")
        .withColumn("slice", F.floor(ids / F.lit(stretch)))
        .repartition("website_session_id", "slice")
        .distinct()
    )
    in_slice = Window.partitionBy("website_session_id", "slice").orderBy("website_pageview_id")
    linked = views.select(
        "website_session_id",
        "slice",
        "website_pageview_id",
        F.col("pageview_url").alias("from_url"),
        F.lead("pageview_url").over(in_slice).alias("to_url"),
        F.lead("website_pageview_id").over(in_slice).isNotNull().alias("has_next"),
        F.lag("website_pageview_id").over(in_slice).isNull().alias("is_first"),
    )
    within = linked.where(F.col("has_next")).select(
        "website_session_id", "website_pageview_id", "from_url", "to_url", "has_next"
    )
    # In (stretch, id) order the row after a stretch's last view is the first
    # view of the session's next stretch with views.
    across = Window.partitionBy("website_session_id").orderBy("slice", "website_pageview_id")
    ends = (
        linked.where(F.col("is_first") | ~F.col("has_next"))
        .select(
            "website_session_id",
            "website_pageview_id",
            "from_url",
            "has_next",
            F.lead("from_url").over(across).alias("next_url"),
            F.lead("website_pageview_id").over(across).isNotNull().alias("next_exists"),
        )
        .where(~F.col("has_next"))
        .select(
            "website_session_id",
            "website_pageview_id",
            "from_url",
            F.col("next_url").alias("to_url"),
            F.col("next_exists").alias("has_next"),
        )
    )
    return within.unionByName(ends)


def order_page_paths(pageviews: DataFrame, orders: DataFrame, stretch: int = 1 << 20) -> DataFrame:
    """Per page-by-page path of the sessions that ordered: sessions, orders and revenue.

    A path joins a session's canonical pages by ' > '; reloads and views without a
    url are left out.  Only changes of page are gathered per session, and together
    they are one value of the result."""
    sold = order_totals(orders)
    views = (
        pageviews.where(F.col("pageview_url").isNotNull())
        .join(sold.select("website_session_id"), "website_session_id", "left_semi")
        .withColumn("pageview_url", canonical_path("pageview_url"))
    )
    changes = next_views(views, stretch).where(~F.col("has_next") | (F.col("from_url") != F.col("to_url")))
    steps = F.array_sort(F.collect_list(F.struct("website_pageview_id", "from_url")))
    paths = changes.groupBy("website_session_id").agg(F.array_join(steps["from_url"], " > ").alias("path"))
    return paths.join(sold, "website_session_id").groupBy("path").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def page_transition_counts(pageviews: DataFrame, stretch: int = 1 << 20) -> DataFrame:
    """Per (from_url, to_url): how often a view is followed by that next view in its session."""
    return (
        next_views(pageviews, stretch)
        .where(F.col("has_next"))
        .groupBy("from_url", "to_url")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
