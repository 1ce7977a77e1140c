"""The landing-page and billing-page A/B tests.

Landing test.  The cohort is every pageview from the launch of the treatment
page on (``website_pageview_id >= first_pageview_id``) whose session has the
tested source and campaign and began before the test ended.  The launch id and
the cohort's range of session ids are looked up first (two small jobs, one row
each).  As plain numbers in the filter they reach the Parquet scan of pageviews,
which then skips every row group outside them; subqueries would not.

Pageviews are reduced per session *before* meeting the session table (the
first cohort view and its tested page via ``min_by``), so the join sees one row per
session.  Large tables are reduced in more tasks, not in larger ones, and a session
with millions of views is reduced in several tasks first.
The landing filter applies *after* the minimum: a session that first shows
another page and visits '/home' later is not landed.

Billing test.  Billing "sessions" are billing-page views; each view is paired
with every order of its session, so a reload counts twice and repeats its
order's revenue.  Orders are reduced to one row per session first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import params as P
from storelens.functions.expressions import count_if, ratio, ts
from storelens.operators.base import distinct_by, order_totals, pair_rows
from storelens.sources.tables import ROWS_A_TASK


def page_first_seen(pageviews: DataFrame, url: str = P.LANDING_TREATMENT) -> DataFrame:
    """One row: the lowest pageview id of ``url`` (exact text), NULL if never seen."""
    return pageviews.where(F.col("pageview_url") == url).agg(
        F.min("website_pageview_id").alias("first_pageview_id")
    )


def _since_launch(first_seen: DataFrame | int) -> Column:
    """Whether a view came at or after the launch; never, if there was none."""
    launch = first_seen.select("first_pageview_id").first()[0] if isinstance(first_seen, DataFrame) else first_seen
    return F.lit(False) if launch is None else F.col("website_pageview_id") >= launch


def cohort_sessions(sessions: DataFrame, source: str = P.SOURCE, campaign: str = P.CAMPAIGN,
                    test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """Ids of sessions with the tested source and campaign that began before ``test_end``."""
    return sessions.where(
        (F.col("utm_source") == source)
        & (F.col("utm_campaign") == campaign)
        & (F.col("created_at") < ts(test_end))
    ).select("website_session_id")


def launched_views(sessions: DataFrame, pageviews: DataFrame, first_seen: DataFrame | int,
                   source: str = P.SOURCE, campaign: str = P.CAMPAIGN,
                   test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """Pageviews from the launch on, within the cohort's range of session ids.

    The range only prunes the scan; the join with the cohort decides."""
    cohort = cohort_sessions(sessions, source, campaign, test_end)
    return pageviews.where(_since_launch(first_seen) & _within_ids(cohort))


def _within_ids(cohort: DataFrame) -> Column:
    """Whether a session id lies between the lowest and the highest of ``cohort``."""
    low, high = cohort.agg(F.min("website_session_id"), F.max("website_session_id")).first()
    return F.lit(False) if low is None else F.col("website_session_id").between(low, high)


def cohort_views(sessions: DataFrame, pageviews: DataFrame, first_seen: DataFrame | int,
                 source: str = P.SOURCE, campaign: str = P.CAMPAIGN,
                 test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """Pageviews from the launch on whose session is in the cohort (copies kept)."""
    views = launched_views(sessions, pageviews, first_seen, source, campaign, test_end)
    return views.join(cohort_sessions(sessions, source, campaign, test_end), "website_session_id", "left_semi")


def _session_ends(views: DataFrame, variant: Column, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Per session: its lowest and highest view id, and ``variant`` at the lowest.

    Spark merges the partitions of an aggregate by their compressed size, and ids compress
    to few bytes.  So the views of large tables are dealt to a number of tasks that follows
    from their count: first by session and stretch of 2^20 ids, then by session."""
    ids = F.col("website_pageview_id")
    ends = views.select(
        "website_session_id", F.shiftright(ids, 20).alias("stretch"),
        ids.alias("first_pageview_id"), ids.alias("last_pageview_id"), variant.alias("variant"),
    )
    tasks = -(-views.count() // rows_a_task)
    for keys in (["website_session_id", "stretch"], ["website_session_id"]) if tasks > 1 else (["website_session_id"],):
        dealt = ends.repartition(tasks, *keys) if tasks > 1 else ends
        ends = dealt.groupBy(*keys).agg(
            F.min("first_pageview_id").alias("first_pageview_id"),
            F.max("last_pageview_id").alias("last_pageview_id"),
            F.min_by("variant", "first_pageview_id").alias("variant"),
        )
    return ends


def _first_cohort_view(sessions: DataFrame, pageviews: DataFrame, first_seen, source, campaign, test_end,
                       variants: tuple[str, ...] = ()) -> DataFrame:
    """Per cohort session: its first cohort view id and, when that view is one of
    ``variants``, the variant's url (else NULL).

    The aggregate carries the variant's position in ``variants`` (0 for any
    other page) rather than the url itself, so its buffers stay fixed-width
    and Spark plans a hash aggregate instead of a sort-based one."""
    views = launched_views(sessions, pageviews, first_seen, source, campaign, test_end)
    tested = F.array(*[F.lit(v) for v in variants]) if variants else F.array().cast("array<string>")
    position = F.coalesce(F.array_position(tested, F.col("pageview_url")), F.lit(0))
    landed = _session_ends(views, position).select(
        "website_session_id",
        "first_pageview_id",
        F.when(F.col("variant") > 0, F.element_at(tested, F.col("variant").cast("int"))).alias("landing_page"),
    )
    return landed.join(cohort_sessions(sessions, source, campaign, test_end), "website_session_id", "left_semi")


def session_first_pageview(sessions: DataFrame, pageviews: DataFrame, first_seen: DataFrame | int,
                           source: str = P.SOURCE, campaign: str = P.CAMPAIGN,
                           test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """Per cohort session, its lowest pageview id from the launch on."""
    return _first_cohort_view(sessions, pageviews, first_seen, source, campaign, test_end).select(
        "website_session_id", "first_pageview_id"
    )


def session_landing_page(sessions: DataFrame, pageviews: DataFrame, first_seen: DataFrame | int,
                         variants: tuple[str, ...] = P.LANDING_VARIANTS, source: str = P.SOURCE,
                         campaign: str = P.CAMPAIGN, test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """Cohort sessions whose first cohort view is one of the tested ``variants``."""
    first = _first_cohort_view(sessions, pageviews, first_seen, source, campaign, test_end, variants)
    return first.where(F.col("landing_page").isNotNull()).select("website_session_id", "landing_page")


def landing_session_orders(landings: DataFrame, orders: DataFrame) -> DataFrame:
    """Each landed session with each of its distinct orders, or one row with a NULL order."""
    distinct_orders = distinct_by(orders, "order_id", "website_session_id")
    return landings.join(distinct_orders, "website_session_id", "left").select(
        "website_session_id", "landing_page", "order_id"
    )


def landing_page_conversion(landings: DataFrame, orders: DataFrame) -> DataFrame:
    """Per landing page: distinct landed sessions, their distinct orders, orders / sessions."""
    joined = landings.join(order_totals(orders), "website_session_id", "left")
    return joined.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
    ).withColumn("conv_rate", ratio("orders", "sessions"))


def landing_page_bounce_test(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                             first_seen: DataFrame | int) -> DataFrame:
    """Per landing page of the test: landed sessions, the bounced ones (a single view in
    the whole history), their orders, and both as rates."""
    views = pageviews.where(_within_ids(cohort_sessions(sessions)))
    # Copies of a view share its id, so one view means that lowest and highest id agree.
    single = _session_ends(views, F.lit(0)).select(
        "website_session_id", (F.col("first_pageview_id") == F.col("last_pageview_id")).alias("bounced")
    )
    landed = (
        session_landing_page(sessions, pageviews, first_seen)
        .join(single, "website_session_id")
        .join(order_totals(orders), "website_session_id", "left")
    )
    agg = landed.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("bounced")).alias("bounced_sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return agg.select(
        "landing_page",
        "sessions",
        "bounced_sessions",
        ratio("bounced_sessions", "sessions").alias("bounce_rate"),
        "orders",
        ratio("orders", "sessions").alias("conv_rate"),
    )


def variant_lift(per_variant: DataFrame, key: str, value: str, control: str, treatment: str,
                 names: tuple[str, str, str]) -> DataFrame:
    """One row: ``value`` of the control and treatment rows and treatment minus control.

    ``per_variant`` has at most one row per ``key``; a missing variant gives NULL."""
    control_name, treatment_name, lift_name = names
    agg = per_variant.agg(
        F.max(F.when(F.col(key) == control, F.col(value))).cast("double").alias(control_name),
        F.max(F.when(F.col(key) == treatment, F.col(value))).cast("double").alias(treatment_name),
    )
    return agg.withColumn(lift_name, F.col(treatment_name) - F.col(control_name))


def landing_conversion_lift(conversion: DataFrame, control: str = P.LANDING_CONTROL,
                            treatment: str = P.LANDING_TREATMENT) -> DataFrame:
    """One row: control and treatment conversion rate and their difference."""
    return variant_lift(conversion, "landing_page", "conv_rate", control, treatment,
                        ("control_rate", "treatment_rate", "lift"))


def billing_revenue_per_view(pageviews: DataFrame, orders: DataFrame,
                             variants: tuple[str, ...] = P.BILLING_VARIANTS,
                             start: str = P.BILLING_TEST_START, end: str = P.BILLING_TEST_END) -> DataFrame:
    """Per billing variant, over distinct views strictly inside (start, end):
    view-order pair rows (``sessions``) and order revenue / pair rows."""
    views = distinct_by(
        pageviews.where(
            F.col("pageview_url").isin(*variants)
            & (F.col("created_at") > ts(start))
            & (F.col("created_at") < ts(end))
        ),
        "website_pageview_id",
        "website_session_id",
        "pageview_url",
    )
    joined = views.join(order_totals(orders), "website_session_id", "left")
    agg = joined.groupBy(F.col("pageview_url").alias("billing_page")).agg(
        F.sum(pair_rows()).cast("bigint").alias("sessions"),
        F.sum("revenue").alias("revenue"),
    )
    return agg.select("billing_page", "sessions", ratio("revenue", "sessions").alias("revenue_per_billing_page"))


def billing_revenue_lift(revenue: DataFrame, control: str = P.BILLING_CONTROL,
                         treatment: str = P.BILLING_TREATMENT) -> DataFrame:
    """One row: revenue per billing view of control and treatment and their difference."""
    return variant_lift(revenue, "billing_page", "revenue_per_billing_page", control, treatment,
                        ("control_revenue", "treatment_revenue", "lift"))


def billing_recent_volume(pageviews: DataFrame, variants: tuple[str, ...] = P.BILLING_VARIANTS,
                          start: str = P.BILLING_RECENT_START, end: str = P.BILLING_RECENT_END) -> DataFrame:
    """One row: distinct billing views with ``start <= created_at <= end`` (0 when none)."""
    return pageviews.where(
        F.col("pageview_url").isin(*variants)
        & (F.col("created_at") >= ts(start))
        & (F.col("created_at") <= ts(end))
    ).agg(F.count_distinct("website_pageview_id").alias("billing_sessions"))


def billing_test_value(lift: DataFrame, volume: DataFrame) -> DataFrame:
    """One row: the unrounded revenue lift times the recent billing views."""
    # ``volume`` is a global aggregate: one row, read as a scalar subquery.
    return lift.select("lift", volume.select("billing_sessions").scalar().alias("billing_sessions")).select(
        "lift", "billing_sessions",
        (F.col("lift") * F.col("billing_sessions").cast("double")).alias("test_value"),
    )
