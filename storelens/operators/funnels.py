"""Conversion funnel of the landing-page test.

A funnel step is a (flag column, page path) pair; flags compare the path
exactly.  Session flags say whether a session ever reached a step, ignoring
visit order, so counts may rise from step to step.  The per-session flags are
built by aggregating cohort pageviews per session first (``max`` of each flag,
a partial aggregate), and only then meeting the session table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import params as P
from storelens.functions.expressions import ratio
from storelens.operators.base import distinct_by
from storelens.operators.experiments import cohort_sessions, cohort_views, launched_views

Steps = tuple[tuple[str, str], ...]


def _flag(url: str) -> F.Column:
    return F.when(F.col("pageview_url") == url, F.lit(1)).otherwise(F.lit(0))


def cohort_page_catalog(sessions: DataFrame, pageviews: DataFrame, first_seen: DataFrame | int,
                        source: str = P.SOURCE, campaign: str = P.CAMPAIGN,
                        test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """Distinct page paths the landing-test cohort viewed, exactly as stored."""
    views = launched_views(sessions, pageviews, first_seen, source, campaign, test_end)
    # Reduce to distinct (session, url) before meeting the session table.
    pairs = views.select("website_session_id", "pageview_url").distinct()
    return (
        pairs.join(cohort_sessions(sessions, source, campaign, test_end), "website_session_id", "left_semi")
        .select("pageview_url")
        .distinct()
    )


def pageview_step_flags(sessions: DataFrame, pageviews: DataFrame, first_seen: DataFrame | int,
                        steps: Steps = P.FUNNEL_STEPS, source: str = P.SOURCE, campaign: str = P.CAMPAIGN,
                        test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """One row per distinct cohort pageview with a 0/1 flag per funnel step."""
    views = distinct_by(
        cohort_views(sessions, pageviews, first_seen, source, campaign, test_end),
        "website_pageview_id",
        "website_session_id",
        "pageview_url",
    )
    return views.select(
        "website_pageview_id",
        "website_session_id",
        *[_flag(url).alias(name) for name, url in steps],
    )


def session_funnel_flags(sessions: DataFrame, pageviews: DataFrame, first_seen: DataFrame | int,
                         steps: Steps = P.FUNNEL_STEPS, source: str = P.SOURCE, campaign: str = P.CAMPAIGN,
                         test_end: str = P.LANDING_TEST_END) -> DataFrame:
    """Per cohort session: 1 if any of its cohort views is a step's page, else 0."""
    views = launched_views(sessions, pageviews, first_seen, source, campaign, test_end)
    per_session = views.groupBy("website_session_id").agg(
        *[F.max(_flag(url)).alias(name) for name, url in steps]
    )
    return per_session.join(cohort_sessions(sessions, source, campaign, test_end), "website_session_id", "left_semi")


def _segment(segments) -> F.Column:
    expr = None
    for label, flag in segments:
        cond = F.col(flag) == 1
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def funnel_step_counts(flags: DataFrame, segments=P.FUNNEL_SEGMENTS, counts=P.FUNNEL_COUNTS) -> DataFrame:
    """Per landing segment: sessions and the number reaching each later step."""
    return flags.groupBy(_segment(segments).alias("segment")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(flag).cast("bigint").alias(name) for name, flag in counts],
    )


def funnel_click_rates(step_counts: DataFrame, counts=P.FUNNEL_COUNTS, rates=P.FUNNEL_RATES) -> DataFrame:
    """Each step count over the one before it, starting with the first count over sessions."""
    previous = ["sessions"] + [name for name, _ in counts[:-1]]
    return step_counts.select(
        "segment",
        *[ratio(cur, prev).alias(rate) for (cur, _), prev, rate in zip(counts, previous, rates)],
    )

