"""The landing test's reports read only the cohort's part of the pageview file."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from storelens import reports
from storelens.operators import experiments as X
from storelens.sources.tables import read_table
from tests.conftest import data_root

COHORT_REPORTS = (
    "session_first_pageview", "session_landing_page", "landing_session_orders", "landing_page_conversion",
    "landing_conversion_lift", "cohort_page_catalog", "pageview_step_flags", "session_funnel_flags",
    "funnel_step_counts", "funnel_click_rates", "landing_page_bounce_test", "landing_test_incremental_orders",
)


@pytest.fixture(scope="module")
def sorted_shop(spark, tmp_path_factory) -> str:
    """The small shop with pageviews in order of their session, in many row groups."""
    source, folder = os.path.join(data_root(), "sf0.01"), str(tmp_path_factory.mktemp("sorted"))
    for name in ("website_sessions", "shop_orders"):
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    views = read_table(spark, source, "website_pageviews").coalesce(1).sortWithinPartitions("website_session_id")
    views.write.option("parquet.block.size", 64 << 10).parquet(f"{folder}/website_pageviews.parquet")
    return folder


def test_scan_skips_row_groups_outside_the_cohort(spark, sorted_shop):
    sessions, views = (read_table(spark, sorted_shop, t) for t in ("website_sessions", "website_pageviews"))
    launched = X.launched_views(sessions, views, X.page_first_seen(views))
    launched.collect()
    scan = launched._jdf.queryExecution().executedPlan().collectLeaves().head()
    rows = scan.metrics().apply("numOutputRows").value()
    assert 0 < rows < views.count() / 2


@pytest.mark.parametrize("name", COHORT_REPORTS)
def test_bounds_reach_the_scan_as_numbers(spark, sorted_shop, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = getattr(reports, name)(spark, sorted_shop)._jdf.queryExecution().executedPlan().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)", plan)
    assert any(re.search(r"GreaterThanOrEqual\(website_session_id,\d+\)", p) for p in pushed)


def test_extra_orders_follow_from_lift_and_later_sessions(spark, sorted_shop):
    lift = reports.landing_conversion_lift(spark, sorted_shop).first()["lift"]
    sessions = read_table(spark, sorted_shop, "website_sessions").where(
        "utm_source = 'gsearch' and utm_campaign = 'nonbrand' and created_at >= '2012-07-28' and created_at < '2012-11-27'"
    )
    n = sessions.agg(F.count_distinct("website_session_id")).first()[0]
    found = reports.landing_test_incremental_orders(spark, sorted_shop).first()
    assert n > 100 and lift is not None
    assert list(found) == [pytest.approx(lift), n, pytest.approx(lift * n)]


def test_views_of_large_tables_are_reduced_in_more_tasks(spark):
    """Made-up views: 2,000 sessions of two views, each view delivered twice, and one of many views over a wide range of ids."""
    rows = [(s, 2 * s + i, s % 3 if i == 0 else 9) for s in range(2000) for i in (0, 1)] * 2
    rows += [(5000, 10_000 + 700_000 * i, i) for i in range(500)]
    views = spark.createDataFrame(rows, "website_session_id long, website_pageview_id long, page int")
    want = sorted([(s, 2 * s, 2 * s + 1, s % 3) for s in range(2000)] + [(5000, 10_000, 10_000 + 700_000 * 499, 0)])
    for rows_a_task, tasks in ((1000, 9), (100, 85)):
        ends = X._session_ends(views, F.col("page"), rows_a_task)
        assert ends.rdd.getNumPartitions() == tasks
        found = ends.select("website_session_id", "first_pageview_id", "last_pageview_id", "variant").collect()
        assert sorted(map(tuple, found)) == want
    assert sorted(r[0] for r in X._session_ends(views, F.col("page")).collect()) == [w[0] for w in want]
