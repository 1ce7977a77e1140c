"""Exact rows of the reports on the hand-made edge-case shop.

The expected rows are worked out by hand from what each report means: which
sessions fall before a cutoff, which views are inside a window, which orders
count once and which once per pair.  ``N`` is NULL.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storelens import reports
from tests.edge_fixture import write_edge_fixture
from tests.oracle import assert_same_rows

N = None

EXPECTED = {
    "monthly_source_conversion": [(2012, 6, 3, 2, 2 / 3), (2012, 7, 3, 0, 0), (2012, 9, 1, 0, 0)],
    "monthly_campaign_split": [(2012, 6, 3, 2, 0, 0), (2012, 7, 3, 0, 0, 0), (2012, 9, 0, 0, 1, 0)],
    "monthly_device_split": [(2012, 6, 2, 0, 2, 2), (2012, 7, 2, 0, 1, 0)],
    "traffic_source_catalog": [
        ("gsearch", "nonbrand", "https://search.example/q"),
        ("gsearch", "brand", "https://search.example/q"),
        ("bsearch", "nonbrand", "https://search.example/q"),
        (N, N, "https://search.example/q"),
    ],
    "monthly_channel_sessions": [
        (2012, 6, 3, 0, 0, 0),
        (2012, 7, 3, 0, 0, 0),
        (2012, 9, 1, 0, 0, 0),
        (2012, 10, 0, 1, 0, 0),
        (2012, 11, 0, 0, 1, 0),
    ],
    "quarterly_volume": [(2012, 2, 3, 2), (2012, 3, 4, 0), (2012, 4, 3, 2), (2014, 4, 3, 3)],
    "quarterly_efficiency": [
        (2012, 2, 1 / 2, 50, 25),
        (2012, 3, 0, N, N),
        (2012, 4, 2 / 3, 55, 110 / 3),
        (2014, 4, 1, 235 / 3, 235 / 3),
    ],
    "quarterly_channel_conversion": [
        (2012, 2, 1 / 2, N, N, N, N),
        (2012, 3, 0, N, 0, N, N),
        (2012, 4, N, 1, N, 1, 0),
        (2014, 4, N, N, 1, N, 1),
    ],
    "page_first_seen": [(2,)],
    "session_first_pageview": [(2, 2), (3, 9), (4, 12), (5, 15)],
    "session_landing_page": [(2, "/lander-1"), (3, "/home"), (4, "/lander-1")],
    "landing_session_orders": [(2, "/lander-1", 101), (2, "/lander-1", 102), (3, "/home", N), (4, "/lander-1", N)],
    "landing_page_conversion": [("/home", 1, 0, 0), ("/lander-1", 2, 2, 1)],
    "landing_conversion_lift": [(0, 1, 1)],
    "session_funnel_flags": [
        (2, 0, 1, 1, 1, 1, 1, 1, 1),
        (3, 1, 0, 1, 0, 0, 0, 0, 0),
        (4, 1, 1, 0, 0, 1, 0, 0, 0),
        (5, 0, 0, 1, 0, 0, 0, 0, 0),
    ],
    "funnel_step_counts": [
        ("homepage", 2, 1, 0, 1, 0, 0, 0),
        ("lander1_page", 1, 1, 1, 1, 1, 1, 1),
        (N, 1, 1, 0, 0, 0, 0, 0),
    ],
    "funnel_click_rates": [
        ("homepage", 1 / 2, 0, N, 0, N, N),
        ("lander1_page", 1, 1, 1, 1, 1, 1),
        (N, 1, 0, N, N, N, N),
    ],
    "billing_revenue_per_view": [("/billing", 1, 50), ("/billing-2", 2, 60)],
    "billing_revenue_lift": [(50, 60, 10)],
    "billing_recent_volume": [(4,)],
    "billing_test_value": [(10, 4, 40)],
    "monthly_product_revenue_margin": [
        (2012, 6, 100, 60, N, N, N, N, N, N, 100, 60),
        (2012, 10, N, N, 60, 38, N, N, N, N, 60, 38),
        (2012, 11, 50, 30, N, N, N, N, N, N, 50, 30),
        (2014, 12, 50, 30, N, N, 45, 30, 90, 60, 185, 120),
        (2015, 1, 50, 30, N, N, N, N, N, N, 50, 30),
    ],
    "product_page_clickthrough": [(2012, 6, 2, 2, 1, 2, 1), (2012, 7, 2, 0, 0, 0, 0)],
    "order_cross_sell_pairs": [
        (106, 1, dt.datetime(2014, 12, 5, 9, 5), 3),
        (106, 1, dt.datetime(2014, 12, 5, 9, 5), 4),
        (106, 1, dt.datetime(2014, 12, 5, 9, 5), 4),
        (107, 1, dt.datetime(2015, 1, 1, 0, 3), N),
    ],
    "cross_sell_matrix": [(1, 2, 0, 0, 1, 1, 0, 0, 1 / 2, 1 / 2)],
    "landing_page_bounce_rates": [
        (2012, 6, "/home", 2, 1, 1 / 2),
        (2012, 6, "/lander-1", 1, 0, 0),
        (2012, 7, "/lander-1", 1, 0, 0),
        (2012, 7, "/products", 1, 1, 1),
        (2012, 7, "/home", 1, 1, 1),
        (2012, 9, "/billing", 1, 1, 1),
        (2012, 10, "/billing-2", 1, 0, 0),
        (2012, 11, "/billing", 2, 1, 1 / 2),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_edge_fixture(spark, str(tmp_path_factory.mktemp("edge-shop")))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_rows_on_edge_shop(spark, shop, name):
    df = getattr(reports, name)(spark, shop)
    assert_same_rows(df, df.columns, EXPECTED[name])


def test_cohort_page_catalog_lists_every_page_but_the_new_billing_page(spark, shop):
    urls = {r[0] for r in reports.cohort_page_catalog(spark, shop).collect()}
    assert urls == {
        "/home",
        "/lander-1",
        "/products",
        "/the-original-mr-fuzzy",
        "/cart",
        "/shipping",
        "/billing",
        "/thank-you-for-your-order",
    }


def test_pageview_step_flags_sets_one_flag_per_cohort_view(spark, shop):
    rows = reports.pageview_step_flags(spark, shop).collect()
    assert sorted(r[0] for r in rows) == list(range(2, 16))
    assert sorted(r[1] for r in rows) == [2] * 7 + [3] * 3 + [4] * 3 + [5]
    assert all(sum(r[2:]) == 1 for r in rows)
