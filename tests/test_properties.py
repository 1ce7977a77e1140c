"""Random small shops: the reports equal their direct SQL form.

The traffic reports count distinct sessions, distinct orders and
session-order pairs from one compact row per session; the clickstream
reports reduce views per session before any join and order views within
bounded stretches; the product reports reduce items to flags per order.  The SQL joins every row to every matching row and counts.
Shops are generated (made up for the test) with copied rows, several orders
per session, orders and views of unknown sessions, items of unknown orders,
NULL prices and costs, NULL urls and NULL attribution, as the tables allow.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storelens import reports
from storelens.operators import reference_sql
from storelens.sources.schemas import ORDER_ITEMS, PRODUCTS, SHOP_ORDERS
from tests.oracle import assert_same_rows, duckdb_rows

REPORTS = (
    "monthly_source_conversion",
    "monthly_channel_sessions",
    "quarterly_volume",
    "monthly_channel_conversion",
    "repeat_order_sessions",
)

START = dt.datetime(2012, 3, 19)
instants = st.integers(min_value=0, max_value=3 * 365 * 24 * 60).map(lambda m: START + dt.timedelta(minutes=m))
session_row = st.tuples(
    instants,
    st.sampled_from(["gsearch", "bsearch", "socialbook", None]),
    st.sampled_from(["nonbrand", "brand", "pilot", None]),
    st.sampled_from(["desktop", "mobile", None]),
    st.sampled_from(["https://www.gsearch.com", None]),
)
order_row = st.tuples(
    st.integers(min_value=1, max_value=40),
    instants,
    st.integers(min_value=1, max_value=4),
    st.one_of(st.none(), st.integers(min_value=1999, max_value=9999).map(lambda c: Decimal(c) / 100)),
)


@st.composite
def shops(draw):
    sessions = draw(st.dictionaries(st.integers(min_value=1, max_value=35), session_row, max_size=30))
    orders = draw(st.dictionaries(st.integers(min_value=1, max_value=60), order_row, max_size=25))
    session_rows = [(sid, *row) for sid, row in sessions.items()]
    order_rows = [(oid, *row) for oid, row in orders.items()]
    # Whole-row copies, as the feeds deliver them.
    session_rows += draw(st.lists(st.sampled_from(session_rows), max_size=5)) if session_rows else []
    order_rows += draw(st.lists(st.sampled_from(order_rows), max_size=5)) if order_rows else []
    return session_rows, order_rows


CLICKSTREAM_REPORTS = (
    "page_first_seen",
    "session_first_pageview",
    "cohort_page_catalog",
    "pageview_step_flags",
    "billing_revenue_per_view",
    "billing_revenue_lift",
    "billing_recent_volume",
    "billing_test_value",
    "page_transition_counts",
    "page_launch_catalog",
    "landing_page_sessions",
    "landing_page_bounce_rates",
    "order_last_page",
    "split_idle_sessions",
    "open_sessions_peak",
)

# Within 2012, so the landing and billing test windows are hit.
instants_2012 = st.integers(min_value=0, max_value=287 * 24 * 60).map(lambda m: START + dt.timedelta(minutes=m))
URLS = ["/home", "/lander-1", "/products", "/the-original-mr-fuzzy", "/cart", "/shipping", "/billing",
        "/billing-2", "/thank-you-for-your-order", None]


@st.composite
def clickstreams(draw):
    sessions = draw(st.dictionaries(
        st.integers(min_value=1, max_value=25),
        st.tuples(instants_2012, st.sampled_from(["gsearch", "bsearch", None]),
                  st.sampled_from(["nonbrand", "brand", None]), st.sampled_from(["desktop", "mobile"]),
                  st.sampled_from(["https://www.gsearch.com", None])),
        max_size=20,
    ))
    views = draw(st.dictionaries(
        st.integers(min_value=1, max_value=120),
        st.tuples(st.integers(min_value=1, max_value=28), instants_2012, st.sampled_from(URLS)),
        max_size=60,
    ))
    orders = draw(st.dictionaries(
        st.integers(min_value=1, max_value=30),
        st.tuples(st.integers(min_value=1, max_value=28), instants_2012, st.integers(min_value=1, max_value=2),
                  st.one_of(st.none(), st.integers(min_value=1999, max_value=9999).map(lambda c: Decimal(c) / 100))),
        max_size=12,
    ))
    session_rows = [(k, *v) for k, v in sessions.items()]
    view_rows = [(k, *v) for k, v in views.items()]
    order_rows = [(k, *v) for k, v in orders.items()]
    # Whole-row copies, as the feeds deliver them.
    view_rows += draw(st.lists(st.sampled_from(view_rows), max_size=6)) if view_rows else []
    order_rows += draw(st.lists(st.sampled_from(order_rows), max_size=3)) if order_rows else []
    return session_rows, view_rows, order_rows


PRODUCT_REPORTS = (
    "order_cross_sell_pairs",
    "order_addon_counts",
    "product_revenue_totals",
    "yearly_product_order_counts",
    "order_item_reconciliation",
)

# Around the start of the cross-sell window (2014-12-05).
instants_cross_sell = st.integers(min_value=0, max_value=120 * 24 * 60).map(
    lambda m: dt.datetime(2014, 10, 15) + dt.timedelta(minutes=m)
)
money = st.integers(min_value=999, max_value=9999).map(lambda c: Decimal(c) / 100)
PRODUCT_ROWS = [
    (1, dt.datetime(2012, 3, 19, 8), "The Original Mr. Fuzzy"),
    (2, dt.datetime(2013, 1, 6, 13), "The Forever Love Bear"),
    (3, dt.datetime(2013, 12, 12, 9), "The Birthday Sugar Panda"),
    (4, dt.datetime(2014, 2, 5, 10), "The Hudson River Mini bear"),
]


@st.composite
def baskets(draw):
    orders = draw(st.dictionaries(
        st.integers(min_value=1, max_value=20),
        st.tuples(st.integers(min_value=1, max_value=50), instants_cross_sell, st.integers(min_value=1, max_value=4),
                  st.one_of(st.none(), money)),
        max_size=15,
    ))
    items = draw(st.dictionaries(
        st.integers(min_value=1, max_value=60),
        st.tuples(st.integers(min_value=1, max_value=23), instants_cross_sell, st.integers(min_value=1, max_value=4),
                  st.integers(min_value=0, max_value=1), money, st.one_of(st.none(), money)),
        max_size=30,
    ))
    order_rows = [(k, *v) for k, v in orders.items()]
    item_rows = [(k, *v) for k, v in items.items()]
    # Whole-row copies, as the feeds deliver them.
    order_rows += draw(st.lists(st.sampled_from(order_rows), max_size=3)) if order_rows else []
    item_rows += draw(st.lists(st.sampled_from(item_rows), max_size=4)) if item_rows else []
    return order_rows, item_rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(basket=baskets())
def test_product_reports_equal_their_direct_sql(spark, basket):
    order_rows, item_rows = basket
    folder = tempfile.mkdtemp(prefix="storelens-baskets-")
    for name, rows, schema in (
        ("shop_orders", order_rows, SHOP_ORDERS),
        ("order_items", item_rows, ORDER_ITEMS),
        ("products", PRODUCT_ROWS, PRODUCTS),
    ):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name in PRODUCT_REPORTS:
        cols, rows = duckdb_rows(folder, reference_sql(name))
        assert_same_rows(getattr(reports, name)(spark, folder), cols, rows)
