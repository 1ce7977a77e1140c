"""Landing-test, funnel and product-page reports against sets built row by row in Python."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from storelens import params as P
from storelens import reports
from tests.conftest import data_root

TEST_END = dt.datetime.fromisoformat(P.LANDING_TEST_END)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, spark):
    data_dir = os.path.join(data_root(), request.param)
    rows = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet").distinct().collect()
    views, sessions = rows("website_pageviews"), rows("website_sessions")
    launch = min(v["website_pageview_id"] for v in views if v["pageview_url"] == P.LANDING_TREATMENT)
    cohort = {
        s["website_session_id"]
        for s in sessions
        if s["utm_source"] == P.SOURCE and s["utm_campaign"] == P.CAMPAIGN and s["created_at"] and s["created_at"] < TEST_END
    }
    pages = collections.defaultdict(dict)
    for v in views:
        if v["website_pageview_id"] is not None and v["website_pageview_id"] >= launch and v["website_session_id"] in cohort:
            pages[v["website_session_id"]][v["website_pageview_id"]] = v["pageview_url"]
    orders = collections.defaultdict(set)
    for o in rows("shop_orders"):
        if o["order_id"] is not None:
            orders[o["website_session_id"]].add(o["order_id"])
    return data_dir, pages, orders


def test_landings_and_their_orders(spark, shop):
    data_dir, pages, orders = shop
    first = {s: p[min(p)] for s, p in pages.items()}
    landed = {s: url for s, url in first.items() if url in ("/home", P.LANDING_TREATMENT)}
    assert {tuple(r) for r in reports.session_landing_page(spark, data_dir).collect()} == set(landed.items())
    pairs = {(s, url, o) for s, url in landed.items() for o in orders.get(s) or {None}}
    assert {tuple(r) for r in reports.landing_session_orders(spark, data_dir).collect()} == pairs
    for url, n_sessions, n_orders, rate in reports.landing_page_conversion(spark, data_dir).collect():
        own = [s for s, u in landed.items() if u == url]
        assert (n_sessions, n_orders) == (len(own), len({o for s in own for o in orders.get(s, ())}))
        assert float(rate) == pytest.approx(n_orders / n_sessions, abs=1e-4)


def test_funnel_flags_and_counts(spark, shop):
    data_dir, pages, _ = shop
    flags = {(s, *(int(url in set(p.values())) for _, url in P.FUNNEL_STEPS)) for s, p in pages.items()}
    rows = reports.session_funnel_flags(spark, data_dir)
    assert rows.columns[1:] == [name for name, _ in P.FUNNEL_STEPS]
    assert {tuple(r) for r in rows.collect()} == flags
    counts = reports.funnel_step_counts(spark, data_dir).collect()
    assert sum(r[1] for r in counts) == len(flags)
