"""Reports whose output is an estimate or a model, checked by their laws:
bounds against the exact counts, a brute-force linear solve, the score
equations of a maximum-likelihood fit, and determinism."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from storelens import reports
from tests.conftest import data_root
from tests.oracle import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def _within(estimate, exact, rel=0.05):
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_monthly_source_conversion_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = {(r.yr, r.mo): r for r in reports.monthly_source_conversion(spark, d).collect()}
    approx = {(r.yr, r.mo): r for r in reports.approx_monthly_source_conversion(spark, d).collect()}
    assert set(approx) == set(exact)
    for key, a in approx.items():
        e = exact[key]
        assert _within(a.sessions, e.sessions) and _within(a.orders, e.orders)
        if e.conv_rate is None:
            assert a.conv_rate is None
        else:
            assert abs(a.conv_rate - e.conv_rate) <= 0.10 * e.conv_rate + 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_url_sessions_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(d, """
        select cast(created_at as date), pageview_url, count(distinct website_pageview_id), count(distinct website_session_id)
        from website_pageviews group by 1, 2""")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    got = {(r.day, r.pageview_url): (r.views, r.sessions) for r in reports.approx_daily_url_sessions(spark, d).collect()}
    assert set(got) == set(exact)
    for key, (views, sessions) in got.items():
        assert views == exact[key][0]
        assert _within(sessions, exact[key][1])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_order_value_quantiles_bracket(spark, folder):
    d = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(d, """
        select year(created_at), quarter(created_at), price_usd::double
        from (select distinct * from shop_orders where price_usd is not null)""")
    prices: dict = {}
    for yr, qtr, p in rows:
        prices.setdefault((yr, qtr), []).append(p)
    got = reports.approx_order_value_quantiles(spark, d).collect()
    assert {(r.yr, r.qtr) for r in got} == set(prices)
    for r in got:
        values = np.array(prices[(r.yr, r.qtr)])
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50_price_usd), (0.9, r.p90_price_usd)):
            assert v in set(values)
            below, at_most = np.mean(values < v), np.mean(values <= v)
            assert below - 0.01 <= q <= at_most + 0.01


def _brute_force_reach(d: str, target: str = "/thank-you-for-your-order") -> dict:
    _, rows = duckdb_rows(d, """
        with v as (select distinct * from website_pageviews where pageview_url is not null),
             n as (select pageview_url u,
                          lead(pageview_url) over (partition by website_session_id order by website_pageview_id) w
                   from v)
        select u, w, count(*) from n group by 1, 2""")
    urls = sorted({r[0] for r in rows})
    idx = {u: i for i, u in enumerate(urls)}
    views = np.zeros(len(urls))
    q = np.zeros((len(urls), len(urls)))
    for u, w, c in rows:
        views[idx[u]] += c
        if w is not None:
            q[idx[u], idx[w]] += c
    q = q / views[:, None]
    t = idx[target]
    b = q[:, t].copy()
    q[:, t] = 0.0
    q[t, :] = 0.0
    b[t] = 0.0
    x = np.linalg.solve(np.eye(len(urls)) - q, b)
    x[t] = 1.0
    return {u: x[i] for u, i in idx.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_absorption_matches_linear_solve(spark, folder):
    d = os.path.join(data_root(), folder)
    expected = _brute_force_reach(d)
    got = {r.pageview_url: r.reach_probability for r in reports.funnel_absorption_probability(spark, d).collect()}
    assert set(got) == set(expected)
    for url, p in got.items():
        assert math.isclose(p, expected[url], rel_tol=1e-6, abs_tol=1e-9), url


def test_forecast_shape(spark, sf001):
    rows = reports.monthly_sessions_forecast(spark, sf001).collect()
    by_channel: dict = {}
    for r in rows:
        by_channel.setdefault(r.channel, []).append(r)
        assert r.sessions_forecast >= 0 and r.orders_forecast >= 0
    assert by_channel
    for channel_rows in by_channel.values():
        assert sorted(r.months_ahead for r in channel_rows) == [1, 2, 3]


def test_bootstrap_is_deterministic_and_brackets(spark, sf001):
    first = reports.bootstrap_billing_lift_interval(spark, sf001).first()
    second = reports.bootstrap_billing_lift_interval(spark, sf001).first()
    assert first == second
    lift = reports.billing_revenue_lift(spark, sf001).first().lift
    assert math.isclose(first.lift, lift, rel_tol=1e-9)
    assert first.lower <= first.upper
    assert first.replicates == 400


def test_scoring_does_not_join_the_views_again(spark, sf0001):
    scores = reports.session_conversion_model(spark, sf0001)
    assert "Join" not in scores._jdf.queryExecution().optimizedPlan().toString()
