"""Streamed counts keep no state in their queries and count late copies once; all rows are made up."""

from __future__ import annotations

import datetime as dt

from storelens.sources.schemas import SCHEMAS
from storelens.streaming import jobs as J

T0 = dt.datetime(2013, 3, 1, 10, 30)


def _land(spark, folder, table, number, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}/{number}")


def _run(queries):
    J.run(queries)
    assert not any(progress.stateOperators for query in queries for progress in query.recentProgress)


def test_hourly_views(spark, tmp_path):
    job = J.StreamJob(spark, str(tmp_path / "state"))
    first = [(1, 7, T0, "/home"), (2, 7, T0, "/home"), (3, 8, T0, None)]
    for number, rows in enumerate((first, [first[0], (4, 9, T0, "/home")])):
        _land(spark, tmp_path, "website_pageviews", number, rows)
        _run(J.start_hourly_url_views(job, f"{tmp_path}/website_pageviews/*/*.parquet"))
    counts = {r["pageview_url"]: (r["views"], r["sessions"]) for r in J.hourly_url_views(job).collect()}
    assert counts == {"/home": (3, 2), None: (1, 1)}


def test_session_conversion(spark, tmp_path):
    job = J.StreamJob(spark, str(tmp_path / "state"))
    sessions = [[(7, T0)], [(7, T0), (8, T0)]]
    orders = [[(1, 8), (2, 99)], [(1, 8), (3, 7)]]
    for number in range(2):
        started = [tuple({"website_session_id": i, "created_at": at}.get(c) for c in SCHEMAS["website_sessions"].names)
                   for i, at in sessions[number]]
        _land(spark, tmp_path, "website_sessions", number, started)
        _land(spark, tmp_path, "shop_orders", number, [(order, session, T0, 1, None) for order, session in orders[number]])
        folders = (f"{tmp_path}/{table}/*/*.parquet" for table in ("website_sessions", "shop_orders"))
        _run(J.start_session_conversion(job, *folders))
    assert [tuple(r) for r in J.session_conversion(job).collect()] == [(2013, 3, 2, 2, 1.0)]
