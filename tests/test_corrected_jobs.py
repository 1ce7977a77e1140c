"""Late deliveries, moved sessions, reloaded pages and stopped channels, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from storelens.plans.facts import build_session_facts
from storelens.plans.merging import merge_order_batches
from storelens.sources.schemas import SCHEMAS


def orders(spark, *rows):
    return spark.createDataFrame([(i, i, at, 1, None) for i, at in rows], SCHEMAS["shop_orders"])


def test_late_and_same_day_orders_are_merged(spark, tmp_path):
    day = lambda d, hour: dt.datetime(2012, 5, d, hour)
    root, first = str(tmp_path / "orders"), [(1, day(1, 9)), (2, day(2, 9))]
    merge_order_batches(spark, orders(spark, *first), root)
    late = orders(spark, *first, (3, day(2, 18)), (4, day(1, 12)), (5, day(3, 9)))
    assert {r["order_id"] for r in merge_order_batches(spark, late, root).collect()} == {1, 2, 3, 4, 5}
    assert merge_order_batches(spark, orders(spark), str(tmp_path / "none")).count() == 0


def test_session_that_moves_to_another_month_is_found_once(spark, tmp_path):
    for run, start in enumerate([dt.datetime(2012, 6, 1), dt.datetime(2012, 5, 31)]):
        folder = str(tmp_path / f"data{run}")
        for name in ("website_sessions", "website_pageviews", "shop_orders"):
            rows = [(1, start, None, None, "mobile", None)] if name == "website_sessions" else []
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
        facts = build_session_facts(spark, folder, str(tmp_path / "facts"))
    assert [r["created_at"] for r in facts.collect()] == [start]
