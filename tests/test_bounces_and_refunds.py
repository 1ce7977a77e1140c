"""Bounces in the landing-page test and rejected refunds, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storelens.operators.experiments import landing_page_bounce_test, page_first_seen
from storelens.sources.loaders import tag_refunds
from storelens.sources.schemas import SCHEMAS

DAY = dt.datetime(2012, 7, 1)


def test_reloads_and_earlier_views_are_no_bounces(spark):
    table = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    sessions = table("website_sessions", [(i, DAY, "gsearch", "nonbrand", "mobile", "x") for i in (10, 11, 12, 13)])
    views = [(1, 11, "/products"), (2, 10, "/lander-1"), (2, 10, "/lander-1"), (3, 11, "/home"),
             (4, 12, "/home"), (5, 12, "/home"), (6, 13, "/home")]
    pageviews = table("website_pageviews", [(i, s, DAY, url) for i, s, url in views])
    orders = table("shop_orders", [(1, 12, DAY, 1, None), (2, 12, DAY, 1, None)])
    found = landing_page_bounce_test(sessions, pageviews, orders, page_first_seen(pageviews)).collect()
    assert {tuple(r) for r in found} == {("/home", 3, 1, 1 / 3, 2, 2 / 3), ("/lander-1", 1, 1, 1.0, 0, 0.0)}


def test_refunds_are_rejected_for_the_first_reason(spark):
    money = lambda x: None if x is None else Decimal(x).quantize(Decimal("0.01"))
    items = [(i, 100 + i, DAY, 1, 1, money(50), money(20)) for i in (1, 2, 3)]
    refunds = [(1, 1, 101, 25), (2, 1, 101, 25), (3, 2, 102, 50), (4, 2, 102, 1), (5, 2, 102, None),
               (6, 3, 101, 10), (7, 9, 101, 10), (8, 9, 101, 0), (1, 1, 101, 25)]
    tagged = tag_refunds(
        spark.createDataFrame([(i, DAY, item, order, money(x)) for i, item, order, x in refunds], SCHEMAS["order_item_refunds"]),
        spark.createDataFrame(items, SCHEMAS["order_items"]),
    )
    assert {r["order_item_refund_id"]: (r["reason"], r["copies"]) for r in tagged.collect()} == {
        1: (None, 2),
        2: (None, 1),
        3: ("over-refunded", 1),
        4: ("over-refunded", 1),
        5: ("bad amount", 1),
        6: ("wrong order", 1),
        7: ("unknown item", 1),
        8: ("bad amount", 1),
    }
