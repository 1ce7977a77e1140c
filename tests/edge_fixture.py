"""A small hand-made shop, built to hit the reports' edge cases.

Thirteen sessions: one before the landing page launches, one with two orders,
a reload that crosses a month end, a session that saw both landing pages,
one that saw neither, sessions exactly on the test and window boundaries, a
billing reload, organic and direct traffic, a branded session with no source,
a session of no channel, and an order placed in the next year.  Pageview ids
run from 1 to 22 in the order listed; a session's views are one minute apart.
All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from storelens.sources.schemas import ORDER_ITEMS, PRODUCTS, SHOP_ORDERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS

REF = "https://search.example/q"

# id, start, source, campaign, device, referer, pages
SESSIONS = [
    (1, "2012-06-01 10:00", "gsearch", "nonbrand", "desktop", REF, ["/home"]),
    (2, "2012-06-19 09:00", "gsearch", "nonbrand", "mobile", REF,
     ["/lander-1", "/products", "/the-original-mr-fuzzy", "/cart", "/shipping", "/billing", "/thank-you-for-your-order"]),
    (3, "2012-06-30 23:58", "gsearch", "nonbrand", "desktop", REF, ["/home", "/products", "/products"]),
    (4, "2012-07-05 12:00", "gsearch", "nonbrand", "desktop", REF, ["/lander-1", "/home", "/cart"]),
    (5, "2012-07-10 08:00", "gsearch", "nonbrand", "mobile", REF, ["/products"]),
    (6, "2012-07-28 00:00", "gsearch", "nonbrand", "desktop", REF, ["/home"]),
    (7, "2012-09-10 00:00", "gsearch", "brand", "desktop", REF, ["/billing"]),
    (8, "2012-10-27 00:00", "bsearch", "nonbrand", "desktop", REF, ["/billing-2", "/billing-2"]),
    (9, "2012-11-01 10:00", None, None, "mobile", REF, ["/billing"]),
    (10, "2012-11-27 00:00", None, None, "desktop", None, ["/billing", "/billing"]),
    (11, "2014-12-05 00:00", None, "brand", "desktop", None, []),
    (12, "2014-12-05 09:00", "social", "pilot", "mobile", REF, []),
    (13, "2014-12-31 23:59", "gsearch", "brand", "desktop", REF, []),
]

# Product id -> (price, cost).
PRICES = {1: (50, 20), 2: (60, 22), 3: (45, 15), 4: (30, 10)}

# order id, session, time, primary product, add-on products
ORDERS = [
    (101, 2, "2012-06-19 09:06", 1, []),
    (102, 2, "2012-06-19 09:07", 1, []),
    (103, 8, "2012-10-27 00:02", 2, []),
    (104, 9, "2012-11-01 10:01", 1, []),
    (105, 11, "2014-12-05 00:00", 4, []),
    (106, 12, "2014-12-05 09:05", 1, [3, 4, 4]),
    (107, 13, "2015-01-01 00:03", 1, []),
]


def _t(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def write_edge_fixture(spark: SparkSession, folder: str) -> str:
    """Write the fixture's five tables as Parquet under ``folder``; return it."""
    sessions, views = [], []
    pvid = 0
    for sid, start, source, campaign, device, referer, pages in SESSIONS:
        sessions.append((sid, _t(start), source, campaign, device, referer))
        for k, url in enumerate(pages):
            pvid += 1
            views.append((pvid, sid, _t(start) + dt.timedelta(minutes=k), url))
    orders, items = [], []
    item_id = 1000
    for oid, sid, at, primary, addons in ORDERS:
        products = [(primary, 1)] + [(p, 0) for p in addons]
        total = sum(PRICES[p][0] for p, _ in products)
        orders.append((oid, sid, _t(at), primary, Decimal(total).quantize(Decimal("0.01"))))
        for p, is_primary in products:
            item_id += 1
            price, cost = PRICES[p]
            items.append((item_id, oid, _t(at), p, is_primary, Decimal(price).quantize(Decimal("0.01")),
                          Decimal(cost).quantize(Decimal("0.01"))))
    products = [(1, _t("2012-03-19 00:00"), "Original Mr Fuzzy"), (2, _t("2013-01-06 13:00"), "Love Bear"),
                (3, _t("2013-12-12 09:00"), "Birthday Bear"), (4, _t("2014-02-05 10:00"), "Mini Bear")]
    for name, rows, schema in (
        ("website_sessions", sessions, WEBSITE_SESSIONS),
        ("website_pageviews", views, WEBSITE_PAGEVIEWS),
        ("shop_orders", orders, SHOP_ORDERS),
        ("order_items", items, ORDER_ITEMS),
        ("products", products, PRODUCTS),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
