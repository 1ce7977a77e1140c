"""Abandoned carts while views and orders arrive late, twice and in any order; rows are made up."""

from __future__ import annotations

import datetime as dt

from storelens.sources.schemas import SCHEMAS
from storelens.streaming import jobs as J


def at(day, hour=0, second=0):
    return dt.datetime(2013, 3, day, hour, 0, second)


def test_carts_are_reported_withdrawn_and_kept_over_restarts(spark, tmp_path):
    landing = {t: str(tmp_path / t) for t in ("website_pageviews", "shop_orders")}
    view = lambda i, session, when, url="/cart": (i, session, when, url)
    order = lambda i, session, when: (i, session, when, 1, None)

    def arrive(number, views, orders):
        """Land one delivery and run the job anew, as after a stop."""
        for table, rows in (("website_pageviews", views), ("shop_orders", orders)):
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{landing[table]}/{number}")
        job = J.StreamJob(spark, str(tmp_path / "state"))
        J.run(J.start_abandoned_carts(job, f"{landing['website_pageviews']}/*/*.parquet", f"{landing['shop_orders']}/*/*.parquet"))
        return {tuple(r) for r in J.abandoned_carts(job).collect()}

    # Only session 1 is due: 2 ordered in time, 3 is exactly a day old, 4 never saw a cart.
    first = [view(1, 1, at(1)), view(2, 2, at(1)), view(3, 3, at(2, 5)), view(4, 4, at(3, 5), "/home")]
    assert arrive(1, first, [order(1, 2, at(2)), order(2, 5, at(1))]) == {(1, at(1))}
    # A day later 3 is due as well.  5's cart comes after its order; copies change nothing.
    second = [*first, view(5, 5, at(1)), view(6, 4, at(4, 6), "/home")]
    assert arrive(2, second, [order(3, 2, at(2))]) == {(1, at(1)), (3, at(2, 5))}
    # A late order in time takes 1 off, a newer cart takes 3 off, an order a second late doesn't count.
    third = [view(7, 3, at(4)), view(8, 6, at(1))]
    assert arrive(3, third, [order(4, 1, at(1, 9)), order(5, 6, at(2, 0, 1))]) == {(6, at(1))}
