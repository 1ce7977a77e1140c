"""Reports in time order on crowded made-up sessions, and shifts in daily traffic."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from storelens import reports
from storelens.operators import reference_sql
from storelens.operators.shifts import straight_stretches, traffic_change_points
from storelens.sources.schemas import SCHEMAS
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("seed", range(2))
def test_crowded_hours_match_plain_sql(spark, tmp_path, seed):
    """Few sessions with many views and orders within five hours, so that times tie, pauses
    last exactly half an hour and orders fall into hours without any view."""
    rng = random.Random(seed)

    def at():
        return dt.datetime(2013, 3, 10) + dt.timedelta(minutes=rng.choice([0, 10, 15, 30]) + 60 * rng.randrange(5))

    views = [(i, rng.randrange(12), at(), rng.choice(["/a", "/b", None])) for i in range(90)]
    orders = [(i, rng.randrange(14), at() + dt.timedelta(seconds=rng.choice([0, 1])), 1, None) for i in range(60)]
    for name, rows in (("website_pageviews", views + views[:9]), ("shop_orders", orders + orders[:5])):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    for name in ("order_last_page", "split_idle_sessions", "open_sessions_peak"):
        cols, rows = duckdb_rows(folder, reference_sql(name))
        assert_same_rows(getattr(reports, name)(spark, folder), cols, rows)


def cost(values, cuts, penalty):
    total = penalty * len(cuts)
    for a, b in itertools.pairwise([0, *cuts, len(values)]):
        x = np.arange(b - a)
        total += float(((values[a:b] - np.polyval(np.polyfit(x, values[a:b], 1), x)) ** 2).sum())
    return total


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for _ in range(30):
        values = rng.integers(0, 9, 20).astype(float) + np.where(np.arange(20) > rng.integers(20), 6.0, 0.0)
        penalty = float(rng.choice([1, 10, 40]))
        allowed = [
            cuts for k in range(4) for cuts in itertools.combinations(range(1, 20), k)
            if all(b - a >= 5 for a, b in itertools.pairwise([0, *cuts, 20]))
        ]
        best = min(cost(values, c, penalty) for c in allowed)
        assert cost(values, straight_stretches(values, 5, penalty), penalty) == pytest.approx(best)
    assert straight_stretches(np.arange(900) * 3.0, 7, 0.0) == []
    assert straight_stretches(np.zeros(13), 7, 1.0) == []


def test_a_planted_shift_is_dated_and_noise_is_not(spark):
    rng, rows = random.Random(1), []
    for day in range(120):
        start = dt.datetime(2013, 5, 1) + dt.timedelta(days=day)
        for source, n in (("gsearch", 40 + rng.randrange(9)), ("bsearch", (20 if day < 70 else 60) + rng.randrange(5))):
            rows += [(len(rows) + i, start, source, None, None, None) for i in range(n)]
    found = traffic_change_points(spark.createDataFrame(rows + rows[:50], SCHEMAS["website_sessions"])).collect()
    assert [(r["channel"], r["changed_on"]) for r in found] == [("bsearch", dt.date(2013, 7, 10))]
    assert found[0]["sessions_before"] < 25 and found[0]["sessions_after"] >= 60
