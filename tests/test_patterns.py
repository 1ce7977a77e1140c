"""Frequent page sequences against a count of all subsequences, on made-up sessions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from storelens.operators.patterns import _ways, needed_steps, page_sequence_patterns
from storelens.sources.schemas import SCHEMAS

START = dt.datetime(2013, 3, 1)


def subsequences(pages, longest):
    return {c for n in range(1, longest + 1) for c in itertools.combinations(pages, n)}


def contains(pages, pattern):
    rest = iter(pages)
    return all(page in rest for page in pattern)


def test_shortened_sessions_keep_all_short_sequences():
    rng = random.Random(3)
    for _ in range(200):
        pages = rng.choices("abcd", weights=(8, 8, 2, 1), k=rng.randrange(16))
        for longest in (1, 2, 3):
            assert subsequences(needed_steps(pages, longest), longest) == subsequences(pages, longest)
    assert len(needed_steps(["a", "b"] * 50_000, 5)) <= 10


@pytest.mark.parametrize("stretch", [4, 1 << 20])
def test_patterns_match_a_plain_count(spark, stretch):
    """Session 0 is a crawler with half of all views; urls differ in case and query, and some are missing."""
    rng = random.Random(stretch)
    urls = ["/home", "/Home?x=1", "/cart", "/cart/", "/billing", "/rare", None]
    views = []
    for i in range(900):
        session = 0 if rng.random() < 0.5 else 1 + rng.randrange(90)
        views.append((i * 3, session, START, rng.choices(urls, weights=(5, 2, 5, 1, 3, 0.3, 1))[0]))
    orders = [(i, rng.randrange(99), START, 1, None) for i in range(40)]
    found = page_sequence_patterns(
        spark.createDataFrame(rng.sample(views, len(views)) + views[:50], SCHEMAS["website_pageviews"]),
        spark.createDataFrame(orders + orders[:9], SCHEMAS["shop_orders"]),
        min_sessions=4,
        min_percent=6,
        stretch=stretch,
    ).collect()

    sessions = {}
    for _, session, _, url in views:
        if url is not None:
            page = url.split("?")[0].rstrip("/").lower()
            pages = sessions.setdefault(session, [])
            if pages[-1:] != [page]:
                pages.append(page)
    least = max(4, 0.06 * len(sessions))
    plain = Counter(p for s, pages in sessions.items() if s for p in subsequences(pages, len(pages)) if len(p) > 1)
    buyers = {o[1] for o in orders}
    expected = {}
    for pattern in plain:
        holders = [s for s, pages in sessions.items() if contains(pages, pattern)]
        if len(holders) >= least:
            expected[" > ".join(pattern)] = (len(holders), len(buyers & set(holders)))
    assert len(expected) > 20 and max(p.count(">") for p in expected) >= 3
    assert {r["pattern"]: (r["sessions"], r["ordering_sessions"]) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r["conv_rate"] == r["ordering_sessions"] / r["sessions"] for r in found)


def test_no_views_give_no_patterns(spark):
    none = [spark.createDataFrame([], SCHEMAS[name]) for name in ("website_pageviews", "shop_orders")]
    assert page_sequence_patterns(*none).collect() == []


def test_sessions_with_the_same_pages_become_one_row(spark):
    views = [(10 * s + i, s, START, url) for s in range(50) for i, url in enumerate(["/home", "/home", "/cart", "/home"])]
    buyers = spark.createDataFrame([(3, 1)], "website_session_id long, ordered int")
    ways = _ways(spark.createDataFrame(views + views[:9], SCHEMAS["website_pageviews"]), buyers).collect()
    assert [tuple(w) for w in ways] == [(["/home", "/cart", "/home"], 50, 1)]
