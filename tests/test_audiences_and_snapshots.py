"""Audience summaries against exact counts, and snapshots in which every reference resolves."""

from __future__ import annotations

import os

import pytest

from storelens.plans.audiences import audience_overlap, summarise_audiences
from storelens.plans.snapshots import REFERENCES, publish_shop_snapshot, read_snapshot
from storelens.sources.sinks import read_published
from storelens.sources.tables import read_table
from tests.conftest import data_root


def exact_overlap(spark, folder, until=None):
    """Sets of users per landing page and channel, from plain loops over the rows."""
    table = lambda name: {tuple(r) for r in read_table(spark, folder, name).collect()}
    users = {s: u for s, u in table("session_users") if u is not None}
    first = {}
    for view, session, _, url in table("website_pageviews"):
        first[session] = min(first.get(session, (view, url)), (view, url), key=lambda v: v[0])
    pages, channels = {}, {}
    for session, at, source, _, _, referer in table("website_sessions"):
        if session in users and (until is None or at.year * 12 + at.month <= until):
            channel = source if source in ("gsearch", "bsearch") else None
            if source is None:
                channel = "direct_type" if referer is None else "organic_search"
            channels.setdefault(channel, set()).add(users[session])
            url = first.get(session, (0, None))[1]
            if url is not None:
                path = url.split("?")[0].strip().rstrip("/").lower() or "/"
                pages.setdefault(path, set()).add(users[session])
    return {(p, c): (a, b) for p, a in pages.items() for c, b in channels.items()}


@pytest.mark.parametrize("until", [None, 2012 * 12 + 9])
def test_overlaps_from_summaries(spark, tmp_path, until):
    folder = os.path.join(data_root(), "odd")
    found = summarise_audiences(spark, folder, str(tmp_path))
    if until:
        found = audience_overlap(read_published(spark, str(tmp_path), "monthly_audiences"), last_month=until)
    want = exact_overlap(spark, folder, until)
    rows = {(r["landing_page"], r["channel"]): r[2:] for r in found.collect()}
    assert rows.keys() == want.keys() and len(want) > 5
    for pair, (page, channel) in want.items():
        slack = 0 if len(page | channel) <= 100 else 0.05
        for got, exact, base in zip(rows[pair], (page, channel, page & channel), (page, channel, page | channel)):
            assert abs(got - len(exact)) <= slack * len(base)


def test_snapshot_is_consistent_and_complete(spark, tmp_path):
    folder, root = os.path.join(data_root(), "odd"), str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, root, "shop_orders")
    runs = [sorted(map(tuple, publish_shop_snapshot(spark, folder, root).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 5
    for name, delivered, *others in runs[0]:
        assert delivered == sum(others) == read_table(spark, folder, name).count()
        assert others[-1] == read_snapshot(spark, root, name).count()
    assert sum(r[4] for r in runs[0]) > 0
    for table, parent, reference in REFERENCES[1:]:
        rows = read_snapshot(spark, root, table)
        assert rows.join(read_snapshot(spark, root, parent), reference, "left_anti").count() == 0
    aside = read_snapshot(spark, root, "quarantine")
    assert aside.select("table_name", "row_key").distinct().count() == sum(r[3] + r[4] for r in runs[0])
