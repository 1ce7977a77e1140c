"""The next-view relation must not depend on how view ids are cut into stretches.

With a stretch of one id every link is a stitch between stretches; with a
stretch wider than the id range there is no stitch at all.  Each width must
give exactly a per-session ``lead`` over the distinct views.
"""

from __future__ import annotations

import os

import pytest

from storelens.operators.pages import next_views, page_transition_counts
from storelens.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

BRUTE_FORCE_NEXT_VIEWS = """
select website_session_id, website_pageview_id, pageview_url as from_url,
       lead(pageview_url) over w as to_url,
       lead(website_pageview_id) over w is not null as has_next
from (select distinct website_pageview_id, website_session_id, pageview_url from website_pageviews)
window w as (partition by website_session_id order by website_pageview_id)
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("stretch", [1, 3, 64, 1 << 40])
def test_next_views_equal_a_per_session_lead(spark, folder, stretch):
    data_dir = os.path.join(data_root(), folder)
    got = next_views(read_table(spark, data_dir, "website_pageviews"), stretch)
    cols, rows = duckdb_rows(data_dir, BRUTE_FORCE_NEXT_VIEWS)
    assert_same_rows(got, cols, rows)


def test_transition_counts_agree_across_stretch_widths(spark):
    views = read_table(spark, os.path.join(data_root(), "odd"), "website_pageviews")
    narrow = page_transition_counts(views, stretch=2)
    wide = page_transition_counts(views)
    assert_same_rows(narrow, wide.columns, wide.collect())
