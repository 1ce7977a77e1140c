"""Every report with a reference SQL text matches it on the small tables and
on the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from storelens import reports
from storelens.operators import reference_sql, reference_sql_names
from storelens.plans import facts, loading, merging, profiles, validation
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

NAMES = reference_sql_names()

# Reports that are jobs: they write their tables and return what they wrote.
JOBS = {
    "load_website_sessions": loading.load_website_sessions,
    "load_website_pageviews": loading.load_website_pageviews,
    "load_shop_orders": loading.load_shop_orders,
    "load_order_items": loading.load_order_items,
    "load_order_item_refunds": loading.load_order_item_refunds,
    "build_user_profiles": profiles.build_user_profiles,
    "validate_shop_tables": validation.validate_shop_tables,
    "merge_order_batches": merging.merge_delivered_orders,
    "build_session_facts": facts.build_session_facts,
}


def runner(name):
    return JOBS[name] if name in JOBS else getattr(reports, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = runner(name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, reference_sql(name))
    assert_same_rows(df, cols, rows)
