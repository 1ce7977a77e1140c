"""Empty input, physical plans and partitioning.

* On empty tables a grouped report returns no rows, and a one-row report
  returns its single row of NULLs and zeros.
* No report plans a Python evaluation node, a Cartesian product or a
  nested-loop join, and de-duplications and per-session reductions plan as
  hash aggregates.
* A report's rows do not depend on how its inputs are partitioned.
"""

from __future__ import annotations

import inspect
import os
import re

import pytest

from storelens import reports
from storelens.operators import experiments as X
from storelens.operators import products as PR
from storelens.operators import traffic as TR
from storelens.sources.schemas import SCHEMAS
from storelens.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows

REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
)

# One-row reports and their row on empty tables.
ONE_ROW_ON_EMPTY = {
    "page_first_seen": (None,),
    "billing_recent_volume": (0,),
    "landing_conversion_lift": (None, None, None),
    "billing_revenue_lift": (None, None, None),
    "billing_test_value": (None, 0, None),
    "landing_test_incremental_orders": (None, 0, None),
    "bootstrap_billing_lift_interval": (None, None, None, 0, 0.95),
}

# Reports that take a session's landing url with ``min_by(url, id)``: a string
# buffer, which Spark can only aggregate by sorting.  So are the first and last
# url of a visit, and the (time, id) pair whose minimum is a user's first session.
SORT_AGGREGATE_ALLOWED = {
    "landing_page_sessions",
    "landing_page_bounce_rates",
    "session_conversion_model",
    "repeat_session_channels",
    "first_touch_channel_revenue",
    "split_idle_sessions",
    "time_to_second_visit",
}

# The search for shifts goes through one value per day and channel in Python.
PYTHON_ALLOWED = {"traffic_change_points"}

FORBIDDEN_NODES = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.fixture(scope="module")
def empty_shop(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty-shop"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(spark, empty_shop, name):
    rows = [tuple(r) for r in getattr(reports, name)(spark, empty_shop).collect()]
    assert rows == ([ONE_ROW_ON_EMPTY[name]] if name in ONE_ROW_ON_EMPTY else [])


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_stays_in_the_jvm_and_hashes(spark, name):
    df = getattr(reports, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan_text(df)
    for node in FORBIDDEN_NODES if name not in PYTHON_ALLOWED else ():
        assert node not in plan, f"{name} plans {node}"
    if name not in SORT_AGGREGATE_ALLOWED:
        assert "SortAggregate" not in plan, f"{name} plans a sort-based aggregate"


def test_pageview_scan_reads_only_the_needed_columns(spark):
    df = reports.page_first_seen(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan_text(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["website_pageview_id:bigint,pageview_url:string"], plan
    assert "EqualTo(pageview_url,/lander-1)" in plan


def _shuffled(df, n):
    return df.repartition(n)


@pytest.mark.parametrize("parts", [1, 7])
def test_rows_do_not_depend_on_input_partitioning(spark, parts):
    data_dir = os.path.join(data_root(), "odd")
    sessions = read_table(spark, data_dir, "website_sessions")
    pageviews = read_table(spark, data_dir, "website_pageviews")
    orders = read_table(spark, data_dir, "shop_orders")
    items = read_table(spark, data_dir, "order_items")
    cases = [
        (TR.quarterly_efficiency, (sessions, orders)),
        (TR.monthly_channel_conversion, (sessions, orders)),
        (X.billing_revenue_per_view, (pageviews, orders)),
        (PR.monthly_product_revenue_margin, (items,)),
    ]
    for fn, args in cases:
        base = fn(*args)
        moved = fn(*[_shuffled(a, parts) for a in args])
        assert_same_rows(moved, base.columns, base.collect())
