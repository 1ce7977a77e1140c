"""What the cleaning loaders reject, and why.

The small delivery below is made up for the test: an order delivered three
times, an order whose two deliveries disagree on the price, an order
without a price, a row without an order id (delivered twice) and a clean
order.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.sources.loaders import clean_table, tag_rows
from storelens.sources.schemas import SHOP_ORDERS, WEBSITE_PAGEVIEWS
from storelens.sources.tables import by_key, read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

T0 = dt.datetime(2013, 5, 1, 12, 0)
D = Decimal


def _order(order_id, price, session=7):
    return (order_id, session, T0, 1, None if price is None else D(price))


DELIVERED = [
    _order(1, "49.99"), _order(1, "49.99"), _order(1, "49.99"),
    _order(2, "49.99"), _order(2, "59.99"),
    _order(3, None),
    _order(None, "29.99"), _order(None, "29.99"),
    _order(4, "19.99"),
]


def test_small_delivery_clean_rows_and_quarantine(spark):
    clean, quarantine = clean_table(spark.createDataFrame(DELIVERED, SHOP_ORDERS), "shop_orders")
    assert sorted((r.order_id, r.price_usd) for r in clean.collect()) == [(1, D("49.99")), (4, D("19.99"))]

    def order(rows):
        return sorted(rows, key=lambda t: (t[0] or "", t[1], str(t[2])))

    got = [(r.row_key, r.reason, json.loads(r.row).get("price_usd"), r.copies) for r in quarantine.collect()]
    assert order(got) == order([
        ("2", "conflict", 49.99, 1),
        ("2", "conflict", 59.99, 1),
        ("3", "missing price", None, 1),
        (None, "missing value", 29.99, 1),
        (None, "missing value", 29.99, 1),
    ])


def test_large_tables_get_more_tasks_not_larger_ones(spark):
    orders = spark.createDataFrame([_order(i % 3000, "49.99") for i in range(4000)], SHOP_ORDERS)
    tagged = tag_rows(orders, "shop_orders", rows_a_task=50)
    sizes = [r["count"] for r in tagged.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 3000 and len(sizes) > 70 and max(sizes) < 100


def test_tasks_of_large_tables_are_not_merged(spark):
    """Spark would merge partitions that compress well, however many rows they have."""
    keyed = by_key(spark.range(4000), "id", rows_a_task=2000)
    sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 2400


def test_pageviews_of_one_session_are_spread_over_tasks(spark):
    views = spark.createDataFrame([(i, T0, 7, "/home") for i in range(3000)], "website_pageview_id long, created_at timestamp, "
                                  "website_session_id long, pageview_url string")
    views = views.select(*(F.col(f.name).cast(f.dataType) for f in WEBSITE_PAGEVIEWS.fields))
    tagged = tag_rows(views, "website_pageviews", rows_a_task=50)
    sizes = [r["count"] for r in tagged.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 3000 and len(sizes) > 50 and max(sizes) < 100


# Reject rules per table, as SQL over the delivered rows: required columns and
# table checks in order; a key with differing rows is a conflict.
RULES = {
    "website_sessions": ("website_session_id", ["created_at"], []),
    "website_pageviews": ("website_pageview_id", ["website_session_id", "created_at"], []),
    "shop_orders": (
        "order_id",
        ["website_session_id", "created_at", "primary_product_id"],
        [("missing price", "price_usd is null")],
    ),
    "order_items": (
        "order_item_id",
        ["order_id", "created_at", "product_id"],
        [
            ("missing money", "cogs_usd is null or price_usd is null"),
            ("bad flag", "not coalesce(is_primary_item in (0, 1), false)"),
        ],
    ),
}


def _quarantine_sql(table: str) -> str:
    key, required, checks = RULES[table]
    missing = " or ".join(f"{c} is null" for c in [key, *required])
    branches = "".join(f" when {cond} then '{name}'" for name, cond in checks)
    return f"""
    with d as (select *, count(*) as copies from {table} where {key} is not null group by all),
         v as (select *, count(*) over (partition by {key}) as versions from d),
         tagged as (
           select {key}, copies,
                  case when {missing} then 'missing value'{branches}
                       when versions > 1 then 'conflict' end as reason
           from v)
    select '{table}' as table_name, cast({key} as varchar) as row_key, reason, copies
    from tagged where reason is not null
    union all
    select '{table}', null, 'missing value', 1 from {table} where {key} is null
    """


@pytest.mark.parametrize("table", sorted(RULES))
def test_quarantine_matches_the_rules_on_odd_tables(spark, table):
    data_dir = os.path.join(data_root(), "odd")
    _, quarantine = clean_table(read_table(spark, data_dir, table), table)
    cols, rows = duckdb_rows(data_dir, _quarantine_sql(table))
    assert_same_rows(quarantine.select(*cols), cols, rows)


@pytest.mark.parametrize("table", sorted(RULES))
def test_tagging_is_one_keyed_shuffle_of_hash_aggregates(spark, table):
    tagged = tag_rows(read_table(spark, os.path.join(data_root(), "odd"), table), table)
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
