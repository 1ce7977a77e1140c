"""Cleaning loaders: delivered rows in, one clean row per id out, rejects quarantined.

A loader

1. tags each distinct delivered row with the first rule it breaks ('missing
   value', a table-specific rule such as 'missing price', or 'conflict' when
   rows of one id differ in any column),
2. keeps the untagged rows, one per id (the feeds deliver identical copies,
   so the distinct row is the id's row), normalising columns where the table
   asks,
3. returns the clean rows and the quarantine: table name, key, reason, the
   rejected row as JSON and how many copies of it were delivered.

Rows with a key shuffle once, on the key: the rows of one id are only its
copies and versions, so no task gathers more than one id's deliveries, and
large tables get more tasks instead of larger ones.  In that partitioning a
hash aggregate collapses copies (keeping their count) and a window count per
id finds ids with more than one version, with no further shuffle.  Rows without a key go to the quarantine directly, so
however many there are they never meet in one task.  Everything is
deterministic, so loading the same input twice gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.expressions import canonical_path, canonical_text
from storelens.sources.schemas import (
    ORDER_ITEM_REFUNDS,
    ORDER_ITEMS,
    SHOP_ORDERS,
    WEBSITE_PAGEVIEWS,
    WEBSITE_SESSIONS,
)
from storelens.sources.tables import ROWS_A_TASK, by_key

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("row", T.StringType()),
        T.StructField("copies", T.LongType()),
    ]
)


@dataclass(frozen=True)
class LoadRules:
    """How one table is cleaned."""

    table: str
    key: str
    schema: T.StructType
    required: tuple[str, ...]
    checks: tuple[tuple[str, Column], ...] = ()
    normalise: tuple[tuple[str, Column], ...] = ()


def _rules(table: str) -> LoadRules:
    if table == "website_sessions":
        return LoadRules(
            table, "website_session_id", WEBSITE_SESSIONS, ("website_session_id", "created_at"),
            normalise=tuple((c, canonical_text(c)) for c in ("utm_source", "utm_campaign", "device_type")),
        )
    if table == "website_pageviews":
        return LoadRules(
            table, "website_pageview_id", WEBSITE_PAGEVIEWS,
            ("website_pageview_id", "website_session_id", "created_at"),
            normalise=(("pageview_url", canonical_path("pageview_url")),),
        )
    if table == "shop_orders":
        return LoadRules(
            table, "order_id", SHOP_ORDERS,
            ("order_id", "website_session_id", "created_at", "primary_product_id"),
            checks=(("missing price", F.col("price_usd").isNull()),),
        )
    if table == "order_items":
        return LoadRules(
            table, "order_item_id", ORDER_ITEMS, ("order_item_id", "order_id", "created_at", "product_id"),
            checks=(
                ("missing money", F.col("cogs_usd").isNull() | F.col("price_usd").isNull()),
                ("bad flag", ~F.coalesce(F.col("is_primary_item").isin(0, 1), F.lit(False))),
            ),
        )
    if table == "order_item_refunds":
        return LoadRules(table, "order_item_refund_id", ORDER_ITEM_REFUNDS, ("order_item_refund_id",))
    raise KeyError(f"no load rules for table {table}")


def tag_rows(df: DataFrame, table: str, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Distinct delivered rows of ``table`` with their ``copies`` and the ``reason``
    they are rejected (NULL for a clean row); keyless rows come once per delivery."""
    rules = _rules(table)
    columns = [f.name for f in rules.schema.fields]
    key = F.col(rules.key)
    rows = df.select(*columns)
    distinct_rows = (
        by_key(rows.where(key.isNotNull()), rules.key, rows_a_task)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    tagged = distinct_rows.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(rules.key)))
    missing = None
    for c in rules.required:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    reason = F.when(missing, F.lit("missing value"))
    for name, condition in rules.checks:
        reason = reason.when(condition, F.lit(name))
    reason = reason.when(F.col("versions") > 1, F.lit("conflict"))
    keyless = rows.where(key.isNull()).select(*columns, F.lit("missing value").alias("reason"),
                                              F.lit(1).cast("bigint").alias("copies"))
    return tagged.select(*columns, reason.alias("reason"), "copies").unionByName(keyless)


def tag_refunds(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct delivered refunds with their ``copies`` and the ``reason`` they are rejected.

    A refund needs an amount above 0 and a sold item of the same order.  If the
    refunds left of an item exceed its price, all of them are rejected."""
    columns = ORDER_ITEM_REFUNDS.fieldNames()
    sold = items.select("order_item_id", F.col("order_id").alias("sold_in"), F.col("price_usd").alias("price")).distinct()
    amount = F.col("refund_amount_usd")
    first_reason = (
        F.when(amount.isNull() | (amount <= 0), "bad amount")
        .when(F.col("sold_in").isNull(), "unknown item")
        .when(F.col("order_id") != F.col("sold_in"), "wrong order")
    )
    checked = (
        refunds.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .join(sold, "order_item_id", "left")
        .withColumn("reason", first_reason)
    )
    over = (
        checked.where(F.col("reason").isNull())
        .groupBy("order_item_id", "price")
        .agg(F.sum(amount).alias("paid_back"))
        .where("paid_back > price")
        .select("order_item_id", F.lit("over-refunded").alias("over"))
    )
    return checked.join(over, "order_item_id", "left").select(
        *columns, F.coalesce("reason", "over").alias("reason"), "copies"
    )


def split_tagged(tagged: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantine rows) from the output of ``tag_rows``."""
    rules = _rules(table)
    columns = [f.name for f in rules.schema.fields]
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col(rules.key).cast("string").alias("row_key"),
        "reason",
        F.to_json(F.struct(*columns)).alias("row"),
        "copies",
    )
    clean = tagged.where(F.col("reason").isNull()).select(*columns)
    for name, expr in rules.normalise:
        clean = clean.withColumn(name, expr)
    return clean.select(*columns), quarantine


def clean_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows of ``table`` into (clean rows, quarantine rows)."""
    return split_tagged(tag_rows(df, table), table)
