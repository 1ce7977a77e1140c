"""Load jobs: read a delivered table, clean it, publish the clean table and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.loaders import split_tagged, tag_refunds, tag_rows
from storelens.sources.sinks import output_root, publish, read_published
from storelens.sources.tables import read_table


def load_table(spark: SparkSession, data_dir: str, table: str, root: str | None = None) -> DataFrame:
    """Clean ``table`` from ``data_dir`` and publish ``<table>`` and ``<table>_quarantine``
    under ``root`` (by default the shared folder's ``loads``); return the clean table.

    The clean table is written as a new committed version, so it replaces the
    previous one for every reader, and a run stopped half way is invisible.
    Both outputs come from one tagging of the delivered rows (one shuffle of
    the table), written once to the shared folder as ``<table>_tagged``."""
    root = root or output_root(spark, "loads", data_dir)
    return _publish_split(tag_rows(read_table(spark, data_dir, table), table), root, table)


def _publish_split(tagged: DataFrame, root: str, table: str) -> DataFrame:
    spark = tagged.sparkSession
    publish(tagged, root, f"{table}_tagged")
    clean, quarantine = split_tagged(read_published(spark, root, f"{table}_tagged"), table)
    publish(quarantine, root, f"{table}_quarantine")
    publish(clean, root, table)
    return read_published(spark, root, table)


def load_order_item_refunds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One clean row per refund; refunds that fit no sold item or exceed its price are quarantined."""
    root = root or output_root(spark, "loads", data_dir)
    refunds, items = (read_table(spark, data_dir, name) for name in ("order_item_refunds", "order_items"))
    return _publish_split(tag_refunds(refunds, items), root, "order_item_refunds")


def load_website_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per session with trimmed, lower-cased tracking values."""
    return load_table(spark, data_dir, "website_sessions")


def load_website_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per pageview with a canonical page path."""
    return load_table(spark, data_dir, "website_pageviews")


def load_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per order; orders without a price are quarantined."""
    return load_table(spark, data_dir, "shop_orders")


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per order item; items without cost or a valid flag are quarantined."""
    return load_table(spark, data_dir, "order_items")
