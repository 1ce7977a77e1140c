"""Validation job: check the delivered shop tables and publish the findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.quality import validate_shop_tables as _validate
from storelens.sources.sinks import output_root, publish, read_published
from storelens.sources.tables import ShopTables


def validate_shop_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Count repeated deliveries, missing values, non-canonical text and orphans in the
    four shop tables; fail when a table lacks a declared column; publish the report."""
    root = root or output_root(spark, "quality", data_dir)
    t = ShopTables.read(spark, data_dir)
    publish(_validate(t.sessions, t.pageviews, t.orders, t.items), root, "validate_shop_tables")
    return read_published(spark, root, "validate_shop_tables")
