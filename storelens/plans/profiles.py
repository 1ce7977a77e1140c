"""The user profile table, kept for repeat-visitor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.users import user_profiles
from storelens.sources.sinks import output_root, publish, read_published
from storelens.sources.tables import read_table


def build_user_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish one profile per user as a new version of ``user_profiles`` and return it."""
    root = root or output_root(spark, "profiles", data_dir)
    tables = (read_table(spark, data_dir, name) for name in ("session_users", "website_sessions", "shop_orders"))
    publish(user_profiles(*tables), root, "user_profiles")
    return read_published(spark, root, "user_profiles")
