"""One consistent copy of the shop's tables for reports and outside tools.

The delivered tables are cleaned as the load jobs do.  Then rows whose parent is not
published are set aside, from sessions down to refunds, so every reference resolves.  The
five tables of a snapshot lie in one version folder; readers learn of it from a single
commit at the end and keep the previous snapshot until then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.loading import load_order_item_refunds, load_table
from storelens.sources.schemas import ROW_KEYS
from storelens.sources.sinks import latest_commit, new_version, output_root, publish, read_published
from storelens.sources.tables import by_key

# Table, the table its rows refer to, and the column that does; parents come first.
REFERENCES = (
    ("website_sessions", None, None),
    ("website_pageviews", "website_sessions", "website_session_id"),
    ("shop_orders", "website_sessions", "website_session_id"),
    ("order_items", "shop_orders", "order_id"),
    ("order_item_refunds", "order_items", "order_item_id"),
)


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``table`` (or ``quarantine``) of the newest complete snapshot under ``root``."""
    commit = latest_commit(spark, root, "snapshot")
    if commit is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(f"{root}/tables/v={commit['note']}/{table}")


def publish_shop_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish all five tables at once; return what became of the delivered rows of each.

    One row per table: delivered, repeated, rejected, orphaned and published rows, the last
    three by distinct id.  Rejected and orphaned rows go to ``quarantine``."""
    root = root or output_root(spark, "snapshots", data_dir)
    version = new_version()
    folder = f"{root}/tables/v={version}"
    counts = []
    for table, parent, reference in REFERENCES:
        key = ROW_KEYS[table]
        if table == "order_item_refunds":
            clean = load_order_item_refunds(spark, data_dir, f"{root}/loads")
        else:
            clean = load_table(spark, data_dir, table, f"{root}/loads")
        kept, orphans = clean, clean.limit(0)
        if parent:
            # Few parents are missing, however many rows one parent has.  Clean rows always name one.
            parents = by_key(spark.read.parquet(f"{folder}/{parent}").select(reference), reference)
            missing = clean.select(reference).distinct().join(parents, reference, "left_anti")
            kept, orphans = clean.join(missing, reference, "left_anti"), clean.join(missing, reference, "left_semi")
        kept.select(*clean.columns).write.parquet(f"{folder}/{table}")
        set_aside = orphans.select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.lit("orphan").alias("reason"),
            F.to_json(F.struct(*clean.columns)).alias("row"), F.lit(1).cast("long").alias("copies"),
        )
        rejected = read_published(spark, f"{root}/loads", f"{table}_quarantine")
        rejected.unionByName(set_aside).write.mode("append").parquet(f"{folder}/quarantine")
        counts.append(_outcome(spark, table, key, f"{root}/loads", folder))
    publish(reduce(DataFrame.union, counts), root, "snapshot", note=version)
    return read_published(spark, root, "snapshot")


def _outcome(spark: SparkSession, table: str, key: str, loads: str, folder: str) -> DataFrame:
    """One row: how many delivered rows of ``table`` were repeated, rejected, orphaned and published."""
    # All rows of an id are rejected together, or the id has a single clean row.
    ids = by_key(read_published(spark, loads, f"{table}_tagged"), key).groupBy(key).agg(
        F.sum("copies").alias("n"), F.max(F.col("reason").isNotNull().cast("int")).alias("rejected")
    )
    total = ids.agg(F.sum("n").alias("n"), F.count("*").alias("ids"), F.sum("rejected").alias("rejected"))
    published = spark.read.parquet(f"{folder}/{table}").agg(F.count("*")).scalar()
    filled = total.select(*(F.coalesce(c, F.lit(0)).alias(c) for c in total.columns), published.alias("published"))
    return filled.select(
        F.lit(table).alias("table_name"),
        F.col("n").alias("delivered_rows"),
        (F.col("n") - F.col("ids")).alias("repeated_rows"),
        F.col("rejected").alias("rejected_rows"),
        (F.col("ids") - F.col("rejected") - F.col("published")).alias("orphaned_rows"),
        F.col("published").alias("published_rows"),
    )
