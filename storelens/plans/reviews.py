"""The shop's two reviews, run end to end, each report written as its own table.

A review reads the tables once with their declared schemas (a missing or
mistyped column fails the run before any report is written), then publishes
every report under its name.  Reports that build on another report read the
published table rather than recomputing it: the landing cohort starts at the
``page_first_seen`` value written in the same run, and both funnel reports
read the written ``session_funnel_flags``.  Every table is published as a new
committed version, so a rerun replaces it and a run that stops half way
leaves no partial or doubled report.  The result is a manifest: one row per
written report with its row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.operators import experiments as X
from storelens.operators import funnels as FN
from storelens.operators import pages as PG
from storelens.operators import products as PR
from storelens.operators import traffic as TR
from storelens.sources.sinks import output_root, publish, read_published
from storelens.sources.tables import ShopTables

MANIFEST_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


class _Run:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows: list[tuple[str, int]] = []

    def write(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        self.rows.append((name, publish(build(), self.root, name)))
        return read_published(self.spark, self.root, name)

    def manifest(self) -> DataFrame:
        manifest = self.spark.createDataFrame(self.rows, MANIFEST_SCHEMA)
        publish(manifest, self.root, "manifest")
        return read_published(self.spark, self.root, "manifest")


def run_eight_month_review(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Traffic, landing-page test, funnel and billing test of the first eight months: 16 reports."""
    run = _Run(spark, root or output_root(spark, "eight_month_review", data_dir))
    t = ShopTables.read(spark, data_dir, ("website_sessions", "website_pageviews", "shop_orders"))
    s, v, o = t.sessions, t.pageviews, t.orders

    run.write("monthly_source_conversion", lambda: TR.monthly_source_conversion(s, o))
    run.write("monthly_campaign_split", lambda: TR.monthly_campaign_split(s, o))
    run.write("monthly_device_split", lambda: TR.monthly_device_split(s, o))
    run.write("traffic_source_catalog", lambda: TR.traffic_source_catalog(s))
    run.write("monthly_channel_sessions", lambda: TR.monthly_channel_sessions(s))

    first_seen = run.write("page_first_seen", lambda: X.page_first_seen(v))
    conversion = run.write(
        "landing_page_conversion",
        lambda: X.landing_page_conversion(X.session_landing_page(s, v, first_seen), o),
    )
    run.write("cohort_page_catalog", lambda: FN.cohort_page_catalog(s, v, first_seen))
    run.write("landing_conversion_lift", lambda: X.landing_conversion_lift(conversion))

    flags = run.write("session_funnel_flags", lambda: FN.session_funnel_flags(s, v, first_seen))
    run.write("funnel_step_counts", lambda: FN.funnel_step_counts(flags))
    run.write("funnel_click_rates", lambda: FN.funnel_click_rates(FN.funnel_step_counts(flags)))

    per_view = run.write("billing_revenue_per_view", lambda: X.billing_revenue_per_view(v, o))
    lift = run.write("billing_revenue_lift", lambda: X.billing_revenue_lift(per_view))
    volume = run.write("billing_recent_volume", lambda: X.billing_recent_volume(v))
    run.write("billing_test_value", lambda: X.billing_test_value(lift, volume))
    return run.manifest()


def run_three_year_review(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Volume, efficiency, channels, product margin, click-through and cross-sell: 6 reports."""
    run = _Run(spark, root or output_root(spark, "three_year_review", data_dir))
    t = ShopTables.read(spark, data_dir)
    s, v, o, i = t.sessions, t.pageviews, t.orders, t.items

    run.write("quarterly_volume", lambda: TR.quarterly_volume(s, o))
    run.write("quarterly_efficiency", lambda: TR.quarterly_efficiency(s, o))
    run.write("quarterly_channel_conversion", lambda: TR.quarterly_channel_conversion(s, o))
    run.write("monthly_product_revenue_margin", lambda: PR.monthly_product_revenue_margin(i))
    run.write("product_page_clickthrough", lambda: PG.product_page_clickthrough(v, o))
    run.write("cross_sell_matrix", lambda: PR.cross_sell_matrix(o, i))
    return run.manifest()
