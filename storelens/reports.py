"""One entry point per report: ``report(spark, data_dir) -> DataFrame``.

Each reads the shop's tables from ``data_dir`` (``<name>.parquet`` per table)
with their declared schemas and runs one report with the reviews' parameter
values from ``storelens.params``.  Nothing is computed until the caller runs
an action on the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import approx as AP
from storelens.operators import experiments as X
from storelens.operators import funnels as FN
from storelens.operators import launches as LA
from storelens.operators import loyalty as LO
from storelens.operators import modeling as MD
from storelens.operators import pages as PG
from storelens.operators import patterns as PT
from storelens.operators import products as PR
from storelens.operators import sales as SA
from storelens.operators import shifts as SH
from storelens.operators import timelines as TL
from storelens.operators import traffic as TR
from storelens.operators import users as US
from storelens.sources.tables import read_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "website_sessions")


def _pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "website_pageviews")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_items")


# Traffic and conversion trends.

def monthly_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_source_conversion(_sessions(spark, data_dir), _orders(spark, data_dir))


def monthly_campaign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_campaign_split(_sessions(spark, data_dir), _orders(spark, data_dir))


def monthly_device_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_device_split(_sessions(spark, data_dir), _orders(spark, data_dir))


def traffic_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.traffic_source_catalog(_sessions(spark, data_dir))


def monthly_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_channel_sessions(_sessions(spark, data_dir))


def session_channel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.session_channel_labels(_sessions(spark, data_dir))


def quarterly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.quarterly_volume(_sessions(spark, data_dir), _orders(spark, data_dir))


def quarterly_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.quarterly_efficiency(_sessions(spark, data_dir), _orders(spark, data_dir))


def quarterly_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.quarterly_channel_conversion(_sessions(spark, data_dir), _orders(spark, data_dir))


def weekday_hour_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.weekday_hour_sessions(_sessions(spark, data_dir))


def monthly_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_channel_conversion(_sessions(spark, data_dir), _orders(spark, data_dir))


def channel_device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.channel_device_conversion(_sessions(spark, data_dir), _orders(spark, data_dir))


def repeat_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.repeat_order_sessions(_orders(spark, data_dir))


# Landing-page test.

def page_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_first_seen(_pageviews(spark, data_dir))


def session_first_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _pageviews(spark, data_dir)
    return X.session_first_pageview(_sessions(spark, data_dir), views, X.page_first_seen(views))


def session_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _pageviews(spark, data_dir)
    return X.session_landing_page(_sessions(spark, data_dir), views, X.page_first_seen(views))


def landing_session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.landing_session_orders(session_landing_page(spark, data_dir), _orders(spark, data_dir))


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.landing_page_conversion(session_landing_page(spark, data_dir), _orders(spark, data_dir))


def landing_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.landing_conversion_lift(landing_page_conversion(spark, data_dir))


def landing_test_incremental_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.landing_test_incremental_orders(landing_conversion_lift(spark, data_dir), _sessions(spark, data_dir))


def landing_page_bounce_test(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _pageviews(spark, data_dir)
    return X.landing_page_bounce_test(
        _sessions(spark, data_dir), views, _orders(spark, data_dir), X.page_first_seen(views)
    )


# Conversion funnel.

def cohort_page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _pageviews(spark, data_dir)
    return FN.cohort_page_catalog(_sessions(spark, data_dir), views, X.page_first_seen(views))


def pageview_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _pageviews(spark, data_dir)
    return FN.pageview_step_flags(_sessions(spark, data_dir), views, X.page_first_seen(views))


def session_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _pageviews(spark, data_dir)
    return FN.session_funnel_flags(_sessions(spark, data_dir), views, X.page_first_seen(views))


def funnel_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.funnel_step_counts(session_funnel_flags(spark, data_dir))


def funnel_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.funnel_click_rates(funnel_step_counts(spark, data_dir))


# Billing-page test.

def billing_revenue_per_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.billing_revenue_per_view(_pageviews(spark, data_dir), _orders(spark, data_dir))


def billing_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.billing_revenue_lift(billing_revenue_per_view(spark, data_dir))


def billing_recent_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.billing_recent_volume(_pageviews(spark, data_dir))


def billing_test_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.billing_test_value(billing_revenue_lift(spark, data_dir), billing_recent_volume(spark, data_dir))


# Products.

def monthly_product_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.monthly_product_revenue_margin(_items(spark, data_dir))


def order_cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.order_cross_sell_pairs(_orders(spark, data_dir), _items(spark, data_dir))


def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.cross_sell_matrix(_orders(spark, data_dir), _items(spark, data_dir))


def order_addon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.order_addon_counts(_orders(spark, data_dir), _items(spark, data_dir))


def product_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.product_revenue_totals(_items(spark, data_dir), read_table(spark, data_dir, "products"))


def yearly_product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.yearly_product_order_counts(_items(spark, data_dir))


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.order_item_reconciliation(_orders(spark, data_dir), _items(spark, data_dir))


# Pages.

def page_launch_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_launch_catalog(_pageviews(spark, data_dir))


def landing_page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.landing_page_sessions(_sessions(spark, data_dir), _pageviews(spark, data_dir))


def landing_page_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.landing_page_bounce_rates(_sessions(spark, data_dir), _pageviews(spark, data_dir))


def product_page_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.product_page_clickthrough(_pageviews(spark, data_dir), _orders(spark, data_dir))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_transition_counts(_pageviews(spark, data_dir))


def funnel_absorption_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.funnel_absorption_probability(_pageviews(spark, data_dir))


def order_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.order_page_paths(_pageviews(spark, data_dir), _orders(spark, data_dir))


# Users and repeat visits.

def _visits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, data_dir, "session_users"), _sessions(spark, data_dir), _orders(spark, data_dir)


def repeat_session_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return US.repeat_session_channels(*_visits(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return US.user_cohort_retention(*_visits(spark, data_dir))


def first_touch_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return US.first_touch_channel_revenue(*_visits(spark, data_dir))


def time_to_second_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return LO.time_to_second_visit(read_table(spark, data_dir, "session_users"), _sessions(spark, data_dir))


def channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return LO.channel_credit(*_visits(spark, data_dir))


# Views and orders in time order.

def order_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.order_last_page(_pageviews(spark, data_dir), _orders(spark, data_dir))


def split_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.split_idle_sessions(_pageviews(spark, data_dir))


def open_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.open_sessions_peak(_pageviews(spark, data_dir))


def page_sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.page_sequence_patterns(_pageviews(spark, data_dir), _orders(spark, data_dir))


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.traffic_change_points(_sessions(spark, data_dir))


# Sales by where buyers came from.

def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.sales_subtotals(_sessions(spark, data_dir), _orders(spark, data_dir), _items(spark, data_dir))


def channel_session_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    refunds = read_table(spark, data_dir, "order_item_refunds")
    return SA.channel_session_profit(_sessions(spark, data_dir), _orders(spark, data_dir), _items(spark, data_dir), refunds)


# Launches and refunds.

def product_launch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return LA.product_launch_sales(
        products, _sessions(spark, data_dir), _orders(spark, data_dir), _items(spark, data_dir)
    )


def monthly_product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.monthly_product_refund_rates(_items(spark, data_dir), read_table(spark, data_dir, "order_item_refunds"))


# Approximate reports.

def approx_monthly_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_monthly_source_conversion(_sessions(spark, data_dir), _orders(spark, data_dir))


def approx_daily_url_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_daily_url_sessions(_pageviews(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_order_value_quantiles(_orders(spark, data_dir))


# Models.

def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.session_conversion_model(_sessions(spark, data_dir), _pageviews(spark, data_dir), _orders(spark, data_dir))


def monthly_sessions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.monthly_sessions_forecast(_sessions(spark, data_dir), _orders(spark, data_dir))


def bootstrap_billing_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.bootstrap_billing_lift_interval(_pageviews(spark, data_dir), _orders(spark, data_dir))
