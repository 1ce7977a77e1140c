"""Traffic and conversion trends by month or quarter.

Each report pairs sessions with their orders.  Instead of joining every order
row to its session and counting distinct ids (a join that fans out and an
``Expand`` per distinct count), orders are first reduced to one row per
session (``n_orders``, ``revenue``).  Then

* distinct sessions       = number of session rows,
* distinct orders         = sum of ``n_orders`` (an order has one session),
* session-order pair rows = sum of ``max(n_orders, 1)``,
* pairs holding an order  = sum of ``n_orders``,
* revenue over pair rows  = sum of ``revenue``.

Filters on ``created_at`` and the tracking columns are applied before the
de-duplication so they reach the Parquet scan.  Every report is one
partial/final aggregate over the per-session frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import params as P
from storelens.functions.channels import (
    FIRST_REVIEW_CHANNELS,
    THREE_YEAR_CHANNELS,
    first_review_channel,
    matching_channels,
)
from storelens.functions.expressions import count_if, ratio, sum_if, ts
from storelens.operators.base import distinct_by, pair_rows, sessions_with_orders

_ATTRIBUTION = ("created_at", "utm_source", "utm_campaign", "device_type", "http_referer")


def _monthly(df: DataFrame) -> DataFrame:
    return df.withColumn("yr", F.year("created_at")).withColumn("mo", F.month("created_at"))


def _quarterly(df: DataFrame) -> DataFrame:
    return df.withColumn("yr", F.year("created_at")).withColumn("qtr", F.quarter("created_at"))


def monthly_source_conversion(sessions: DataFrame, orders: DataFrame, source: str = P.SOURCE,
                              cutoff: str = P.CUTOFF) -> DataFrame:
    """Per month of session start, for one paid source before ``cutoff``:
    distinct sessions, their distinct orders (placed at any time) and orders / sessions."""
    s = sessions.where((F.col("utm_source") == source) & (F.col("created_at") < ts(cutoff)))
    per_session = _monthly(sessions_with_orders(s, orders, "created_at"))
    return per_session.groupBy("yr", "mo").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").cast("bigint").alias("orders"),
    ).withColumn("conv_rate", ratio("orders", "sessions"))


def monthly_campaign_split(sessions: DataFrame, orders: DataFrame, source: str = P.SOURCE,
                           campaigns: tuple[str, ...] = P.CAMPAIGNS, cutoff: str = P.CUTOFF) -> DataFrame:
    """Per month, distinct sessions and orders of one source split by campaign.

    Months holding only other campaigns give a row of zeros."""
    s = sessions.where((F.col("utm_source") == source) & (F.col("created_at") < ts(cutoff)))
    per_session = _monthly(sessions_with_orders(s, orders, "created_at", "utm_campaign"))
    aggs = []
    for campaign in campaigns:
        is_c = F.col("utm_campaign") == campaign
        aggs.append(count_if(is_c).alias(f"{campaign}_sessions"))
        aggs.append(sum_if(is_c, "n_orders", 0).cast("bigint").alias(f"{campaign}_orders"))
    return per_session.groupBy("yr", "mo").agg(*aggs)


def monthly_device_split(sessions: DataFrame, orders: DataFrame, source: str = P.SOURCE,
                         campaign: str = P.CAMPAIGN, devices: tuple[str, ...] = P.DEVICES,
                         cutoff: str = P.CUTOFF) -> DataFrame:
    """Per month, session-order pair rows per device for one source and campaign.

    Counts pair rows, not distinct sessions: a session with two orders
    counts twice in ``<device>_sessions`` and ``<device>_orders``."""
    s = sessions.where(
        (F.col("utm_source") == source) & (F.col("utm_campaign") == campaign) & (F.col("created_at") < ts(cutoff))
    )
    per_session = _monthly(sessions_with_orders(s, orders, "created_at", "device_type"))
    aggs = []
    for device in devices:
        is_d = F.col("device_type") == device
        aggs.append(sum_if(is_d, pair_rows(), 0).cast("bigint").alias(f"{device}_sessions"))
        aggs.append(sum_if(is_d, "n_orders", 0).cast("bigint").alias(f"{device}_orders"))
    return per_session.groupBy("yr", "mo").agg(*aggs)


def traffic_source_catalog(sessions: DataFrame, cutoff: str = P.CUTOFF) -> DataFrame:
    """Distinct (utm_source, utm_campaign, http_referer) before ``cutoff``, NULLs included."""
    return (
        sessions.where(F.col("created_at") < ts(cutoff))
        .select("utm_source", "utm_campaign", "http_referer")
        .distinct()
    )


def monthly_channel_sessions(sessions: DataFrame, cutoff: str | None = P.CUTOFF,
                             channels=FIRST_REVIEW_CHANNELS) -> DataFrame:
    """Per month of session start, distinct sessions per first-review channel.

    Sessions of no channel (another source, or odd case) count nowhere.  With
    ``cutoff=None`` the whole history is counted."""
    s = sessions if cutoff is None else sessions.where(F.col("created_at") < ts(cutoff))
    s = _monthly(distinct_by(s, "website_session_id", "created_at", "utm_source", "http_referer"))
    return s.groupBy("yr", "mo").agg(
        *[count_if(pred()).alias(f"{name}_sessions") for name, pred in channels]
    )


def session_channel_labels(sessions: DataFrame, channels=FIRST_REVIEW_CHANNELS) -> DataFrame:
    """Every distinct session with its start and first-review channel (NULL if none)."""
    s = distinct_by(sessions, "website_session_id", "created_at", "utm_source", "http_referer")
    return s.select("website_session_id", "created_at", first_review_channel(channels).alias("channel"))


def quarterly_volume(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per quarter of session start: distinct sessions and their distinct orders."""
    per_session = _quarterly(sessions_with_orders(sessions, orders, "created_at"))
    return per_session.groupBy("yr", "qtr").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").cast("bigint").alias("orders"),
    )


def quarterly_efficiency(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per quarter: pairs holding an order / pair rows, revenue / those pairs, revenue / pair rows."""
    per_session = _quarterly(sessions_with_orders(sessions, orders, "created_at"))
    agg = per_session.groupBy("yr", "qtr").agg(
        F.sum(pair_rows()).alias("n"),
        F.sum("n_orders").alias("k"),
        F.sum("revenue").alias("r"),
    )
    return agg.select(
        "yr",
        "qtr",
        ratio("k", "n").alias("session_to_order_conv_rate"),
        ratio("r", "k").alias("revenue_per_order"),
        ratio("r", "n").alias("revenue_per_session"),
    )


def quarterly_channel_conversion(sessions: DataFrame, orders: DataFrame, channels=THREE_YEAR_CHANNELS) -> DataFrame:
    """Per quarter and channel: pairs holding an order / pair rows of matching sessions.

    NULL for a channel no session of the quarter matches."""
    per_session = _quarterly(sessions_with_orders(sessions, orders, *_ATTRIBUTION))
    aggs = []
    for name, pred in channels:
        aggs.append(ratio(sum_if(pred(), "n_orders"), sum_if(pred(), pair_rows())).alias(f"{name}_conv_rt"))
    return per_session.groupBy("yr", "qtr").agg(*aggs)


def monthly_channel_conversion(sessions: DataFrame, orders: DataFrame, channels=THREE_YEAR_CHANNELS) -> DataFrame:
    """Long form: per month and channel with a matching session, distinct sessions,
    their distinct orders and orders / sessions.  A session may count in two channels."""
    per_session = _monthly(sessions_with_orders(sessions, orders, *_ATTRIBUTION))
    labelled = per_session.select("yr", "mo", "n_orders", F.explode(matching_channels(channels)).alias("channel"))
    return labelled.groupBy("yr", "mo", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").cast("bigint").alias("orders"),
    ).withColumn("conv_rate", ratio("orders", "sessions"))


def channel_device_conversion(sessions: DataFrame, orders: DataFrame, sources: tuple[str, ...] = P.PAID_SOURCES,
                              campaign: str = P.CAMPAIGN, devices: tuple[str, ...] = P.DEVICES) -> DataFrame:
    """Per month, paid channel (source and campaign) and device: distinct sessions, their
    distinct orders and orders / sessions."""
    s = sessions.where(
        F.col("utm_source").isin(*sources)
        & (F.col("utm_campaign") == campaign)
        & F.col("device_type").isin(*devices)
    )
    per_session = _monthly(sessions_with_orders(s, orders, "created_at", "utm_source", "device_type"))
    channel = F.concat("utm_source", F.lit(f"_{campaign}")).alias("channel")
    return per_session.groupBy("yr", "mo", channel, "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").cast("bigint").alias("orders"),
    ).withColumn("conv_rate", ratio("orders", "sessions"))


def landing_test_incremental_orders(lift: DataFrame, sessions: DataFrame, source: str = P.SOURCE,
                                    campaign: str = P.CAMPAIGN, start: str = P.LANDING_TEST_END,
                                    end: str = P.CUTOFF) -> DataFrame:
    """One row: the landing test's conversion ``lift`` times the distinct sessions of the
    tested traffic between ``start`` (inclusive) and ``end`` (exclusive)."""
    later = (
        sessions.where(
            (F.col("utm_source") == source)
            & (F.col("utm_campaign") == campaign)
            & (F.col("created_at") >= ts(start))
            & (F.col("created_at") < ts(end))
        )
        .agg(F.count_distinct("website_session_id").alias("later_sessions"))
    )
    # ``later`` is a global aggregate: one row, read as a scalar subquery.
    return lift.select("lift", later.scalar().alias("later_sessions")).select(
        "lift", "later_sessions", (F.col("lift") * F.col("later_sessions").cast("double")).alias("incremental_orders")
    )


def weekday_hour_sessions(sessions: DataFrame) -> DataFrame:
    """Per ISO weekday (1 = Monday) and hour of session start: distinct sessions, the
    number of calendar days of that weekday from the first to the last session
    date, and the average sessions per such day.

    The calendar comes from the data's own date span as one row per day, so it
    is as long as the history is in days, never in rows."""
    s = distinct_by(sessions, "website_session_id", "created_at")
    counts = s.groupBy(
        (F.weekday("created_at") + 1).alias("weekday"), F.hour("created_at").alias("hr")
    ).agg(F.count(F.lit(1)).alias("sessions"))
    span = sessions.agg(F.min(F.to_date("created_at")).alias("lo"), F.max(F.to_date("created_at")).alias("hi"))
    days = (
        span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
        .groupBy((F.weekday("day") + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return counts.join(days, "weekday", "left").select(
        "weekday", "hr", "sessions", "days", ratio("sessions", "days").alias("avg_sessions")
    )
