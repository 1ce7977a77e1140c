"""How soon users return, and which channels deserve credit for what they buy.

A shared device can give one user id a large share of all sessions.  So users are only
ever reduced by partial aggregates to one row each, never gathered or paired up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.channels import FIRST_REVIEW_CHANNELS, first_review_channel
from storelens.operators.base import distinct_by
from storelens.operators.users import known_users

_NO_CHANNEL = ""


def time_to_second_visit(session_users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per first channel and day of return: users at risk, users who returned, and the
    Kaplan-Meier share of users who had not returned by then.

    Users seen once may still return; they count as at risk until the history ends."""
    visits = distinct_by(sessions, "website_session_id", "created_at", "utm_source", "http_referer").join(
        known_users(session_users), "website_session_id"
    )
    firsts = visits.groupBy("user_id").agg(F.min(F.struct("created_at", "website_session_id")).alias("first"))
    first = firsts.select("first.website_session_id", F.lit(True).alias("is_first"))
    marked = visits.join(first, "website_session_id", "left").withColumn("is_first", F.col("is_first").isNotNull())
    users = marked.groupBy("user_id").agg(
        F.min("created_at").alias("first_at"),
        F.min(F.when(~F.col("is_first"), F.col("created_at"))).alias("second_at"),
        F.max(F.when(F.col("is_first"), first_review_channel())).alias("first_channel"),
    )
    history_end = sessions.agg(F.max("created_at")).scalar()
    days = (F.coalesce("second_at", history_end) - F.col("first_at")).cast("interval day").cast("int")
    per_day = users.groupBy("first_channel", days.alias("days")).agg(
        F.count(F.lit(1)).alias("left"), F.count("second_at").alias("returned")
    )
    # From here on there is at most one row per channel and day of the history.
    by_day = Window.partitionBy("first_channel").orderBy("days")
    at_risk = F.sum("left").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return (
        per_day.withColumn("at_risk", at_risk)
        .withColumn("share_not_returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day))
        .where("returned > 0")
        .select("first_channel", "days", "at_risk", "returned", "share_not_returned")
    )


def channel_credit(session_users: DataFrame, sessions: DataFrame, orders: DataFrame,
                   channels=FIRST_REVIEW_CHANNELS) -> DataFrame:
    """Orders and revenue per channel, each order shared among the channels its user came through.

    If a set of channels is worth the orders that need no other channel, a channel's Shapley
    value is an equal part of every order it took part in.  For this it is enough to know
    when each user first came through each channel."""
    names = [*(name for name, _ in channels), _NO_CHANNEL]
    channel = F.coalesce(first_review_channel(channels), F.lit(_NO_CHANNEL)).alias("channel")
    visits = (
        distinct_by(sessions, "website_session_id", "created_at", "utm_source", "http_referer")
        .select("website_session_id", F.col("created_at").alias("visited_at"), channel)
        .join(known_users(session_users), "website_session_id", "left")
    )
    first_use = visits.where("user_id is not null").groupBy("user_id").agg(
        F.array(*(F.min(F.when(F.col("channel") == name, F.col("visited_at"))) for name in names)).alias("first_use")
    )
    used = [
        F.when((F.col("channel") == name) | (F.get("first_use", F.lit(i)) <= F.col("created_at")), F.lit(name))
        for i, name in enumerate(names)
    ]
    shared = (
        distinct_by(orders, "order_id", "website_session_id", "created_at", "price_usd")
        .join(visits, "website_session_id")
        .join(first_use, "user_id", "left")
        .select("price_usd", F.array_compact(F.array(*used)).alias("used"))
        .groupBy("used")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("price_usd"), F.lit(0)).alias("revenue"))
    )

    def part(value: str):
        return F.sum(F.col(value).cast("double") / F.size("used"))

    return (
        shared.select("*", F.explode("used").alias("channel"))
        .groupBy(F.nullif("channel", F.lit(_NO_CHANNEL)).alias("channel"))
        .agg(part("orders").alias("credited_orders"), part("revenue").alias("credited_revenue"))
    )
