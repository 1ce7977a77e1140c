"""Users, their repeat visits and what these are worth.

A session belongs to the user that ``session_users`` names.  One user id can hold
a large share of all sessions (a shared device), so no report gathers a user's
sessions in one task or joins them on the user.  A user's first session comes from
a partial aggregate and is then marked by joining on the session id, which is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.channels import THREE_YEAR_CHANNELS, first_review_channel, matching_channels
from storelens.functions.expressions import ratio
from storelens.operators.base import distinct_by, sessions_with_orders

_MONEY = "decimal(22,2)"


def known_users(session_users: DataFrame) -> DataFrame:
    """One row per session with a user: website_session_id, user_id."""
    return distinct_by(session_users.where(F.col("user_id").isNotNull()), "website_session_id", "user_id")


def user_visits(session_users: DataFrame, sessions: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct session with a user: ``user_id``, ``created_at``, ``columns``,
    ``n_orders``, ``revenue`` and ``is_repeat``.

    A user's first session is the earliest one, of several the one with the lowest id."""
    users = known_users(session_users)
    starts = distinct_by(sessions, "website_session_id", "created_at").join(users, "website_session_id")
    firsts = starts.groupBy("user_id").agg(
        F.min(F.struct("created_at", "website_session_id"))["website_session_id"].alias("website_session_id")
    )
    marked = firsts.select("website_session_id", F.lit(False).alias("is_repeat"))
    return (
        sessions_with_orders(sessions, orders, "created_at", *columns)
        .join(users, "website_session_id")
        .join(marked, "website_session_id", "left")
        .withColumn("is_repeat", F.coalesce("is_repeat", F.lit(True)))
    )


def user_profiles(session_users: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user with a session: first, second and last visit, the channel of the
    first, and the number of sessions, orders and revenue (NULL without a price)."""
    visits = user_visits(session_users, sessions, orders, "utm_source", "http_referer")
    repeat = F.col("is_repeat")

    def of_first(value: Column) -> Column:
        return F.max(F.when(~repeat, value))

    return visits.groupBy("user_id").agg(
        of_first(F.col("website_session_id")).alias("first_session_id"),
        F.min("created_at").alias("first_seen_at"),
        F.min(F.when(repeat, F.col("created_at"))).alias("second_seen_at"),
        F.max("created_at").alias("last_seen_at"),
        of_first(first_review_channel()).alias("first_channel"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").alias("orders"),
        F.sum("revenue").cast(_MONEY).alias("revenue"),
    )


def repeat_session_channels(session_users: DataFrame, sessions: DataFrame, orders: DataFrame,
                            channels=THREE_YEAR_CHANNELS) -> DataFrame:
    """Per quarter, channel and first or repeat session: sessions, orders, conversion and
    revenue per session.  A session may count in two channels, or in none."""
    visits = user_visits(session_users, sessions, orders, "utm_source", "utm_campaign", "http_referer")
    labelled = visits.select(
        F.year("created_at").alias("yr"),
        F.quarter("created_at").alias("qtr"),
        F.explode(matching_channels(channels)).alias("channel"),
        F.col("is_repeat").cast("int").alias("is_repeat_session"),
        "n_orders",
        "revenue",
    )
    agg = labelled.groupBy("yr", "qtr", "channel", "is_repeat_session").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return agg.withColumns(
        {"conv_rate": ratio("orders", "sessions"), "revenue_per_session": ratio("revenue", "sessions")}
    ).drop("revenue")


def user_cohort_retention(session_users: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first visit and months since then: the cohort's users, those who came
    in that month, their share, and the orders and revenue of that month's sessions."""
    visits = sessions_with_orders(sessions, orders, "created_at").join(known_users(session_users), "website_session_id")
    # Months are counted from year 0.  A user has one row per month with a visit, so
    # the window below never sees more rows of a user than the history has months.
    monthly = visits.groupBy("user_id", (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")).agg(
        F.sum("n_orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    cohorts = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    agg = cohorts.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # Every user of a cohort is active in its first month.
    in_first_month = F.when(F.col("months_since_first") == 0, F.col("active_users"))
    sized = agg.withColumn("cohort_users", F.max(in_first_month).over(Window.partitionBy("cohort")))
    return sized.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_yr"),
        (F.col("cohort") % 12 + 1).alias("cohort_mo"),
        "months_since_first",
        "cohort_users",
        "active_users",
        ratio("active_users", "cohort_users").alias("retention"),
        "orders",
        F.col("revenue").cast(_MONEY).alias("revenue"),
    )


def first_touch_channel_revenue(session_users: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel, the orders and revenue of users it brought first (first touch) next to
    those of its own sessions (last touch).  Without a known user a session is its own first."""
    visits = (
        sessions_with_orders(sessions, orders, "created_at", "utm_source", "http_referer")
        .join(known_users(session_users), "website_session_id", "left")
        .withColumn("channel", first_review_channel())
    )
    alone = F.when(F.col("user_id").isNull(), F.col("website_session_id")).alias("alone")
    per_user = visits.groupBy("user_id", alone).agg(
        F.min(F.struct("created_at", "website_session_id", "channel"))["channel"].alias("channel"),
        F.sum("n_orders").alias("n_orders"),
        F.sum("revenue").alias("revenue"),
    )

    def credited(df: DataFrame, first: bool) -> DataFrame:
        return df.where("n_orders > 0").select("channel", "n_orders", "revenue", F.lit(first).alias("first"))

    both = credited(per_user, True).union(credited(visits, False))
    touches = (("first_touch", F.col("first")), ("last_touch", ~F.col("first")))
    columns = []
    for name, chosen in touches:
        columns.append(F.sum(F.when(chosen, F.col("n_orders")).otherwise(0)).alias(f"{name}_orders"))
        columns.append(F.sum(F.when(chosen, F.col("revenue"))).cast(_MONEY).alias(f"{name}_revenue"))
    return both.groupBy("channel").agg(*columns)
