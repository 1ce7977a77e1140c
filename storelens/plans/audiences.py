"""How many users landing pages share with channels, from monthly summaries that add up.

A summary is a theta sketch of the users of one landing page or channel in one month.
Sketches of several months unite without loss, and two united ones intersect.  So any span
of months is answered from the summaries, a few per month, and sessions are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.channels import first_review_channel
from storelens.functions.expressions import canonical_path
from storelens.operators.base import distinct_by
from storelens.operators.users import known_users
from storelens.sources.sinks import output_root, publish, read_published
from storelens.sources.tables import read_table

# A sketch keeps up to 2 ** 14 users: exact below that, then within 1 % or so.
SKETCH_BITS = 14


def monthly_audiences(session_users: DataFrame, sessions: DataFrame, pageviews: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """month (yr * 12 + mo), kind (page or channel), name and ``users``, the sketch."""
    landings = pageviews.groupBy("website_session_id").agg(F.min_by("pageview_url", "website_pageview_id").alias("url"))
    visits = (
        distinct_by(sessions, "website_session_id", "created_at", "utm_source", "http_referer")
        .join(known_users(session_users), "website_session_id")
        .join(landings, "website_session_id", "left")
    )
    audience = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    both = F.array(audience("channel", first_review_channel()), audience("page", canonical_path("url")))
    return (
        visits.select("user_id", (F.year("created_at") * 12 + F.month("created_at")).alias("month"), F.inline(both))
        .where("kind = 'channel' or name is not null")
        .groupBy("month", "kind", "name")
        .agg(F.theta_sketch_agg("user_id", bits).alias("users"))
    )


def audience_overlap(summaries: DataFrame, first_month: int | None = None, last_month: int | None = None,
                     bits: int = SKETCH_BITS) -> DataFrame:
    """Per landing page and channel seen in the months: the users of each, and those they share."""
    if first_month is not None:
        summaries = summaries.where(F.col("month") >= first_month)
    if last_month is not None:
        summaries = summaries.where(F.col("month") <= last_month)
    united = summaries.groupBy("kind", "name").agg(F.theta_union_agg("users", bits).alias("users"))
    # There are only a few channels, so each page takes all of them along.
    channels = united.where("kind = 'channel'").agg(F.collect_list(F.struct("name", "users"))).scalar()
    pairs = united.where("kind = 'page'").select("name", "users", F.explode(channels).alias("c"))
    return pairs.select(
        F.col("name").alias("landing_page"),
        F.col("c.name").alias("channel"),
        F.theta_sketch_estimate("users").alias("page_users"),
        F.theta_sketch_estimate("c.users").alias("channel_users"),
        F.theta_sketch_estimate(F.theta_intersection("users", "c.users")).alias("shared_users"),
    )


def summarise_audiences(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the monthly summaries and answer for the whole history from them."""
    root = root or output_root(spark, "audiences", data_dir)
    tables = (read_table(spark, data_dir, t) for t in ("session_users", "website_sessions", "website_pageviews"))
    publish(monthly_audiences(*tables), root, "monthly_audiences", partition_by=("month",))
    return audience_overlap(read_published(spark, root, "monthly_audiences"))
