"""Live versions of the shop's reports as Structured Streaming queries.

Each job reads a landing folder of Parquet files (the feed's deliveries) with
the table's declared schema and hands every micro-batch to an exactly-once
result table (``storelens.streaming.sinks``).  A copy arriving days later still
counts once, and nothing is dropped for lateness: no watermark ever discards a
row.  Checkpoints live under the job's folder in the shared checkpoint
directory, so a restarted job resumes where it stopped.

Jobs over few ids de-duplicate and aggregate in the query's state.  Views per
page and the session-order conversion would need every id ever seen there, one
look-up a row.  They keep the delivered rows in a ranged table instead, and each
batch is merged and counted in bulk, in the months or id ranges it touches.  An
order that arrives before or long after its session is thus still counted once.

``run`` drives a job with ``availableNow`` (process what has landed, then
stop); a scheduler calls it again as files land, or a long-running
deployment passes ``processingTime`` instead.

State grows with the ids seen, so by default a job keeps it in RocksDB: on executor disk,
with only a block cache in memory, and changelogs checkpointed to the shared
folder.  The provider is recorded in a query's checkpoint on its first run;
pass ``state_store_provider=None`` to keep the session's own setting.  The
number of state partitions is likewise fixed at the first run by
``spark.sql.shuffle.partitions``, so size that for the full history before
a job first starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens import params as P
from storelens.functions.channels import FIRST_REVIEW_CHANNELS
from storelens.functions.expressions import count_if, hour_start, ratio, sum_if
from storelens.operators.orders import latest_order_row
from storelens.sources.ranges import RangedTable, id_range
from storelens.sources.schemas import SCHEMAS
from storelens.streaming.sinks import recount, upsert


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamJob:
    """Where a streaming job reads, keeps its state and publishes its tables."""

    spark: SparkSession
    root: str
    max_files_per_trigger: int | None = None
    state_store_provider: str | None = ROCKSDB_STATE_STORE

    def read(self, table: str, landing_dir: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(landing_dir)

    def start(self, name: str, df: DataFrame, mode: str, batch_fn, processing_time: str | None = None) -> StreamingQuery:
        if self.state_store_provider:
            self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", self.state_store_provider)
            self.spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        writer = (
            df.writeStream.queryName(name)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
            .foreachBatch(batch_fn)
        )
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        return writer.start()

    def ranged(self, name: str, range_of: Column | None = None) -> RangedTable:
        """Result table ``name``; a small one needs no ranges."""
        return RangedTable(self.spark, self.root, name, F.lit(0) if range_of is None else range_of)

    def table(self, name: str) -> DataFrame | None:
        return self.ranged(name).read()


def run(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def _counts_by(job: StreamJob, name: str, views: DataFrame, keys: list[str], range_of: Column) -> list[StreamingQuery]:
    """Distinct views and distinct sessions per group."""

    def count(rows: DataFrame) -> DataFrame:
        by_session = rows.groupBy(*keys, "website_session_id").agg(F.count(F.lit(1)).alias("views"))
        return by_session.groupBy(*keys).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("sessions"))

    return [job.start(name, views, "append", recount(job.ranged(f"{name}_rows", range_of), job.ranged(name, range_of), count))]


def _month(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


# Daily views and sessions per billing-page variant.

def start_daily_billing_views(job: StreamJob, landing_dir: str, variants=P.BILLING_VARIANTS) -> list[StreamingQuery]:
    views = job.read("website_pageviews", landing_dir).where(F.col("pageview_url").isin(*variants)).select(
        "website_pageview_id",
        "website_session_id",
        F.to_date("created_at").alias("day"),
        F.col("pageview_url").alias("billing_page"),
    )
    return _counts_by(job, "daily_billing_views", views, ["day", "billing_page"], _month("day"))


def daily_billing_views(job: StreamJob) -> DataFrame:
    return job.table("daily_billing_views")


# Hourly views and sessions per page.

def start_hourly_url_views(job: StreamJob, landing_dir: str) -> list[StreamingQuery]:
    views = job.read("website_pageviews", landing_dir).select(
        "website_pageview_id",
        "website_session_id",
        hour_start("created_at").alias("hour"),
        "pageview_url",
    )
    return _counts_by(job, "hourly_url_views", views, ["hour", "pageview_url"], _month("hour"))


def hourly_url_views(job: StreamJob) -> DataFrame:
    return job.table("hourly_url_views")


# Monthly sessions per first-review channel.

def start_monthly_channel_sessions(job: StreamJob, landing_dir: str, channels=FIRST_REVIEW_CHANNELS) -> list[StreamingQuery]:
    sessions = job.read("website_sessions", landing_dir).dropDuplicates(["website_session_id"])
    counts = sessions.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo")).agg(
        *[count_if(pred()).alias(f"{name}_sessions") for name, pred in channels]
    )
    return [job.start("monthly_channel_sessions", counts, "update", upsert(job.ranged("monthly_channel_sessions"), ["yr", "mo"]))]


def monthly_channel_sessions(job: StreamJob) -> DataFrame:
    return job.table("monthly_channel_sessions")


# Monthly product revenue and margin.

def start_monthly_product_revenue_margin(job: StreamJob, landing_dir: str, products=P.PRODUCT_LABELS) -> list[StreamingQuery]:
    items = job.read("order_items", landing_dir).dropDuplicates(["order_item_id"])
    margin = F.col("price_usd") - F.col("cogs_usd")
    aggs = []
    for pid, label in products:
        is_p = F.col("product_id") == pid
        aggs += [sum_if(is_p, "price_usd").alias(f"{label}_rev"), sum_if(is_p, margin).alias(f"{label}_marg")]
    aggs += [F.sum("price_usd").alias("total_revenue"), F.sum(margin).alias("total_margin")]
    counts = items.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo")).agg(*aggs)
    name = "monthly_product_revenue_margin"
    return [job.start(name, counts, "update", upsert(job.ranged(name), ["yr", "mo"]))]


def monthly_product_revenue_margin(job: StreamJob) -> DataFrame:
    return job.table("monthly_product_revenue_margin")


# Keyed order table.

def start_order_upsert(job: StreamJob, landing_dir: str) -> list[StreamingQuery]:
    orders = job.read("shop_orders", landing_dir)
    latest = latest_order_row(orders)
    return [job.start("orders", latest, "update", upsert(job.ranged("orders", id_range("order_id")), ["order_id"]))]


def order_table(job: StreamJob) -> DataFrame:
    return job.table("orders")


# Monthly sessions, orders and conversion from two streams.

def start_session_conversion(job: StreamJob, sessions_dir: str, orders_dir: str) -> list[StreamingQuery]:
    """Keep the rows of both streams by session id, so an order meets its session whenever either arrives."""
    started = job.read("website_sessions", sessions_dir).select(
        "website_session_id", F.year("created_at").alias("yr"), F.month("created_at").alias("mo")
    )
    bought = job.read("shop_orders", orders_dir).select("website_session_id", "order_id")
    ids = id_range("website_session_id").alias("ids")

    def count(rows: DataFrame) -> DataFrame:
        sessions = rows.groupBy("website_session_id").agg(
            F.max("yr").alias("yr"), F.max("mo").alias("mo"), F.count("order_id").alias("orders")
        )
        return sessions.where(F.col("yr").isNotNull()).groupBy(ids, "yr", "mo").agg(
            F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")
        )

    rows, counts = job.ranged("session_order_rows", ids), job.ranged("session_conversion", F.col("ids"))
    return [job.start("session_conversion", started.unionByName(bought, allowMissingColumns=True), "append", recount(rows, counts, count))]


def session_conversion(job: StreamJob) -> DataFrame:
    months = job.table("session_conversion").groupBy("yr", "mo").agg(
        F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders")
    )
    return months.withColumn("conv_rate", ratio("orders", "sessions"))


# Carts that led to no order within a day.

def start_abandoned_carts(job: StreamJob, views_dir: str, orders_dir: str, url: str = P.CART_PAGE) -> list[StreamingQuery]:
    """Keep each session's latest cart view and the times of its orders, and how far the views have come.

    Both streams feed one state per session, so an order counts whether it arrives before
    its cart or days after it, and a row delivered twice changes nothing."""
    at = F.col("created_at")
    views = job.read("website_pageviews", views_dir)
    carts = views.where(F.col("pageview_url") == url).select("website_session_id", at.alias("cart_at"))
    bought = job.read("shop_orders", orders_dir).select("website_session_id", at.alias("ordered_at"))
    sessions = carts.unionByName(bought, allowMissingColumns=True).groupBy("website_session_id").agg(
        F.max("cart_at").alias("cart_at"), F.collect_set("ordered_at").alias("ordered_at")
    )
    progress = views.groupBy(F.lit(0).alias("feed")).agg(F.max(at).alias("latest_at"))
    table = job.ranged("carts", id_range("website_session_id"))
    return [
        job.start("carts", sessions, "update", upsert(table, ["website_session_id"])),
        job.start("cart_progress", progress, "update", upsert(job.ranged("cart_progress"), ["feed"])),
    ]


def abandoned_carts(job: StreamJob, hours: int = 24) -> DataFrame | None:
    """Sessions whose latest cart is over ``hours`` old, by the newest view, without an order in that time.

    None before the first view.  A late order, or a newer cart, takes a session off the list."""
    carts, progress = job.table("carts"), job.table("cart_progress")
    if carts is None or progress is None:
        return None
    due = F.col("cart_at") + F.make_dt_interval(hours=F.lit(hours))
    in_time = F.exists("ordered_at", lambda at: at.between(F.col("cart_at"), due))
    return carts.where((due < progress.select("latest_at").scalar()) & ~in_time).select("website_session_id", "cart_at")
