"""Daily upsert of delivered order rows into a keyed order table, resumable after a stop.

Delivered rows are applied as batches, one per calendar day of ``created_at``,
in day order; a batch inserts new order ids and replaces the row of an id
already present.  Because a later day's rows always have later order times,
the table after any prefix of batches is, per order id, the row with the
latest ``created_at`` (then the greatest ``price_usd``, NULL lowest) among
the rows applied so far.  Applying a run of consecutive days in one commit
therefore gives the same table as applying them one by one, and applying a
batch twice changes nothing.

The winner per order id is a ``max_by`` aggregate (partial aggregation, no
window).  The table is cut by ranges of order ids; a commit reads and rewrites
only the ranges that its days touch.
Each commit records a digest of every applied day's rows.  A restart applies the
days that are new or whose rows have changed, so late deliveries are never lost.
The winner rule does not depend on order, so applying a day again is safe.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.orders import ORDER_COLUMNS, latest_order_row
from storelens.sources.ranges import RangedTable, id_range
from storelens.sources.sinks import output_root
from storelens.sources.tables import read_table


def day_digests(orders: DataFrame) -> dict[str, str]:
    """Per calendar day (ISO date) a digest of its distinct rows; one small row per day."""
    rows = orders.select(*ORDER_COLUMNS).where(F.col("created_at").isNotNull()).distinct()
    per_day = rows.groupBy(F.to_date("created_at").cast("string").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*ORDER_COLUMNS)).alias("h")
    )
    return {r["day"]: f"{r['n']}:{r['h']}" for r in per_day.orderBy("day").collect()}


def merge_order_batches(spark: SparkSession, orders: DataFrame, root: str, days_per_commit: int = 1,
                        name: str = "orders_merged") -> DataFrame:
    """Apply every new or changed day of ``orders`` to table ``name`` under ``root``; return the table.

    ``days_per_commit`` days are applied per commit (1 = one commit per daily
    batch).  Without any order the table is empty."""
    table = RangedTable(spark, root, name, id_range("order_id"))
    applied = json.loads(table.note() or "{}")
    delivered = day_digests(orders)
    days = [day for day, digest in delivered.items() if applied.get(day) != digest]
    for start in range(0, len(days), days_per_commit):
        chunk = days[start:start + days_per_commit]
        batch = orders.where(F.to_date("created_at").cast("string").isin(chunk)).select(*ORDER_COLUMNS)
        applied |= {day: delivered[day] for day in chunk}
        table.merge(latest_order_row(batch), _newest, note=json.dumps(applied))
    merged = table.read()
    return latest_order_row(orders.limit(0)) if merged is None else merged.select(*ORDER_COLUMNS)


def _newest(rows: DataFrame, batch: DataFrame) -> DataFrame:
    return latest_order_row(rows.unionByName(batch))


def merge_delivered_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay the delivered order rows of ``data_dir`` as daily batches into the merged table.

    Days are grouped into monthly commits to keep the replay of a long history
    short; the result equals one commit per day."""
    root = root or output_root(spark, "orders", data_dir)
    return merge_order_batches(spark, read_table(spark, data_dir, "shop_orders"), root, days_per_commit=31)
