"""Shared building blocks: de-duplicated tables and per-session order totals.

The feeds deliver some rows twice; rows equal in a table's id are identical
copies.  De-duplicating those rows shuffles on the row itself, so no task
ever receives more than a row and its copies, however skewed the data is.
Aggregates then run with map-side partial aggregation, which collapses any
hot session to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` with the given columns (all columns if none given).

    Rows equal in the key are whole copies, so distinct rows of the selected
    columns are one row per key.  ``distinct`` plans as a hash aggregate with
    no buffers; ``dropDuplicates`` keeps a ``first`` buffer per column, and
    string buffers force a sort-based aggregate on both sides of the shuffle.
    """
    if columns:
        wanted = [key] + [c for c in columns if c != key]
        df = df.select(*wanted)
    return df.distinct()


def order_totals(orders: DataFrame) -> DataFrame:
    """Per session with orders: ``n_orders`` distinct orders and their ``revenue``.

    Revenue sums ``price_usd`` over the distinct orders; NULL prices add
    nothing and it is NULL when no price is present.
    """
    return (
        distinct_by(orders, "order_id", "website_session_id", "price_usd")
        .groupBy("website_session_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("price_usd").alias("revenue"))
    )


def sessions_with_orders(sessions: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct session with ``n_orders`` (0 if none) and ``revenue``.

    This is the session-order pairing of the reports in compact form: a
    session with ``n`` orders stands for ``max(n, 1)`` pair rows, ``n`` of
    them holding an order.  Orders of sessions missing from ``sessions`` drop.
    """
    s = distinct_by(sessions, "website_session_id", *columns) if columns else distinct_by(sessions, "website_session_id")
    return (
        s.join(order_totals(orders), "website_session_id", "left")
        .withColumn("n_orders", F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint"))
    )


def pair_rows() -> F.Column:
    """Session-order pair rows a session stands for: its orders, or 1 without any."""
    return F.greatest(F.col("n_orders"), F.lit(1))
