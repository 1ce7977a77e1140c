"""Data-quality checks over the four delivered shop tables.

Each table is de-duplicated once (``distinct`` on whole rows) and every check
of that table is a conditional count in one aggregate over the distinct rows.
Orphan checks meet the distinct parent ids with a left join, so parents are
never collected or broadcast without a size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import canonical_path, count_if, strip_ws


def _noncanonical(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & (c != F.lower(strip_ws(c)))


def _counts_with_orphans(df: DataFrame, parents: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    """One row: the distinct rows of ``df``, those that meet each check, and those whose
    ``key`` is not in ``parents``.

    Rows are counted per key before the join, so a hot key meets its parent as one row."""
    per_key = df.distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_rows"), *(count_if(c).alias(name) for name, c in checks.items())
    )
    ids = parents.select(key).distinct().withColumn("has_parent", F.lit(True))

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return per_key.join(ids, key, "left").agg(
        *(total(name).alias(name) for name in ("distinct_rows", *checks)),
        total(F.when(F.col("has_parent").isNull(), F.col("distinct_rows"))).alias("orphan"),
    )


def _report(table: str, total: DataFrame, checks: DataFrame, names: list[str]) -> DataFrame:
    """Rows (table_name, check_name, violations) from a one-row frame of counts."""
    both = checks.withColumn("total_rows", total.select("total_rows").scalar())
    rows = [F.struct(F.lit("repeated_rows").alias("check_name"),
                     (F.col("total_rows") - F.col("distinct_rows")).alias("violations"))]
    rows += [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names]
    return both.select(F.explode(F.array(*rows)).alias("c")).select(
        F.lit(table).alias("table_name"), "c.check_name", "c.violations"
    )


def validate_shop_tables(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Thirteen rows (table_name, check_name, violations), 0 when a check finds nothing."""
    out = []

    def counted(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("total_rows"))

    s = sessions.distinct()
    s_checks = s.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        count_if(_noncanonical("utm_source") | _noncanonical("utm_campaign") | _noncanonical("device_type"))
        .alias("noncanonical_text"),
        count_if(F.col("device_type").isNull()).alias("missing_device"),
    )
    out.append(_report("website_sessions", counted(sessions), s_checks, ["noncanonical_text", "missing_device"]))

    url = F.col("pageview_url")
    url_checks = {"missing_url": url.isNull(), "noncanonical_url": url.isNotNull() & (url != canonical_path(url))}
    v_checks = _counts_with_orphans(pageviews, sessions, "website_session_id", url_checks)
    out.append(_report("website_pageviews", counted(pageviews), v_checks, ["missing_url", "noncanonical_url", "orphan"]))

    price_check = {"missing_price": F.col("price_usd").isNull()}
    o_checks = _counts_with_orphans(orders, sessions, "website_session_id", price_check)
    out.append(_report("shop_orders", counted(orders), o_checks, ["missing_price", "orphan"]))

    i_checks = _counts_with_orphans(items, orders, "order_id", {"missing_cost": F.col("cogs_usd").isNull()})
    out.append(_report("order_items", counted(items), i_checks, ["missing_cost", "orphan"]))

    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result
