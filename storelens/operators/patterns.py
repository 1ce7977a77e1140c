"""Page sequences that many sessions go through, with or without other pages between.

Patterns grow by one page at a time.  Each keeps what is left of the sessions that
contain it after its earliest match, and sessions with the same pages left are one row
with a count, so the work follows the different ways through the site and not the
number of sessions.

Most sessions are short, so their views are shuffled once and become one row for each
way through the site.  A crawler session can hold a large share of all views.  No pattern can be longer than
nearly all sessions are, so such a session is cut to the views that patterns of that
length can tell apart, first in stretches of view ids and then as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import canonical_path, ratio
from storelens.operators.pages import next_views
from storelens.sources.sinks import shared_dir, staged
from storelens.sources.tables import by_key

# Sessions with more views are put together in several steps.
LONG_SESSION = 4096


def needed_steps(pages: Sequence[str], longest: int) -> list[str]:
    """``pages`` without those that no sequence of up to ``longest`` pages needs.

    A sequence matched as early as possible takes, after each page, the first view of
    the next one.  A view is needed if such a match of at most ``longest`` pages can end
    there, so exactly the same sequences of that length are contained before and after."""
    names, codes = np.unique(np.asarray(pages, dtype=object), return_inverse=True)
    # Per page, the shortest match that ends at or after its last view (0: the start).
    shortest = np.zeros(len(names), np.int64)
    needed = []
    for place, page in enumerate(codes.tolist()):
        length = shortest[page] + 1
        if length <= longest:
            needed.append(pages[place])
        np.minimum(shortest, length, out=shortest)
        shortest[page] = length
    return needed


def _shortened(pages: Column, longest: int) -> Column:
    """``needed_steps`` of the arrays that have more than ``longest`` pages."""

    @F.pandas_udf("array<string>")
    def cut(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda pages: None if pages is None else needed_steps(pages, longest))

    return F.coalesce(cut(F.when(F.size(pages) > longest, pages)), pages)


def _longest_pattern(sizes: DataFrame, least: int) -> int:
    """A length that fewer than ``least`` sessions exceed: a power of two, less one.

    ``sizes`` has numbers of pages (``size``) and of sessions with so many."""
    bits = F.length(F.bin("size")).alias("bits")
    longer = 0
    for row in sizes.groupBy(bits).agg(F.sum("sessions").alias("n")).orderBy(F.desc("bits")).collect():  # at most 63 rows
        longer += row["n"]
        if longer >= least:
            return 2 ** row["bits"] - 1
    return 0


def _ways(views: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct ways through the site (``pages``, reloads left out), with the sessions that
    took them and those of them that ordered.  Each session is put together in one task."""
    viewed = F.array_sort(F.collect_set(F.struct("website_pageview_id", "pageview_url")))["pageview_url"]
    changed = F.filter("viewed", lambda page, at: (at == 0) | (page != F.get("viewed", at - 1)))
    return (
        by_key(views.select("website_session_id", "website_pageview_id", "pageview_url"), "website_session_id")
        .groupBy("website_session_id")
        .agg(viewed.alias("viewed"))
        .join(buyers, "website_session_id", "left")
        .groupBy(changed.alias("pages"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count("ordered").alias("ordering_sessions"))
    )


def session_paths(steps: DataFrame, longest: int, stretch: int = 1 << 20) -> DataFrame:
    """Per session its pages in order, as far as patterns of up to ``longest`` pages need them.

    Long sessions are put together from stretches of ``stretch`` view ids, then from
    1,024 of these at a time, so that no task holds all views of one."""
    pieces = steps.select("website_session_id", F.col("website_pageview_id").alias("at"), F.array("page").alias("pages"))
    for width in (stretch, stretch << 10, None):
        piece = F.lit(0).cast("long") if width is None else F.floor(F.col("at") / width)
        in_order = F.array_sort(F.collect_list(F.struct("at", "pages")))
        pieces = (
            pieces.groupBy("website_session_id", piece.alias("piece"))
            .agg(F.min("at").alias("at"), F.flatten(in_order["pages"]).alias("pages"))
            .select("website_session_id", "at", _shortened(F.col("pages"), longest).alias("pages"))
        )
    return pieces.select("website_session_id", "pages")


def page_sequence_patterns(pageviews: DataFrame, orders: DataFrame, min_sessions: int = 10, min_percent: int = 1,
                           stretch: int = 1 << 20) -> DataFrame:
    """Per sequence of two or more pages found in many sessions: those sessions, the ones that ordered, and their share.

    A session contains a pattern (pages joined by ' > ') if it views these pages in this
    order, whatever lies between.  Patterns count from ``min_sessions`` sessions and
    ``min_percent`` percent of all sessions with a page on.  Reloads and views without a
    url are left out.  Every length of pattern is one round, whose rows are checkpointed
    to the shared folder."""
    shared_dir(pageviews.sparkSession)
    views = pageviews.where(F.col("pageview_url").isNotNull()).withColumn("pageview_url", canonical_path("pageview_url"))
    buyers = orders.select("website_session_id").distinct().withColumn("ordered", F.lit(1))
    # At most one id for so many views, so a broadcast keeps crawlers from meeting in a task.
    many = F.col("count") > min(stretch, LONG_SESSION)
    crawlers = views.groupBy("website_session_id").count().where(many).select("website_session_id").checkpoint().hint("broadcast")
    ways = staged(_ways(views.join(crawlers, "website_session_id", "left_anti"), buyers), "page_ways")
    steps = (
        next_views(views.join(crawlers, "website_session_id", "left_semi"), stretch)
        .where(~F.col("has_next") | (F.col("from_url") != F.col("to_url")))
        .select("website_session_id", "website_pageview_id", F.col("from_url").alias("page"))
        .checkpoint()
    )
    one = F.lit(1).cast("long").alias("sessions")
    sizes = ways.select(F.size("pages").cast("long").alias("size"), "sessions").union(
        steps.groupBy("website_session_id").agg(F.count(F.lit(1)).alias("size")).select("size", one)
    )
    n_sessions = sizes.agg(F.sum("sessions")).first()[0] or 0
    least = max(min_sessions, -(-n_sessions * min_percent // 100))
    viewed = ways.select(F.explode(F.array_distinct("pages")).alias("page"), "sessions").union(
        steps.select("website_session_id", "page").distinct().select("page", one)
    )
    # Few pages are in so large a share of the sessions.
    common = [r["page"] for r in viewed.groupBy("page").agg(F.sum("sessions").alias("n")).where(F.col("n") >= least).collect()]
    longest = _longest_pattern(sizes, least)
    counts = (F.sum("sessions").alias("sessions"), F.sum("ordering_sessions").alias("ordering_sessions"))
    rest = F.filter("pages", lambda page: page.isin(common))
    crawled = session_paths(steps.where(F.col("page").isin(common)), longest, stretch).join(buyers, "website_session_id", "left")
    left = (
        ways.select(rest.alias("pages"), "sessions", "ordering_sessions")
        .groupBy("pages")
        .agg(*counts)
        .select(_shortened(F.col("pages"), longest).alias("rest"), "sessions", "ordering_sessions")
        .union(crawled.select("pages", one, F.coalesce("ordered", F.lit(0)).cast("long")))
        .groupBy("rest")
        .agg(*counts)
        .withColumn("pattern", F.array().cast("array<string>"))
    )
    found = []
    while True:
        after_page = F.slice("rest", F.array_position("rest", F.col("page")) + 1, F.size("rest"))
        grown = (
            left.withColumn("page", F.explode(F.array_distinct("rest")))
            .groupBy(F.concat("pattern", F.array("page")).alias("pattern"), after_page.alias("rest"))
            .agg(*counts)
            .checkpoint()
        )
        frequent = grown.groupBy("pattern").agg(*counts).where(F.col("sessions") >= least)
        found.append(frequent)
        if frequent.isEmpty():
            break
        left = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    return reduce(DataFrame.unionByName, found).where(F.size("pattern") > 1).select(
        F.array_join("pattern", " > ").alias("pattern"),
        "sessions",
        "ordering_sessions",
        ratio("ordering_sessions", "sessions").alias("conv_rate"),
    )
