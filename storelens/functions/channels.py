"""Traffic channels as named predicates over a session row.

The shop uses two channel schemes.  In the first review a session has at most
one channel; in the three-year review channels overlap (a branded session with
no source is both ``brand_search`` and organic or direct).  So a channel is an
independent (name, predicate) pair, never a single label column; reports pick
the pairs they need.  Text is compared exactly: case and white space matter
and NULL matches no value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Predicate = Callable[[], Column]


def _source(value: str) -> Predicate:
    return lambda: F.col("utm_source") == value


def _source_campaign(source: str, campaign: str) -> Predicate:
    return lambda: (F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)


def _campaign(value: str) -> Predicate:
    return lambda: F.col("utm_campaign") == value


def _organic() -> Column:
    return F.col("utm_source").isNull() & F.col("http_referer").isNotNull()


def _direct() -> Column:
    return F.col("utm_source").isNull() & F.col("http_referer").isNull()


# First-review channels, in precedence order: name and predicate.
FIRST_REVIEW_CHANNELS: tuple[tuple[str, Predicate], ...] = (
    ("gsearch", _source("gsearch")),
    ("bsearch", _source("bsearch")),
    ("organic_search", _organic),
    ("direct_type", _direct),
)

# Three-year-review channels; a session may match two of them, or none.
THREE_YEAR_CHANNELS: tuple[tuple[str, Predicate], ...] = (
    ("gsearch_nonbrand", _source_campaign("gsearch", "nonbrand")),
    ("bsearch_nonbrand", _source_campaign("bsearch", "nonbrand")),
    ("brand_search", _campaign("brand")),
    ("organic_search", _organic),
    ("direct_type", _direct),
)


def first_review_channel(channels=FIRST_REVIEW_CHANNELS) -> Column:
    """Label of the first matching channel, NULL when none matches."""
    expr = None
    for name, predicate in channels:
        expr = F.when(predicate(), F.lit(name)) if expr is None else expr.when(predicate(), F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def matching_channels(channels=THREE_YEAR_CHANNELS) -> Column:
    """Array of the names of every channel the row matches (possibly empty)."""
    labels = F.array(*[F.when(predicate(), F.lit(name)) for name, predicate in channels])
    return F.filter(labels, lambda x: x.isNotNull())
