"""Scalar building blocks: instants, calendar parts, ratios and text forms.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and comparisons against literals reach the Parquet reader.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str | _dt.datetime | _dt.date) -> Column:
    """A zone-less timestamp literal.

    Strings such as '2012-11-27' or '2012-11-27 00:00:00' mean that instant,
    independent of the session time zone, so comparing a ``timestamp_ntz``
    column with it is pushed down to Parquet as a plain range test.
    """
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Fractional division as a double; NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_if(condition: Column) -> Column:
    """Number of rows meeting ``condition``; 0, never NULL, when none do."""
    return F.count(F.when(condition, F.lit(1)))


def sum_if(condition: Column, value: str | Column, default=None) -> Column:
    """Sum of ``value`` over rows meeting ``condition``.

    With no ``default`` a group without matching values sums to NULL, as SQL
    does; pass ``default=0`` for a count-like sum that is 0 instead.
    """
    val = F.col(value) if isinstance(value, str) else value
    expr = F.when(condition, val)
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return F.sum(expr)


_WS = r"\s"


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def canonical_text(col: str | Column) -> Column:
    """Trimmed, lower-cased tracking value; an empty result becomes NULL."""
    cleaned = F.lower(strip_ws(col))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def canonical_path(col: str | Column) -> Column:
    """Canonical page path.

    Everything from the first '?' is cut, surrounding white space is trimmed,
    trailing '/' characters are cut (a path made only of '/' becomes '/'), and
    the result is lower-cased.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    no_query = F.substring_index(c, "?", 1)
    trimmed = strip_ws(no_query)
    no_slash = F.regexp_replace(trimmed, "/+$", "")
    path = F.when((no_slash == "") & trimmed.startswith("/"), F.lit("/")).otherwise(no_slash)
    return F.lower(path)


def hour_start(col: str | Column) -> Column:
    """The full hour a zone-less timestamp lies in, whatever the session's time zone.

    ``date_trunc`` would go through that zone and move hours its clocks skip."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))
