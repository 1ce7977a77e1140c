"""Lasting shifts in daily traffic, told apart from steady growth and from chance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.channels import FIRST_REVIEW_CHANNELS, first_review_channel
from storelens.operators.base import distinct_by

_CUTS = "channel string, changed_on date, sessions_before double, sessions_after double"


def straight_stretches(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut a series into stretches that straight lines fit best.

    The cuts minimise the squared distances from the lines plus ``penalty`` for each cut;
    of equal choices the one with the fewest cuts is taken.  Every stretch has at least
    ``shortest`` values."""
    n = len(values)
    if n < 2 * shortest:
        return []
    # Centred, so that rounding stays far below any difference that matters.
    y = values - values.mean()
    x = np.arange(n) - (n - 1) / 2
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y)]
    best = np.full(n + 1, np.inf)
    cuts = np.zeros(n + 1, int)
    came_from = np.zeros(n + 1, int)
    best[0] = 0.0
    tolerance = 1e-9 * (1 + float(y @ y))
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        size = end - starts
        sx, sy, sxx, sxy, syy = (s[end] - s[starts] for s in sums)
        spread = sxx - sx * sx / size
        off_line = syy - sy * sy / size - (sxy - sx * sy / size) ** 2 / spread
        cost = best[starts] + np.maximum(off_line, 0) + np.where(starts > 0, penalty, 0.0)
        near = np.flatnonzero(cost <= cost.min() + tolerance)
        chosen = near[np.argmin(cuts[near] + (near > 0))]
        best[end], came_from[end] = cost[chosen], starts[chosen]
        cuts[end] = cuts[chosen] + (chosen > 0)
    found, end = [], came_from[n]
    while end > 0:
        found.append(int(end))
        end = came_from[end]
    return found[::-1]


def traffic_change_points(sessions: DataFrame, shortest: int = 7, penalty: float = 30.0,
                          channels=FIRST_REVIEW_CHANNELS) -> DataFrame:
    """Per channel, the days on which its daily sessions changed for good, with their mean
    over the ``shortest`` days before and from then on.

    A cut costs ``penalty`` times the variance by which days differ from the next at random.
    Sessions are counted per day in Spark; a channel's series has one value per calendar day,
    so one task can search it."""
    starts = distinct_by(sessions, "website_session_id", "created_at", "utm_source", "http_referer")
    counts = (
        starts.groupBy(first_review_channel(channels).alias("channel"), F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("channel is not null")
    )
    span = sessions.agg(F.to_date(F.min("created_at")).alias("first"), F.to_date(F.max("created_at")).alias("last"))
    bounds = span.select(F.struct("first", "last")).scalar()
    series = counts.select("*", bounds["first"].alias("first"), bounds["last"].alias("last"))

    def cuts(own: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(own["first"].iloc[0], own["last"].iloc[0])
        n = own.assign(day=pd.to_datetime(own["day"])).set_index("day")["n"].reindex(days, fill_value=0).to_numpy(float)
        noise = float(np.mean(np.diff(n) ** 2)) / 2 if len(n) > 1 else 0.0
        rows = [
            (own["channel"].iloc[0], days[c].date(), n[c - shortest : c].mean(), n[c : c + shortest].mean())
            for c in straight_stretches(n, shortest, penalty * noise)
        ]
        return pd.DataFrame(rows, columns=["channel", "changed_on", "sessions_before", "sessions_after"])

    return series.groupBy("channel").applyInPandas(cuts, _CUTS)
