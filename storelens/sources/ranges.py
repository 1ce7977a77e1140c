"""Keyed tables that change a little at a time.

A ranged table is cut by ranges of ids or of time.  New rows mostly belong to the newest
ranges, so merging them reads and rewrites only these and leaves the rest of the history
alone.  Each merge writes new files for the ranges it touches and then appends one commit
file that names them; readers take the newest committed files of every range.  A merge
that stops half way is invisible.  Old files stay in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.sinks import new_version

_COMMITS = "range long, version string, note string"
_RANGE = "_range"


@dataclass(frozen=True)
class RangedTable:
    """Table ``name`` under ``root``; ``range_of`` gives the range a row belongs to (NULL: -1).

    A row's range must follow from its key, so that all rows of a key share one."""

    spark: SparkSession
    root: str
    name: str
    range_of: Column

    def _commits(self) -> list:
        """Newest version of each range, and one row with range NULL for the newest note."""
        try:
            commits = self.spark.read.schema(_COMMITS).json(f"{self.root}/{self.name}/_commits")
        except AnalysisException:
            return []
        return commits.groupBy("range").agg(F.max(F.struct("version", "note")).alias("last")).collect()

    def note(self) -> str | None:
        """The note of the last merge, None before the first."""
        return next((c["last"]["note"] for c in self._commits() if c["range"] is None), None)

    def read(self, ranges: set[int] | None = None) -> DataFrame | None:
        """The committed rows, of all ranges or of some; None if there are none."""
        paths = [
            f"{self.root}/{self.name}/v={c['last']['version']}/{_RANGE}={c['range']}"
            for c in self._commits()
            if c["range"] is not None and (ranges is None or c["range"] in ranges)
        ]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], note: str | None = None) -> set[int]:
        """Replace the rows of every range in ``changes`` by ``combine(rows, changes)``; return these ranges.

        Only the numbers of the touched ranges reach the driver."""
        in_range = F.coalesce(self.range_of.cast("long"), F.lit(-1))
        version = new_version()
        # Written first, as they are needed twice and computing a streaming batch again is not safe.
        arrived = f"{self.root}/{self.name}/_changes/v={version}"
        changes.write.parquet(arrived)
        changes = self.spark.read.schema(changes.schema).parquet(arrived)
        touched = {r[0] for r in changes.select(in_range).distinct().collect()}
        if touched:
            rows = self.read(touched)
            merged = changes if rows is None else combine(rows, changes)
            merged.withColumn(_RANGE, in_range).hint("rebalance", _RANGE).write.partitionBy(_RANGE).parquet(
                f"{self.root}/{self.name}/v={version}"
            )
        commit = [(r, version, None) for r in sorted(touched)] + [(None, version, note)]
        self.spark.createDataFrame(commit, _COMMITS).coalesce(1).write.mode("append").json(f"{self.root}/{self.name}/_commits")
        return touched


def id_range(column: str, bits: int = 20) -> Column:
    """Ranges of 2 ** ``bits`` consecutive ids."""
    return F.shiftright(column, bits)


def replacing(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A ``combine`` that puts new rows in place of those with the same key; NULL is a key too."""

    def combine(rows: DataFrame, changes: DataFrame) -> DataFrame:
        same = [rows[k].eqNullSafe(changes[k]) for k in keys]
        return rows.join(changes.select(*keys), same, "left_anti").unionByName(changes)

    return combine
