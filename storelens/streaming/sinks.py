"""Exactly-once result tables for streaming queries.

A streaming query hands each micro-batch to ``foreachBatch``.  The sinks here merge the
batch into a ranged table (see ``storelens.sources.ranges``), so a batch costs what its
own ranges hold, not the whole result.  The commit records the batch's epoch.  A batch that Spark
replays after a restart is recognised and skipped: nothing is lost (the checkpoint
replays uncommitted input) and nothing is counted twice.

``upsert`` replaces rows by key (for aggregates in update mode, whose batch rows carry the
new totals); ``recount`` keeps the rows themselves and needs no state in the query.  Keys
compare NULL-safely, so a NULL page path is a key of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from storelens.sources.ranges import RangedTable, replacing

BatchFn = Callable[[DataFrame, int], None]


def _merging(table: RangedTable, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> BatchFn:
    def apply(batch: DataFrame, epoch: int) -> None:
        done = table.note()
        if done is not None and int(done) >= epoch:
            return
        table.merge(batch, combine, note=str(epoch))

    return apply


def upsert(table: RangedTable, keys: list[str]) -> BatchFn:
    """foreachBatch function replacing the stored rows of the batch's keys."""
    return _merging(table, replacing(keys))


def recount(rows: RangedTable, counts: RangedTable, count: Callable[[DataFrame], DataFrame]) -> BatchFn:
    """foreachBatch function that keeps each delivered row once in ``rows`` and counts the batch's ranges anew.

    Both tables have the same ranges.  Merging a replayed batch into ``rows`` again changes nothing."""

    def apply(batch: DataFrame, epoch: int) -> None:
        done = counts.note()
        if done is not None and int(done) >= epoch:
            return
        touched = rows.merge(batch.distinct(), lambda old, new: old.unionByName(new).distinct())
        if touched:
            counts.merge(count(rows.read(touched)), lambda old, new: new, note=str(epoch))

    return apply
