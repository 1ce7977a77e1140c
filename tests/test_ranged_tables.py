"""Merges into ranged tables read and write only what they touch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storelens.sources.ranges import RangedTable, id_range, replacing
from storelens.sources.tables import by_range


def test_merges_touch_only_their_ranges(spark, tmp_path):
    table = RangedTable(spark, str(tmp_path), "t", id_range("id", bits=4))
    assert table.read() is None and table.note() is None
    old = [(i, "old") for i in range(64)] + [(None, "old")]
    table.merge(spark.createDataFrame(old, "id long, v string"), replacing(["id"]), "first")
    seen = []

    def combine(rows, changes):
        seen.extend(r["id"] for r in rows.collect())
        return replacing(["id"])(rows, changes)

    table.merge(spark.createDataFrame([(3, "new"), (70, "new"), (None, "new")], "id long, v string"), combine, "second")
    assert sorted(seen, key=str) == sorted([None, *range(16)], key=str)
    assert table.note() == "second"
    got = {r["id"]: r["v"] for r in table.read().collect()}
    assert got == dict(old) | {3: "new", 70: "new", None: "new"}
    assert table.read().count() == 66
    table.merge(spark.createDataFrame([], "id long, v string"), replacing(["id"]), "third")
    assert table.note() == "third" and table.read().count() == 66


def test_an_unfinished_merge_is_invisible(spark, tmp_path):
    table = RangedTable(spark, str(tmp_path), "t", F.lit(0))
    rows = spark.createDataFrame([(1,)], "id long")
    table.merge(rows, replacing(["id"]), "1")
    rows.write.parquet(os.path.join(tmp_path, "t", "v=9", "_range=0"))
    assert table.read().count() == 1


def test_large_arrivals_are_written_by_more_tasks(spark):
    """One session has all rows, so only the second key tells them apart."""
    rows = spark.range(4000).withColumn("session", F.lit(1))
    parts = by_range(rows, "session", "id", rows_a_task=1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 4 and max(p["count"] for p in parts) < 1600
