"""Session fact table: build it in full, partitioned by month, or refresh it incrementally.

The full build publishes the facts as a new version of the table, partitioned
by year and month of the session start, so a rerun replaces all of them at once.

The incremental refresh keeps the inputs seen so far as appended tables and,
for each arrival, recomputes the facts of the sessions it touches from all of
their rows, then replaces those sessions in the fact table.  Because a
session's facts are always recomputed from its full history, repeated rows
count once, a view or order that arrives before its session is applied when
the session arrives, and re-applying an arrival changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.sessions import FACT_COLUMNS, session_facts
from storelens.sources.ranges import RangedTable, id_range, replacing
from storelens.sources.schemas import ROW_KEYS, SCHEMAS
from storelens.sources.sinks import output_root, publish, read_published, staged
from storelens.sources.tables import ShopTables, by_key, by_range


def build_session_facts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the fact table from the three tables, write it, and return it as written."""
    root = root or output_root(spark, "facts", data_dir)
    t = ShopTables.read(spark, data_dir, ("website_sessions", "website_pageviews", "shop_orders"))
    facts = session_facts(t.sessions, t.pageviews, t.orders)
    by_month = facts.withColumn("yr", F.year("created_at")).withColumn("mo", F.month("created_at"))
    publish(by_month.hint("rebalance", "yr", "mo"), root, "session_facts", partition_by=("yr", "mo"))
    return read_published(spark, root, "session_facts").select(*FACT_COLUMNS)


# Folders of the tables seen so far: number of the arrival and range of session ids.
_SLOT = (T.StructField("arrival", T.IntegerType()), T.StructField("ids", T.LongType()))
_SEEN_TABLES = {"sessions": "website_sessions", "pageviews": "website_pageviews", "orders": "shop_orders"}


class SessionFactsRefresher:
    """Keeps a session fact table current as batches of new rows arrive.

    State lives under ``root``: the rows seen so far (``seen_sessions``,
    ``seen_pageviews``, ``seen_orders``, appended per arrival) and the ranged table
    ``session_facts``.  All of them are cut by ranges of session ids, so an arrival costs
    what the ranges it touches hold, however long the history is.  The note of the last
    merge names the last applied arrival, so a restart skips arrivals already applied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.facts = RangedTable(spark, root, "session_facts", id_range("website_session_id"))

    def last_applied(self) -> int:
        return int(self.facts.note() or -1)

    def _seen(self, name: str) -> DataFrame:
        """The rows of all arrivals so far, with their ``arrival`` and range of ``ids``."""
        schema = T.StructType([*SCHEMAS[_SEEN_TABLES[name]], *_SLOT])
        return self.spark.read.schema(schema).parquet(f"{self.root}/seen_{name}")

    def refresh(self, arrival: int, sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
        """Apply arrival number ``arrival`` (numbers rise) and return the fact table."""
        ids = id_range("website_session_id")
        if arrival > self.last_applied():
            # Record the arrival's rows; an arrival replayed after a stop overwrites its own slot.
            arrived = {"sessions": sessions, "pageviews": pageviews, "orders": orders}
            for name, df in arrived.items():
                (
                    by_range(df, "website_session_id", ROW_KEYS[_SEEN_TABLES[name]])
                    .withColumn("arrival", F.lit(arrival))
                    .withColumn("ids", ids)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("arrival", "ids")
                    .parquet(f"{self.root}/seen_{name}")
                )
            seen = {name: self._seen(name) for name in arrived}
            new = (df.where(F.col("arrival") == arrival).select("website_session_id", "ids") for df in seen.values())
            touched = staged(reduce(DataFrame.union, new).distinct(), "touched_sessions")
            ranges = [r[0] for r in touched.select("ids").distinct().collect()]
            rows = {name: df.where(F.col("ids").isin(ranges)).drop("arrival", "ids") for name, df in seen.items()}
            # Facts start from sessions, so only these are picked.  To pick the views too would
            # bring all views of a crawler together in one task.
            of_touched = by_key(touched.select("website_session_id"), "website_session_id")
            rows["sessions"] = rows["sessions"].join(of_touched, "website_session_id", "left_semi")
            changed = session_facts(*rows.values())
            self.facts.merge(changed, replacing(["website_session_id"]), note=str(arrival))
        facts = self.facts.read()
        return session_facts(sessions, pageviews, orders).limit(0) if facts is None else facts
