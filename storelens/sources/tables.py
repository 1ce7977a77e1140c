"""Checked readers for the shop's Parquet tables.

A table named ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a
folder of part files).  ``read_table`` compares the delivered schema with the
declared one and then reads with the declared schema, so Spark never infers
types and a job fails on a missing or mistyped column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or has it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, delivered: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is delivered with its type."""
    have = {f.name: f.dataType for f in delivered.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema after checking the delivered one."""
    declared = schema if schema is not None else SCHEMAS[name]
    path = table_path(data_dir, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


#: Rows that a task of ``by_key`` gets at most, on average.
ROWS_A_TASK = 1 << 19


def by_key(df: DataFrame, key: str, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """``df`` shuffled by ``key``, into more partitions the more rows it has.

    A task that sorts or groups its partition thus needs no more memory in a larger table.
    Large tables get a fixed number, as Spark merges other partitions by their compressed
    size, and ids compress to few bytes.  The rows are counted first, which reads no more
    than the columns that ``df`` is filtered by."""
    needed = -(-df.count() // rows_a_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(needed, usual), key) if needed > 1 else df.repartition(key)


def by_range(df: DataFrame, *keys: str, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """``df`` in partitions that follow one another in ``keys``, the more of them the more rows it has."""
    needed = -(-df.count() // rows_a_task)
    return df.repartitionByRange(needed, *keys) if needed > 1 else df


@dataclass(frozen=True)
class ShopTables:
    """The shop's tables as lazily read DataFrames."""

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None) -> "ShopTables":
        """Read the four shop tables; with ``names`` only those are checked and read."""
        wanted = names or ("website_sessions", "website_pageviews", "shop_orders", "order_items")
        frames = {n: read_table(spark, data_dir, n) if n in wanted else None for n in
                  ("website_sessions", "website_pageviews", "shop_orders", "order_items")}
        return cls(
            sessions=frames["website_sessions"],
            pageviews=frames["website_pageviews"],
            orders=frames["shop_orders"],
            items=frames["order_items"],
        )
