"""Where jobs keep their output, and how a report table is published.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and a restarted driver can read it).  Only a local session
without that setting gets a fresh scratch folder, as tests do.

A published table is never rewritten in place.  Each run writes a new version
folder and then appends a one-line commit record; readers take the newest
committed version.  A run that stops half way leaves an uncommitted folder
that no reader sees, and a rerun simply commits a newer version, so a report
is never partial or doubled.  Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for a local session if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="storelens-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def output_root(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder under the shared folder where ``job`` keeps its tables.

    With ``source`` (the folder a job reads), each source gets a folder of its
    own, so state kept for one input is never resumed on another."""
    root = f"{shared_dir(spark)}/storelens/{job}"
    if source is None:
        return root
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{root}/src-{tag}"


def new_version() -> str:
    """A version name that sorts by creation time (nanoseconds), unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that what is read twice is computed once."""
    path = f"{shared_dir(df.sparkSession)}/storelens/staged/{name}/v={new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = (), note: str | None = None) -> int:
    """Write ``df`` as a new version of table ``name`` under ``root`` and commit it.

    ``note`` is kept in the commit record (jobs use it to remember how far
    they got).  Returns the number of rows written, counted from the written
    files.
    """
    spark = df.sparkSession
    version = new_version()
    path = f"{root}/{name}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count()
    (
        spark.createDataFrame([(version, rows, note)], _COMMIT_SCHEMA)
        .coalesce(1)
        .write.mode("append")
        .json(f"{root}/{name}/_commits")
    )
    return rows


def latest_commit(spark: SparkSession, root: str, name: str):
    """Newest commit record (version, rows, note) of a published table, or None."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/{name}/_commits")
        return commits.orderBy(F.col("version").desc()).first()
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Newest committed version of a published table, or None."""
    commit = latest_commit(spark, root, name)
    return commit["version"] if commit else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a published table."""
    version = latest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(f"{root}/{name}/v={version}")
