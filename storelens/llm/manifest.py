"""Merkle manifest of a table: one digest that vouches for every row.

Every row is a leaf.  The leaves of a group (a source, say) form a tree in which
up to 16 consecutive nodes share a parent, and the roots of all groups form one
more such tree.  A row together with its siblings on the way up is a proof: whoever
knows only the top digest can check that the row is unchanged.

Interior nodes are cheap to compute and bulky to keep, so only every third level is
written.  A proof needs the levels between as well.  They are computed again for one
aligned subtree of at most 4,096 stored nodes at a time, and then forgotten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.llm.texts import lower_ascii, read, staged

FANOUT = 16
STORED_EVERY = 3
SUBTREE = FANOUT**STORED_EVERY

_NODE = StructType().add("tree", "string").add("at", "long").add("size", "long").add("digest", "string")
_NO_SIBLINGS = "cast(array() as array<struct<left: string, right: string>>) as siblings"
_ROWS_A_BATCH = 512


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row; lengths before the values keep fields from running together."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``at`` (place in the leaf's tree, from 0) and ``size`` (leaves in the tree).

    The leaves are dealt to tasks by ranges of (tree, order), so a tree of any size is
    spread out.  A task numbers its own part, and the parts before it shift the numbers.
    """
    dealt = leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    parts = staged(dealt, "manifest_parts")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree",
        "part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(tree).alias("size"),
    )
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return (
        parts.withColumn("place", place)
        .alias("p")
        .join(starts.alias("s"), F.col("p.tree").eqNullSafe(F.col("s.tree")) & (F.col("p.part") == F.col("s.part")))
        .select(*(f"p.{c}" for c in leaves.columns), (F.col("start") + F.col("place")).alias("at"), "size")
    )


def _levels(digests: list[str], size: int) -> tuple[list[list[str]], int]:
    """A subtree's nodes level by level, up to the next stored level or the tree's root,
    and how many nodes the whole tree has on the last one."""
    levels = [digests]
    while size > 1 and len(levels) <= STORED_EVERY:
        below = levels[-1]
        runs = ("".join(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT))
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
        size = -(-size // FANOUT)
    return levels, size


def _top(subtree: list[dict]) -> Iterator[dict]:
    first = subtree[0]
    levels, size = _levels([node["digest"] for node in subtree], first["size"])
    yield {"tree": first["tree"], "at": first["at"] // SUBTREE, "size": size, "digest": levels[-1][0]}


def _with_siblings(subtree: list[dict]) -> Iterator[dict]:
    """Each node with its siblings up to the top; those above the subtree come with its first node."""
    above, top = subtree[0]["siblings"], subtree[0]["top"]
    levels, _ = _levels([node["digest"] for node in subtree], subtree[0]["size"])
    for place, node in enumerate(subtree):
        own = []
        for level in levels[:-1]:
            start = place - place % FANOUT
            own.append({"left": "".join(level[start:place]), "right": "".join(level[place + 1 : start + FANOUT])})
            place //= FANOUT
        yield {**node, "siblings": own + above, "top": top}


def _by_subtree(nodes: DataFrame, work: Callable[[list[dict]], Iterable[dict]], schema: StructType) -> DataFrame:
    """Apply ``work`` to the nodes of every aligned subtree, in their order."""
    dealt = nodes.withColumn("subtree", F.expr(f"at div {SUBTREE}"))
    dealt = dealt.repartition("tree", "subtree").sortWithinPartitions("tree", "subtree", "at")
    template = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, subtree in groupby(rows, key=lambda row: (row["tree"], row["subtree"])):
            out = []
            for row in work(list(subtree)):
                out.append({name: row[name] for name in template.names})
                if len(out) == _ROWS_A_BATCH:
                    yield pa.RecordBatch.from_pylist(out, template)
                    out = []
            yield pa.RecordBatch.from_pylist(out, template)

    return dealt.mapInArrow(run, schema)


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every third level above them, up to the level with all roots.

    ``leaves``: tree, at, size, digest and further columns.  Only the largest tree's
    size on each level reaches the driver."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(staged(_by_subtree(levels[-1], _top, _NODE), "manifest_level"))
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their siblings, found from the top stored level down.

    ``above`` has what lies over each root: tree, at (0), siblings and top."""
    for number, nodes in reversed(list(enumerate(levels))):
        # Only the first node of a subtree carries what lies above it.
        first = F.col("n.tree").eqNullSafe(F.col("a.tree")) & (F.col("n.at") == F.col("a.at") * SUBTREE)
        joined = nodes.alias("n").join(above.alias("a"), first, "left").select("n.*", "a.siblings", "a.top")
        proofs = _by_subtree(joined, _with_siblings, joined.schema)
        above = staged(proofs, "manifest_proofs") if number else proofs
    return above


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and prove each of them.

    ``leaves``: tree (string, the row's group; NULL is a group too), doc_id, digest, and
    claimed, the digest of the row as someone holds it now.  Returns one row per leaf:
    doc_id, digest, claimed, subroot (the group's root), root (the top digest) and
    siblings, from the leaf's own up to the top, each as the digests on the left and
    on the right.  Leaves are ordered by doc_id (NULL first) and, where it repeats, by
    digest.  An empty table gives no rows.
    """
    levels = stored_levels(staged(numbered(leaves, "doc_id", "digest"), "manifest_leaves"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    catalog = stored_levels(staged(numbered(subroots, "source"), "manifest_catalog"))
    root = catalog[-1].select("digest").first()
    over_root = catalog[-1].select("tree", "at", F.expr(_NO_SIBLINGS), F.lit("").alias("top"))
    over_sources = _proofs(catalog, over_root).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings", F.col("digest").alias("top")
    )
    return _proofs(levels, staged(over_sources, "manifest_proofs")).select(
        "doc_id",
        "digest",
        "claimed",
        F.col("top").alias("subroot"),
        F.lit(root[0] if root else None).cast("string").alias("root"),
        "siblings",
    )


def folded(digest: Column, siblings: Column) -> Column:
    """The top digest that ``digest`` and its ``siblings`` lead to."""
    return F.aggregate(siblings, digest, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, a fifth of them after their text was put in lower case."""
    docs = read(spark, data_dir, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = row_digest(*before, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    claimed = F.when(tampered, row_digest(*before, lower_ascii(F.col("text")))).otherwise(digest)
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", digest.alias("digest"), claimed.alias("claimed"))
    proofs = prove_rows(leaves).withColumn("folded_root", folded(F.col("claimed"), F.col("siblings")))
    siblings = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
