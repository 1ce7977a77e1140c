"""Near-duplicate detection with SimHash and covering locality-sensitive hashing.

A text's 64-bit fingerprint holds the majority of its shingle hashes for each
bit.  Texts whose fingerprints differ in few bits are near-duplicates.

The masks come from the covering construction: each bit position gets a code of
``radius + 1`` bits, and there is a mask for every non-zero vector of that
length, which keeps the positions whose code has an odd overlap with it.  For
any ``radius`` differing positions some vector is orthogonal to all their codes,
so its mask keeps none of them and every pair within the radius agrees on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.components import components
from storelens.llm.texts import free_name, read, row_key, staged

BITS = 64
SEED = 42
#: Members of a bucket that are compared pair by pair; larger ones take another exact way.
BUCKET_LIMIT = 4096
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the lower-cased (A-Z) words of ``text``; no words give 0.

    Shingles are ``shingle`` words joined by a space, repeats included; a shorter
    text is one shingle.  A bit is set if it is set in over half of the hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, n, _BLOCK):
        part = [digest(joined[s:e], SEED) for s, e in zip(starts[i : i + _BLOCK], ends[i : i + _BLOCK])]
        hashes = np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(hashes, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint_column(shingle: int):
    """A column function that gives the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two 64-bit values within ``radius`` agree on one of them."""
    size = 1 << (radius + 1)
    codes = [1 + i % (size - 1) for i in range(BITS)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() & 1) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bucket_stars(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected within one bucket, at most one per member."""
    bits = members.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
    root = np.arange(len(members))
    while True:
        # Each member takes the smallest root of its neighbours, then that root's own root.
        new = np.where(near, root[None, :], len(members)).min(1)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return ((int(members[i]), int(members[r])) for i, r in enumerate(root) if i != r)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    Pairs that are already connected through others in a bucket are left out.
    """
    masks = [_signed(m) for m in covering_masks(radius)]
    keyed = prints.select(
        "print",
        F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "bits"),
    )
    buckets = staged(
        keyed.groupBy("mask", "bits")
        .agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
        .where("n > 1"),
        "simhash_buckets",
    )
    pairs = buckets.where(F.col("n") == 2).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def stars(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _bucket_stars(np.sort(g), radius)] for g in groups])

    members = keyed.join(buckets.where("n > 2").select("mask", "bits", "n"), ["mask", "bits"])
    small = (
        members.where(F.col("n") <= BUCKET_LIMIT)
        .groupBy("mask", "bits")
        .agg(F.collect_list("print").alias("members"))
        .select(F.explode(stars("members")).alias("link"))
        .select("link.a", "link.b")
    )
    crowded = members.where(F.col("n") > BUCKET_LIMIT).select("print").distinct()
    return pairs.select("a", "b").union(small).union(_midpoint_links(crowded, radius))


def _midpoint_links(prints: DataFrame, radius: int) -> DataFrame:
    """The same links for crowded buckets, without comparing pairs.

    Two values within ``radius`` bits have a value between them that is within
    half the radius (rounded up) of the one and within the rest of the other.
    All values near such a point link to the smallest one within half the radius
    (rounded down) of it, so that no link is longer than the radius.
    """
    flips = [0]
    for _ in range((radius + 1) // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    flips_table = prints.sparkSession.createDataFrame([([_signed(f) for f in flips],)], "flips array<long>")
    around = prints.join(F.broadcast(flips_table)).select(
        "print", F.explode(F.transform("flips", lambda f: f.bitwiseXOR(F.col("print")))).alias("point")
    )
    is_close = F.bit_count(F.col("print").bitwiseXOR(F.col("point"))) <= radius // 2
    least = (
        around.groupBy("point")
        .agg(F.min(F.when(is_close, F.col("print"))).alias("b"), F.count("*").alias("n"))
        .where("n > 1 and b is not null")
    )
    return (
        around.join(least, "point").where("print <> b").select(F.col("print").alias("a"), "b").distinct()
    )


def _named_prints(prints: DataFrame, radius: int) -> DataFrame:
    """print, its component (the smallest print in it) and that component's smallest doc_id."""
    distinct = staged(prints.groupBy("print").agg(F.min("doc_id").alias("least_id")), "simhash_distinct")
    roots = components(near_links(distinct, radius))
    rooted = staged(
        distinct.join(roots, distinct["print"] == roots["node"], "left").select(
            "print", "least_id", F.coalesce("root", "print").alias("component")
        ),
        "simhash_roots",
    )
    names = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return staged(rooted.join(names, "component").select("print", "component", "component_id"), "simhash_components")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, print (long) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``radius`` differing bits.  Texts without words (NULL too) have the
    fingerprint 0 and link like others.  NULL ids are grouped but never name a
    component unless it has no other id.
    """
    prints = staged(docs.select("doc_id", fingerprint_column(shingle)("text").alias("print")), "simhash_prints")
    named = _named_prints(prints, radius)
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest doc_id stays (NULL last); whole copies of a row
    count once."""
    key, again = free_name(docs, "row_key"), free_name(docs, "again")
    prints = staged(
        docs.select("doc_id", row_key().alias("row_key"), fingerprint_column(shingle)("text").alias("print")),
        "simhash_prints",
    )
    named = _named_prints(prints, radius)
    kept = (
        prints.join(named, "print")
        .groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias(key))
        .select(key)
    )
    copies = Window.partitionBy(key).orderBy(key)
    return (
        docs.withColumn(key, row_key())
        .join(kept, key, "left_semi")
        .withColumn(again, F.row_number().over(copies))
        .where(F.col(again) == 1)
        .select(*docs.columns)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    grouped = group_near_duplicates(read(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
