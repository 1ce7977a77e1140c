"""Merkle manifests against a plain recursive tree."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storelens.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """All levels of one tree."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([h(*below[i : i + 16]) for i in range(0, len(below), 16)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        run = range(at - at % 16, min(len(level), at - at % 16 + 16))
        found += [level[i] for i in run if i != at]
        at //= 16
    return found


def leaf(row, lowered=False):
    text = row[4].translate({c: c + 32 for c in range(65, 91)}) if lowered and row[4] is not None else row[4]
    fields = [None if v is None else str(v).encode() for v in (*row[:4], text)]
    return sha256(b"".join(b"-" if f is None else str(len(f)).encode() + b":" + f for f in fields)).hexdigest()


def documents(sizes):
    rng, rows = random.Random(3), []
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "Été ABC", "plain", "x" * 50_000])
            rows.append((len(rows) * 7 + 3, source, rng.choice([None, "en"]), rng.choice([None, 5]), text))
    rng.shuffle(rows)
    return rows


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4500, "a": 257, "B": 16, "é": 17, "": 1}, {f"s{i}": 2 for i in range(40)}])
def test_proofs_match_a_plain_tree(spark, tmp_path, sizes):
    rows = documents(sizes)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in manifest.document_proofs(spark, str(tmp_path)).collect()}

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    trees = {s: grow([leaf(r) for r in own[s]]) for s in sources}
    catalog = grow([trees[s][-1][0] for s in sources])
    assert len(got) == len(rows)
    for number, s in enumerate(sources):
        for at, r in enumerate(own[s]):
            out, changed = got[r[0]], zlib.crc32(str(r[0]).encode()) % 5 == 0
            assert (out["leaf"], out["subroot"], out["root"]) == (leaf(r), trees[s][-1][0], catalog[-1][0])
            assert out["proof_sha256"] == h(*siblings(trees[s], at), *siblings(catalog, number))
            same = not changed or leaf(r) == leaf(r, lowered=True)
            assert out["verified"] == same == (out["folded_root"] == out["root"])


def test_repeated_rows_extra_columns_and_no_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, tree string, text string")
    leaves = table.select("tree", "doc_id", manifest.row_digest(*table).alias("digest"), F.lit("held").alias("claimed"))
    proofs = manifest.prove_rows(leaves)
    folded = proofs.select("root", manifest.folded(proofs["digest"], proofs["siblings"]).alias("top")).collect()
    assert len(folded) == 5 and {r["root"] for r in folded} == {r["top"] for r in folded}
    assert manifest.prove_rows(leaves.limit(0)).count() == 0

