"""Exact substring deduplication against a plain search for repeated strings."""

import collections
import random

import pytest

from storelens.llm import substring_dedup


def removed_bytes(texts, size, keep_first):
    places, marks = collections.defaultdict(list), [bytearray(len((t or "").encode())) for t in texts]
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for j in range(len(data) - size + 1):
            places[data[j : j + size]].append((i, j))
    for found in places.values():
        if len(found) > 1:
            for i, j in found[1:] if keep_first else found:
                marks[i][j : j + size] = b"\1" * size
    return [bytes(b for b, gone in zip((t or "").encode(), m) if not gone) for t, m in zip(texts, marks)]


def sample_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(60) for _ in range(3)]
    mixed = [f"{text(20)} {rng.choice(shared)[rng.randint(0, 60):]} {text(20)}" for _ in range(25)]
    return mixed + ["ab" * 400, "ab" * 300 + "c", "", None, "x" * 199, "x" * 200, "x" * 201, shared[0], shared[0]]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("limits", [{}, {"ANCHOR_LIMIT": 2}, {"SUFFIX_BYTES": 2000, "STARTS_AT_ONCE": 97}])
def test_matches_plain_search(spark, monkeypatch, keep_first, limits):
    for name, value in limits.items():
        monkeypatch.setattr(substring_dedup, name, value)
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = substring_dedup.drop_repeated_strings(docs, 200, keep_first).collect()
    kept = {r["doc_id"]: bytes(r["kept"]) for r in rows}
    assert [kept[i] for i in range(len(texts))] == removed_bytes(texts, 200, keep_first)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string, kept string"
    assert substring_dedup.drop_repeated_strings(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(None, "q" * 150 + "r" * 150, "x")] * 2, schema)
    assert {len(r["kept"]) for r in substring_dedup.drop_repeated_strings(twice, keep_first=False).collect()} == {0}
