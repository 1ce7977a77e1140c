"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from storelens.llm import simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def sample_texts():
    rng = random.Random(1)
    words = [f"{chr(97 + i % 26)}é{i}" for i in range(200)]
    texts = []
    for _ in range(12):
        first = [rng.choice(words) for _ in range(120)]
        for _ in range(6):
            copy = list(first)
            copy[rng.randrange(120)] = "Changed"
            texts.append(" ".join(copy))
    return texts + ["", None, " \t", "One", "one", "a b c"]


@pytest.mark.parametrize("radius", [3, 4])
@pytest.mark.parametrize("limit", [4096, 2])
def test_groups_match_all_pairs(spark, monkeypatch, limit, radius):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in simhash.group_near_duplicates(docs, radius=radius).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i]["print"] % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= radius)
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(docs, radius=radius).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(group))


def test_crowded_buckets_keep_to_an_odd_radius(spark):
    prints = spark.createDataFrame([(0,), (0b1111,), (0b111 << 40,)], "print long")
    links = {frozenset(r) for r in simhash._midpoint_links(prints, 3).collect()}
    assert links == {frozenset((0, 0b111 << 40))}


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_the_radius(radius):
    rng, masks = random.Random(radius), simhash.covering_masks(radius)
    for _ in range(2000):
        flipped = sum(1 << i for i in rng.sample(range(64), radius))
        assert any(not flipped & m for m in masks)


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, print string, component_id string"
    assert simhash.drop_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b", "x", "y")] * 2 + [(None, "a b", "x", "y"), (None, "other words", None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, schema))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1]
