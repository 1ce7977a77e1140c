"""The word model against the textbook formulas on a small corpus."""

import collections
import math
import os
import random
import zlib

import pytest

from storelens.llm import language_model


def expected_discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    return language_model.discounts(*n)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_formulas(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 4096)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(6000)]
    texts = {i: " ".join(words[i * 60 : i * 60 + 60]) for i in range(100)}
    texts |= {100: None, 101: "", 102: "New\tWORDS only"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, order=order).collect()}

    tokens = {i: (t or "").lower().split() + ["</s>"] for i, t in texts.items()}
    train = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    starts = ["<s>"] * (order - 1)
    windows = lambda t: zip(*((starts + t)[i:] for i in range(order)))
    single, counts = collections.Counter(), {order: collections.Counter()}
    for t in train:
        single.update(t)
        counts[order].update(windows(t))
    for n in range(order - 1, 0, -1):
        counts[n] = collections.Counter(sequence[1:] for sequence in counts[n + 1])
    after = collections.defaultdict(list)
    for n in range(2, order + 1):
        for sequence, k in counts[n].items():
            after[sequence[:-1]].append(k)
    taken, total = {n: expected_discounts(c.values()) for n, c in counts.items()}, sum(single.values())
    rest = sum(taken[1][min(k, 3)] for k in counts[1].values()) / len(counts[2])

    def probability(*sequence):
        k, d = counts[len(sequence)][sequence], taken[len(sequence)]
        if len(sequence) == 1:
            return max(k - d[min(k, 3)], 0) / len(counts[2]) + rest / (len(single) + 1)
        lower, followers = probability(*sequence[1:]), after.get(sequence[:-1])
        if not followers:
            return lower
        return (max(k - d[min(k, 3)], 0) + sum(d[min(j, 3)] for j in followers) * lower) / sum(followers)

    for i, t in tokens.items():
        assert math.isclose(rows[i]["score"], sum(math.log10(probability(*x)) for x in windows(t)), rel_tol=1e-9)
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in t)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(t), sum(w in single for w in t))
        assert rows[i]["train_tokens"] == total
    context = ["w1"] * (order - 1)
    assert math.isclose(sum(probability(*context, w) for w in [*single, "unseen"]), 1, rel_tol=1e-9)


def test_no_rows_and_null_ids(spark):
    schema = "doc_id long, text string, score double"
    assert language_model.score_texts(spark.createDataFrame([], schema)).count() == 0
    only = language_model.score_texts(spark.createDataFrame([(None, "a b", 1.0)], schema)).first()
    assert only["n_tokens"] == 3 and not only["held_out"]


def test_more_than_one_word_of_context_counts(spark):
    texts = ["red big dog", "blue big cat"] * 20
    docs = spark.createDataFrame(list(enumerate([*texts, "red big cat"])), "doc_id long, text string")
    scores = {r["text"]: r["score"] for r in language_model.score_texts(docs).join(docs, "doc_id").collect()}
    assert scores["red big cat"] < scores["blue big cat"] - 0.5


def test_a_missing_file_is_an_error(spark, tmp_path):
    docs = spark.createDataFrame([("one two three",), ("one two four",)], "text string")
    model = language_model.train(docs, str(tmp_path / "model"))
    assert model.score(["one two three"])["n_known"].tolist() == [4]
    os.remove(tmp_path / "model" / "sequences3-0.keys")
    language_model._mapped.cache_clear()
    with pytest.raises(FileNotFoundError):
        model.score(["one two three"])
