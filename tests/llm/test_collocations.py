"""Phrase mining against plain counting."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from storelens.llm import collocations as C


def plain(docs, min_count, top):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    wanted = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    rows = []
    for (lang, *p), a in wanted.items():
        cuts = [(f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p))]
        score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
        longer = (
            b for (other, *q), b in wanted.items()
            if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        )
        if not any(100 * b >= 80 * a for b in longer):
            rows.append((lang, " ".join(p), a, *cuts[k], n[lang], score))
    out = []
    for lang in n:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        out += [(lang, i, *r[1:]) for i, r in enumerate(own, 1)]
    return sorted(out)


def corpus():
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(12)] + ["É", "ABC", "\x00", "a b"]
    glue = [" ", "  ", "\t", ". ", ",", "\n", "\r", " - ", "!"]
    docs = [(None, None), ("en", ""), ("en", " .,"), (None, "one " * 300), ("xx", "rare words only")]
    for _ in range(300):
        lang = rng.choice(["en", "en", "de", None])
        text = "".join(rng.choice(pool) + rng.choices(glue, (60, 5, 5, 3, 3, 3, 3, 3, 1))[0] for _ in range(rng.randrange(80)))
        docs.append((lang, text + rng.choice(["", "in the long Run of it", "new York City"])))
    return docs


@pytest.mark.parametrize("per_trie,top", [(2_000_000, 2000), (40, 7)])
def test_phrases_match_plain_counting(spark, per_trie, top):
    docs = corpus()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string")
    got = C.collocations(table, min_count=12, top=top, per_trie=per_trie).collect()
    want = plain(docs, 12, top)
    assert len(want) > 20 and sorted(map(tuple, got)) == want


def test_rare_stretches_stay_out_of_tries(spark, monkeypatch):
    """Any three of these words in a row are made of frequent pairs, but few occur often."""
    rng = random.Random(6)
    words = rng.choices("abcdefgh", k=2000)
    text = " ".join(words) + "." + "x y z " * 50
    in_tries = []
    build = C.Trie.of
    monkeypatch.setattr(C.Trie, "of", lambda phrases: in_tries.append(len(phrases)) or build(phrases))
    got = C.collocations(spark.createDataFrame([("en", text)], "lang string, text string"), min_count=12).collect()
    assert sorted(map(tuple, got)) == plain([("en", text)], 12, 2000)
    stretches = Counter(zip(words, words[1:], words[2:]))
    assert sum(in_tries) <= 6 + sum(n >= 12 for n in stretches.values()) < len(stretches) / 2


def test_trie_counts_every_place():
    rng = np.random.default_rng(1)
    run = rng.zipf(1.3, 50_000).astype(np.int64) % 4000 - 50
    phrases = np.unique(np.lib.stride_tricks.sliding_window_view(run, 3)[::3], axis=0)
    phrases = phrases[(phrases != 0).all(1)]
    trie = C.Trie.of(phrases)
    counts = np.bincount(trie.arrivals(run), minlength=len(trie.base))[trie.ends]
    plain_counts = Counter(zip(*(run[i:].tolist() for i in range(3))))
    assert counts.tolist() == [plain_counts[tuple(p)] for p in trie.alphabet[trie.words - 1].tolist()]
    assert len(trie.arrivals(run[:2])) == 0


def test_tasks_send_counts_in_few_rows():
    """However many phrases a task meets, they don't take a row each."""
    rng = np.random.default_rng(2)
    run = rng.integers(1, 90, 40_000)
    phrases = np.unique(np.lib.stride_tricks.sliding_window_view(run, 3), axis=0)
    trie = SimpleNamespace(value=C.Trie.of(phrases))
    texts = pa.RecordBatch.from_pydict({"codes": [run[i : i + 1000].astype(np.int32).tobytes() for i in range(0, len(run), 1000)]})
    sent = pa.Table.from_batches([*C._counter(trie)([texts]), *C._counter(trie)([texts])])
    assert len(phrases) > 30_000 and sent.num_rows <= 2 * (len(phrases) // C.COUNTS_A_ROW + 1)
    added = [C._adder(trie)(sent.filter(pc.equal(sent["start"], start))) for start in sent["start"].unique()]
    found = {tuple(p): n for table in added for p, n in zip(*(c.to_pylist() for c in table.columns))}
    assert found == {p: 2 * n for p, n in Counter(zip(*(run[i:].tolist() for i in range(3)))).items()}


def test_pairs_are_shuffled_as_one_number(spark):
    """The shuffle of pairs is the largest one, so its rows hold no more than a key and a count."""
    coded = spark.createDataFrame([(np.array([7, 2**31 - 1, 7, 2**31 - 1, 0, 7], np.int32).tobytes(),)], "codes binary")
    pairs = C.pair_counts(coded)
    assert sorted(map(tuple, pairs.collect())) == [([7, 2**31 - 1], 2), ([2**31 - 1, 7], 1)]
    exchange = re.search(r"Exchange hashpartitioning\(([^)]*)", pairs._jdf.queryExecution().executedPlan().toString())
    assert exchange[1].count("#") == 1


def test_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
