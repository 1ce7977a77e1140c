"""Strict spans against Python's regular expressions, and the spans that the trees add."""

import re

import pytest
from pyspark.sql import functions as F

from storelens.llm import pii

# All addresses and numbers here are made up for the test.
TEXTS = [
    "a@b.c_d@e.f", "x@y", "a.b@c-d.e.", "1.2.3.4.5.6.7.8", "0001.2.3.4 256.1.1.1 1.1.1.1", "4111 1111 1111 1111",
    "4111-1111 1111--1111", "é€😀 a@b.co 😀 +49 30 1234567.", "", None, "9" * 5000, "a" * 20000 + "@",
    "+1" + "(" * 3000, "a@b.c@d.e.f", "a@b.c" * 50, "on 2024-01-31 at 10:20:30, 12/31/2020",
    "+1 (988) 555-2485 4111111111111111", "call (212) 555-0199 now", "mail joe [at] host [dot] com",
]


def luhn(value):
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    size = lambda v: len(re.sub("[^0-9]", "", v))
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= size(v) <= 19 and luhn(v)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= size(v) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    return {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}


def test_strict_spans(found):
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in found[i]["strict"]] == plain_spans(text)
        assert set(map(tuple, found[i]["strict"])) <= set(map(tuple, found[i]["spans"]))


def test_trees_add_personal_spans_only(found):
    added = {TEXTS[i][s["start"] : s["end"]] for i, r in found.items() for s in r["spans"] if s not in r["strict"]}
    assert {"(212) 555-0199", "+1 (988) 555-2485", "4111111111111111", "joe [at] host [dot] com"} <= added
    assert not found[TEXTS.index("on 2024-01-31 at 10:20:30, 12/31/2020")]["spans"]


def test_long_repeats_end_without_overflow(spark):
    """Texts that lead each pattern along for 100,000 repeats."""
    repeats = [("joe[at]host", ".ab"), ("joe (at) host", " [dot] ab"), ("", "a"), ("a@", "b-"), ("", "1."), ("", "1 "),
               ("+1", "("), ("", "a[at]"), ("", "12/"), ("(", "(999)"), ("", "%+-")]
    docs = spark.createDataFrame([(i, start + part * 100_000) for i, (start, part) in enumerate(repeats)], "doc_id long, text string")
    patterns = (pii.EMAIL, pii.IP, pii.CARD, pii.PHONE, pii.LOOSE_PHONE, pii.LOOSE_CARD, pii.LOOSE_NUMBER, pii.LOOSE_EMAIL)
    assert len(docs.select(*(F.regexp_count("text", F.lit(p)) for p in patterns)).collect()) == len(repeats)


def test_everyday_words_and_local_numbers(spark):
    texts = {
        "reach me on 212-555-0199 today": ["212-555-0199"], "look [at] page.two": [], "meet (at) station.north": [],
        "ann (at) mail.example": ["ann (at) mail.example"], "seen on 2013-04-05, 10:30": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["text"]: [r["text"][s["start"] : s["end"]] for s in r["spans"]] for r in pii.find_personal_data(docs).collect()}
    assert found == texts


def test_counts_of_each_kind(spark, tmp_path):
    """Documents whose spans don't come in the order of the kinds, one of each."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r["doc_id"]: tuple(r)[1:5] for r in pii.personal_data_spans(spark, str(tmp_path)).collect()}
    kinds = {i: [s[0] for s in plain_spans(t)] for i, t in enumerate(TEXTS)}
    assert counts == {i: tuple(map(own.count, range(4))) for i, own in kinds.items()}


def test_no_rows(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "é a@b.co, ok", "s"), (2, None, None)], "doc_id long, text string, found string")
    rows = pii.redact(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "é [EMAIL], ok", "s"), (2, None, None)]
