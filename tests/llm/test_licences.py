"""Licence scans against plain searches in small texts."""

import random
import re

from storelens.llm import licences

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
SCHEMA = "doc_id long, text string, found string, words int"


def named(text):
    """n_words, and (start, label) of every licence name."""
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), sorted(places)


def scan(spark, tmp_path, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    return {r["doc_id"]: r for r in licences.document_licences(spark, str(tmp_path)).collect()}


def test_names_match_a_plain_search(spark, tmp_path):
    rng = random.Random(1)
    pool = ["MIT", "License", "license,", "apache", "GENERAL", "public", "é", "x y", "–", "\x00", "İ", "general-public"]
    texts = [None, "", " ,; ", "mit license", "MIT  License. " * 20_000, "mit\x7flicense"]
    texts += ["".join(rng.choice(pool) + rng.choice(" \n.") for _ in range(rng.randrange(60))) for _ in range(400)]
    got = scan(spark, tmp_path, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n_words, places = named(text)
        starts = [p[0] for p in places]
        want = (n_words, len(places), min(starts, default=None), max(starts, default=None))
        assert tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word")) == want, text
        assert got[i]["base_labels"] == ",".join(sorted({p[1] for p in places}))
        assert set(got[i]["base_labels"].split(",")) <= set(got[i]["labels"].split(",")) | {""}


def test_notices_are_found_when_quoted_loosely(spark, tmp_path):
    # Made-up quotations: whole, without the beginning, with changed words, and look-alikes.
    notices = {label: text.split() for label, text, _ in licences.NOTICES}
    mit, bsd, gpl = notices["mit"], notices["bsd"], notices["gpl"]
    other = "the public may use this software with permission and free of charge in general"
    texts = [
        f"intro {' '.join(mit)} end",
        " ".join(mit[4:]),
        " ".join("those" if w == "this" else w for w in mit),
        " ".join(bsd[:4]),
        other,
        f"{' '.join(bsd)} {other} {' '.join(gpl)}",
        "Licensed under CC BY-NC 4.0.",
        " ".join(w for w in mit if w not in ("charge", "restriction")),
    ]
    got = scan(spark, tmp_path, texts)
    assert [got[i]["labels"] for i in range(len(texts))] == ["mit", "mit", "mit", "", "", "bsd,gpl", "cc-by-nc", ""]
    assert got[0]["score"] == 1 and 0.5 <= got[1]["score"] < 1 and got[4]["score"] == 0


def test_no_rows(spark):
    assert licences.find_licences(spark.createDataFrame([], SCHEMA)).count() == 0
