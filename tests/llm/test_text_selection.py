"""Quality votes, line deduplication, benchmark leaks and source mixing on small tables."""

import random
import re

import numpy as np
import pytest

from storelens.llm import decontamination, mixing, quality_rules, unit_dedup

PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))


def test_quality_counts():
    counts = dict(zip(quality_rules.COUNTS, quality_rules.count_text("a b c a b c\nx #\n\nx #\n")))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"]) == (10, 10, 2)
    assert (counts["n_dup_lines"], counts["n_repeat_words"]) == (1, 6)
    assert set(quality_rules.count_text(None)) == {0}


def test_lone_bad_vote_rejects_and_prose_stays(spark):
    texts = [PROSE] * 20 + [PROSE.replace(" ", "### ")] * 3 + [PROSE.upper()] * 2 + ["same " * 90, "", None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    kept = {r["doc_id"] for r in quality_rules.score_quality(docs).where("kept").collect()}
    assert kept == set(range(20))
    assert {r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()} == kept
    assert quality_rules.score_quality(docs.limit(0)).count() == 0


def test_later_lines_go(spark):
    line = "this line has more than five words"
    rows = [(2, f"first\n{line}\nlast"), (1, f"{line.upper()}\nshort"), (3, "short"), (None, line), (4, None)]
    out = unit_dedup.drop_repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), "line", 5)
    left = {r["doc_id"]: (r["text"], [tuple(s) for s in r["removed"]]) for r in out.collect()}
    assert left == {
        2: ("first\nlast", [(6, 7 + len(line))]),
        1: (f"{line.upper()}\nshort", []),
        3: ("short", []),
        None: ("", [(0, len(line))]),
        4: ("", []),
    }


def test_short_lines_go_with_their_passage(spark):
    passage = "Title.\nthis line has more than five words\nLes.\nEnd."
    texts = [f"one\n{passage}\ntwo", f"three\n{passage}\nfour", "another line with more than five words\nLes.\nEnd.", "Les.\nEnd."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = unit_dedup.drop_repeated_units(table, "line", 5)
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {0: texts[0], 1: "three\nfour", 2: texts[2], 3: texts[3]}


def test_repeated_passages_match_a_plain_search(spark):
    """Passages copied into the middle of lines, among short sentences that are alike by chance."""
    rng = random.Random(6)
    sentence = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n)).capitalize() + rng.choice(".!?")
    passage = [" ".join(sentence(9) for _ in range(4)) for _ in range(3)]
    texts = [None, "", "\n. ! \n"]
    for _ in range(80):
        parts = [sentence(rng.choice([1, 2, 3, 12])) for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.4:
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(passage))
        texts.append("".join(p + rng.choice([" ", "\n", "  "]) for p in parts))
    seen, want = set(), {}
    for i, text in enumerate(texts):
        kept, run, start = [], [], 0
        pieces = re.split(r"(\n|(?<=[.!?])[ \t]+)", text or "")
        for piece in ["".join(pieces[k : k + 2]) for k in range(0, len(pieces), 2)] + [None]:
            words = tuple((piece or "").lower().split())
            if piece is not None and (not words or words in seen):
                run.append(piece)
                continue
            # Blank pieces at either end of a run don't belong to it.
            full = [k for k, p in enumerate(run) if p.split()]
            if full and sum(len(p.split()) for p in run) >= 20:
                run = run[: full[0]] + run[full[-1] + 1 :]
            kept, run = kept + run + [piece or ""], []
            seen.add(words)
        want[i] = "".join(kept)
    out = unit_dedup.drop_repeated_units(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: r for r in out.collect()}
    assert {i: r["text"] for i, r in got.items()} == want
    assert sum(bool(r["removed"]) for r in got.values()) > 20
    for i, r in got.items():
        cut = "".join((texts[i] or "")[s["start"] : s["end"]] for s in r["removed"])
        assert len(r["text"]) + len(cut) == len(texts[i] or "")
    assert unit_dedup.drop_repeated_units(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_finds_all_items_above_the_threshold():
    rng = random.Random(2)
    words = [f"t{int(rng.paretovariate(0.8)) % 300}" for _ in range(9000)]
    items = [(i, " ".join(words[i * 30 : i * 30 + 30])) for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(50):
        terms = rng.sample(range(len(index.terms)), 60)
        scores = np.zeros(len(index.items))
        for t in terms:
            for item, weight in zip(index.postings[t].items, index.postings[t].weights):
                scores[item] += weight
        threshold = float(np.sort(scores)[-4]) - 1e-9
        assert {i for i, _ in index.search(terms, threshold)} == set(np.flatnonzero(scores >= threshold))


def test_leaks_are_found_anywhere(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    items = [(i, f"{text(20 + i)}. {text(3)}.") for i in range(8)]
    docs = [(i, f"{text(37 * i)} {items[i][1].upper()} {text(50)}") for i in range(8)]
    docs += [(8, text(300)), (9, None), (10, ""), (11, items[3][1].rpartition(". ")[0])]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items + [(99, None), (98, "")], "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(8)}


def test_several_indexes_find_the_same_as_one(spark):
    """Items of unlike length and rarity, copied in part, so that scores lie near the threshold."""
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(n))
    items = [(i, f"{text(10 + 5 * i)}. {text(4)}.") for i in range(24)]
    part = lambda t: " ".join(w for w in t.split() if rng.random() < 0.97)
    docs = [(i, f"{text(60)} {part(items[i % 24][1])} {text(30)}", "kept") for i in range(120)] + [(200, None, "kept")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    table = spark.createDataFrame(items, "item_id long, text string")
    rounded = lambda row: tuple(round(v, 9) for v in row)
    find = lambda size: sorted(map(rounded, decontamination.find_leaks(docs, table, 0.6, 0.5, size).collect()))
    one = find(8 << 20)
    assert len(one) > 30 and find(700) == one
    clean = decontamination.drop_contaminated(docs, table)
    leaking = {r["doc_id"] for r in decontamination.find_leaks(docs, table).collect()}
    assert {r["doc_id"] for r in clean.collect()} == {*range(120), 200} - leaking and clean.columns == docs.columns
    assert decontamination.drop_contaminated(docs, table.limit(0)).count() == 121
    assert decontamination.find_leaks(docs.limit(0), table).count() == 0


def filled(sizes, weights, ratio, cap):
    """Raise the water level in small steps of plain redistribution."""
    target, open_, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s]}, ratio * sum(sizes.values())
    while open_ and left > 1e-9:
        share = left / sum(weights[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            target[s] += share * weights[s]
            if target[s] > cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
        open_ = {s for s in open_ if target[s] < cap * sizes[s]}
    return target


def test_texts_without_words_keep_to_the_repeat_limit(spark):
    docs = [(0, "small", "w " * 5)] + [(i, "small", "") for i in range(1, 20)] + [(20, "z", "w " * 900)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    assert {r["copies"] for r in mixing.mix_sources(table).where("source = 'small'").collect()} == {2}


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_capped_targets(spark, seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "z", None, "empty"]
    docs = [(i, rng.choices(names[:5], (30, 1, 5, 9, 2))[0], "w " * rng.randint(0, 40)) for i in range(600)]
    docs += [(600, "empty", None)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mixing.mix_sources(table).collect()
    order = sorted((n for n in names if n is not None), key=lambda n: [ord(c) for c in n]) + [None]
    weights = {n: (3, 1, 2)[i % 3] for i, n in enumerate(order)}
    sizes = {n: sum(r["size"] for r in rows if r["source"] == n) for n in names}
    want = filled(sizes, weights, 1.5, 2.0)
    for n in names:
        own = [r for r in rows if r["source"] == n]
        assert all(abs(r["target"] - want[n]) < 1e-6 * (1 + want[n]) and 0 <= r["copies"] <= 2 for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - want[n]) <= 40
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(table).collect()), key=str)
    assert mixing.repeat_documents(table).count() == sum(r["copies"] for r in rows)
