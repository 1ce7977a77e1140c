"""The corpus pipeline from end to end, on documents made up for the test."""

import random

import corpus_pipeline


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    prose = lambda n=120: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    item = f"{prose(25)} {prose(6)}"
    texts = [prose() for _ in range(60)]
    texts += [texts[0], f"{prose()} {item} {prose()}", f"{prose()} Write to ann@mail.example. {prose()}", "spam " * 200, "", None]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left = corpus_pipeline.run(spark, str(tmp_path))
    got = {r["doc_id"]: r["text"] for r in left.collect()}
    copy, leak, private = 60, 61, 62
    assert left.columns == docs.columns
    assert not {leak, 63, 64, 65} & got.keys() and len({0, copy} & got.keys()) <= 1
    assert len(got) > 40 and all(text == texts[i] for i, text in got.items() if i != private)
    assert "ann@mail.example" not in got.get(private, "")
