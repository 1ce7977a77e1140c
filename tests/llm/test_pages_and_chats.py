"""Article extraction and chat formatting on made-up pages and conversations."""

import time

import pytest

from storelens.llm.chat_format import format_conversations, turn_ranges
from storelens.llm.html_extraction import extract_articles, extract_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="ad">Buy this, now. It is good, cheap, and more.</div>
<div class="content"><h1>Head &amp; line</h1><p>One,  two.<br>Three &eacute;.<p>An <b>open</b> paragraph, with text.</div>
<div id="comments"><p>A very long comment, longer than the article, with marks. And more, and more, and more.</p></div>
<form>Search</form><footer>&copy; Site</footer>"""


def test_article_without_its_surroundings():
    assert extract_text(PAGE) == "Head & line\nOne, two. Three é.\nAn open paragraph, with text."


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize(
    "body",
    [
        "<div>{long}</div>",
        "<section>{long}</section><p>The end.</p>",
        "<ul>{items}</ul><p>The end.</p>",
        "<blockquote>{long}</blockquote><p>The end.</p>",
    ],
)
def test_headline_and_lead_stay_with_the_longest_part(around, body):
    lines = [f"Part {i} has many words, some marks, and a long line of text. " * 5 for i in range(10)]
    body = body.format(long="".join(f"<p>{x}</p>" for x in lines), items="".join(f"<li>{x}</li>" for x in lines))
    menu = "<nav><ul><li><a href=/>Start page of the site</a></li></ul></nav>"
    page = f"<html><body>{menu}<{around}><h1>A headline</h1><p>A short lead.</p>{body}</{around}></body></html>"
    end = ["The end."] if "end" in body else []
    assert extract_text(page).split("\n") == ["A headline", "A short lead.", *(x.strip() for x in lines), *end]


def test_headline_beside_the_article_element():
    text = "<p>Some words, and more of them.</p>" * 5
    page = f"<body><h2>Site</h2><main><h1>Headline</h1><article>{text}</article><div><a href='/'>Next page</a></div></main>"
    assert extract_text(page).split("\n") == ["Headline"] + ["Some words, and more of them."] * 5


@pytest.mark.parametrize("wrap", ["<div class='content-sidebar-wrap'><main>{}</main></div>", "<div class='site no-sidebar'>{}</div>", "<form id=f class='ad-free'>{}</form>"])
def test_wrappers_named_after_their_surroundings_keep_the_article(wrap):
    text = "<p>Some words, and more of them.</p>" * 9
    card = "<article class='card'><h2>Next story</h2><p>A teaser, for another page.</p></article>"
    side = "<div class='sidebar'><p>About the site, in a few words.</p></div>"
    page = wrap.format(f"<article><h1>Headline</h1>{text}</article>{card}{side}")
    assert extract_text(f"<body>{page}</body>").split("\n") == ["Headline"] + ["Some words, and more of them."] * 9


def test_deep_nesting_takes_linear_time():
    start = time.time()
    assert extract_text("<div>" * 100_000 + "<p>Some words, and more.</p>" + "</ul>" * 1000) == "Some words, and more."
    assert extract_text("<ul><li>" * 50_000 + "Some words, and more.") == "Some words, and more."
    assert time.time() - start < 20


def test_odd_pages(spark):
    assert [extract_text(x) for x in (None, "", "<p></p>", "plain", "<!-- open")] == ["", "", "", "plain", ""]
    assert extract_text("<article>" + "<p>Er." * 20000).count("\n") == 19999
    pages = spark.createDataFrame([(1, "u", None, "x")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_articles(pages).collect()] == [(1, "u", "", 0)]


def test_snapshots_of_longer_conversations_go(spark):
    # These chat turns are made up for the test.
    long = [("user", "hi"), ("assistant", "hello"), ("user", "why?"), ("assistant", None)]
    logs = {1: long[:2], 2: long, 3: long[:3], 4: long, 5: [("user", "hi"), ("assistant", "no")], None: [("user", "alone")]}
    rows = [(c, i * 700, r, t) for c, turns in logs.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    out = format_conversations(table).orderBy("conv_id", "part").collect()
    assert {(r["conv_id"], r["n_turns"], r["n_copies"]) for r in out} == {(2, 4, 2), (5, 2, 1), (None, 1, 1)}
    text = "".join(r["text"] for r in out if r["conv_id"] == 2)
    assert text == "".join(f"<|{r}|>\n{t or ''}<|end|>\n" for r, t in long)
    assert format_conversations(table.limit(0)).count() == 0


def test_many_rows_without_conversation_and_with_few_turn_numbers(spark):
    # These chat turns are made up for the test.
    rows = [(None, (None, 0, 1)[i % 3], "user", f"{i:05}") for i in range(3000)] + [(1, 0, "user", "hi")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_conversations(table).where("conv_id IS NULL").orderBy("part").collect()
    assert [(r["part"], r["n_parts"], r["n_turns"], r["text"].count("<|end|>")) for r in out] == [
        (0, 3, 3000, 1024),
        (1, 3, 3000, 1024),
        (2, 3, 3000, 952),
    ]
    in_order = sorted(rows[:3000], key=lambda r: (-1 if r[1] is None else r[1], r[3]))
    assert "".join(r["text"] for r in out) == "".join(f"<|user|>\n{r[3]}<|end|>\n" for r in in_order)


def test_long_conversation_is_dealt_out_by_rows(spark):
    rows = spark.range(40000).selectExpr("CAST(NULL AS long) conv_id", "0L turn", "'user' role", "CAST(id AS string) text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = turn_ranges(rows).groupBy("range").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranges) > 4 and max(r["count"] for r in ranges) < 20000
