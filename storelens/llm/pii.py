"""Finding personal data: strict patterns, and boosted trees over loose candidates.

Strict patterns find well-formed e-mail addresses, IPv4 addresses, payment cards
and international phone numbers.  Loose generators then propose further spans,
which may overlap: local phone numbers, numbers that run into each other, and
disguised e-mail addresses.  Gradient-boosted trees score each candidate by its
format and by the words before it, and a threshold for each kind, set on
held-out examples, selects what is added.

Everything runs as column expressions inside the scan of the texts: the trained
trees become CASE expressions, so no candidate is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import free_name, read

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look-behind keep these linear on long runs. The
# leftmost match always starts where a run starts or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
SMALL_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE_PHONE = r"(?<![0-9A-Za-z])(?:\+?[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z])"
LOOSE_CARD = r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}(?![0-9A-Za-z])"
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[0-9]{1,4}(?:[\x20./:-][0-9]{1,6}){1,5}(?![0-9A-Za-z])"
LOOSE_EMAIL = (
    r"(?i)[a-z0-9._%+-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[a-z0-9-]{1,63}"
    r"(?:\x20?(?:\.|[\[(]\x20?dot\x20?[\])])\x20?[a-z0-9-]{2,63})++"
)
_SPAN = "array<struct<start:int,end:int,value:string>>"
_BEFORE = 30


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: start and end in code points, and value."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()), start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid check digit."""
    return F.call_function("luhn_check", _digits(value))


def strict_spans(text: Column) -> dict[str, Column]:
    """The well-formed spans of each kind; NULL and texts without a hint give none."""
    none = F.array().cast(_SPAN)
    with_digit, with_at = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    length = lambda s: F.length(_digits(s["value"]))
    return {
        "email": F.when(with_at, matches(text, EMAIL)).otherwise(none),
        "ip": F.when(with_digit, F.filter(matches(text, IP), lambda s: s["value"].rlike(SMALL_PARTS))).otherwise(none),
        "card": F.when(
            with_digit, F.filter(matches(text, CARD), lambda s: F.when(length(s).between(13, 19), passes_luhn(s["value"])).otherwise(False))
        ).otherwise(none),
        "phone": F.when(
            F.contains(text, F.lit("+")), F.filter(matches(text, PHONE), lambda s: length(s).between(9, 15))
        ).otherwise(none),
    }


def _count(value: Column, characters: str) -> Column:
    return F.length(value) - F.length(F.translate(value, characters, ""))


def features(kind: Column, value: Column, before: Column) -> list[Column]:
    """What the trees see of a candidate: its kind, its format and the words before it."""
    before = F.lower(before)
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: F.length(g) > 0)
    says = lambda words: before.rlike(rf"\b(?:{words})\b").cast("double")
    return [
        (kind == "email").cast("double"),
        (kind == "card").cast("double"),
        F.length(_digits(value)).cast("double"),
        F.size(groups).cast("double"),
        F.coalesce(F.length(F.try_element_at(groups, F.lit(-1))), F.lit(0)).cast("double"),
        F.coalesce(F.length(F.try_element_at(groups, F.lit(1))), F.lit(0)).cast("double"),
        _count(value, "+(").cast("double"),
        _count(value, "/:").cast("double"),
        _count(value, ".").cast("double"),
        passes_luhn(value).cast("double"),
        says("tel|telephone|phone|call|fax|mobile|cell|text|whatsapp"),
        says("card|visa|mastercard|amex|credit|debit"),
        says("order|invoice|version|date|isbn|page|pages|id|ref|no|total|serial|born"),
        value.rlike(rf"(?i)(?:\.|\bdot\b\W*)(?:{HOST_ENDINGS})$").cast("double"),
    ]


#: Endings that make a dotted word look like a host: common top-level domains.
HOST_ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|ca|us|example"


def _formats() -> list[tuple[str, str, str, bool | None]]:
    """Made-up formats (9 stands for a random digit), the words before them, and whether they are personal.

    None means that the check digit decides; every other such number gets a valid one."""
    phones = [f"{start}999{a}999{b}9999" for start in ("", "9-", "+9 ", "+99 ") for a, b in ("--", "..", "  ", " -")]
    phones += [f"{start}(999){a}999{b}9999" for start in ("", "9 ", "+9 ") for a, b in (" -", "--", "  ", " .")]
    phones += ["(999)999-9999", "99 99 99 99 99", "99.99.99.99.99", "9999 999 9999"]
    numbers = [
        ("9999999999", ""), ("9999999999", "order"), ("99999999999", ""), ("99999999999", "total"), ("999999999999", "id"),
        ("9999-99-99", ""), ("9999-99-99", "date"), ("99/99/9999", ""), ("99/99/99", "born"), ("99.99.9999", "date"),
        ("99.99.9999", ""), ("99-99-9999", ""), ("99:99:99", ""), ("99:99", ""), ("9999-9999", "pages"), ("999-999", "pages"),
        ("9.9.99", "version"), ("99.9.9999", "version"), ("9.99.999", ""), ("99.99", ""), ("999 999", ""), ("9 999 999", ""),
        ("99 999 999", "total"), ("999-9-99-999999-9", "isbn"), ("999-99-999-9999-9", "isbn"), ("9-999-99999-9", "isbn"),
        *((s.join(["999"] * n), "") for s in ".- " for n in (2, 3, 4)), ("99.999.999.999", ""), ("9,999,999,999", "total"),
        ("99.999.99.99", ""), ("99.9.99.999", ""), ("9999-99-99 99:99", ""), ("99/9999", ""),
    ]
    cards = [(f"9999{s}9999{s}9999{s}9999", before) for s in ("", " ", "-", ".") for before in ("", "card", "order")]
    mails = [
        f"{name}{at}{host}" for name in ("name99", "first.last", "a_b") for at in (" [at] ", "(at)", " (at) ")
        for host in ("host99.org", "host [dot] com", "mail.host-9.de", "uni (dot) edu")
    ]
    words = [
        f"{word}{at}{place}" for word in ("look", "meet", "file99", "arrive") for at in (" [at] ", "(at)", " (at) ")
        for place in ("page.two", "station.north", "path.txt", "noon. then", "home.we")
    ]
    return (
        [("phone", f, before, True) for f in phones for before in ("", "call")]
        + [("phone", "9999999999", word, True) for word in ("phone", "tel", "call")]
        + [("phone", f, before, False) for f, before in numbers]
        + [("card", f, before, None) for f, before in cards]
        + [("email", f, "", True) for f in mails]
        + [("email", f, "", False) for f in words]
    )


def example_table(spark: SparkSession, copies: int = 20, seed: int = 42) -> DataFrame:
    """Labelled candidates (kind, value, before, fold, label): ``copies`` fillings of each format.

    All fillings of a format are in one of five folds, whatever stands before it."""
    formats = spark.createDataFrame(_formats(), "kind string, format string, before string, personal boolean").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), "format"), F.lit(5))
    )
    digit = lambda c, i: F.when(
        c == "9", F.pmod(F.xxhash64(F.lit(seed), "format", "before", "copy", i), F.lit(10)).cast("string")
    ).otherwise(c)
    filled = formats.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn(
        "value", F.array_join(F.transform(F.split("format", ""), digit), "")
    )
    stem = F.expr("left(value, length(value) - 1)")
    valid = F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: passes_luhn(F.concat(stem, d)))
    checked = F.col("personal").isNull() & (F.col("copy") % 2 == 0)
    filled = filled.withColumn("value", F.when(checked, F.concat(stem, valid[0])).otherwise(F.col("value")))
    label = F.coalesce(F.col("personal"), passes_luhn(F.col("value"))).cast("double")
    return filled.select("kind", "value", "before", "fold", label.alias("label"))


def _tree_expression(node, inputs: Column) -> Column:
    """A trained tree as nested CASE expressions over the feature array."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        inputs[split.featureIndex()] <= F.lit(float(split.threshold())), _tree_expression(node.leftChild(), inputs)
    ).otherwise(_tree_expression(node.rightChild(), inputs))


def score_expression(model: GBTClassificationModel, inputs: Column) -> Column:
    """The model's probability of the positive class, as a column expression."""
    trees = [
        _tree_expression(tree._call_java("rootNode"), inputs) * F.lit(float(weight))
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    return 1 / (1 + F.exp(-2 * reduce(lambda a, b: a + b, trees)))


def train(spark: SparkSession, precision: float = 0.98) -> tuple[GBTClassificationModel, dict[str, float]]:
    """The boosted trees, and the lowest threshold of each kind that reaches ``precision``
    on the fifth of the formats which the trees have not seen."""
    named = example_table(spark).select(
        "kind", "fold", "label", *(c.alias(f"x{i}") for i, c in enumerate(features(F.col("kind"), F.col("value"), F.col("before"))))
    )
    columns = [c for c in named.columns if c.startswith("x")]
    table = VectorAssembler(inputCols=columns, outputCol="features").transform(named).coalesce(1).cache()
    model = GBTClassifier(maxIter=20, maxDepth=4, seed=42, cacheNodeIds=False).fit(table.where("fold <> 0"))
    held_out = table.where("fold = 0").select("kind", "label", F.array(*columns).alias("x"))
    scored = held_out.select("kind", "label", score_expression(model, F.col("x")).alias("score")).collect()
    table.unpersist()
    thresholds = {}
    for kind in KINDS:
        own = [(r["score"], r["label"]) for r in scored if r["kind"] == kind]
        labels_from = {score: [y for s, y in own if s >= score] for score, _ in own if score >= 0.5}
        good = [score for score, labels in labels_from.items() if sum(labels) >= precision * len(labels)]
        # Half way down to the next score, as other formats rarely hit the same scores exactly.
        lowest = min(good, default=1.1)
        thresholds[kind] = (lowest + max((s for s, _ in own if s < lowest), default=0.5)) / 2 if good else lowest
    return model, thresholds


def _candidates(text: Column) -> Column:
    """Loose spans with the words before them; they may overlap."""
    shape = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"

    def found(kind: str, pattern: str) -> Column:
        return F.transform(
            matches(text, pattern),
            lambda s: F.struct(
                F.lit(kind).alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                s["value"].alias("value"),
                F.substring(
                    text, F.greatest(s["start"] - _BEFORE, F.lit(0)) + 1, F.least(s["start"], F.lit(_BEFORE))
                ).alias("before"),
            ),
        )

    numbers = F.concat(found("card", LOOSE_CARD), found("phone", LOOSE_PHONE), found("phone", LOOSE_NUMBER))
    return F.concat(
        F.when(text.rlike("[0-9]{2}"), numbers).otherwise(F.array().cast(shape)),
        F.when(text.rlike(r"(?i)[\[(]\x20?at\x20?[\])]"), found("email", LOOSE_EMAIL)).otherwise(F.array().cast(shape)),
    )


_PLAIN = "array<struct<kind:int,start:int,end:int>>"


def _plain(kind: str, spans: Column) -> Column:
    return F.transform(
        spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )


def _apart(spans: Column, others: Column) -> Column:
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with two more columns, ``strict`` and ``spans``: arrays of (kind, start, end).

    ``kind`` is a place in ``KINDS``; offsets are code points, the end exclusive.
    ``spans`` holds all strict spans and the added ones, by kind and start.  An
    added span never overlaps a strict one or another added one; of two that do,
    the more probable stays.  A NULL or empty text has no spans.  Columns of
    ``docs`` with these names are replaced.
    """
    model, thresholds = train(docs.sparkSession)
    base = docs.drop("strict", "spans")
    text, strict, loose = F.col("text"), free_name(base, "strict_spans"), free_name(base, "loose_spans")
    found = base.withColumn(strict, F.concat(*(_plain(k, s) for k, s in strict_spans(text).items()))).withColumn(
        loose, _apart(_candidates(text), F.col(strict))
    )

    def scored(c: Column) -> Column:
        inputs = F.array(*features(c["kind"], c["value"], c["before"]))
        # A one-element transform names the feature array, so that it is built once.
        score = F.element_at(F.transform(F.array(inputs), lambda x: score_expression(model, x)), 1)
        return F.struct((-score).alias("rank"), c["kind"].alias("name"), c["start"].alias("start"), c["end"].alias("end"))

    passes = lambda c: reduce(
        lambda a, b: a | b, ((c["name"] == k) & (-c["rank"] >= thresholds[k]) for k in ("email", "card", "phone"))
    )
    ranked = F.array_sort(F.filter(F.transform(F.col(loose), scored), passes))
    best_first = F.aggregate(
        ranked,
        F.array().cast(_PLAIN),
        lambda kept, c: F.when(
            F.exists(kept, lambda o: (c["start"] < o["end"]) & (o["start"] < c["end"])), kept
        ).otherwise(
            F.concat(
                kept,
                F.array(
                    F.struct(
                        (F.array_position(F.array(*map(F.lit, KINDS)), c["name"]) - 1).cast("int").alias("kind"),
                        c["start"].alias("start"),
                        c["end"].alias("end"),
                    )
                ),
            )
        ),
    )
    none = F.array().cast(_PLAIN)
    added = F.when(F.size(loose) > 0, best_first).otherwise(none)
    return found.select(
        *base.columns,
        F.coalesce(F.col(strict), none).alias("strict"),
        F.coalesce(F.array_sort(F.concat(F.col(strict), added)), none).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named for the first.  The columns stay as they are."""
    spans = free_name(docs, "found")
    found = find_personal_data(docs.drop("strict", "spans")).withColumnRenamed("spans", spans)
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    text = F.col("text")
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.element_at(names, s["kind"] + 1)).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], gap, mark).alias("out"))

    cleaned = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    cleaned = F.when(F.size(spans) > 0, cleaned).otherwise(text)
    kept = [cleaned.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return found.select(*kept)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(F.col("strict")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
