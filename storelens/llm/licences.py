"""Licence notices in texts, found by their rarest words.

Every template, a short notice or just a name, keeps the places of its rarest words in
a small index.  Such a word in a text says where each template that has it would begin.
There the template's words are compared place by place, rare ones counting more, and its
mandatory phrases must stand within its reach.  Common words start no comparison, so
ordinary prose costs one look at each word.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import lower_ascii, read

# Letters, digits and everything beyond ASCII; the text is in lower case by then.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names that stand for a licence wherever they occur: (label, name).
NAMES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Openings of common notices: (label, words, mandatory phrases).
NOTICES = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction",
        ("free of charge", "without restriction"),
    ),
    (
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at "
        "http www apache org licenses license 2 0",
        ("in compliance with the license",),
    ),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        ("redistribute it and or modify it", "gnu general public license"),
    ),
    (
        "lgpl",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
        "general public license as published by the free software foundation",
        ("redistribute it and or modify it", "gnu lesser general public license"),
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "with or without modification"),
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee",),
    ),
    (
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license",),
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
    ("cc-by", "licensed under cc by 4 0", ("cc by 4 0",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
)


# Share of a notice's weight that must be in place; a name must be there whole.
NOTICE_SHARE = 0.5
NAME_SHARE = 0.999


@dataclass(frozen=True)
class Template:
    """A licence text to look for, with the share of it that must be found in place."""

    label: str
    words: tuple[str, ...]
    phrases: tuple[str, ...]
    least: float


def templates(names=NAMES, notices=NOTICES) -> list[Template]:
    return [Template(label, tuple(name.split()), (name,), NAME_SHARE) for label, name in names] + [
        Template(label, tuple(text.split()), tuple(phrases), NOTICE_SHARE) for label, text, phrases in notices
    ]


def rarity(known: list[Template]) -> dict[str, float]:
    """Inverse document frequency of each word over the templates."""
    spread = Counter(word for t in known for word in set(t.words))
    return {word: math.log(1 + len(known) / n) for word, n in spread.items()}


def rare_places(known: list[Template], anchors: int) -> dict[str, list[tuple[int, int]]]:
    """The index: (template, place in it) of each template's ``anchors`` rarest words."""
    weight, postings = rarity(known), {}
    for number, t in enumerate(known):
        for word in sorted(set(t.words), key=lambda w: (-weight[w], w))[:anchors]:
            postings.setdefault(word, []).extend((number, at) for at, w in enumerate(t.words) if w == word)
    return postings


def _struct(**fields) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _starts(words: Column, known: list[Template], anchors: int) -> Column:
    """Where templates would begin, going by the text's rare words, as numbers without repeats.

    A number stands for start and template: start * len(known) + template."""
    index = rare_places(known, anchors)
    begins = {
        word: F.array(*(F.lit(template - at * len(known)) for template, at in places)) for word, places in index.items()
    }
    by_word = F.create_map(*(c for word, shifts in begins.items() for c in (F.lit(word), shifts)))
    places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*index), i.cast("long"))))
    found = F.transform(
        places, lambda i: F.transform(by_word[F.get(words, i)], lambda shift: i * len(known) + shift)
    )
    return F.array_distinct(F.flatten(found))


def _compared(words: Column, template: Column, start: Column) -> Column:
    """A template compared with the words from ``start`` on; ``share`` is NULL if it isn't there."""
    own, weights = template["words"], template["weights"]
    in_place = F.transform(own, lambda w, at: F.when(F.get(words, start + at) == w, F.get(weights, at)).otherwise(0.0))
    share = F.aggregate(in_place, F.lit(0.0), lambda total, weight: total + weight)
    reach = F.slice(words, F.greatest(start, F.lit(0)) + 1, 2 * F.size(own))
    around = F.concat(F.lit(" "), F.array_join(reach, " "), F.lit(" "))
    has_phrases = F.forall(template["phrases"], lambda p: F.contains(around, F.concat(F.lit(" "), p, F.lit(" "))))
    return _struct(
        label=template["label"],
        is_name=template["least"] == NAME_SHARE,
        start=start,
        share=F.when((share >= template["least"]) & has_phrases, F.least(share, F.lit(1.0))),
    )


def _literal(known: list[Template]) -> Column:
    """The templates as one constant array."""
    weight = rarity(known)
    total = [sum(weight[w] for w in t.words) for t in known]
    return F.array(
        *(
            _struct(
                label=F.lit(t.label),
                words=F.lit(list(t.words)),
                weights=F.lit([weight[w] / all_ for w in t.words]),
                phrases=F.lit(list(t.phrases)),
                least=F.lit(t.least),
            )
            for t, all_ in zip(known, total)
        )
    )


def find_licences(docs: DataFrame, known: list[Template] | None = None, anchors: int = 3) -> DataFrame:
    """doc_id, n_words and ``found`` for every row of ``docs`` (doc_id, text).

    ``found`` lists label, is_name, start (in words, from 0; below 0 if a notice lacks its
    beginning) and share for each place where a template stands.  Templates are looked up
    by their ``anchors`` rarest words.  NULL texts count as empty and give an empty list;
    repeated rows are kept; other columns are left out.
    """
    known = known or templates()
    text = lower_ascii(F.coalesce("text", F.lit("")))
    words = F.filter(F.split(text, _BETWEEN_WORDS), lambda w: w != "")
    split = docs.select("doc_id", words.alias("words"))
    looked_up = split.select("doc_id", "words", _starts(F.col("words"), known, anchors).alias("starts"))

    def compare(number: Column) -> Column:
        template = F.pmod(number, F.lit(len(known)))
        start = ((number - template) / len(known)).cast("int")
        return _compared(F.col("words"), F.get(_literal(known), template.cast("int")), start)

    places = F.filter(F.transform("starts", compare), lambda p: p["share"].isNotNull())
    return looked_up.select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("found"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    found = find_licences(read(spark, data_dir, "documents")).withColumn("names", F.filter("found", lambda p: p["is_name"]))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    starts = F.col("names")["start"].cast("array<long>")
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("names").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0)).alias("score"),
    )
