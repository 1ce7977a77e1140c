"""Substring deduplication by sentences, lines or paragraphs.

Each unit of a text is normalised and hashed.  Digests are grouped over the whole
corpus and the earliest occurrence is found; the others are repeats.  Short units are
alike by chance, so repeats are cut only where a run of them, one after the other, has
enough words to be a passage.  The offsets of what was cut refer to the original text.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import read, row_key, staged

_UNITS = "array<struct<number:int,start:int,end:int,words:int,digest:long>>"
_SPANS = "array<struct<start:int,end:int>>"
SEPARATORS = {
    "sentence": re.compile(r"\n|(?<=[.!?])[ \t]+"),
    "line": re.compile("\n"),
    "paragraph": re.compile(r"\n(?:[ \t\r]*\n)+"),
}


def split_units(text: str | None, unit: str) -> list[tuple[int, int, int, int, int]]:
    """number, start, end, word count and digest of each unit that has a word.

    ``end`` takes in the separator after the unit.  Units are equal if their
    lower-cased words are."""
    units, start = [], 0
    text = text or ""
    for end in [m.end() for m in SEPARATORS[unit].finditer(text)] + [len(text)]:
        words = text[start:end].lower().split()
        if words:
            digest = xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass"))
            units.append((len(units), start, end, len(words), digest - (1 << 63)))
        start = end
    return units


def passages(repeats: list[dict], min_words: int) -> list[tuple[int, int]]:
    """start and end of each run of neighbouring repeats with ``min_words`` words or more."""
    found, run, words = [], [], 0
    for unit in [*repeats, None]:
        if run and (unit is None or unit["number"] != run[-1]["number"] + 1):
            if words >= min_words:
                found.append((run[0]["start"], run[-1]["end"]))
            run, words = [], 0
        if unit is not None:
            run.append(unit)
            words += unit["words"]
    return found


def drop_repeated_units(docs: DataFrame, unit: str = "sentence", min_words: int = 20) -> DataFrame:
    """One row per document: doc_id, text (what is left) and removed (start, end).

    The earliest occurrence is the one with the smallest doc_id (NULL last) and then the
    smallest offset.  Later ones go if they and the repeats right beside them have
    ``min_words`` words or more together.  Offsets are code points of the original text.
    Rows equal in id and text count as one document and get the same result.  A NULL
    text gives an empty one.
    """

    @F.pandas_udf(_UNITS)
    def units_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_units(t, unit))

    @F.pandas_udf(_SPANS)
    def cut(repeats: pd.Series) -> pd.Series:
        return repeats.map(lambda r: passages(r, min_words))

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, removed):
            pieces, at = [], 0
            for span in spans:
                pieces.append(text[at : span["start"]])
                at = span["end"]
            out.append("".join(pieces) + (text or "")[at:])
        return pd.Series(out, dtype=object)

    own = docs.select("doc_id", "text", row_key().alias("row_key"))
    units = staged(own.select("doc_id", "row_key", F.inline(units_of("text"))), "text_units")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "number")
    # The word count is part of the digest, which makes chance matches rarer still.
    same = ["digest", "words"]
    first = staged(
        units.groupBy(*same).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").drop("last"),
        "unit_firsts",
    )
    repeats = (
        units.join(first, same)
        .where(place != F.col("first"))
        .groupBy("doc_id", "row_key")
        .agg(F.array_sort(F.collect_set(F.struct("number", "start", "end", "words"))).alias("repeats"))
    )
    removed = repeats.select("doc_id", "row_key", cut("repeats").alias("removed")).where(F.size("removed") > 0)
    this_row = F.col("o.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("o.row_key") == F.col("r.row_key"))
    joined = own.alias("o").join(removed.alias("r"), this_row, "left").select(
        "o.doc_id", "o.text", F.coalesce("r.removed", F.array().cast(_SPANS)).alias("removed")
    )
    return joined.select("doc_id", F.when(F.size("removed") > 0, without("text", "removed")).otherwise(F.coalesce("text", F.lit(""))).alias("text"), "removed")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier document, or an earlier part of the same, already has."""
    return drop_repeated_units(read(spark, data_dir, "documents"))
