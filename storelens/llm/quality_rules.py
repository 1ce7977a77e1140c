"""Quality rules as weak supervision.

Each rule votes that a text is good, votes that it is bad, or abstains.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how each rule votes on good and on bad texts, and so the probability that a
text with a given pattern is good.  One failed rule no longer rejects a text;
the accuracy of the rules that speak decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.texts import free_name, read, staged

SYMBOLS = "#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct",
    "n_upper",
    "n_marks",
)
_SPACE = " \t\n\x0b\x0c\r"
_COUNTS_TYPE = T.StructType([T.StructField(n, T.LongType()) for n in COUNTS])


def _repeated_words(words: list[str]) -> int:
    """Words covered by three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for i, w in enumerate(windows):
        j = first.setdefault(w, i)
        if j != i:
            covered[j : j + 3] = 1
            covered[i : i + 3] = 1
    return int(covered.sum())


def _duplicate_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(_SPACE)]
    return len(lines) - len(set(lines))


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts that the rules read, in the order of ``COUNTS``."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, SYMBOLS)),
        _duplicate_lines(text),
        _repeated_words(words),
        sum(1 for line in text.split("\n") if line.strip(_SPACE)),
        len(set(words)),
        sum(map(bytes.isupper, words)),
        text.count("!") + text.count("?"),
    )


@F.pandas_udf(_COUNTS_TYPE)
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)


def _vote(value: Column, bad: Column, good: Column) -> Column:
    """1 for good, 2 for bad, 0 for no opinion; without words a rule abstains."""
    return F.when(value.isNull(), 0).when(bad, 2).when(good, 1).otherwise(0)


def rule_votes(counts: Column) -> dict[str, Column]:
    """The vote of each rule, from a column of ``COUNTS``."""
    words = F.when(counts["n_words"] > 0, counts["n_words"])
    symbols = counts["n_symbols"] / words
    repeated = counts["n_repeat_words"] / words
    same_lines = counts["n_dup_lines"] / F.when(counts["n_lines"] > 0, counts["n_lines"])
    variety = counts["n_distinct"] / words
    upper = counts["n_upper"] / words
    marks = counts["n_marks"] / words
    length = counts["word_chars"] / words
    plain = (symbols < 0.02) & (upper < 0.1) & (marks < 0.1)
    never = F.lit(False)
    return {
        "symbols": _vote(symbols, symbols > 0.1, never),
        "repetition": _vote(repeated, repeated > 0.3, never),
        "same_lines": _vote(same_lines, same_lines > 0.5, never),
        "variety": _vote(variety, variety < 0.1, never),
        "capitals": _vote(upper, upper > 0.3, never),
        "marks": _vote(marks, marks > 0.5, never),
        "word_length": _vote(length, (length < 3) | (length > 10), plain & (length > 4) & (length < 7)),
        "prose": _vote(words, words < 10, plain & (repeated < 0.1) & (counts["n_words"] >= 50)),
    }


def estimate_quality(
    votes: np.ndarray, weights: np.ndarray, good_share: float = 0.5, tolerance: float = 1e-9
) -> np.ndarray:
    """Probability of being good for each vote pattern.

    ``votes`` has a row for each pattern and a column for each rule (0 abstains,
    1 good, 2 bad); ``weights`` says how many texts have the pattern.  A rule
    that speaks is right with its own accuracy; silence says nothing, so a text
    without votes gets ``good_share``.  That share is given and not estimated:
    a rule which nobody confirms would otherwise lose to the more common class.
    Each step raises the likelihood, so the loop ends when no accuracy moves by
    more than ``tolerance``.
    """
    if not len(votes):
        return np.zeros(0)
    good, bad = votes == 1, votes == 2
    spoken = weights @ (good | bad)
    accuracy = np.full(votes.shape[1], 0.9)
    while True:
        odds = np.log(accuracy / (1 - accuracy))
        quality = 1 / (1 + np.exp(-(np.log(good_share / (1 - good_share)) + (good.astype(float) - bad) @ odds)))
        right = weights @ (good * quality[:, None] + bad * (1 - quality)[:, None])
        new = (right + 9) / (spoken + 10)  # nine right votes in ten is the prior
        if np.abs(new - accuracy).max() <= tolerance:
            return quality
        accuracy = new


def _pattern(counts: Column) -> Column:
    return F.concat(*(v.cast("string") for v in rule_votes(counts).values()))


def pattern_quality(patterns: DataFrame) -> DataFrame:
    """pattern and its probability of being good, from one pattern per text.

    Eight rules with three votes give 6,561 patterns at most, whatever the
    number of texts; only their counts reach the driver.
    """
    counted = patterns.groupBy("pattern").count().orderBy("pattern").collect()
    votes = np.array([[int(v) for v in r["pattern"]] for r in counted])
    quality = estimate_quality(votes, np.array([r["count"] for r in counted], dtype=float))
    rows = [(r["pattern"], float(p)) for r, p in zip(counted, quality)]
    return patterns.sparkSession.createDataFrame(rows, "pattern string, quality double")


def hard_failure(counts: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept and good_probability.

    A NULL or empty text has only zero counts and is not kept.  Repeated rows
    are scored each on their own and get the same result.
    """
    counted = staged(docs.select("doc_id", text_counts("text").alias("c")), "quality_counts")
    counted = counted.withColumn("pattern", _pattern(F.col("c")))
    quality = pattern_quality(counted.select("pattern"))
    failed = hard_failure(F.col("c"))
    return counted.join(quality, "pattern").select(
        "doc_id",
        *(F.col("c")[n].alias(n) for n in COUNTS),
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= threshold)).alias("kept"),
        F.col("quality").alias("good_probability"),
    )


def keep_good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that ``score_quality`` keeps, with all their columns."""
    counts = free_name(docs, "counts")
    patterns = staged(docs.select(text_counts("text").alias("c")).select(_pattern(F.col("c")).alias("pattern")), "quality_patterns")
    good = pattern_quality(patterns).where(F.col("quality") >= threshold)
    good = [r["pattern"] for r in good.collect()]
    counted = docs.withColumn(counts, text_counts("text"))
    return counted.where(~hard_failure(F.col(counts)) & _pattern(F.col(counts)).isin(good)).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts behind it."""
    scored = score_quality(read(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return scored.select(*first, "good_probability")
