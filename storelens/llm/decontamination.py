"""Benchmark decontamination with a BM25 index of the test items.

The test items are indexed once, and every passage of the training texts is a
query against them.  A block-max WAND search returns all items above a threshold
and skips those that cannot reach it.  For each hit, the words of the question
and of the answer must then also stand in the passage in their order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.texts import read, staged

K1, B = 1.2, 0.75
POSTING_BLOCK = 64
SHINGLE = 5
#: Text of the items that one index holds; more items make more indexes, searched in turn.
INDEX_BYTES = 8 << 20

_TO_SPACE = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_LEAK = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("question_overlap", T.DoubleType()),
        T.StructField("answer_overlap", T.DoubleType()),
        T.StructField("first_word", T.LongType()),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation parts them."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_TO_SPACE).split()


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """Question and answer of a test item: the last sentence is the answer.

    An item of one sentence is split before its last quarter."""
    sentences = [w for w in map(words_of, re.split(r"(?<=[.!?])\s+", text)) if w]
    if len(sentences) > 1:
        return [w for s in sentences[:-1] for w in s], sentences[-1]
    words = sentences[0] if sentences else []
    cut = len(words) - len(words) // 4
    return words[:cut], words[cut:]


def runs(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words, in order."""
    return list(zip(*(words[i:] for i in range(size))))


def item_runs(question: list[bytes], answer: list[bytes]) -> tuple[int, set, set]:
    """Run length, the runs inside the question, and the runs that reach into the answer.

    Runs have five words, or all words of a shorter item."""
    words = question + answer
    size = min(SHINGLE, len(words))
    found = runs(words, size)
    inside = max(0, len(question) - size + 1)
    return size, set(found[:inside]), set(found[inside:])


@dataclass(frozen=True)
class ItemStatistics:
    """What the weights depend on, over all test items: how many there are, their mean and
    longest length in words, and in how many of them a word occurs."""

    items: int
    mean: float
    longest: int
    spread: dict[bytes, int]

    @classmethod
    def of(cls, bags: list[list[bytes]]) -> ItemStatistics:
        lengths = [len(bag) for bag in bags if bag]
        spread = Counter(word for bag in bags for word in set(bag))
        return cls(len(lengths), sum(lengths) / max(1, len(lengths)), max(lengths, default=1), spread)


@dataclass
class _Postings:
    items: list[int]
    weights: list[float]
    most: float
    block_most: list[float]


class ItemIndex:
    """An inverted index whose weights are shares of an item's own BM25 score.

    A passage that holds all words of an item scores 1 for it, so one threshold
    suits items of any length.  If several indexes share the items, ``statistics`` over
    all of them give each item the same weights in any index.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: ItemStatistics | None = None):
        parts = [(i, *split_item(t or "")) for i, t in items]
        self.items = [(i, q, a) for i, q, a in parts if q or a]
        bags = [q + a for _, q, a in self.items]
        every = statistics or ItemStatistics.of(bags)
        self.passage, mean = every.longest, every.mean
        found: dict[bytes, list[tuple[int, int]]] = {}
        for n, bag in enumerate(bags):
            for word in sorted(set(bag)):
                found.setdefault(word, []).append((n, bag.count(word)))
        own = np.zeros(len(bags))
        raw = {}
        for word, hits in found.items():
            rarity = math.log(1 + (every.items - every.spread[word] + 0.5) / (every.spread[word] + 0.5))
            raw[word] = [
                (n, rarity * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(bags[n]) / mean))) for n, tf in hits
            ]
            for n, weight in raw[word]:
                own[n] += weight
        self.terms = {word: k for k, word in enumerate(raw)}
        self.postings = []
        for hits in raw.values():
            weights = [w / own[n] for n, w in hits]
            blocks = [max(weights[i : i + POSTING_BLOCK]) for i in range(0, len(weights), POSTING_BLOCK)]
            self.postings.append(_Postings([n for n, _ in hits], weights, max(weights), blocks))
        self._by_threshold: dict[float, tuple] = {}
        self.runs = [item_runs(q, a) for _, q, a in self.items]

    def _lists_to_open(self, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The postings that a passage has to meet, and how much of them for each item.

        The most frequent words of an item may add up to half of the threshold.
        They are left out here, so the rest of the score must come from the others.
        """
        own: list[list[tuple[int, int, float]]] = [[] for _ in self.items]
        for term, postings in enumerate(self.postings):
            for item, weight in zip(postings.items, postings.weights):
                own[item].append((-len(postings.items), term, weight))
        opened, needed = [], np.full(len(own), threshold * (1 - 1e-9))
        for item, words in enumerate(own):
            spare = threshold / 2
            for _, term, weight in sorted(words):
                spare -= weight
                if spare > 0:
                    needed[item] -= weight
                else:
                    opened.append((term, item, weight))
        opened.sort()
        terms, items, weights = (np.array(x) for x in zip(*opened)) if opened else (np.zeros(0, np.int64),) * 3
        return np.searchsorted(terms, np.arange(len(self.postings) + 1)), items, weights, needed

    def search(self, terms: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """All items that score ``threshold`` or more for a passage with these terms."""
        lists = [self.postings[t] for t in terms]
        at = [0] * len(lists)
        live = list(range(len(lists)))
        while live:
            live.sort(key=lambda k: lists[k].items[at[k]])
            bound, pivot = 0.0, None
            for place, k in enumerate(live):
                bound += lists[k].most
                if bound >= threshold:
                    pivot = place
                    break
            if pivot is None:
                return
            item = lists[live[pivot]].items[at[live[pivot]]]
            while pivot + 1 < len(live) and lists[live[pivot + 1]].items[at[live[pivot + 1]]] == item:
                pivot += 1
            ahead = live[: pivot + 1]
            for k in ahead:
                postings = lists[k].items
                while at[k] < len(postings) and postings[at[k]] < item:
                    at[k] += 1
            ahead = [k for k in ahead if at[k] < len(lists[k].items)]
            here = [k for k in ahead if lists[k].items[at[k]] == item]
            if sum(lists[k].block_most[at[k] // POSTING_BLOCK] for k in here) >= threshold:
                score = sum(lists[k].weights[at[k]] for k in here)
                if score >= threshold:
                    yield item, score
            for k in here:
                at[k] += 1
            live = [k for k in live if at[k] < len(lists[k].items)]

    def passages(self, texts: list[list[bytes]], threshold: float) -> Iterator[tuple[int, int, list[int]]]:
        """Text number, first word and terms of the passages that might reach the threshold.

        Passages are two blocks of the longest item's length and overlap by one,
        so each item lies whole in some passage."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        blocks = lengths // self.passage + 1
        first = np.concatenate(([0], np.cumsum(blocks)))
        n_terms = len(self.terms)
        get, none = self.terms.get, n_terms
        terms = np.fromiter((get(w, none) for words in texts for w in words), np.int64, int(lengths.sum()))
        known = np.flatnonzero(terms != none)
        text = np.repeat(np.arange(len(texts)), lengths)[known]
        place = known - np.repeat(np.cumsum(lengths) - lengths, lengths)[known]
        keys = np.unique((first[text] + place // self.passage) * n_terms + terms[known])
        block, term = np.divmod(keys, max(1, n_terms))

        # Add up the opened postings for each passage and item.
        lists, items, weights, needed = self._opened(threshold)
        sizes = lists[term + 1] - lists[term]
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        posting = np.repeat(lists[term], sizes) + inside
        at = np.repeat(block, sizes)
        starts_text = np.zeros(int(first[-1]) + 1, bool)
        starts_text[first] = True
        also = ~starts_text[at]  # a block is also the second half of the passage before it
        pairs = np.concatenate((at, at[also] - 1)) * len(needed) + np.concatenate((items[posting], items[posting[also]]))
        found, inverse = np.unique(pairs, return_inverse=True)
        total = np.bincount(inverse, np.concatenate((weights[posting], weights[posting[also]])), len(found))
        passage, item = np.divmod(found, max(1, len(needed)))

        starts = np.searchsorted(block, np.arange(first[-1] + 2))
        for b in np.unique(passage[total >= needed[item]]).tolist():
            n = int(np.searchsorted(first, b, "right")) - 1
            end = starts[min(b + 2, first[n + 1])]
            yield n, int(b - first[n]) * self.passage, np.unique(term[starts[b] : end]).tolist()

    def _opened(self, threshold: float):
        if threshold not in self._by_threshold:
            self._by_threshold[threshold] = self._lists_to_open(threshold)
        return self._by_threshold[threshold]

    def leaks(self, texts: list[str | None], threshold: float, overlap: float) -> list[list[dict]]:
        """For each text the items it holds, with the best passage of each."""
        split = [words_of(t) for t in texts]
        found: list[dict[int, dict]] = [{} for _ in texts]
        for n, start, terms in self.passages(split, threshold):
            near: dict[int, set] = {}
            for item, score in self.search(terms, threshold):
                size, *own = self.runs[item]
                if size not in near:
                    near[size] = set(runs(split[n][start : start + 2 * self.passage], size))
                shares = [len(r & near[size]) / len(r) if r else 1.0 for r in own]
                if min(shares) >= overlap and score > found[n].get(item, {"score": 0.0})["score"]:
                    found[n][item] = {
                        "item_id": self.items[item][0],
                        "score": score,
                        "question_overlap": shares[0],
                        "answer_overlap": shares[1],
                        "first_word": start,
                    }
        return [[hits[k] for k in sorted(hits)] for hits in found]


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _all_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [w for part in split_item(t or "") for w in part])


def _indexes(items: DataFrame, index_bytes: int) -> Iterator[ItemIndex]:
    """Indexes that together hold all items, each of about ``index_bytes`` of text."""
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // index_bytes + 1
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    split = staged(dealt.select("*", _all_words("text").alias("words")), "benchmark_items")
    lengths = F.size("words")
    n, mean, longest = split.where(lengths > 0).agg(F.count("*"), F.avg(lengths), F.max(lengths)).first()
    spread = staged(
        split.select("part", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")),
        "benchmark_words",
    )
    for k in range(parts):
        rows = split.where(F.col("part") == k).orderBy("item_id", "text").select("item_id", "text").collect()
        own = {bytes(r["word"]): r["n"] for r in spread.where(F.array_contains("parts", F.lit(k).cast("long"))).collect()}
        yield ItemIndex([(r["item_id"], r["text"]) for r in rows], ItemStatistics(n, mean or 0.0, longest or 1, own))


def _leaks_column(spark: SparkSession, index: ItemIndex, threshold: float, overlap: float):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(T.ArrayType(_LEAK))
    def leaks(texts: pd.Series) -> pd.Series:
        out: list[list[dict]] = []
        for i in range(0, len(texts), 256):
            out += shared.value.leaks(texts.iloc[i : i + 256].tolist(), threshold, overlap)
        return pd.Series(out, dtype=object)

    return leaks("text")


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """One row for each document and test item in it.

    Columns: doc_id, item_id, score (share of the item's own BM25 score),
    question_overlap and answer_overlap (shares of five-word runs; both must
    reach ``overlap``) and first_word of the passage.  NULL or empty texts and
    items match nothing.  Repeated rows of a document are each reported.  Every
    ``index_bytes`` of items make one index and one pass over the documents, with the
    same results for any number of them.
    """
    found = None
    for index in _indexes(items, index_bytes):
        column = _leaks_column(docs.sparkSession, index, threshold, overlap)
        part = docs.select("doc_id", F.explode(column).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The documents that hold no test item, with all their columns.

    NULL and empty texts stay, and so do repeated rows.  Without items all documents stay."""
    for index in _indexes(items, INDEX_BYTES):
        docs = docs.where(F.size(_leaks_column(docs.sparkSession, index, threshold, overlap)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
