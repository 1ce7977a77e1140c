"""Phrases whose words belong together, mined from a whole corpus.

A phrase can only be frequent if all phrases within it are.  So the search goes from
short to long: a candidate is a stretch of text whose two shorter parts, all but its last
word and all but its first, may be frequent.  Candidates that the tasks' tallies don't
show to be rare go into double-array tries of bounded size.  Every task moves all
positions of its texts through a trie at once, word by word, and counts where they
arrive; the tasks' counts are then added up, as arrays in the order of the trie's phrases.

Pairs are the exception: nearly every pair of frequent words is a candidate, so they are
counted by a shuffle of partial sums alone.  To keep this small, frequent words are
numbered, and two numbers are shuffled as one.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.texts import read, staged

_FILTER_BITS = 24
_COUNTED = "phrase array<long>, n long"
_MIXER = np.uint64(0x9E3779B97F4A7C15)

# Phrases in one trie; it takes about 50 bytes for each on every worker.
TRIE_PHRASES = 1_000_000

# Counts that a task sends in one row.
COUNTS_A_ROW = 4096

# Texts that a task looks at together.
TEXTS_AT_ONCE = 1024

# The end of a piece becomes a word of its own, which no text can contain.
_END = b"."
_FOLDED = bytes.maketrans(
    string.ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + 10 * _END
)


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text, with ``_END`` after each of its pieces."""
    return ((text or b"").translate(_FOLDED) + _END).replace(_END, b" . ").split()


def word_codes(lang: str, words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the words of a language, equal to Spark's ``xxhash64(lang, word)``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)).view(np.int64)


def _distinct_words(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Per language of a batch (lang, text): its distinct words, and the texts one after the
    other, each word as its place among these, with the end of each text."""
    texts = defaultdict(list)
    for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
        texts[lang].append(split_words(text))
    for lang, own in texts.items():
        words = pa.array(chain.from_iterable(own), pa.binary()).dictionary_encode()
        yield lang, words.dictionary, words.indices.to_numpy(), np.cumsum([*map(len, own)])


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n for all words of ``docs`` (lang, text as binary)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for lang, words, places, _ in _distinct_words(batch):
                langs = pa.repeat(pa.scalar(lang, pa.string()), len(words))
                columns = [langs, words, pa.array(np.bincount(places, minlength=len(words)))]
                counted = pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])
                yield counted.filter(pc.not_equal(words, pa.scalar(_END, pa.binary())))

    counted = docs.mapInArrow(count, "lang string, word binary, n long")
    sums = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return sums.withColumn("word", F.col("word").cast("string"))


def _numbers(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The place of each code among the sorted ``known`` ones, from 1; 0 for all others."""
    if not len(known):
        return np.zeros(len(codes), np.int32)
    place = np.searchsorted(known, codes, "right")
    return np.where(known[place - 1] == codes, place, 0).astype(np.int32)


def numbered_words(frequent: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``frequent`` words (lang, word, n) with their ``number``, and the sorted codes that it comes from.

    The codes take 8 bytes for each frequent word on every worker."""
    coded = frequent.withColumn("code", F.xxhash64("lang", "word"))
    codes = np.unique(coded.select("code").toArrow().column(0).to_numpy())
    known = frequent.sparkSession.sparkContext.broadcast(codes)

    @F.pandas_udf("long")
    def number(code: pd.Series) -> pd.Series:
        return pd.Series(_numbers(known.value, code.to_numpy()).astype(np.int64))

    return coded.withColumn("number", number("code")).drop("code"), known


# Bit filters: which phrases may be frequent.

def _factor(place: int) -> int:
    """What to multiply the word at this place by; the product stays below 2^60."""
    return pow(0x9E3779B1, place + 1, 1 << 29)


def may_be_frequent(phrases: DataFrame, length: int) -> np.ndarray:
    """A filter that holds all ``phrases`` of this length, as one bit each.

    Its size is fixed.  However full it gets, it lets no frequent phrase go."""
    mixed = F.lit(0)
    for place in range(length):
        mixed = mixed.bitwiseXOR(F.shiftright(F.get("phrase", F.lit(place)) * _factor(place), 20))
    bit = mixed.bitwiseAND(F.lit((1 << _FILTER_BITS) - 1)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    held = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    for part, bits in parts.collect():
        held[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return held


def _held(held: np.ndarray, windows: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(windows), np.int64)
    for place in range(windows.shape[1]):
        mixed ^= (windows[:, place] * _factor(place)) >> 20
    bit = mixed & ((1 << _FILTER_BITS) - 1)
    return (held[bit >> 3] >> (bit & 7)) & 1 == 1


# Texts as one run of word numbers; 0 is a rare word or the end of a piece.

def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in _slices(batches):
        yield np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).astype(np.int64)


def _windows(run: np.ndarray, length: int) -> np.ndarray:
    """All stretches of ``length`` words without a 0."""
    if len(run) < length:
        return np.zeros((0, length), np.int64)
    windows = sliding_window_view(run, length)
    whole = np.ones(len(windows), bool)
    for place in range(length):
        whole &= run[place : place + len(windows)] != 0
    return windows[whole]


def _packed(windows: np.ndarray) -> np.ndarray:
    """The same stretches with two words in each number."""
    keys = windows[:, ::2] << 32
    keys[:, : windows.shape[1] // 2] |= windows[:, 1::2]
    return keys


def _tallied(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and how often each occurs; rows of several numbers are told apart by 64-bit hashes."""
    if keys.shape[1] == 1:
        distinct, n = np.unique(keys[:, 0], return_counts=True)
        return distinct[:, None], n
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    key = keys[:, 0].astype(np.uint64)
    for column in keys[:, 1:].T:
        key = (key ^ (key >> np.uint64(32))) * _MIXER + column.astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return keys[order[starts]], np.diff(starts, append=len(key))


def _sums(coded: DataFrame, length: int, chosen: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """phrase and n for the ``chosen`` stretches of ``length`` words."""
    keys = [f"key{place}" for place in range((length + 1) // 2)]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            distinct, n = _tallied(_packed(chosen(_windows(run, length))))
            yield pa.RecordBatch.from_arrays([*map(pa.array, distinct.T), pa.array(n)], names=[*keys, "n"])

    # Keys in columns of their own have a fixed width, so the sums are a hash aggregate.
    counted = coded.mapInArrow(count, ", ".join(f"{name} long" for name in [*keys, "n"]))
    words = [half for key in keys for half in (F.shiftright(key, 32), F.col(key).bitwiseAND(F.lit((1 << 32) - 1)))]
    return counted.groupBy(*keys).agg(F.sum("n").alias("n")).select(F.array(*words[:length]).alias("phrase"), "n")


def _batch(phrases: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(phrases) + 1, dtype=np.int32) * phrases.shape[1]
    listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases.ravel()))
    return pa.RecordBatch.from_arrays([listed, pa.array(n)], names=["phrase", "n"])


def coded_texts(docs: DataFrame, known: Broadcast) -> DataFrame:
    """The numbers of the words of ``docs`` (lang, text as binary) as ``codes``, 4 bytes each; words that aren't ``known`` are 0."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for lang, words, places, ends in _distinct_words(batch):
                run = _numbers(known.value, word_codes(lang, words.to_pylist()))[places]
                texts = [run[start:end].tobytes() for start, end in zip([0, *ends[:-1]], ends)]
                yield from pa.table({"codes": pa.array(texts, pa.binary())}).to_batches()

    return docs.mapInArrow(code, "codes binary")


def pair_counts(coded: DataFrame) -> DataFrame:
    """phrase and n for every pair of neighbouring words."""
    return _sums(coded, 2, lambda windows: windows)


def candidates(coded: DataFrame, shorter: DataFrame, length: int, min_count: int) -> DataFrame:
    """Stretches of ``length`` words that may be frequent, as both their shorter parts may be in ``shorter``.

    Most stretches are rare, however large the corpus is.  Tasks tally theirs anyway, so
    those that don't add up to ``min_count`` are left out here and never reach a trie."""
    held = coded.sparkSession.sparkContext.broadcast(may_be_frequent(shorter, length - 1))
    both = lambda windows: windows[_held(held.value, windows[:, :-1]) & _held(held.value, windows[:, 1:])]
    return _sums(coded, length, both).where(F.col("n") >= min_count).select("phrase")


# Tries.

_FREE, _ROOT = -1, -2


@dataclass(frozen=True)
class Trie:
    """Phrases of one length in a double array.

    A word is its place in the sorted ``alphabet``, from 1, written as two digits.  From
    node ``s`` digit ``d`` leads to node ``base[s] + d`` if ``parent`` there is ``s``.
    ``words`` has the phrases themselves, and ``ends`` the last node of each."""

    words: np.ndarray
    alphabet: np.ndarray
    digits: int
    base: np.ndarray
    parent: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, phrases: np.ndarray) -> Trie:
        alphabet = np.unique(phrases)
        words = np.searchsorted(alphabet, phrases) + 1
        words = words[np.lexsort(words.T[::-1])]
        digits = int(len(alphabet) ** 0.5) + 1
        array = _Cells(digits)
        nodes = np.zeros(len(words), np.int64)
        for word in words.T:
            for digit in (word // digits, word % digits):
                new = np.ones(len(nodes), bool)
                new[1:] = (nodes[1:] != nodes[:-1]) | (digit[1:] != digit[:-1])
                nodes = array.add(nodes[new], digit[new])[np.cumsum(new) - 1]
        base, parent = array.trimmed()
        return cls(words.astype(np.int32), alphabet, digits, base, parent, nodes.astype(np.int32))

    def arrivals(self, run: np.ndarray) -> np.ndarray:
        """The last node of each phrase that stands somewhere in ``run``, once for each place."""
        place = np.minimum(np.searchsorted(self.alphabet, run), len(self.alphabet) - 1)
        word = np.where(self.alphabet[place] == run, place + 1, 0)
        length = self.words.shape[1]
        at = np.arange(max(0, len(run) - length + 1))
        node = np.zeros(len(at), np.int64)
        for ahead in range(length):
            for digit_of in (np.floor_divide, np.remainder):
                following = self.base[node] + digit_of(word[at + ahead], self.digits)
                there = self.parent[following] == node
                at, node = at[there], following[there]
        return node


class _Cells:
    """The growing double array of a trie."""

    def __init__(self, digits: int):
        self.digits = digits
        self.end = 1
        self.base = np.zeros(4 * digits, np.int32)
        self.parent = np.full(4 * digits, _FREE, np.int32)
        self.parent[0] = _ROOT
        self.random = np.random.default_rng(0)

    def add(self, owners: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Give each of ``owners``, sorted, a child for its ``digit``; return the children."""
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sizes = np.diff(starts, append=len(owners))
        large = np.flatnonzero(sizes > 16)
        few = np.flatnonzero((sizes > 1) & (sizes <= 16))
        for _ in range(20):
            few = self._place_by_chance(owners, digit, starts[few], sizes[few], few)
        for g in [*large[np.argsort(-sizes[large], kind="stable")], *few]:
            own = digit[starts[g] : starts[g] + sizes[g]]
            base = self._gap(own)
            self._reserve(base + self.digits)
            self.base[owners[starts[g]]] = base
            self.parent[base + own] = owners[starts[g]]
            self.end = max(self.end, base + int(own[-1]) + 1)
        single = starts[sizes == 1]
        self._reserve(self.end + len(single) + self.digits)
        cells = self.digits + np.flatnonzero(self.parent[self.digits :] == _FREE)[: len(single)]
        self.base[owners[single]] = cells - digit[single]
        self.parent[cells] = owners[single]
        self.end = max(self.end, int(cells.max(initial=0)) + 1)
        return self.base[owners] + digit

    def _place_by_chance(self, owners, digit, starts, sizes, groups) -> np.ndarray:
        """Try one random base for each of many groups of children at once; return the groups left over."""
        if not len(groups):
            return groups
        first = np.cumsum(sizes) - sizes
        edge = np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)
        span = self.end + 2 * len(edge)
        self._reserve(span + self.digits)
        base = self.random.integers(1, span, len(groups))
        cell = np.repeat(base, sizes) + digit[edge]
        # Of groups that want the same cell, the first gets it.
        fits = np.zeros(len(cell), bool)
        fits[np.unique(cell, return_index=True)[1]] = True
        placed = np.logical_and.reduceat(fits & (self.parent[cell] == _FREE), first)
        self.base[owners[starts[placed]]] = base[placed]
        own = np.repeat(placed, sizes)
        self.parent[cell[own]] = owners[edge[own]]
        self.end = max(self.end, int(cell[own].max(initial=0)) + 1)
        return groups[~placed]

    def _gap(self, digits: np.ndarray) -> int:
        """A base from which all cells of ``digits`` are free: a gap found by chance, or the end."""
        guesses = self.random.integers(0, self.end, 16)
        self._reserve(self.end + self.digits)
        fits = (self.parent[guesses[:, None] + digits] == _FREE).all(1)
        return int(guesses[fits.argmax()]) if fits.any() else self.end

    def _reserve(self, cells: int) -> None:
        missing = cells + self.digits - len(self.parent)
        if missing > 0:
            more = missing + len(self.parent) // 2
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.parent = np.concatenate([self.parent, np.full(more, _FREE, np.int32)])

    def trimmed(self) -> tuple[np.ndarray, np.ndarray]:
        self._reserve(self.end)
        return self.base[: self.end + self.digits], self.parent[: self.end + self.digits]


def count_candidates(coded: DataFrame, phrases: DataFrame, length: int, per_trie: int = TRIE_PHRASES) -> DataFrame:
    """phrase and n for the candidates (``phrase``, all of ``length`` words) in all texts.

    Every ``per_trie`` candidates make one trie and one pass over the texts, so neither the
    driver nor a worker ever holds more."""
    spark = coded.sparkSession
    tries = phrases.count() // per_trie + 1
    sums = []
    for number in range(tries):
        own = phrases.where(F.pmod(F.hash("phrase"), F.lit(tries)) == number).toArrow().column(0).combine_chunks()
        if not len(own):
            continue
        trie = spark.sparkContext.broadcast(Trie.of(own.flatten().to_numpy().reshape(-1, length)))
        counted = coded.mapInArrow(_counter(trie), "start long, counts binary")
        sums.append(staged(counted.groupBy("start").applyInArrow(_adder(trie), _COUNTED), "phrase_counts"))
        trie.destroy()
    return reduce(DataFrame.union, sums) if sums else spark.createDataFrame([], _COUNTED)


def _counter(trie: Broadcast):
    """Counts the trie's phrases in a task's texts; a row has those of ``COUNTS_A_ROW`` phrases from ``start`` on."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(trie.value.base)
        total, nodes = np.zeros(size, np.int64), []
        for run in _runs(batches):
            nodes.append(trie.value.arrivals(run))
            if sum(map(len, nodes)) > size:
                total += np.bincount(np.concatenate(nodes), minlength=size)
                nodes = []
        if nodes:
            total += np.bincount(np.concatenate(nodes), minlength=size)
        n = total[trie.value.ends]
        starts = [start for start in range(0, len(n), COUNTS_A_ROW) if n[start : start + COUNTS_A_ROW].any()]
        counts = [n[start : start + COUNTS_A_ROW].tobytes() for start in starts]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(counts, pa.binary())], names=["start", "counts"])

    return count


def _adder(trie: Broadcast):
    """Adds up the tasks' counts of the same phrases."""

    def add(rows: pa.Table) -> pa.Table:
        n = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in rows["counts"])
        start = rows["start"][0].as_py()
        words = trie.value.words[start : start + len(n)]
        return pa.Table.from_batches([_batch(trie.value.alphabet[words - 1], n)])

    return add


def frequent_phrases(docs: DataFrame, min_count: int, longest: int, per_trie: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All words (lang, word, n), the frequent ones with their number, and all frequent phrases, words included (phrase, n)."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = staged(word_counts(docs), "phrase_words")
    frequent, known = numbered_words(words.where(F.col("n") >= min_count))
    frequent = staged(frequent, "frequent_words")
    found = [frequent.select(F.array("number").alias("phrase"), "n")]
    coded = staged(coded_texts(docs, known), "phrase_texts")
    known.destroy()
    for length in range(2, longest + 1):
        if length == 2:
            sums = pair_counts(coded)
        else:
            possible = staged(candidates(coded, found[-1], length, min_count), "phrase_candidates")
            sums = count_candidates(coded, possible, length, per_trie)
        found.append(staged(sums.where(F.col("n") >= min_count), "phrases"))
    return words, frequent, reduce(DataFrame.union, found)


def _scored(phrases: DataFrame) -> DataFrame:
    """phrase, a, l, r and score: how often the parts of a phrase occur in it rather than elsewhere.

    Of all cuts in two the lowest score counts, of equal ones the first."""
    whole = phrases.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("first"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("rest")
    )
    first, rest = (phrases.select(F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    # A decimal holds the product at any count.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    cut = F.min(F.struct(score, "k", "l", "r"))
    scored = cuts.join(first, "first").join(rest, "rest").groupBy("phrase", "a").agg(cut.alias("cut"))
    return scored.select("phrase", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(scored: DataFrame, share: float) -> DataFrame:
    """Leave out phrases that mostly occur within one longer phrase."""
    size = F.size("phrase")
    parts = (
        scored.where(size > 2)
        .select("phrase", "a", size.alias("size"), F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
        .select(F.slice("phrase", F.col("start"), F.col("length")).alias("phrase"), "a")
    )
    longer = parts.groupBy("phrase").agg(F.max("a").alias("longer"))
    stands_alone = F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * round(100 * share))
    return scored.join(longer, "phrase", "left").where(stands_alone).drop("longer")


def collocations(
    docs: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    part_share: float = 0.8,
    top: int = 2000,
    per_trie: int = TRIE_PHRASES,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has lang (NULL: und) and text (NULL: empty).  A phrase has 2 to ``longest``
    words and occurs ``min_count`` times or more (a); n counts the language's words.  The
    score compares a with the counts of the phrase's two parts (l, r).  Phrases that mostly,
    by ``part_share``, occur within a longer one are left out.  Ties go by a, then by the
    phrase.  Repeated rows count each time; other columns don't matter; without frequent
    phrases there are no rows.

    Words are told apart by 64-bit hashes.  The number of frequent phrases, and with it the
    number of passes over the texts, stays the same if ``min_count`` grows with the corpus.
    """
    words, frequent, phrases = frequent_phrases(docs, min_count, longest, per_trie)
    kept = _without_parts(staged(_scored(phrases), "phrase_scores"), part_share)
    spelled = (
        kept.select("*", F.posexplode("phrase").alias("at", "number"))
        .join(frequent.select("number", "lang", "word"), "number")
        .groupBy("phrase", "lang", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("lang", F.array_join(F.col("spelled")["word"], " ").alias("phrase"), "a", "l", "r", "score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out in the documents of each language."""
    return collocations(read(spark, data_dir, "documents"))
