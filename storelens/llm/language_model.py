"""Scoring texts with an interpolated modified Kneser-Ney model of word sequences.

Spark first numbers the words of all training texts, frequent ones low, so that they take
few bytes in what follows.  Then it counts the sequences of ``order`` words; the counts of
shorter ones follow from these.  They are kept as sorted hash arrays, one set of
files for each hash range, in a folder that all executors mount.  Workers map these
files into memory and look up the sequences of the texts they score, so the model
may be larger than a worker's memory.

Each task sums up the sequences of its own texts before the shuffle.  They are dealt
out by the hash of their last two words: this brings all that a shorter sequence is
the end of to one task, and still spreads a frequent word over all tasks.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.texts import new_folder, read

_hash = xxhash.xxh3_64_intdigest
#: Not the hash input of any word, since words hold no white space.
END = np.uint64(_hash(b"\n"))
#: The numbers of what stands before a text, and of words that no training text has.
START, UNKNOWN = np.uint64(0), np.uint64(2**64 - 1)
#: Tokens, times the order, that are counted before their sums are passed on.
TOKENS_AT_ONCE = 8 << 20
#: Bytes of text, times the order, for each hash range.
SHARD_BYTES = 32 << 20

_PACKED = "shard int, kind int, words binary, n binary"
#: Kinds of packed rows: word sequences, how many counts are 1 to 4, words, and from
#: CONTEXT on what follows a context of one word, of two words, and so on.
SEQUENCES, COUNTS, WORDS, CONTEXT = range(4)
#: The sum of the counts of a context's followers, and how many of these are 1, 2 and more.
_FOLLOWERS = ("total", "once", "twice", "more")
#: A word's count and its distinct predecessors.
_WORD = ("count", "before")
_COUNT = ("n",)
#: Hashes in each bucket of a table, about.
BUCKET = 8


def mounted_path(folder: str) -> str:
    """The path under which executors open the files of ``folder``."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model folder must be mounted on all executors, unlike {folder}")
    return unquote(parsed.path) if parsed.scheme else folder


def tokens(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with ``END`` after each text, and the number of tokens of each text."""
    parts, lengths = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        parts += [np.fromiter(map(_hash, words), np.uint64, len(words)), np.array([END])]
        lengths.append(len(words) + 1)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.array(lengths, np.int64)


def contexts(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token before each one; ``START`` before the first of a text."""
    before = np.roll(words, 1)
    before[np.cumsum(lengths) - lengths] = START
    return before


def with_contexts(words: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """One row of the words themselves, one of the words before them, and so on, ``order`` in all."""
    rows = [words]
    while len(rows) < order:
        rows.append(contexts(rows[-1], lengths))
    return np.stack(rows)


def sequence_hashes(rows: np.ndarray) -> list[np.ndarray]:
    """Hashes of the last word, the last two words and so on, given as numbers as by ``with_contexts``."""
    hashes = [pair_hash(np.zeros(1, np.uint64), rows[0])]
    for before in rows[1:]:
        hashes.append(pair_hash(before, hashes[-1]))
    return hashes


def pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = context * np.uint64(0x9E3779B97F4A7C15) + (word ^ (word >> np.uint64(29)))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal hash ranges, so that sorted hashes have sorted shards."""
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _sums(order_by: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct values of the first column, where each first stands, and the sums of the others."""
    order = np.argsort(order_by, kind="stable")
    ordered = order_by[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, np.int64)
    return ordered[first], order[first], [np.add.reduceat(c[order], first) if len(first) else c[:0] for c in columns]


def _pressed(array: np.ndarray) -> bytes:
    """The array compressed, all first bytes of its numbers before all second ones, as high bytes are mostly alike."""
    planes = np.ascontiguousarray(array).reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T
    return array.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _restored(data: bytes, dtype: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, dtype)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).reshape(-1)


def _packed(kind: int, hashes: np.ndarray, shards: int, words: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """One row for each hash range, with the words and counts of its hashes, sorted by their first word."""
    shard = shard_of(hashes, shards)
    order = np.lexsort((words[0], shard))
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for s, (i, j) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if i < j:
            own = order[i:j]
            yield s, kind, _pressed(words[:, own]), _pressed(n[:, own])


def _unpacked(column: pd.Series, dtype: str, height: int) -> np.ndarray:
    parts = [_restored(data, dtype).reshape(height, -1) for data in column]
    return np.concatenate(parts, axis=1) if parts else np.zeros((height, 0), dtype)


def _frame(rows: Iterable[tuple]) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=["shard", "kind", "words", "n"])


def _write(array: np.ndarray, path: str) -> None:
    """Put a file in place at once, so that a repeated task does no harm."""
    part = f"{path}.{uuid.uuid4().hex}"
    array.tofile(part)
    os.replace(part, path)


def _bucketed(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits in front, as the bucket, and the 32 bits above them behind."""
    return (hashes & np.uint64(2**bits - 1)) << np.uint64(32) | (hashes >> np.uint64(bits)) & np.uint64(0xFFFFFFFF)


def _write_table(folder: str, name: str, shard: int, hashes: np.ndarray, columns: Iterable[np.ndarray]) -> None:
    """Four files: where buckets start, 32 bits of each hash, its values in a byte each, and rows with larger values.

    Most values are small.  A first byte of 255 says that the row stands among the larger ones."""
    bits = (len(hashes) // BUCKET).bit_length()
    places = _bucketed(hashes, bits)
    order = np.argsort(places)
    places, values = places[order], np.stack(list(columns), axis=1).astype("<u8")[order]
    large = np.flatnonzero((values >= 255).any(axis=1))
    small = values.astype(np.uint8)
    small[large, 0] = 255
    path = f"{folder}/{name}-{shard}"
    _write(np.searchsorted(places >> np.uint64(32), np.arange(2**bits + 1, dtype=np.uint64)).astype("<u4"), f"{path}.buckets")
    _write((places & np.uint64(0xFFFFFFFF)).astype("<u4"), f"{path}.keys")
    _write(small, f"{path}.small")
    _write(np.column_stack([large.astype("<u8"), values[large]]), f"{path}.large")


def _look_up(path: str, hashes: np.ndarray, width: int) -> np.ndarray:
    """The values of each hash in a table of ``width`` columns; zeros where it has none."""
    buckets, keys = _mapped(f"{path}.buckets", "<u4"), _mapped(f"{path}.keys", "<u4")
    small, large = (_mapped(f"{path}.{kind}", dtype) for kind, dtype in (("small", "u1"), ("large", "<u8")))
    out = np.zeros((len(hashes), width), "<u8")
    if not len(keys):
        return out
    places = _bucketed(hashes, (len(buckets) - 1).bit_length() - 1)
    bucket, key = (places >> np.uint64(32)).astype(np.int64), places & np.uint64(0xFFFFFFFF)
    low, end = buckets[bucket].astype(np.int64), buckets[bucket + 1].astype(np.int64)
    high = end
    # A binary search in all buckets at once.
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) // 2
        below = (low < high) & (keys[np.minimum(middle, len(keys) - 1)] < key)
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    there = np.flatnonzero((low < end) & (keys[np.minimum(low, len(keys) - 1)] == key))
    at = low[there]
    values = small.reshape(-1, width)[at].astype("<u8")
    is_large = values[:, 0] == 255
    if is_large.any():
        rows = large.reshape(-1, width + 1)
        values[is_large] = rows[np.searchsorted(rows[:, 0], at[is_large].astype("<u8")), 1:]
    out[there] = values
    return out


def _word_counter(shards: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[np.ndarray] = []

        def packed() -> pd.DataFrame:
            words, n = np.unique(np.concatenate(kept), return_counts=True)
            kept.clear()
            return _frame(_packed(WORDS, words, shards, words[None], n[None].astype("<i8")))

        for batch in batches:
            for i in range(0, len(batch), 256):
                kept.append(tokens(batch["text"].iloc[i : i + 256])[0])
                if sum(map(len, kept)) >= TOKENS_AT_ONCE // 2:
                    yield packed()
        if kept:
            yield packed()

    return count


def _word_ranker(folder: str):
    """Keep the words of one hash range as a file, with the rank of each by its count."""

    def rank(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        words, _, (n,) = _sums(_unpacked(packed["words"], "<u8", 1)[0], _unpacked(packed["n"], "<i8", 1)[0])
        ranks = np.empty(len(words), "<u4")
        ranks[np.argsort(-n, kind="stable")] = np.arange(len(words))
        _write(words, f"{folder}/ranks-{key[0]}.keys")
        _write(ranks, f"{folder}/ranks-{key[0]}")
        return pd.DataFrame({"words": [len(words)]})

    return rank


def word_numbers(folder: str, shards: int, words: np.ndarray) -> np.ndarray:
    """The number of each word hash.  The ranges take turns, so that frequent words have low numbers in all."""
    distinct, inverse = np.unique(words, return_inverse=True)
    cuts = np.searchsorted(shard_of(distinct, shards), np.arange(shards + 1))
    out = np.full(len(distinct), UNKNOWN)
    for s in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[s], cuts[s + 1])
        keys, ranks = _mapped(f"{folder}/ranks-{s}.keys", "<u8"), _mapped(f"{folder}/ranks-{s}", "<u4")
        if len(keys):
            at = np.minimum(np.searchsorted(keys, distinct[own]), len(keys) - 1)
            out[own] = np.where(keys[at] == distinct[own], ranks[at].astype(np.uint64) * np.uint64(shards) + np.uint64(s + 1), UNKNOWN)
    return out[inverse]


def _sequence_counter(folder: str, order: int, shards: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pd.DataFrame:
            words, lengths = (np.concatenate(x) for x in zip(*kept))
            kept.clear()
            rows = with_contexts(word_numbers(folder, shards, words), lengths, order)
            _, first, (n,) = _sums(sequence_hashes(rows)[-1], np.ones(rows.shape[1], np.uint32))
            rows = rows[:, first]
            return _frame(_packed(SEQUENCES, sequence_hashes(rows[:2])[-1], shards, rows, n[None].astype("<u4")))

        for batch in batches:
            for i in range(0, len(batch), 256):
                kept.append(tokens(batch["text"].iloc[i : i + 256]))
                if order * sum(len(w) for w, _ in kept) >= TOKENS_AT_ONCE:
                    yield packed()
        if kept:
            yield packed()

    return count


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)], "<i8")


def _sequence_merger(folder: str, order: int, shards: int):
    """Keep the counts of one hash range as files, and pass on what they say about words and contexts.

    The count of a sequence shorter than ``order`` is the number of distinct words before it."""

    def merge(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        rows = _unpacked(packed["words"], "<u8", order)
        n = _unpacked(packed["n"], "<u4", 1)[0].astype(np.int64)
        occurrences, out, sizes = n, [], []
        for length in range(order, 1, -1):
            hashes, first, (n,) = _sums(sequence_hashes(rows[:length])[-1], n)
            if length == order:
                occurrences = n
            else:
                _, _, (occurrences,) = _sums(sequence_hashes(rows[:length])[-1], occurrences)
            rows = rows[:length, first]
            _write_table(folder, f"sequences{length}", key[0], hashes, [n])
            sizes.append(_counts_of_counts(n))
            before, first, sums = _sums(sequence_hashes(rows[1:])[-1], n, *((n == k).astype(np.int64) for k in (1, 2)), (n > 2).astype(np.int64))
            out += _packed(CONTEXT + length - 2, before, shards, rows[1:, first], np.stack(sums))
            n = np.ones(len(n), np.int64)
        words, first, sums = _sums(sequence_hashes(rows)[0], occurrences, n)
        out += _packed(WORDS, words, shards, rows[:1, first], np.stack(sums))
        out.append((key[0], COUNTS, b"", _pressed(np.concatenate(sizes[::-1]))))
        return _frame(out)

    return merge


def _word_merger(folder: str, order: int):
    """Sum up what all files say about the words and contexts of one hash range, and keep it as files."""

    def merge(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        def summed(kind: int, name: str, fields: tuple[str, ...], length: int = 1) -> list[np.ndarray]:
            own = packed[packed["kind"] == kind]
            hashes, _, sums = _sums(sequence_hashes(_unpacked(own["words"], "<u8", length))[-1], *_unpacked(own["n"], "<i8", len(fields)))
            _write_table(folder, name, key[0], hashes, sums)
            return sums

        for length in range(1, order):
            summed(CONTEXT + length - 1, f"contexts{length}", _FOLLOWERS, length)
        count, before = summed(WORDS, "words", _WORD)
        sizes = _unpacked(packed.loc[packed["kind"] == COUNTS, "n"], "<i8", 4 * (order - 1)).sum(1)
        totals = [int(count.sum()), len(count), int(before.sum()), *_counts_of_counts(before).tolist(), *sizes.tolist()]
        return pd.DataFrame([totals], columns=_totals(order))

    return merge


def _totals(order: int) -> list[str]:
    return ["tokens", "vocabulary", "pairs", *(f"n{length}_{k}" for length in range(1, order + 1) for k in range(1, 5))]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float, float]:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1 to 4.

    Without counts of some size (tiny corpora) the discount is half a count."""
    if not (n1 and n2 and n3):
        return 0.0, 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    return 0.0, *(min(k, max(0.0, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


@lru_cache(maxsize=None)
def _mapped(path: str, dtype: str) -> np.ndarray:
    # Every hash range has all its files, so a missing one is an error and not an empty table.
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)


@dataclass(frozen=True)
class WordModel:
    """A trained model: its folder, its order, its number of hash ranges, and its totals.

    ``discounts`` has those of single words first, then of two words, and so on."""

    folder: str
    order: int
    shards: int
    tokens: int
    vocabulary: int
    pairs: int
    discounts: tuple[tuple[float, ...], ...]
    word_rest: float

    def _find(
        self, name: str, fields: tuple[str, ...], wanted: np.ndarray, dealt_by: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """The values of the ``wanted`` hashes by field; zeros where there are none."""
        distinct, first, inverse = np.unique(wanted, return_index=True, return_inverse=True)
        shard = shard_of(distinct if dealt_by is None else dealt_by[first], self.shards)
        out = np.zeros((len(distinct), len(fields)), "<u8")
        by_shard = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[by_shard], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(cuts)).tolist():
            own = by_shard[cuts[s] : cuts[s + 1]]
            out[own] = _look_up(f"{self.folder}/{name}-{s}", distinct[own], len(fields))
        return dict(zip(fields, out[inverse].T.astype(np.int64)))

    def score(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """n_tokens, n_known, base_score (smoothed word counts) and score of each text, in log10."""
        words, lengths = tokens(texts)
        words = word_numbers(self.folder, self.shards, words)
        rows = with_contexts(words, lengths, self.order)
        hashes, before = sequence_hashes(rows), sequence_hashes(rows[1:])
        word = self._find("words", _WORD, hashes[0])
        taken = np.array(self.discounts[0])[np.minimum(word["before"], 3)]
        share = np.maximum(word["before"] - taken, 0) / max(1, self.pairs) + self.word_rest / (self.vocabulary + 1)
        for length in range(2, self.order + 1):
            taken = np.array(self.discounts[length - 1])
            n = self._find(f"sequences{length}", _COUNT, hashes[length - 1], hashes[1])["n"]
            context = self._find(f"contexts{length - 1}", _FOLLOWERS, before[length - 2])
            rest = sum(d * context[c] for d, c in zip(taken[1:], ("once", "twice", "more")))
            total = context["total"].astype(float)
            own = np.maximum(n - taken[np.minimum(n, 3)], 0)
            share = np.where(total > 0, (own + rest * share) / np.maximum(total, 1), share)

        counts = word["count"].astype(float)
        base = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame(
            {
                "n_tokens": lengths,
                "n_known": np.add.reduceat((words != UNKNOWN).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(share), starts),
            }
        )


def train(docs: DataFrame, folder: str | None = None, order: int = 3) -> WordModel:
    """Count the sequences of up to ``order`` words in all texts and write the model to ``folder``.

    The folder must be mounted on all executors; by default it is a new one in
    the shared folder.  Only a few totals for each hash range reach the driver.
    No texts, or only empty ones, give a model that knows the end token at most.
    """
    if order < 2:
        raise ValueError(f"the order must be 2 or more, unlike {order}")
    folder = mounted_path(folder or new_folder(docs.sparkSession, "word_model"))
    os.makedirs(folder, exist_ok=True)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = order * size // SHARD_BYTES + 1
    names = _totals(order)
    # A row for each hash range, so that empty ones get their files too.
    ranges = docs.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard"), F.lit(SEQUENCES).alias("kind"), *(F.lit(b"").alias(c) for c in ("words", "n"))
    )
    texts = docs.select("text")
    counted = texts.mapInPandas(_word_counter(shards), _PACKED).unionByName(ranges)
    counted.groupBy("shard").applyInPandas(_word_ranker(folder), "words long").agg(F.sum("words")).first()
    totals = (
        texts.mapInPandas(_sequence_counter(folder, order, shards), _PACKED)
        .unionByName(ranges)
        .groupBy("shard")
        .applyInPandas(_sequence_merger(folder, order, shards), _PACKED)
        .groupBy("shard")
        .applyInPandas(_word_merger(folder, order), ", ".join(f"{c} long" for c in names))
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names))
        .first()
    )
    sizes = [[totals[f"n{length}_{k}"] for k in range(1, 5)] for length in range(1, order + 1)]
    taken = [discounts(*own) for own in sizes]
    once, twice = sizes[0][:2]
    rest = taken[0][1] * once + taken[0][2] * twice + taken[0][3] * (totals["vocabulary"] - once - twice)
    return WordModel(
        folder,
        order,
        shards,
        totals["tokens"],
        totals["vocabulary"],
        totals["pairs"],
        tuple(taken),
        rest / totals["pairs"] if totals["pairs"] else 1.0,
    )


_SCORES = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def score_texts(docs: DataFrame, held_out_fold: int = 1, folds: int = 5, order: int = 3) -> DataFrame:
    """Train on all folds but one and score every document.

    Each word is predicted from the ``order`` - 1 words before it.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score and perplexity.  The fold is the CRC-32 of the id as text (NULL: empty
    text), modulo ``folds``.  A NULL or empty text is one end token.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    model = train(docs.where(fold != held_out_fold), order=order)

    @F.pandas_udf(_SCORES)
    def scores(texts: pd.Series) -> pd.DataFrame:
        parts = [model.score(texts.iloc[i : i + 1024]) for i in range(0, len(texts), 1024)]
        return pd.concat(parts) if parts else pd.DataFrame(columns=_SCORES.names)

    scored = docs.select("doc_id", (fold == held_out_fold).alias("held_out"), scores("text").alias("s"))
    return scored.select(
        "doc_id",
        "held_out",
        "s.n_tokens",
        "s.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score",
        "s.score",
        F.pow(F.lit(10.0), -F.col("s.score") / F.col("s.n_tokens")).alias("perplexity"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the corpus predicts each document."""
    return score_texts(read(spark, data_dir, "documents"))
