"""Exact substring deduplication with suffix order.

A string of ``min_bytes`` bytes that occurs twice is removed, wherever it starts.
The work is dealt out by anchors.  The anchor of such a string is the smallest
hash among the short strings in it, so equal strings have equal anchors, and all
their occurrences meet under one key.  Neighbouring strings with the same anchor
form a segment.

1. Strings whose anchor has only one place cannot repeat and are left behind.
2. Segments that are equal as a whole need no comparison; one stands for all.
3. What differs is put in suffix order, up to ``min_bytes`` deep.  With ties in
   the order of the corpus, the previous smaller position of a suffix is its
   predecessor, and a later copy is its successor.  The longest previous factor
   reaches ``min_bytes`` exactly if suffix and predecessor tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.texts import read, row_key, staged

ANCHOR = 40
#: Strings of one text that are handled at once.
STARTS_AT_ONCE = 1 << 20
#: Text that is put in suffix order at once.
SUFFIX_BYTES = 2 << 20
#: Segments under one anchor that may be compared in one task; more take another exact way.
ANCHOR_LIMIT = 16384

_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64
)
_SEGMENTS = "anchor long, segment long, doc_id long, row_key long, start long, n int, turns boolean"
_TEXTS = "anchor long, segment long, doc_id long, row_key long, start long, crowded boolean, text binary"
_RANGES = "anchor long, segment long, low int, high int"


def _words_at(data: bytes, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` positions as one number."""
    return as_strided(np.frombuffer(data, np.uint8)[:8].view("<u8"), (n,), (1,))


def segments(data: bytes, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, start and number of strings of each segment of ``data``, and how often its anchor moves on."""
    n, window = len(data) - min_bytes + 1, min_bytes - ANCHOR + 1
    for begin in range(0, n, STARTS_AT_ONCE):
        part = data[begin : begin + STARTS_AT_ONCE + min_bytes - 1]
        here, m = len(part) - min_bytes + 1, len(part) - ANCHOR + 1
        loads, hashes = _words_at(part, len(part) - 7), np.zeros(m, np.uint64)
        for j, factor in enumerate(_FACTORS):
            hashes += loads[8 * j : 8 * j + m] * factor
            hashes ^= hashes >> np.uint64(31)
        hashes *= _FACTORS[0]
        hashes ^= hashes >> np.uint64(32)
        width, least = 1, hashes
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:here], least[window - width : window - width + here])
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        lengths = np.diff(np.append(starts, here))
        # Text that repeats itself has long runs of one anchor; they are cut into equal pieces.
        pieces = -(-lengths // window)
        inside = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        cut = np.repeat(starts, pieces) + inside * window
        # A string that starts with its anchor is the last to hold it there; any later one has another place.
        turns = np.concatenate(([0], np.cumsum(hashes[:here] == least)))
        n = np.minimum(np.repeat(starts + lengths, pieces) - cut, window)
        yield least[cut].view(np.int64), cut + begin, n, turns[cut + n - 1] - turns[cut]


def _anchor_rows(min_bytes: int):
    """Anchors of a batch and how many places they have."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ((t or "").encode("utf-8", "surrogatepass") for t in batch["text"])
            found = [(anchor, turns + 1) for t in texts for anchor, _, _, turns in segments(t, min_bytes)]
            if found:
                anchor, places = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"anchor": anchor, "places": places})

    return rows


def _segment_rows(min_bytes: int):
    """All segments of a batch, with a digest of the text that their strings cover."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, own = [], []
            for i, text in enumerate(batch["text"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                for anchor, start, n, turns in segments(data, min_bytes):
                    ends = (start + n + min_bytes - 1).tolist()
                    digests = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends))
                    segment = np.fromiter(digests, np.uint64, len(start)).view(np.int64)
                    found.append((anchor, segment, start, n.astype(np.int32), turns > 0))
                    own.append(np.full(len(start), i))
            if found:
                names = ("anchor", "segment", "start", "n", "turns")
                frame = pd.DataFrame({c: np.concatenate(x) for c, x in zip(names, zip(*found))})
                rows_of = np.concatenate(own)
                frame["doc_id"] = batch["doc_id"].astype("Int64").array[rows_of]
                frame["row_key"] = batch["row_key"].to_numpy()[rows_of]
                yield frame

    return rows


def _cut_texts(min_bytes: int):
    """The text of each wanted segment, from rows of a document and its ``wanted`` segments."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, key, text, wanted in zip(batch["doc_id"], batch["row_key"], batch["text"], batch["wanted"]):
                data, doc_id = text.encode("utf-8", "surrogatepass"), None if pd.isna(doc_id) else int(doc_id)
                for w in wanted:
                    end = w["start"] + w["n"] + min_bytes - 1
                    out.append((w["anchor"], w["segment"], doc_id, key, w["start"], w["crowded"], data[w["start"] : end]))
            frame = pd.DataFrame(out, columns=["anchor", "segment", "doc_id", "row_key", "start", "crowded", "text"])
            yield frame.astype({"doc_id": "Int64"})

    return rows


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def suffix_ranks(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffix at each of ``starts`` among them, compared over ``depth`` bytes.

    Prefix doubling: the ranks for twice the depth come from pairs of ranks."""
    data += bytes(2 * depth)
    ranks, known = _ranks(_words_at(data, len(data) - 7).byteswap()), 8
    while 2 * known <= depth:
        ranks = _ranks(ranks[:-known] * np.uint64(len(ranks)) + ranks[known:])
        known *= 2
    return _ranks(ranks[starts] * np.uint64(len(ranks)) + ranks[starts + depth - known])


def _repeated_ranges(frame: pd.DataFrame, min_bytes: int, keep_first: bool) -> pd.DataFrame:
    """Ranges of string starts, counted from the segment's start, that have another
    (``keep_first``: an earlier) copy in one of the other segments."""
    frame = frame.drop_duplicates(["anchor", "segment"])
    frame = frame.sort_values(["doc_id", "row_key", "start"], na_position="last", kind="stable")
    lengths = frame["text"].map(len).to_numpy(np.int64)
    counts, offsets = lengths - min_bytes + 1, np.cumsum(lengths) - lengths
    own = np.repeat(np.arange(len(frame)), counts)
    inside = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks = suffix_ranks(b"".join(frame["text"]), offsets[own] + inside, min_bytes)
    order = np.argsort(ranks, kind="stable")
    ties = ranks[order[1:]] == ranks[order[:-1]]
    repeated = np.zeros(len(order) + 1, bool)
    repeated[order[1:][ties]] = True
    if not keep_first:
        repeated[order[:-1][ties]] = True
    return _as_ranges(frame, own, inside, repeated[:-1])


def _as_ranges(frame: pd.DataFrame, own: np.ndarray, inside: np.ndarray, repeated: np.ndarray) -> pd.DataFrame:
    at = np.flatnonzero(repeated)
    breaks = (np.diff(at) != 1) | (own[at[1:]] != own[at[:-1]])
    first = np.flatnonzero(np.append(len(at) > 0, breaks)[: len(at)])
    last = np.append(first[1:], len(at))[: len(first)] - 1
    rows = frame.iloc[own[at[first]]]
    return pd.DataFrame(
        {
            "anchor": rows["anchor"].to_numpy(),
            "segment": rows["segment"].to_numpy(),
            "low": inside[at[first]].astype(np.int32),
            "high": (inside[at[last]] + 1).astype(np.int32),
        }
    )


def _suffix_matcher(min_bytes: int, keep_first: bool):
    """Compare segments in blocks that never part an anchor; the rows come sorted by anchor."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += int(batch["text"].map(len).sum())
            if size >= SUFFIX_BYTES:
                frame = pd.concat(held, ignore_index=True)
                whole = frame["anchor"] != frame["anchor"].iloc[-1]
                if whole.any():
                    yield from _in_blocks(frame[whole])
                    frame = frame[~whole]
                held, size = [frame], int(frame["text"].map(len).sum())
        if held:
            yield from _in_blocks(pd.concat(held, ignore_index=True))

    def _in_blocks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        new = frame["anchor"].ne(frame["anchor"].shift()).to_numpy()
        before = frame["text"].map(len).cumsum().to_numpy()
        block = np.maximum.accumulate(np.where(new, before // SUFFIX_BYTES, 0))
        for _, part in frame.groupby(block):
            yield _repeated_ranges(part, min_bytes, keep_first)

    return rows


def _string_digests(min_bytes: int):
    kind = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("at", "h1", "h2")]))

    @F.pandas_udf(kind)
    def digests(texts: pd.Series) -> pd.Series:
        def of(text: bytes) -> list[dict]:
            found = (xxhash.xxh3_128_digest(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1))
            halves = ((int.from_bytes(d[:8], "big", signed=True), int.from_bytes(d[8:], "big", signed=True)) for d in found)
            return [{"at": i, "h1": a, "h2": b} for i, (a, b) in enumerate(halves)]

        return texts.map(of)

    return digests("text")


def _crowded_ranges(texts: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """The same ranges for anchors with very many segments: each string is counted by its digest."""
    strings = texts.select("anchor", "segment", "doc_id", "row_key", "start", F.inline(_string_digests(min_bytes)))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", F.col("start") + F.col("at"))
    strings = strings.withColumn("place", place)
    counted = strings.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    again = strings.join(counted.where("first <> last"), ["h1", "h2"])
    if keep_first:
        again = again.where("place <> first")
    return again.select("anchor", "segment", F.col("at").cast("int").alias("low"), (F.col("at") + 1).cast("int").alias("high"))


def repeated_strings(docs: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """row_key and ``ranges``: where strings of ``min_bytes`` bytes start that have another copy."""
    own = docs.select("doc_id", row_key().alias("row_key"), "text")
    places = own.select("text").mapInPandas(_anchor_rows(min_bytes), "anchor long, places long")
    anchors = places.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor")
    found = own.mapInPandas(_segment_rows(min_bytes), _SEGMENTS)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "start")
    met = staged(found.join(anchors, "anchor").withColumn("place", place).drop("doc_id"), "substring_segments")
    kinds = staged(
        met.groupBy("anchor", "segment").agg(
            F.count("*").alias("copies"), F.min("place").alias("first"), F.first("n").alias("n"), F.first("turns").alias("turns")
        ),
        "substring_kinds",
    )
    # Different segments under one anchor may share some of their strings, and so may the parts of one.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("turns").alias("turns")).where("kinds > 1 or turns")
    mixed = mixed.select("anchor", (F.col("kinds") > ANCHOR_LIMIT).alias("crowded"))
    wanted = (
        kinds.join(mixed, "anchor")
        .groupBy(F.col("first.row_key").alias("row_key"))
        .agg(F.collect_list(F.struct("anchor", "segment", "first.start", "n", "crowded")).alias("wanted"))
    )
    texts = own.join(wanted, "row_key").mapInPandas(_cut_texts(min_bytes), _TEXTS)
    few = texts.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
    ranges = few.mapInPandas(_suffix_matcher(min_bytes, keep_first), _RANGES)
    if not mixed.where("crowded").isEmpty():
        ranges = ranges.union(_crowded_ranges(texts.where("crowded"), min_bytes, keep_first))

    copied = met.join(kinds.where("copies > 1").select("anchor", "segment", "first"), ["anchor", "segment"])
    if keep_first:
        copied = copied.where("place <> first")
    whole = copied.select("row_key", F.col("start").alias("low"), (F.col("start") + F.col("n")).alias("high"))
    start = F.col("first.start")
    partly = ranges.join(kinds, ["anchor", "segment"]).select(
        F.col("first.row_key").alias("row_key"), (start + F.col("low")).alias("low"), (start + F.col("high")).alias("high")
    )
    return whole.union(partly).groupBy("row_key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))


_KEPT = T.StructType(
    [
        T.StructField("kept", T.BinaryType()),
        T.StructField(
            "spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
        ),
    ]
)


def cut_ranges(data: bytes, ranges: list | None, min_bytes: int) -> tuple[bytes, list[dict]]:
    """What is left of ``data``, and the maximal removed spans."""
    spans: list[dict] = []
    for low, high in sorted((r["low"], r["high"] + min_bytes - 1) for r in (() if ranges is None else ranges)):
        if spans and low <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], high)
        else:
            spans.append({"start": low, "end": high})
    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def drop_repeated_strings(docs: DataFrame, min_bytes: int = 200, keep_first: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, kept (the remaining UTF-8 bytes) and spans (start, end).

    ``keep_first`` leaves the earliest occurrence (smallest doc_id, NULL last,
    then offset); without it all occurrences go.  Strings are judged on the
    input, and overlapping ones count.  A NULL text is an empty one.  A row that
    is delivered twice is a copy of itself, and ``keep_first`` keeps both.
    """
    if min_bytes < 2 * ANCHOR:
        raise ValueError(f"min_bytes must be at least {2 * ANCHOR}")
    ranges = repeated_strings(docs, min_bytes, keep_first)

    @F.pandas_udf(_KEPT)
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [cut_ranges((t or "").encode("utf-8", "surrogatepass"), r, min_bytes) for t, r in zip(texts, found)]
        return pd.DataFrame(rows, columns=["kept", "spans"])

    joined = docs.select("doc_id", row_key().alias("row_key"), "text").join(ranges, "row_key", "left")
    cutting = joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut("text", "ranges").alias("c"))
    return cutting.select("doc_id", "n_bytes", "c.kept", "c.spans")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without strings that occur more than once."""
    left = drop_repeated_strings(read(spark, data_dir, "documents"), keep_first=False)
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )
