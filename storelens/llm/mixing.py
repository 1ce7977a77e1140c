"""Mixing sources to target weights.

Each source gets a share of a word budget by weight, but never more than
``max_epochs`` times its own size.  What a clamped source cannot use is shared
out again among the others by weight (capped water-filling).  A source is then
repeated a whole number of times, and a seeded part of its documents once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.texts import free_name, read, staged, words_in


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give each row of ``sources`` (one per source) a weight from ``cycle``, by
    code point order of the source names with NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def fill_targets(sources: DataFrame, budget_ratio: float, max_epochs: float) -> DataFrame:
    """Capped water-filling over one row per source (source, source_size, weight).

    Raising a common level fills sources in the order of cap over weight.  So a
    source is clamped exactly if, at its own level, the budget is not yet used.
    """
    cap = F.col("source_size") * max_epochs
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    leveled = (
        sources.where("source_size > 0 and weight > 0")
        .withColumn("level", cap / F.col("weight"))
        .withColumn("clamped_cap", F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("clamped_weight", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("budget", F.sum("source_size").over(everything) * budget_ratio)
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn(
            "fair_level",
            (F.col("budget") - F.col("clamped_cap")) / (F.col("all_weight") - F.col("clamped_weight")),
        )
        # The first source below its cap sets the level of all later ones.
        .withColumn(
            "water",
            F.min(F.when(F.col("fair_level") < F.col("level"), F.struct("level", "source", "fair_level"))).over(
                everything
            )["fair_level"],
        )
    )
    target = F.least(cap, F.coalesce(F.col("water") * F.col("weight"), cap))
    filled = leveled.select("source", target.alias("target"))
    return (
        sources.alias("s")
        .join(filled.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left")
        .select("s.source", "s.source_size", F.coalesce("f.target", F.lit(0.0)).alias("target"))
    )


def _hash_range(place: Column) -> Column:
    """One of 4,096 equal ranges of the seeded order."""
    return F.shiftrightunsigned(place, 52)


def _seeded_order(seed: int, *columns: Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, size, and each document's place in the seeded order."""
    return docs.select(
        "doc_id",
        "source",
        words_in(F.col("text")).alias("size"),
        _seeded_order(seed, F.col("doc_id"), F.col("text")).alias("place"),
    )


def source_limits(
    sized: DataFrame,
    cycle: tuple[float, ...] = (3.0, 1.0, 2.0),
    budget_ratio: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """One row per source: source, source_size, target, whole, range and last_place.

    Every document is taken ``whole`` times.  The extra, fractional pass takes
    documents in the seeded order until the target is met.  That point is found
    with sums over hash ranges and a running sum inside the one range where the
    target falls, so no task ever sorts a source.
    """
    sized = sized.withColumn("range", _hash_range(F.col("place")))
    ranges = staged(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix_ranges")
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    plan = staged(fill_targets(cycled_weights(sources, cycle), budget_ratio, max_epochs), "mix_targets")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(rate + 1e-9)).withColumn(
        "extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(running), F.lit(0)))
        .alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where("extra > 0 and before <= extra and extra < before + range_size")
        .select("r.source", "range", "before", "extra")
    )
    # Inside the range of the cut, a document is taken if its middle lies below the target.
    within = Window.partitionBy("source").orderBy("place")
    same = Window.partitionBy("source", "place")
    edge = (
        sized.alias("d")
        .join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.range") == F.col("c.range")))
        .select("d.source", "d.place", "d.size", "c.before", "c.extra")
        .withColumn("up_to", F.col("before") + F.sum("size").over(within))
        .withColumn("own", F.sum("size").over(same))
        .where(F.col("up_to") - F.col("own") / 2 <= F.col("extra"))
        .groupBy("source")
        .agg(F.max("place").alias("last_place"))
    )
    limits = (
        plan.alias("p")
        .join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .join(edge.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left")
        .select("p.source", "p.source_size", "p.target", "p.whole", "c.range", "e.last_place")
    )
    return staged(limits, "mix_limits")


def _copies(place: Column) -> Column:
    """How often the mix takes a document, next to the columns of ``source_limits``."""
    before_cut = (_hash_range(place) < F.col("l.range")) | (
        (_hash_range(place) == F.col("l.range")) & (place <= F.col("l.last_place"))
    )
    return F.col("l.whole") + F.coalesce(before_cut, F.lit(False)).cast("long")


def mix_sources(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and copies.

    ``options`` go to ``source_limits``.  Rows equal in id and text are taken or
    left together.  NULL texts have size 0; NULL is a source of its own; a source
    without words has target 0.  Reruns give the same mix.
    """
    sized = staged(_sized(docs, seed), "mix_sizes")
    limits = source_limits(sized, **options)
    return (
        sized.alias("d")
        .join(limits.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")))
        .select("d.doc_id", "d.source", "d.size", "l.source_size", "l.target", _copies(F.col("d.place")).alias("copies"))
    )


def repeat_documents(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it."""
    limits = source_limits(staged(_sized(docs, seed), "mix_sizes"), **options)
    place, copy = _seeded_order(seed, F.col("d.doc_id"), F.col("d.text")), free_name(docs, "copy")
    return (
        docs.alias("d")
        .join(limits.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")))
        .select("d.*", F.explode(F.sequence(F.lit(0), _copies(place))).alias(copy))
        .where(F.col(copy) > 0)
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mix = mix_sources(read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
