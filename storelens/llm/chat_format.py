"""Chat formatting of logged conversations.

A service that logs the whole conversation after every turn stores each one many
times, as a growing series of snapshots.  Every turn gets a hash of all turns up
to it, so a snapshot is a prefix of a longer conversation exactly if its last
hash is among the inner hashes of that conversation.  An anti-join drops those,
and what remains is rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.texts import read, staged

#: Turns in one row of the result.
BLOCK = 1024


def _turn_hash(seed: int) -> Column:
    """Differs by place in the conversation, so that an exclusive or of such hashes keeps the order."""
    return F.xxhash64(F.lit(seed), F.col("place"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))


def _same_part(left: str, right: str, part: str) -> Column:
    return F.col(f"{left}.conv_id").eqNullSafe(F.col(f"{right}.conv_id")) & (F.col(f"{left}.{part}") == F.col(f"{right}.{part}"))


def turn_ranges(turns: DataFrame) -> DataFrame:
    """The distinct turns, dealt out by row count in the order of conversations and their turns."""
    in_order = ("conv_id", "turn", "role", "text")
    return turns.select(*in_order).distinct().repartitionByRange(*in_order).withColumn("range", F.spark_partition_id())


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, block, place, role, text, and h1, h2: a 128-bit hash of all turns up to this one.

    Turns are ordered by number (NULL first), role and text; whole copies of a
    row count once.  They are first dealt out in ranges of that order, of about
    the same number of rows.  Places are summed over the ranges and then
    within each, and hashes over blocks of ``BLOCK`` places.  A conversation of
    any length is thus spread over many tasks, whatever its turn numbers are.
    """
    ranged = staged(turn_ranges(turns), "chat_turns")
    whole = Window.partitionBy("conv_id")
    earlier = Window.unboundedPreceding, -1
    starts = (
        ranged.groupBy("conv_id", "range")
        .count()
        .select(
            "conv_id",
            "range",
            F.coalesce(F.sum("count").over(whole.orderBy("range").rowsBetween(*earlier)), F.lit(0)).alias("start"),
            F.sum("count").over(whole).alias("n_turns"),
        )
    )
    inside = Window.partitionBy("t.conv_id", "t.range").orderBy("turn", "role", "text")
    placed = (
        ranged.alias("t")
        .join(starts.alias("s"), _same_part("t", "s", "range"))
        .select("t.conv_id", "s.n_turns", "t.role", "t.text", (F.col("s.start") + F.row_number().over(inside)).alias("place"))
        .withColumn("block", F.floor((F.col("place") - 1) / BLOCK))
        .withColumn("t1", _turn_hash(1))
        .withColumn("t2", _turn_hash(2))
    )
    placed = staged(placed, "chat_places")
    sums = placed.groupBy("conv_id", "block").agg(F.bit_xor("t1").alias("b1"), F.bit_xor("t2").alias("b2"))
    before = sums.select(
        "conv_id",
        "block",
        *(F.coalesce(F.bit_xor(f"b{i}").over(whole.orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias(f"p{i}") for i in (1, 2)),
    )
    so_far = Window.partitionBy("t.conv_id", "t.block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.alias("t")
        .join(before.alias("s"), _same_part("t", "s", "block"))
        .select(
            "t.conv_id",
            "t.n_turns",
            "t.block",
            "t.place",
            "t.role",
            "t.text",
            *(F.bit_xor(f"t{i}").over(so_far).bitwiseXOR(F.col(f"p{i}")).alias(f"h{i}") for i in (1, 2)),
        )
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of the conversations that no longer one starts with.

    Of equal conversations the smallest conv_id stays (NULL last)."""
    marked = prefixes.select("conv_id", "place", "h1", "h2", (F.col("place") == F.col("n_turns")).alias("is_last"))
    # One row per hash: whether it ends a conversation, and whether it lies inside one.
    states = marked.groupBy("place", "h1", "h2").agg(
        F.min(F.when(F.col("is_last"), F.col("conv_id"))).alias("conv_id"),
        F.count_if("is_last").alias("n_copies"),
        F.count_if(~F.col("is_last")).alias("n_inner"),
    )
    states = staged(states, "chat_states")
    ends = states.where("n_copies > 0").drop("n_inner")
    inner = states.where("n_inner > 0").select("place", "h1", "h2")
    return ends.join(inner, ["place", "h1", "h2"], "left_anti").select(
        "conv_id", F.col("place").alias("n_turns"), "n_copies"
    )


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each maximal conversation: conv_id, part, n_parts, n_turns, n_copies, text.

    A conversation of up to ``BLOCK`` turns is one row with part 0.  A longer one
    gives a row for each ``BLOCK`` turns, in order, so that no row and no task
    has to hold a conversation of any length.  A NULL role is rendered as
    ``unknown``, a NULL text as an empty one.  Rows without conv_id form one
    conversation.  No turns give no rows.
    """
    prefixes = staged(turn_prefixes(turns), "chat_prefixes")
    kept = staged(maximal_conversations(prefixes), "chat_kept")
    # One row per part, so that the turns of a long conversation do not meet in the join.
    parts = kept.withColumn("n_parts", F.ceil(F.col("n_turns") / BLOCK)).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))
    )
    lines = (
        prefixes.alias("p")
        .join(parts.alias("k"), _same_part("p", "k", "block"))
        .select("k.*", F.struct("p.place", render_turn(F.col("p.role"), F.col("p.text")).alias("line")).alias("x"))
        .groupBy("conv_id", "block", "n_parts", "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_list("x")).alias("lines"))
    )
    return lines.select(
        "conv_id",
        F.col("block").cast("int").alias("part"),
        "n_parts",
        "n_turns",
        "n_copies",
        F.array_join("lines.line", "").alias("text"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations as chat texts, without snapshots of longer ones."""
    return format_conversations(read(spark, data_dir, "conversations"))
