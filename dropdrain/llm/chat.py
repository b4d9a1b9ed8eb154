"""Chat transcripts from logged conversations, without the snapshots that later logs repeat.

Logging after every reply leaves one copy of a conversation per turn, each a prefix of the
next. A rolling hash over the turns names every prefix; an anti-join drops conversations
that are a proper prefix of another before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropdrain.session import materialize

PREFIX = ["position", "prefix_a", "prefix_b"]


def _content(salt: int) -> Column:
    return F.xxhash64(F.lit(salt), F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, position, prefix_a, prefix_b, last) for every turn: the hash of the conversation
    up to that turn is the exclusive-or of its turns' hashes, each taken with its position,
    under two salts (128 bits). Only hashes are shuffled, not texts."""
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    placed = turns.select("conv_id", "turn", "a", "b", F.row_number().over(ordered).alias("position"))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "position", F.bit_xor(F.xxhash64("position", "a")).over(so_far).alias("prefix_a"),
        F.bit_xor(F.xxhash64("position", "b")).over(so_far).alias("prefix_b"),
        F.lead("position").over(ordered).isNull().alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that no other one continues; of equal ones, the smallest id."""
    prefixes = materialize(_prefixes(turns))
    whole = prefixes.filter("last").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.filter("not last").select(*PREFIX).distinct()
    return whole.join(continued, PREFIX, "left_anti").select("conv_id", F.col("position").cast("long").alias("n_turns"))


def _plain(text: Column) -> Column:
    """Control marks inside ``text`` spaced out, so they can't begin or end a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn in ChatML. A missing role is written as user, a missing text as empty. Neither can
    forge a turn: control marks are spaced out, and a role stays on one line."""
    named = F.regexp_replace(_plain(F.coalesce(role, F.lit("user"))), r"\R", " ")
    return F.concat(F.lit("<|im_start|>"), named, F.lit("\n"), _plain(F.coalesce(text, F.lit(""))), F.lit("<|im_end|>\n"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) for every maximal conversation of ``conversations``
    (conv_id, turn, role, text), the turns in order.

    A turn logged twice (an equal row) counts once. Turns without a number come last; turns
    with the same number are kept, in an order that depends on their content only. Rows
    without a conv_id are ignored, as are other columns.
    """
    turns = (
        conversations.filter("conv_id is not null").select("conv_id", "turn", "role", "text")
        .withColumn("a", _content(1)).withColumn("b", _content(2))
    )
    once = turns.select("conv_id", "turn", "a", "b").distinct()
    kept = maximal_conversations(once)
    order = F.struct(F.col("turn").isNull(), "turn", "a", "b", rendered_turn(F.col("role"), F.col("text")).alias("shown"))
    return (
        turns.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_set(order)).alias("turns"))
        .select("conv_id", "n_turns", F.array_join(F.col("turns.shown"), "").alias("text"))
    )
