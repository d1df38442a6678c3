"""Format preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations as one prompt and two completions, one row per turn.

    Both inputs hold ``conv_id``, ``turn``, ``role`` and ``text``; the same
    ``conv_id`` makes a pair. The turns before the first that differs are the
    ``prompt``, given once; from there on each side has its own rows, ``chosen`` or
    ``rejected``. Returns ``conv_id``, ``part``, ``turn``, ``role``, ``rendered`` and
    ``trained``: true for the assistant's turns in a completion, false for what a loss leaves out.

    A turn is compared by all that stands at its number, so repeated rows count once.
    Null roles and texts render as empty, and a null turn comes before all others. Equal
    conversations are all prompt, and a conversation without a partner is all completion. No
    conversation is gathered in one place: a text is the rows of its part, by turn.
    """
    side = lambda turns, name: turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(name == "chosen").alias("chosen"),
        F.lit(name == "rejected").alias("rejected"),
    )
    turns = (
        side(chosen, "chosen")
        .union(side(rejected, "rejected"))
        .groupBy("conv_id", "turn", "role", "text")
        .agg(F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected"))
    )
    splits = turns.where("not (chosen and rejected)").groupBy(F.col("conv_id").alias("pair")).agg(F.min("turn").alias("split"))
    placed = turns.join(splits, turns["conv_id"].eqNullSafe(splits["pair"]), "left")
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("chosen"), "chosen"), F.when(F.col("rejected"), "rejected")))
    )
    head, middle, tail = TURN.replace("{text}", "{role}").split("{role}")
    return placed.select("conv_id", F.explode(parts).alias("part"), "turn", "role", "text").select(
        "conv_id",
        "part",
        "turn",
        "role",
        F.concat(F.lit(head), "role", F.lit(middle), "text", F.lit(tail)).alias("rendered"),
        ((F.col("role") == "assistant") & (F.col("part") != "prompt")).alias("trained"),
    )
