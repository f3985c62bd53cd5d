"""Formatting pairs of conversations for preference training.

A chosen and a rejected conversation share their first turns. These become the
prompt, once; what follows becomes two completions. Every turn is a row of its
own, so a very long conversation is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """A turn as (opening marker, text, closing marker)."""
    opening = F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("user")), F.lit("\n"))
    return opening, F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n")


def preference_turns(turns: DataFrame) -> DataFrame:
    """Prompt and completions of every pair, one row per turn.

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and text.
    Returns pair_id, part ("prompt", "chosen" or "rejected"), turn, opening,
    text, closing and learn. A part is its rows in the order of turn, each
    opening + text + closing. The prompt is the longest run of first turns
    that both sides have with the same role and text. learn marks the turns
    whose text and closing count in the loss: the assistant's, in completions
    only. Repeated rows count once; of different rows for one turn of a side
    the smallest counts. Rows without pair_id, turn or a known side are left out; a null
    role is a user's, a null text is empty. A side with nothing after the
    prompt has no rows, and other columns are ignored.
    """
    sound = turns.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
    value = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = sound.groupBy("pair_id", "turn").agg(
        F.min(F.when(F.col("side") == "chosen", value)).alias("chosen"),
        F.min(F.when(F.col("side") == "rejected", value)).alias("rejected"),
    )
    split = (
        sides.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("pair_id").agg(F.min("turn").alias("split"))
    )
    both = sides.join(split, "pair_id", "left")
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    parts = F.when(shared, F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))).otherwise(
        F.array(*(F.struct(F.lit(side).alias("part"), F.col(side).alias("said")) for side in ("chosen", "rejected")))
    )
    rows = both.select("pair_id", "turn", F.inline(parts)).where("said is not null")
    opening, text, closing = rendered(F.col("said.role"), F.col("said.text"))
    return rows.select(
        "pair_id",
        "part",
        "turn",
        opening.alias("opening"),
        text.alias("text"),
        closing.alias("closing"),
        ((F.col("part") != "prompt") & (F.col("said.role") == "assistant")).alias("learn"),
    )


def preference_examples(parts: DataFrame) -> DataFrame:
    """One row per pair: pair_id, prompt, and for each side its completion and the
    character ranges of it that count in the loss. Each conversation must fit in memory."""
    whole = F.concat("opening", "text", "closing")
    turn = F.struct("turn", whole.alias("text"), F.length("opening").alias("skip"), "learn")
    sides = parts.groupBy("pair_id").agg(
        *(F.sort_array(F.collect_list(F.when(F.col("part") == p, turn))).alias(p) for p in ("prompt", "chosen", "rejected"))
    )

    def text(part: str) -> Column:
        return F.array_join(F.transform(part, lambda t: t["text"]), "")

    def ranges(part: str) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

        def step(state: Column, t: Column) -> Column:
            end = state["at"] + F.length(t["text"])
            found = F.array(F.struct((state["at"] + t["skip"]).alias("start"), (end - 1).alias("end")))
            return F.struct(end.alias("at"), F.when(t["learn"], F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

        return F.aggregate(part, start, step, lambda state: state["found"])

    return sides.select(
        "pair_id", text("prompt").alias("prompt"), *(c for p in ("chosen", "rejected") for c in (text(p).alias(p), ranges(p).alias(f"{p}_learn")))
    )
