"""Preference formatting: one prompt, a chosen and a rejected completion, with loss masks.

A pair of conversations shares its first turns. The longest common prefix of turns is rendered
once as the prompt; what follows on either side becomes that side's completion. Only assistant
turns are trained on, so each completion lists the character ranges that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conversation_turns(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Gather (role, text) rows into one ordered array ``turns`` per conversation.

    Turns are ordered by ``turn``, NULL first; turns with the same number by role and text, and
    repeated rows count once. A NULL role or text is an empty one.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = turns.select(*keys, F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text).alias("one"))
    ordered = F.array_sort(F.collect_set("one"))
    return rows.groupBy(*keys).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def render_turn(turn: Column) -> Column:
    """A turn as text: its role in a header line, its words, and an end marker."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def _common(one: Column, other: Column) -> Column:
    """How many turns two conversations share from the start."""
    differing = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(one), F.size(other)) + 1),
        lambda i: ~F.try_element_at(one, i).eqNullSafe(F.try_element_at(other, i)) | (i > F.size(one)),
    )
    return F.element_at(differing, 1) - 1


def _completion(turns: Column, first: Column) -> Column:
    """The rendered turns from ``first`` on, and the ranges of the assistant's words with their end markers."""
    rest = F.slice(turns, first, F.size(turns) + 1)
    start = F.struct(F.lit("").alias("text"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("trained"))

    def add(done: Column, turn: Column) -> Column:
        text = F.concat(done["text"], render_turn(turn))
        begin = F.length(done["text"]) + F.length(turn["role"]) + 5
        span = F.array(F.struct(begin.cast("int").alias("start"), (F.length(text) - 1).cast("int").alias("end")))
        trained = F.when(turn["role"] == "assistant", F.concat(done["trained"], span)).otherwise(done["trained"])
        return F.struct(text.alias("text"), trained.alias("trained"))

    return F.aggregate(rest, start, add)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format pairs of conversations: ``pair_id``, and ``chosen`` and ``rejected`` as arrays of (role, text).

    Returns pair_id, ``prompt_turns``, ``prompt``, and for either side the completion's text and its
    ``trained`` character ranges (start, end); everything outside them is masked. Where one side
    continues the other, the shorter side's completion is empty. Pairs without any difference, or
    with a side missing, express no preference and are left out.
    """
    told = pairs.where("chosen IS NOT NULL AND rejected IS NOT NULL AND chosen <> rejected")
    shared = told.withColumn("prompt_turns", _common(F.col("chosen"), F.col("rejected")).cast("int"))
    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("prompt_turns")), render_turn), "")
    sides = {side: _completion(F.col(side), F.col("prompt_turns") + 1) for side in ("chosen", "rejected")}
    return shared.select("pair_id", "prompt_turns", prompt.alias("prompt"), *(c.alias(side) for side, c in sides.items())).select(
        "pair_id",
        "prompt_turns",
        "prompt",
        F.col("chosen.text").alias("chosen"),
        F.col("chosen.trained").alias("chosen_trained"),
        F.col("rejected.text").alias("rejected"),
        F.col("rejected.trained").alias("rejected_trained"),
    )
