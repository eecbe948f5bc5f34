"""Preference examples: one shared prompt and two completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Turns without a number come last.
_LAST = 2**62


def render_turn(role: Column, text: Column) -> Column:
    """A turn as ``<|role|>``, a new line, the text and a new line.

    ``<|`` inside a text becomes ``<||``, so no text can pose as a turn.
    """
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||")), F.lit("\n"))


def preference_examples(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Training examples for preference learning, one per ``conv_id``.

    Both inputs hold turns: ``conv_id``, ``turn``, ``role``, ``text``.  The
    turns that both sides begin with are rendered once as ``prompt``.  What
    follows is given as ``chosen`` and ``rejected``: rendered turns with a
    flag ``train``, true for turns of ``trained_role``, whose tokens count in
    the loss; the others are masked.

    A conversation is one example, however its turns are numbered.  Equal
    conversations give a prompt and two empty completions, and one that only
    one side has gives an empty prompt and one completion.  Rows without
    ``conv_id`` belong to no conversation and are left out.  Exact repeats of a
    turn count once; different turns of one number are all kept, by role and
    text.  Turns without a number come last.  Other columns are ignored.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where("conv_id is not null").select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(_LAST)).alias("turn"), "role", "text", F.lit(name).alias("side"))

    has = lambda name: F.max(F.col("side") == name).alias(name)
    turns = side(chosen, "chosen").unionByName(side(rejected, "rejected")).groupBy("conv_id", "turn", "role", "text").agg(has("chosen"), has("rejected"))
    said = F.struct("turn", "role", "text")
    # Both sides are in the same order, so they begin alike up to the first turn that only one of them has.
    splits = turns.groupBy(F.col("conv_id").alias("split_id")).agg(F.min(F.when(F.col("chosen") != F.col("rejected"), said)).alias("split"))
    turns = turns.join(splits, F.col("conv_id") == F.col("split_id"))

    shared = F.coalesce(said < F.col("split"), F.lit(True))
    gather = lambda condition, name: F.array_sort(F.collect_list(F.when(condition, said))).alias(name)
    rows = turns.groupBy("conv_id").agg(
        gather(shared, "prompt"), gather(~shared & F.col("chosen"), "chosen"), gather(~shared & F.col("rejected"), "rejected")
    )
    rendered = lambda t: render_turn(t["role"], t["text"])
    segments = lambda name: F.transform(name, lambda t: F.struct(rendered(t).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("train"))).alias(name)
    return rows.select("conv_id", F.array_join(F.transform("prompt", rendered), "").alias("prompt"), segments("chosen"), segments("rejected"))
