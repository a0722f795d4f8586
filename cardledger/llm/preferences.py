"""Formats preference pairs for training: one shared prompt, two masked completions.

Everything is built from SQL functions over one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def collect_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, turns``, an array of ``struct<role, text>`` in turn order.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. Exact
    repeats of a turn count once, different texts of one turn follow each other in
    alphabetical order, and rows without a conversation or turn number belong to none.
    A conversation has to fit into a row, as it does in a training example.
    """
    message = F.struct("turn", "role", "text")
    return (
        turns.where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(message)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    )


def _plain(text: Column) -> Column:
    """The text with turn markers broken up, so that it cannot open or close a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _segments(turns: Column) -> Column:
    """Rendered turns as ``struct<text, train>``; only what the assistant writes is trained."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), _plain(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("train")),
                F.struct(
                    F.concat(_plain(t["text"]), F.lit(END + "\n")).alias("text"),
                    (t["role"].eqNullSafe(TRAINED_ROLE)).alias("train"),
                ),
            ),
        )
    )


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Prompt and masked completions of every pair.

    ``pairs`` needs ``pair_id`` and two arrays of ``struct<role, text>``, ``chosen``
    and ``rejected``; other columns are ignored. The longest common run of first turns is rendered
    once, as ``prompt``; the turns after it become ``chosen`` and ``rejected``, arrays
    of ``struct<text, train>`` whose texts follow the prompt and whose flag masks
    what is not to be learned. ``prompt_turns`` counts the shared turns.

    Null conversations are empty. Where one conversation continues the other, the
    shorter one's completion is empty; equal conversations have two empty completions.
    """
    empty = F.array().cast("array<struct<role: string, text: string>>")
    chosen, rejected = F.coalesce("chosen", empty), F.coalesce("rejected", empty)
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, False)
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size(chosen)).cast("int")
    rest = lambda turns: F.slice(turns, F.col("prompt_turns") + 1, F.greatest(F.size(turns), F.lit(1)))
    return pairs.select("pair_id", chosen.alias("chosen"), rejected.alias("rejected"), shared.alias("prompt_turns")).select(
        "pair_id",
        "prompt_turns",
        _joined(_segments(F.slice("chosen", F.lit(1), F.col("prompt_turns")))).alias("prompt"),
        _segments(rest(F.col("chosen"))).alias("chosen"),
        _segments(rest(F.col("rejected"))).alias("rejected"),
    )
