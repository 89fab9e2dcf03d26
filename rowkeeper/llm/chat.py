"""Preference pairs of conversations as one prompt and two completions with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_turn(turn: Column) -> Column:
    """One turn as text: its role, its words, an end mark."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def _completion(turns: Column, common: Column) -> Column:
    """The turns after the common ones, each with whether it is trained on."""
    rest = F.slice(turns, common + 1, F.greatest(F.size(turns) - common, F.lit(0)))
    return F.transform(rest, lambda t: F.struct(render_turn(t).alias("text"), (t["role"] == "assistant").alias("train")))


def format_preferences(turns: DataFrame, key: str = "pair_id", side: str = "side", turn: str = "turn") -> DataFrame:
    """Each pair's prompt and its chosen and rejected completion.

    ``turns`` has a row for each turn of both conversations: ``key``, ``side``
    (``chosen`` or ``rejected``), ``turn`` (its place), ``role`` and ``text``.
    The prompt is the longest run of first turns that both have, written once.
    A completion lists the further turns as ``(text, train)``; only
    assistants' turns are trained on. Null roles and texts count as empty,
    turns of equal place go by role and text, repeated rows are repeated turns.
    A pair lacking one side has an empty prompt and completion for that side;
    equal conversations have no completions. Rows of another side are ignored.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    sides = [F.array_sort(F.collect_list(F.when(F.col(side) == s, one))).alias(s) for s in ("chosen", "rejected")]
    pairs = turns.where(F.col(side).isin("chosen", "rejected")).groupBy(key).agg(*sides)
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    # the first difference, or one past the end
    pairs = pairs.withColumn("common", (F.array_position(F.array_append(same, F.lit(False)), False) - 1).cast("int"))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("common")), render_turn), "")
    return pairs.select(key, F.col("common").alias("prompt_turns"), prompt.alias("prompt"),
                        _completion(F.col("chosen"), F.col("common")).alias("chosen"),
                        _completion(F.col("rejected"), F.col("common")).alias("rejected"))
