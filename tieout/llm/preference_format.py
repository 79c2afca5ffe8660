"""Preference formatting: one shared prompt and two masked completions per pair.

A pair holds a chosen and a rejected conversation that begin alike. Their longest common
run of first turns is rendered once as the prompt; what follows in either conversation is
its completion, as segments marked by whether a model should learn them (only what the
assistant says, never what the user or a tool says).

Turns are taken in order of ``turn``; equal turn numbers follow role and text. Null roles
and texts are rendered as empty, and two nulls count as equal. A row that is there twice is
two turns. Rows without a pair id form one pair of their own. Pairs that have only one of the
two conversations get null for the other completion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    bare = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy("pair_id").agg(bare.alias(name))


def _render(turn: Column) -> Column:
    """One turn as text."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _completion(turns: Column) -> Column:
    """The turns after the prompt, each with ``learn``."""
    rest = F.slice(turns, F.col("prompt_turns") + 1, F.greatest(F.size(turns) - F.col("prompt_turns"), F.lit(0)))
    return F.transform(rest, lambda t: F.struct(
        _render(t).alias("text"), F.coalesce(t["role"] == LEARNT_ROLE, F.lit(False)).alias("learn")))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per ``pair_id``: ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected``.

    Both inputs have a row per turn with ``pair_id``, ``turn``, ``role`` and ``text``.
    """
    other = _turns(rejected, "b").withColumnRenamed("pair_id", "_pair")
    pairs = (_turns(chosen, "a").join(other, F.col("pair_id").eqNullSafe(F.col("_pair")), "full")
             .withColumn("pair_id", F.coalesce("pair_id", "_pair")))
    alike = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(alike, False)
    common = F.when(F.col("a").isNull() | F.col("b").isNull(), 0).when(differs > 0, differs - 1).otherwise(F.size("a"))
    pairs = pairs.withColumn("prompt_turns", common.cast("int"))
    prompt = F.array_join(F.transform(F.slice(F.coalesce("a", "b"), F.lit(1), F.col("prompt_turns")), _render), "")
    return pairs.select("pair_id", "prompt_turns", prompt.alias("prompt"), _completion(F.col("a")).alias("chosen"),
                        _completion(F.col("b")).alias("rejected"))
