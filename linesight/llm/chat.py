"""Render logged conversations as training text, each only in its longest logged form.

Chat logs store a conversation again after every turn, so most rows are the beginning of
a longer one.  A rolling hash over the turns names every beginning; a conversation whose
whole hash is the hash of a longer one's beginning is left out before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.session import cut_lineage
from linesight.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def rolling_hashes(turns: Column) -> Column:
    """The hash of each beginning of an array of turns: the first one, the first two, and so on."""
    start = F.array(F.lit("").cast("binary"))
    longer = lambda done, turn: F.concat(
        done, F.array(F.unhex(F.sha2(F.concat(F.element_at(done, -1), turn["hash"]), 256)))
    )
    return F.slice(F.aggregate(turns, start, longer), 2, F.greatest(F.size(turns), F.lit(1)))


def gathered(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order; repeated rows count once.

    Ties in ``turn`` are ordered by role and text, and null roles and texts count as empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat_ws("\x1f", role, text), 256))
    turn = F.struct(F.col("turn"), role.alias("role"), text.alias("text"), digest.alias("hash"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))


def longest_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The rows of ``conv_id, turns`` that do not begin another one; of equal ones the smallest conv_id."""
    # The hash of the first k turns, for every k.
    chained = conversations.select("conv_id", rolling_hashes(F.col("turns")).alias("begins"))
    chained = cut_lineage(spark, chained, "turn_hashes")
    whole = chained.select("conv_id", F.element_at("begins", -1).alias("whole"))
    unique = whole.groupBy("whole").agg(F.min("conv_id").alias("conv_id"))
    inner = chained.select(F.explode(F.slice("begins", 1, F.size("begins") - 1)).alias("whole")).distinct()
    longest = unique.join(inner, "whole", "left_anti").select("conv_id")
    return conversations.join(longest, "conv_id", "left_semi")


def render(turns: Column) -> Column:
    """Turns as marked text.  Markers inside a turn are broken up, so that a text cannot end its own turn."""

    def one(turn: Column) -> Column:
        safe = [F.replace(turn[c], F.lit("<|"), F.lit("< |")) for c in ("role", "text")]
        return F.concat(F.lit(TURN_START), safe[0], F.lit("\n"), safe[1], F.lit(TURN_END + "\n"))

    return F.array_join(F.transform(turns, one), "")


def format_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` of every conversation in ``turns (conv_id, turn, role, text)`` that no other continues.

    Turns without a conv_id belong to no conversation and are left out.
    """
    stored = cut_lineage(spark, gathered(turns.where("conv_id IS NOT NULL")), "conversations")
    longest = longest_conversations(spark, stored)
    return longest.select("conv_id", F.size("turns").alias("n_turns"), render(F.col("turns")).alias("text"))


def chat_training_text(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations, each in its longest form, as marked text."""
    return format_conversations(spark, read_table(spark, folder, "conversations"))
