"""Render logged chats as training text, keeping only the longest snapshot of each.

Chat logs often store a conversation again after every turn. Each turn gets a
rolling hash of the conversation up to it; a conversation whose whole hash is
another's prefix hash is a snapshot of that longer one and is dropped by an
anti-join. Only hashes are compared and shuffled; texts are read for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turns(messages: DataFrame, id_col: str, turn_col: str, role_col: str,
           text_col: str) -> DataFrame:
    return messages.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("user")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("conv_id is not null")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, ``length`` (turns so far), ``h1`` and ``h2`` (hash of them), ``whole``.

    A turn's hash covers its position, role and text, so the running XOR depends
    on their order; two independent 64-bit hashes rule out chance equality.
    """
    order = ["turn", "role", "digest"]
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    so_far = Window.partitionBy("conv_id").orderBy("length").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = (turns.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("digest"),
                             F.xxhash64("text", F.lit(1), "role").alias("second"))
                .withColumn("length", position))
    return (numbered
            .withColumn("h1", F.bit_xor(F.xxhash64("length", "digest")).over(so_far))
            .withColumn("h2", F.bit_xor(F.xxhash64("second", "length")).over(so_far))
            .withColumn("whole", F.lead("length").over(
                Window.partitionBy("conv_id").orderBy("length")).isNull())
            .select("conv_id", "length", "h1", "h2", "whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of each conversation that begins no longer one; of equal ones the smallest id."""
    hashes = prefix_hashes(turns)
    key = ["length", "h1", "h2"]
    whole = hashes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    begun = hashes.where("not whole").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id")


def chat_markup(role: Column, text: Column) -> Column:
    """One turn between start and end marks, with its role on the first line."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_chats(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns`` and its rendered ``text``.

    Turns follow ``turn`` (NULL first); turns with equal numbers follow role and
    text. A NULL role counts as user and a NULL text as empty; rows without a
    conversation id are left out; other columns are ignored.
    """
    turns = _turns(messages, id_col, turn_col, role_col, text_col)
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    in_order = F.sort_array(F.collect_list(F.struct(
        "turn", "role", F.xxhash64("role", "text").alias("digest"), "text")))
    return kept.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: chat_markup(t["role"], t["text"])), "")
        .alias("text"))
