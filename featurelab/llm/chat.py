"""Chat logs as training texts, without conversations that a longer log repeats.

A service that logs a conversation after every turn stores each one many times, as ever longer
prefixes. Rolling hashes of the turns tell which logged conversations begin a longer one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.storage import by_size, stored


def _turn(*more: Column) -> Column:
    """Turns in this order: by number, those without one last, then by content."""
    return F.struct(F.col("turn").isNull().alias("late"), F.col("turn").alias("turn"), F.col("content").alias("content"), *more)


def _rolling(turns: Column) -> Column:
    """The hashes of the first turn, the first two, and so on."""
    return F.aggregate(
        turns,
        F.array(F.lit(42).cast("long")),
        lambda hashes, turn: F.concat(hashes, F.array(F.xxhash64(F.element_at(hashes, -1), turn["content"]))),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations (conversation, turns) of ``turns`` (conversation, turn, content) that begin no longer one.

    Of equal conversations the smallest id stays.
    """
    hashed = stored(
        turns.groupBy("conversation")
        .agg(F.array_sort(F.collect_set(_turn())).alias("turns"))
        .select("conversation", F.size("turns").alias("turns"), _rolling(F.col("turns")).alias("hashes")),
        "conversation-hashes",
    )
    whole = hashed.groupBy("turns", F.element_at("hashes", -1).alias("hash")).agg(
        F.min(F.struct(F.col("conversation").isNull(), F.col("conversation").alias("id")))["id"].alias("conversation"),
        F.count(F.lit(1)).alias("copies"),
    )
    begun = (
        hashed.select(F.posexplode(F.slice("hashes", F.lit(1), F.col("turns"))).alias("turns", "hash"))
        .where("turns > 0")
        .distinct()
    )
    return whole.join(begun, ["turns", "hash"], "left_anti").select("conversation", "turns", "copies")


def _without_marks(text: Column, marks: list[str]) -> Column:
    """``text`` with a backslash after the first character of every mark in it."""
    for mark in marks:
        text = F.regexp_replace(text, F.lit(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})"), F.lit(mark[0].replace("$", r"\$") + "\\\\"))
    return text


def chat_texts(
    df: DataFrame,
    conversation_col: str,
    turn_col: str,
    role_col: str,
    text_col: str,
    turn_start: str = "<|{role}|>\n",
    turn_end: str = "\n<|end|>\n",
) -> DataFrame:
    """One training text for every logged conversation that no other log contains as its beginning.

    Turns are compared by role and text. Returns ``conversation_col``, ``turns`` (how many),
    ``copies`` (equal logs, this one included) and ``chat``, the turns rendered in order between
    ``turn_start``, where ``{role}`` stands for the role, and ``turn_end``.

    Roles and texts cannot start or end a turn: a backslash after its first character breaks up any
    ``turn_start`` (what comes before the role) or ``turn_end`` in them. Markers of one character are
    too common in texts for that and stay.

    A null role reads as ``unknown`` and a null text as empty. Turns without a number come last,
    ordered by content. A turn logged twice (same number, role and text) counts once; different turns
    with one number all stay. Turns without a conversation id form one conversation. An empty table
    gives an empty result.
    """
    role, text = F.coalesce(role_col, F.lit("unknown")), F.coalesce(text_col, F.lit(""))
    turns = df.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("content"),
        role.alias("role"),
        text.alias("text"),
    )
    kept = stored(maximal_conversations(turns.select("conversation", "turn", "content")), "kept-conversations")
    kept = kept.withColumnRenamed("conversation", "kept_id")
    before, after = turn_start.split("{role}")
    marks = [mark for mark in (before.strip(), turn_end.strip()) if len(mark) > 1]
    rendered = F.transform(
        F.array_sort(F.collect_set(_turn(F.col("role"), F.col("text")))),
        lambda t: F.concat(F.lit(before), _without_marks(t["role"], marks), F.lit(after), _without_marks(t["text"], marks), F.lit(turn_end)),
    )
    return (
        turns.join(by_size(kept), F.col("conversation").eqNullSafe(F.col("kept_id")))
        .groupBy("conversation")
        .agg(F.first("turns").alias("turns"), F.first("copies").alias("copies"), F.array_join(rendered, "").alias("chat"))
        .withColumnRenamed("conversation", conversation_col)
    )
