"""Exact duplicates, with frequent texts taken out before the shuffle.

A Misra-Gries sketch finds the texts that may occur very often. Their counts and the rows that
stay are then computed exactly, which combines on the map side, and broadcast: a bounded table that
settles all copies of frequent texts where they lie. Only the other texts are shuffled, and none
of them has many copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import stored

#: Texts that the sketch reports, and those it keeps track of to find them.
FREQUENT, TRACKED = 1_000, 20_000


def without_blanks(text: Column) -> Column:
    """The text without any ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Which row stays of every group of texts that differ in white space only.

    The row with the most code points in its original text stays, then the smallest id. Returns one
    row per row of ``df``: ``id_col``, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.

    Null texts count as empty and are equal to blank ones. A null id stays only if its whole group
    has none. Rows that repeat an id are counted each, and stay or go together. An empty table gives
    an empty result.
    """
    rows = stored(
        df.select(
            F.col(id_col).alias("id"),
            F.sha2(without_blanks(F.col(text_col)).cast("binary"), 256).alias("digest"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("length"),
        ),
        "text-digests",
    )
    first = F.min(F.struct(-F.col("length"), F.col("id").isNull(), F.col("id").alias("id")))
    found = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("found"))
    frequent = found.select(F.explode("found.item").alias("digest"))
    winners = stored(
        rows.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(first["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "frequent-texts",
    )
    settled = rows.join(F.broadcast(winners), "digest")
    same_text = Window.partitionBy("digest")
    others = (
        rows.join(F.broadcast(winners), "digest", "left_anti")
        .withColumn("keep_id", first.over(same_text)["id"])
        .withColumn("group_size", F.count(F.lit(1)).over(same_text))
    )
    return settled.unionByName(others).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
