"""Mixing sources of documents to target weights, measured in words or any other size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import by_size, stored
from featurelab.llm.words import BLANK

#: Every source is dealt into this many ranges of its hash-random keys.
RANGES = 4_096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the given weights dealt out in turn to the sources in code point order, null last.

    ``sources`` has one row per source, so its one ordered window stays small.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - F.lit(1)
    chosen = F.get(F.array(*[F.lit(float(w)) for w in weights]), (turn % F.lit(len(weights))).cast("int"))
    return sources.select("source", chosen.alias("weight"))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size, weight) with each source's ``target``.

    The targets add up to ``share`` times all sizes and follow the weights, but none exceeds
    ``most`` times its source's size; what that cuts off goes to the others by weight.
    """
    cap = F.col("source_size") * F.lit(float(most))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while True:
        full = F.lit(rate) * F.col("weight") > cap
        n, fixed, open_weight = sizes.agg(
            F.count_if(full), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == capped or not open_weight:
            return sizes.withColumn("target", F.least(cap, F.lit(rate) * F.col("weight")) if open_weight else cap)
        rate, capped = (share * total - fixed) / open_weight, n


def mix_sources(
    df: DataFrame,
    id_col: str,
    source_col: str,
    size: Column,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    order_col: str | None = None,
) -> DataFrame:
    """How much of each document a mix takes so that every source gives its target exactly.

    Documents of a source are put in the order of a hash of ``order_col``, their id by default. Their running sizes, summed
    within ranges of the hash and then across them, cut the source at its target. A target beyond
    the source's size takes everything once or more before the cut; the document on the cut is taken
    in part. Returns one row per row of ``df``: ``id_col``, ``source`` , ``size``, ``source_size``,
    ``target`` and ``taken``, repeats counted.

    A null source is a source of its own. Documents without size take nothing. Null ids and rows
    that repeat an id are rows like others; which of several equal ids is cut is open. An empty
    table gives an empty result.
    """
    key = F.xxhash64(F.col(order_col or id_col), F.lit(seed))
    rows = stored(
        df.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            # joins below need a value for null that no source has
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source_key"),
            size.alias("size"),
            key.alias("key"),
            F.shiftright(key, 64 - RANGES.bit_length() + 1).alias("range"),
        ),
        "document-sizes",
    )
    ranges = stored(
        rows.groupBy("source_key", "range").agg(F.first("source").alias("source"), F.sum("size").alias("range_size")),
        "range-sizes",
    )
    sizes = ranges.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("range_size").alias("source_size"))
    sizes = stored(sizes.join(cycled_weights(sizes, weights).withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))), "source-sizes")
    targets = source_targets(sizes, share, most).select("source_key", "source_size", "target")

    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets, "source_key")
        .select("source_key", "range", "start", "source_size", "target"),
        "range-starts",
    )
    before = Window.partitionBy("source_key", "range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0))).join(
        starts, ["source_key", "range"]
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("within")
    taken = epochs * F.col("size") + F.least(F.col("size"), F.greatest(F.lit(0), rest))
    return placed.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def repeated_documents(df: DataFrame, mix: DataFrame, id_col: str) -> DataFrame:
    """The documents of a mix with ``df``'s columns, each as often as the mix takes it.

    A document taken in part is given whole, at most one of each source. ``df`` has unique ids.
    """
    copies = mix.where("taken > 0").select(
        F.col(id_col).alias("_taken_id"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_copies")
    )
    columns = [F.col(c) for c in df.columns]
    return (
        df.join(by_size(stored(copies, "mix-copies")), F.col(id_col).eqNullSafe(F.col("_taken_id")))
        .select(*columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
        .drop("_copy")
    )
