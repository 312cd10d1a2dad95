"""Distributed ranks and exact quantiles without a global sort in one task.

Values are first counted per distinct value (so a value held by a third of all rows becomes one
row), then range-partitioned into blocks. Each block's total count is a small table whose running
sum gives the block's offset; within a block a window over the block's own values finishes the
prefix sum. No step ever puts more than one block of distinct values into a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.session import ensure_checkpoint_dir


def cumulative_counts(df: DataFrame, key_col: str, value_col: str, num_blocks: int | None = None) -> DataFrame:
    """For each ``(key, value)``: ``cnt`` rows with that value and ``below`` rows of the key with a smaller one.

    ``df`` has one row per observation; rows with a null value are ignored.
    """
    spark = df.sparkSession
    blocks = num_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(key_col, value_col)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # Block ids come from the range partitioning, so the result is checkpointed: both uses below
    # must see the same assignment even if a stage is recomputed.
    ensure_checkpoint_dir(spark)
    ranged = counts.repartitionByRange(blocks, key_col, value_col).withColumn("_block", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(key_col, "_block").agg(F.sum("cnt").alias("_block_cnt"))
    before_block = Window.partitionBy(key_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key_col, "_block", F.coalesce(F.sum("_block_cnt").over(before_block), F.lit(0)).alias("_offset")
    )
    before_value = Window.partitionBy(key_col, "_block").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", F.coalesce(F.sum("cnt").over(before_value), F.lit(0)))
    # offsets has (number of keys) x (number of blocks) rows, both bounded by the caller.
    return within.join(F.broadcast(offsets), [key_col, "_block"]).select(
        key_col, value_col, "cnt", (F.col("_offset") + F.col("_before")).alias("below")
    )


def average_ranks(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """1-based rank of each distinct value within its key, ties sharing their average rank."""
    cum = cumulative_counts(df, key_col, value_col)
    return cum.select(key_col, value_col, (F.col("below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)).alias("rank"))


def target_ranks(n: int, probabilities: Sequence[Fraction | float]) -> list[int]:
    """Rank r of the p-quantile: the smallest r with r >= p * n (exact rational arithmetic)."""
    out = []
    for p in probabilities:
        q = Fraction(p).limit_denominator(10**9)
        r = -((-q.numerator * n) // q.denominator)
        out.append(max(1, min(n, r)))
    return out


def exact_quantiles(df: DataFrame, value_col: str, probabilities: Sequence[Fraction | float]) -> list[float | None]:
    """Exact quantiles: for each p the smallest non-null value v with at least p * n values <= v."""
    values = df.select(F.lit(0).alias("_k"), F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    cum = cumulative_counts(values, "_k", "_v")
    # the count comes from the (checkpointed) distinct-value table, not another scan of the input
    n = cum.agg(F.sum("cnt")).first()[0] or 0
    if n == 0:
        return [None for _ in probabilities]
    ranks = target_ranks(n, probabilities)
    covered = F.col("below") + F.col("cnt")
    row = cum.agg(*[F.min(F.when(covered >= F.lit(r), F.col("_v"))).alias(f"q{i}") for i, r in enumerate(ranks)]).first()
    return [row[f"q{i}"] for i in range(len(ranks))]
