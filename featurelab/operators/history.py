"""Tables over time: values as they were at a moment, and daily summaries that answer any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.times import FIRST_SECOND, LAST_SECOND

#: Sketch sizes: the distinct count has a standard error of 0.6%, a quantile's rank one of about 0.3%.
_DISTINCT_SIZE, _QUANTILE_SIZE = 15, 1000
#: A key with more facts or more updates than this is merged in several tasks.
BUSY = 100_000


def as_of(facts: DataFrame, updates: DataFrame, key: str, time: str, order: str, values: Sequence[str], changed: str, blocks: int) -> DataFrame:
    """``facts`` with the newest non-null of each of ``values`` among the key's ``updates`` up to the fact's time.

    ``updates`` has ``key``, ``time``, ``values`` and ``order``, which decides between equal times.
    ``changed`` becomes the time of the newest of those updates. Facts without a time or an earlier
    update get nulls; none is lost or repeated.

    Facts and updates are merged in the order of time. For keys with very many rows, time is cut into
    ``blocks`` with about equally many facts, and each block is merged by itself, so that such a key is
    spread over tasks. What holds at the start of a block comes from one row per key and earlier block.
    """
    counts = [df.groupBy(F.col(key).alias("busy")).count().where(F.col("count") > BUSY).select("busy") for df in (facts, updates)]
    busy = F.broadcast(counts[0].union(counts[1]).distinct().withColumn("cut", F.lit(True)))
    cuts = facts.agg(F.percentile_approx(time, [k / blocks for k in range(1, blocks)], 10 * blocks)).first()[0] if blocks > 1 else None
    cuts = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<long>")
    block = F.when(F.col("cut").isNull(), -1).when(F.col(time).isNotNull(), F.size(F.filter(cuts, lambda cut: cut <= F.col(time)))).alias("block")
    marked = lambda df: df.join(busy, F.col(key).eqNullSafe(F.col("busy")), "left")
    held = [*values, changed]
    fact = F.struct(*facts.columns)
    events = marked(updates).select(F.col(key).alias("key"), block, F.col(time).alias("at"), F.lit(0).alias("kind"), F.col(order).alias("nth"), *values, F.col(time).alias(changed))
    rows = marked(facts).select(F.col(key).alias("key"), block, F.col(time).alias("at"), F.lit(1).alias("kind"), fact.alias("fact"))

    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("at", "nth", c))).alias(c) for c in held]
    is_cut = "block is null or block >= 0"
    in_block = events.where(is_cut).select("key", "block", "at", "nth", *held).unionByName(rows.where(is_cut).select("key", "block").distinct(), allowMissingColumns=True)
    in_block = in_block.groupBy("key", "block").agg(*newest)
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = in_block.select("key", "block", F.lit(-1).alias("kind"), *[F.last(F.col(c)[c], ignorenulls=True).over(earlier).alias(c) for c in held])

    so_far = Window.partitionBy("key", "block").orderBy("at", "kind", "nth").rowsBetween(Window.unboundedPreceding, 0)
    merged = events.unionByName(rows, allowMissingColumns=True).unionByName(begun, allowMissingColumns=True)
    merged = merged.select("kind", "fact", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in held])
    return merged.where("kind = 1").select("fact.*", *held)


def on_days(seconds: str, first: int, last: int | None = None) -> F.Column:
    """Whether a time in seconds since 1970 lies on the days from ``first`` to ``last``, numbered from 1970 on."""
    return F.col(seconds).between(first * 86400, ((first if last is None else last) + 1) * 86400 - 1)


def daily_summaries(df: DataFrame, time: str, user: str, value: str) -> DataFrame:
    """One row per UTC day with rows: their number and sketches of the distinct users and of the values.

    Rows without a time in the years 1 to 9999 are left out. NaN values count as the largest.
    """
    dated = df.where(F.col(time).between(FIRST_SECOND, LAST_SECOND))
    number = F.isnan(value)
    return dated.groupBy(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(time) / 86400).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(user, _DISTINCT_SIZE).alias("users"),
        F.kll_sketch_agg_float(F.when(number, float("inf")).otherwise(F.col(value)).cast("float"), _QUANTILE_SIZE).alias("values"),
        F.count_if(number).alias("nans"),
    )


def _answers() -> list:
    """Aggregates over summaries, to be read with :func:`_read`."""
    return [
        F.sum("rows").alias("rows"), F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_float("values", _QUANTILE_SIZE).alias("values"), F.sum("nans").alias("nans"),
    ]


def _read(quantiles: Sequence[float]) -> list:
    # The sketch holds a NaN as infinity. It is one if there are fewer numbers than the quantile's rank.
    is_number = lambda q: F.col("rows") - F.col("nans") >= F.ceil(F.lit(q) * F.col("rows"))
    value = lambda q: F.when(is_number(q), F.kll_sketch_get_quantile_float("values", F.lit(q))).otherwise(float("nan")).cast("float")
    return ["rows", F.hll_sketch_estimate("users").alias("users"), *[value(q).alias(f"q{round(100 * q)}") for q in quantiles]]


def activity_between(summaries: DataFrame, first: str, last: str, quantiles: Sequence[float]) -> DataFrame:
    """One row (rows, users, q25 and so on) for the days from ``first`` to ``last``, from their summaries alone."""
    return summaries.where(F.col("day").between(first, last)).agg(*_answers()).select(*_read(quantiles))


def rolling_activity(summaries: DataFrame, days: int, quantiles: Sequence[float]) -> DataFrame:
    """``day`` and the same columns for each summary's day and the ``days`` - 1 before it."""
    spread = summaries.withColumn("summed", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    summed = spread.join(summaries.select(F.col("day").alias("summed")), "summed").groupBy("summed").agg(*_answers())
    return summed.select(F.col("summed").alias("day"), *_read(quantiles))
