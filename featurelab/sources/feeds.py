"""The ratings feed: parse ``user::movie::rating[::ts]`` lines into typed rows, quarantining bad ones.

Parsing is a single projection of column expressions (split, regular expressions and ``try_cast``),
so it runs inside whole-stage codegen in both batch and streaming jobs. A line is good when it has
3 or 4 ``::``-separated fields and nothing else: integer user and movie ids within 32 bits, a
finite decimal rating and, when present, an integer epoch-seconds timestamp within 64 bits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "::"
INTEGER_FIELD = "^-?[0-9]+\\z"
DECIMAL_FIELD = "^[+-]?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\\z"

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _integer(text: Column, type_name: str) -> Column:
    """The text as an integer of ``type_name`` if it is only digits (optionally signed) and fits."""
    return F.when(text.rlike(INTEGER_FIELD), text.try_cast(type_name))


def parse_rating_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_id, movie_id, rating, ts``, a ``good`` flag and a ``reason`` for bad lines."""
    parts = F.split(F.col(line_col), SEPARATOR, -1)
    n = F.size(parts)
    user = _integer(_field(parts, 0), "int")
    movie = _integer(_field(parts, 1), "int")
    rating_text = _field(parts, 2)
    rating = F.when(rating_text.rlike(DECIMAL_FIELD), rating_text.try_cast("float"))
    rating_ok = rating.isNotNull() & ~F.isnan(rating) & (F.abs(rating) != F.lit(float("inf")))
    ts = F.when(n == 4, _integer(_field(parts, 3), "bigint"))
    ts_ok = (n == 3) | ts.isNotNull()
    reason = (
        F.when(F.col(line_col) == "", F.lit("empty line"))
        .when(~n.isin(3, 4), F.lit("expected 3 or 4 fields separated by ::"))
        .when(user.isNull(), F.lit("user id is not a 32-bit integer"))
        .when(movie.isNull(), F.lit("movie id is not a 32-bit integer"))
        .when(~rating_ok, F.lit("rating is not a finite decimal number"))
        .when(~ts_ok, F.lit("timestamp is not a 64-bit integer"))
    )
    return df.select(
        "*",
        user.alias("user_id"),
        movie.alias("movie_id"),
        F.when(rating_ok, rating).alias("rating"),
        ts.alias("ts"),
        reason.isNull().alias("good"),
        reason.alias("reason"),
    )


def good_ratings(parsed: DataFrame, id_col: str = "feed_id") -> DataFrame:
    return parsed.where("good").select(id_col, *RATING_COLUMNS)


def is_late(delay_seconds: int) -> Column:
    """Whether a line arrived (``received_at``) more than ``delay_seconds`` after its own time ``ts``."""
    micros = (F.col("ts").cast("decimal(38,0)") + F.lit(delay_seconds)) * F.lit(1_000_000)
    return F.unix_micros("received_at").cast("decimal(38,0)") > micros


def quarantined(parsed: DataFrame, id_col: str = "feed_id", line_col: str = "line") -> DataFrame:
    return parsed.where(~F.col("good")).select(id_col, line_col, "reason")


class BadFeedLine(ValueError):
    """Raised by strict ingestion, naming the first line (by id) that does not parse."""


def first_bad_line(parsed: DataFrame, id_col: str = "feed_id", line_col: str = "line"):
    """The bad line with the smallest id, or None; a distributed top-1, not a collect of all."""
    rows = quarantined(parsed, id_col, line_col).orderBy(id_col).limit(1).collect()
    return rows[0] if rows else None


def ingest_rating_feed(
    spark: SparkSession,
    feed_path: str,
    out_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse the feed table at ``feed_path`` and write typed ratings and quarantined lines as Parquet.

    ``mode`` is the save mode of both outputs (``errorifexists`` fails on an existing target,
    ``overwrite`` replaces it). In strict mode nothing is written if any line is bad; the error
    names the first bad line. Returns the written tables, read back.
    """
    feed = spark.read.parquet(feed_path).select("feed_id", "line")
    parsed = parse_rating_lines(feed)
    if strict:
        bad = first_bad_line(parsed)
        if bad is not None:
            raise BadFeedLine(f"feed line {bad['feed_id']} does not parse ({bad['reason']}): {bad['line']!r}")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good_ratings(parsed).write.mode(mode).parquet(out_path)
        quarantined(parsed).write.mode(mode).parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(out_path), spark.read.parquet(quarantine_path)


def latest_ratings(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Keep one rating per (user_id, movie_id): the greatest ``ts`` wins, null being oldest.

    Among equal ``ts`` a feed row beats a history row and a larger ``feed_id`` a smaller one; then
    the higher rating wins. One grouping with ``max`` over an ordered struct (partially aggregated
    on the map side, so a hot user costs one row per task before the shuffle).
    """
    hist = history.select(*RATING_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_fid"))
    new = feed.select(*RATING_COLUMNS, F.lit(1).alias("_src"), F.col("feed_id").cast("bigint").alias("_fid"))
    both = hist.unionByName(new)
    order_key = F.struct(
        F.col("ts").isNotNull().alias("has_ts"),
        F.coalesce(F.col("ts"), F.lit(0)).alias("ts_key"),
        F.col("_src").alias("src"),
        F.coalesce(F.col("_fid"), F.lit(-1)).alias("fid"),
        F.col("rating").alias("rating_key"),
        F.col("ts").alias("ts"),
        F.col("rating").alias("rating"),
    )
    best = both.groupBy("user_id", "movie_id").agg(F.max(order_key).alias("_best"))
    return best.select("user_id", "movie_id", F.col("_best.rating").alias("rating"), F.col("_best.ts").alias("ts"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the greatest ``ts`` wins, null being oldest, then the higher rating."""
    newest = F.max(F.struct(F.col("ts").isNotNull(), F.col("ts").alias("ts"), F.col("rating").alias("rating"))).alias("newest")
    return ratings.groupBy("user_id", "movie_id").agg(newest).select("user_id", "movie_id", "newest.rating", "newest.ts")
