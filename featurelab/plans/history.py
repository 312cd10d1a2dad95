"""Jobs on how ratings change over time: profiles of the day, means kept up to date, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import history as H
from featurelab.plans.people import PROFILE_ROWS_SQL
from featurelab.plans.ratings import RATINGS_UPSERT_SQL, ratings_feed_upsert
from featurelab.plans.tables import read_table
from featurelab.session import scratch_path
from featurelab.sources import feeds, profiles, snapshots

ACTIVITY_DAYS = 30
QUARTILES = (0.25, 0.5, 0.75)


def rating_profile_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with the rater's age, city and favourite colour as they were known at that time."""
    ratings = read_table(spark, tables_dir, "ratings").select(*feeds.RATING_COLUMNS)
    parsed = profiles.parse_profiles(read_table(spark, tables_dir, "profile_json"))
    updates = parsed.where("valid and person_id is not null and updated_at is not null").select(
        F.col("person_id").alias("user_id"), F.col("updated_at").alias("ts"), "record_id", "age", "city", "favorite_color"
    )
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return H.as_of(ratings, updates, "user_id", "ts", "record_id", ["age", "city", "favorite_color"], "profile_updated_at", blocks)


def _movie_totals(pairs: DataFrame) -> DataFrame:
    """(movie_id, raters, total, nans) of one rating per user and movie; NaN ratings are counted by themselves."""
    return pairs.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.sum(F.nanvl(F.col("rating").cast("double"), F.lit(0.0))).alias("total"), F.count_if(F.isnan("rating")).alias("nans")
    )


def changed_pairs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """(user_id, movie_id, old_rating, rating) of the pairs that are new or have another rating in the newer snapshot."""
    before = older.select("user_id", "movie_id", F.col("rating").alias("old_rating"))
    both = newer.select("user_id", "movie_id", "rating").join(before, ["user_id", "movie_id"], "left")
    return both.where(~F.col("rating").eqNullSafe(F.col("old_rating"))).select("user_id", "movie_id", "old_rating", "rating")


def movie_means_update(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each movie's raters and mean rating after the feed is merged, updated from the changed pairs only.

    Under ``root`` lie the rating history, the changed pairs of each merge and the movies' totals, as
    numbered snapshots; a further run with the same ``root`` builds on the newest ones.
    """
    root = root or scratch_path(spark, "movie-means")
    history, changes, totals = (f"{root}/{name}" for name in ("history", "changes", "totals"))
    if not snapshots.committed_snapshots(spark, history):
        snapshots.commit(feeds.current_ratings(read_table(spark, tables_dir, "ratings")), history)
    older = snapshots.read_latest(spark, history)
    old = snapshots.read_latest_or(spark, totals, _movie_totals(older)).select("movie_id", "raters", "total", "nans")
    newer = ratings_feed_upsert(spark, tables_dir, history)
    snapshots.commit(changed_pairs(older, newer), changes)

    changed = snapshots.read_latest(spark, changes)
    gone = changed.where("old_rating is not null").select("movie_id", F.col("old_rating").alias("rating"), F.lit(-1).alias("times"))
    moved = changed.select("movie_id", "rating", F.lit(1).alias("times")).unionByName(gone).groupBy("movie_id").agg(
        F.sum("times").alias("more_raters"),
        F.sum(F.col("times") * F.nanvl(F.col("rating").cast("double"), F.lit(0.0))).alias("more"),
        F.sum(F.when(F.isnan("rating"), F.col("times")).otherwise(0)).alias("more_nans"),
    )
    sums = {"raters": "more_raters", "total": "more", "nans": "more_nans"}
    updated = old.withColumnsRenamed({name: f"old_{name}" for name in sums}).join(moved, "movie_id", "full_outer").fillna(0)
    snapshots.commit(updated.select("*", *[(F.col(f"old_{name}") + F.col(more)).alias(name) for name, more in sums.items()]), totals)

    def mean(before: str = ""):
        value = F.try_divide(f"{before}total", F.col(f"{before}raters"))
        return F.when(F.col(f"{before}nans") > 0, float("nan")).otherwise(value).alias(f"{before}mean_rating")

    return snapshots.read_latest(spark, totals).select("movie_id", "raters", mean(), "old_raters", mean("old_"))


def write_summaries(ratings: DataFrame, path: str) -> None:
    """Add the daily summaries of ``ratings`` to those in ``path``, one folder a day."""
    H.daily_summaries(ratings, "ts", "user_id", "rating").write.mode("append").partitionBy("day").parquet(path)


def rating_activity(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Ratings, distinct raters and rating quartiles of the 30 days up to each day, from stored summaries."""
    path = path or scratch_path(spark, "rating-activity")
    write_summaries(read_table(spark, tables_dir, "ratings"), path)
    names = {"rows": "ratings", "users": "raters", "q25": "rating_p25", "q50": "rating_p50", "q75": "rating_p75"}
    return H.rolling_activity(spark.read.parquet(path), ACTIVITY_DAYS, QUARTILES).withColumnsRenamed(names)


# SQL (DuckDB dialect) stating what the jobs above return; the tests compare each job with it.
PROFILE_AT_TIME_SQL = PROFILE_ROWS_SQL + """,
updates AS (SELECT * FROM parsed WHERE valid AND person_id IS NOT NULL AND updated_at IS NOT NULL),
numbered AS (SELECT *, row_number() OVER () AS row_id FROM ratings),
joined AS (
    SELECT r.row_id, any_value(r.user_id) AS user_id, any_value(r.movie_id) AS movie_id, any_value(r.rating) AS rating, any_value(r.ts) AS ts,
        arg_max(u.age, (u.updated_at, u.record_id)) FILTER (u.age IS NOT NULL) AS age,
        arg_max(u.city, (u.updated_at, u.record_id)) FILTER (u.city IS NOT NULL) AS city,
        arg_max(u.favorite_color, (u.updated_at, u.record_id)) FILTER (u.favorite_color IS NOT NULL) AS favorite_color,
        max(u.updated_at) AS profile_updated_at
    FROM numbered r LEFT JOIN updates u ON u.person_id = r.user_id AND u.updated_at <= r.ts
    GROUP BY r.row_id
)
SELECT user_id, movie_id, rating, ts, age, city, favorite_color, profile_updated_at FROM joined"""

MOVIE_MEANS_SQL = f"""
WITH older AS (
    SELECT movie_id, rating FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts IS NOT NULL DESC, ts DESC, rating DESC) AS rn FROM ratings
    ) WHERE rn = 1
), newer AS ({RATINGS_UPSERT_SQL}),
old_means AS (SELECT movie_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS mean FROM older GROUP BY movie_id),
means AS (SELECT movie_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS mean FROM newer GROUP BY movie_id)
SELECT m.movie_id, m.n AS raters, m.mean AS mean_rating, coalesce(o.n, 0) AS old_raters, o.mean AS old_mean_rating
FROM means m LEFT JOIN old_means o USING (movie_id)"""
