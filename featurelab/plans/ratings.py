"""Jobs on the ratings history and the raw ratings feed: ingestion, merging, splits and recommenders."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.operators import recommend as R
from featurelab.operators import relational as RL
from featurelab.operators import stats as ST
from featurelab.plans.tables import read_table, table_path
from featurelab.session import scratch_path
from featurelab.sources import feeds, snapshots
from featurelab.streaming.feed import COUNTED_DELAY

SPLIT_SEED = 7
TEST_FRACTION = 0.2
ALS_SEED = 42
FACTOR_PENALTY = 0.01
TOP_K = 10
SUBSET_SIZE = 3
#: Ratings from this second on (2025-12-01) test what was recommended before; movies rated so high were liked.
BACKTEST_FROM, LIKED = 1764547200, 4


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings").select("user_id", "movie_id", "rating", "ts")


def ratings_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Feed lines parsed into typed ratings written as Parquet; bad lines go to a quarantine folder."""
    out = out_path or scratch_path(spark, "ratings-ingest")
    quarantine = quarantine_path or scratch_path(spark, "ratings-quarantine")
    good, _ = feeds.ingest_rating_feed(spark, table_path(tables_dir, "rating_feed"), out, quarantine)
    return good.select("feed_id", *feeds.RATING_COLUMNS)


def rating_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that do not parse, with the reason each failed: (feed_id, line, reason)."""
    parsed = feeds.parse_rating_lines(read_table(spark, tables_dir, "rating_feed").select("feed_id", "line"))
    return feeds.quarantined(parsed)


def ratings_feed_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The ratings history merged with the parsed feed, latest rating per (user, movie), as one snapshot.

    With a ``table_root`` that has snapshots, the newest one is the history.
    """
    root = table_root or scratch_path(spark, "ratings-history")
    parsed = feeds.parse_rating_lines(read_table(spark, tables_dir, "rating_feed").select("feed_id", "line"))
    merged = feeds.latest_ratings(snapshots.read_latest_or(spark, root, _ratings(spark, tables_dir)), feeds.good_ratings(parsed))
    snapshots.commit(merged, root)
    return snapshots.read_latest(spark, root)


def feed_late_lines(spark: SparkSession, tables_dir: str, delay_seconds: int = COUNTED_DELAY) -> DataFrame:
    """Good feed lines that arrived too long after their own time to count in the hourly counts."""
    feed = read_table(spark, tables_dir, "rating_feed").select("feed_id", "line", "received_at")
    late = feeds.parse_rating_lines(feed).where("good and ts is not null").where(feeds.is_late(delay_seconds))
    return late.select("feed_id", *feeds.RATING_COLUMNS, "received_at")


def distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user id in ratings."""
    return RL.distinct_keys(_ratings(spark, tables_dir), "user_id")


def first_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three smallest distinct user ids in ratings."""
    return RL.smallest_keys(_ratings(spark, tables_dir), "user_id", SUBSET_SIZE)


def ratings_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ratings row labelled 'train' (about 80%) or 'test' (about 20%), seeded."""
    return _ratings(spark, tables_dir).withColumn("split", RL.split_label(TEST_FRACTION, SPLIT_SEED))


def rating_rmse_movie_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting each rating by its movie's mean rating."""
    return ST.rmse_against_group_mean(_ratings(spark, tables_dir), "movie_id", "rating")


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = ratings_train_test_split(spark, tables_dir)
    return labelled.persist(StorageLevel.MEMORY_AND_DISK)


def _fit(ratings: DataFrame):
    return R.fit_factors(ratings, rank=10, max_iter=5, reg_param=FACTOR_PENALTY, seed=ALS_SEED)


def als_predict_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings predicted by factors fitted on the training part; unseen ids dropped."""
    labelled = _split(spark, tables_dir)
    model = _fit(labelled.where(F.col("split") == "train"))
    # the split is a seeded function of the scan, so the test part recomputes identically
    labelled.unpersist()
    test = labelled.where(F.col("split") == "test").select("user_id", "movie_id", "rating")
    return R.predict(model, test).select("user_id", "movie_id", "rating", "prediction")


def als_train_evaluate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on a random 80%, report held-out RMSE, and write recommendations and the split seed.

    Writes under ``out_dir``: top 10 movies per user, top 10 users per movie, the same for the
    three smallest user and movie ids, and ``split.json`` recording the seed and fractions.
    """
    out = out_dir or scratch_path(spark, "als-run")
    labelled = _split(spark, tables_dir)
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test").select("user_id", "movie_id", "rating")
    model = _fit(train)
    counts = labelled.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("test_rows"),
    ).first()
    scored = R.predict(model, test).agg(F.count(F.lit(1)).alias("n"), ST.rmse("rating", "prediction").alias("rmse")).first()
    users = RL.smallest_keys(train, "user_id", SUBSET_SIZE)
    items = RL.smallest_keys(train, "movie_id", SUBSET_SIZE)
    outputs = {
        "items_for_users": R.recommend_items(model, TOP_K),
        "users_for_items": R.recommend_users(model, TOP_K),
        "items_for_user_subset": R.recommend_items(model, TOP_K, users),
        "users_for_item_subset": R.recommend_users(model, TOP_K, items),
    }
    # independent writes: submitted together so their stages share the cluster
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        done = [pool.submit(df.write.parquet, f"{out}/{name}") for name, df in outputs.items()]
        for job in done:
            job.result()
    record = {"split_seed": SPLIT_SEED, "test_fraction": TEST_FRACTION, "als_seed": ALS_SEED}
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(f"{out}/split")
    labelled.unpersist()
    return spark.createDataFrame(
        [(int(counts["train_rows"] or 0), int(counts["test_rows"] or 0), int(scored["n"]), scored["rmse"])],
        "train_rows bigint, test_rows bigint, scored_rows bigint, rmse double",
    )


def _full_model(spark: SparkSession, tables_dir: str):
    ratings = _ratings(spark, tables_dir)
    return ratings, _fit(ratings)


def recommend_items_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 movies for every user from factors fitted on all ratings."""
    _, model = _full_model(spark, tables_dir)
    return R.recommend_items(model, TOP_K)


def recommend_users_all_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users for every movie from factors fitted on all ratings."""
    _, model = _full_model(spark, tables_dir)
    return R.recommend_users(model, TOP_K)


def recommend_items_user_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 movies for the three smallest user ids."""
    ratings, model = _full_model(spark, tables_dir)
    return R.recommend_items(model, TOP_K, RL.smallest_keys(ratings, "user_id", SUBSET_SIZE))


def recommend_users_movie_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users for the three smallest movie ids."""
    ratings, model = _full_model(spark, tables_dir)
    return R.recommend_users(model, TOP_K, RL.smallest_keys(ratings, "movie_id", SUBSET_SIZE))


def recommend_items_for_teens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 movies for every rater aged 13 to 19 according to people."""
    ratings, model = _full_model(spark, tables_dir)
    teens = (
        read_table(spark, tables_dir, "people")
        .where(F.col("age").between(13, 19))
        .select(F.col("person_id").alias("user_id"))
        .join(RL.distinct_keys(ratings, "user_id").select(F.col("user_id").cast("bigint").alias("user_id")), "user_id", "left_semi")
        .select(F.col("user_id").cast("int").alias("user_id"))
        .distinct()
    )
    return R.recommend_items(model, TOP_K, teens)


def recommendation_refresh(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Ten movies for every user that they have not rated, from factors fitted after the feed is merged."""
    ratings = ratings_feed_upsert(spark, tables_dir, table_root)
    return R.recommend_unrated(_fit(ratings), TOP_K, ratings)


def recommend_items_new_users(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Ten movies for users who are not in the saved model, from their own ratings.

    A seeded fifth of the users stands for those who joined after the training.
    """
    path = model_dir or scratch_path(spark, "ratings-model")
    side = RL.split_label_by_key(["user_id"], TEST_FRACTION, SPLIT_SEED, "known", "new")
    labelled = _ratings(spark, tables_dir).withColumn("side", side)
    _fit(labelled.where("side = 'known'")).save(path)
    return recommend_from_saved(spark, path, labelled.where("side = 'new'"))


def recommend_from_saved(spark: SparkSession, model_dir: str, ratings: DataFrame) -> DataFrame:
    """Ten unrated movies for the users of ``ratings``, whom the saved model need not know; it is not refitted."""
    factors = R.solve_users(ratings, ALSModel.load(model_dir), FACTOR_PENALTY)
    return R.recommend_unrated(R.serving_model(spark, model_dir, factors, scratch_path(spark, "serving-model")), TOP_K, ratings)


def _popular_unrated(past: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """(user_id, movie_id): for each user the ``k`` movies with most raters that they have not rated.

    Of n rated movies at most n are among the best k + n, so each user looks no further.
    """
    by_raters = Window.orderBy(F.desc("raters"), "movie_id")  # one row per movie
    places = past.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters")).select("movie_id", F.row_number().over(by_raters).alias("place"))
    rated = past.join(users, "user_id").join(places, "movie_id").groupBy("user_id").agg(F.collect_set("place").alias("rated"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("rated") + k), "rated"), 1, k)
    return rated.select("user_id", F.explode(free).alias("place")).join(places, "place").select("user_id", "movie_id")


def recommender_backtest(spark: SparkSession, tables_dir: str, cut_off: int = BACKTEST_FROM) -> DataFrame:
    """Whether ten recommended movies hit what users liked after ``cut_off`` more often than the most popular ones do."""
    ratings = _ratings(spark, tables_dir)
    later = F.coalesce(F.col("ts") >= cut_off, F.lit(False))
    past = feeds.current_ratings(ratings.where(~later)).persist(StorageLevel.MEMORY_AND_DISK)
    liked = feeds.current_ratings(ratings.where(later)).where((F.col("rating") >= LIKED) | F.isnan("rating"))
    targets = liked.select("user_id", "movie_id").join(past, ["user_id", "movie_id"], "left_anti")
    targets = targets.join(past.select("user_id").distinct(), "user_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    users = targets.select("user_id").distinct()
    tested = users.count()
    lists = {"popular": _popular_unrated(past, users, TOP_K)}
    if tested:
        lists["model"] = R.recommend_unrated(_fit(past), TOP_K, past, users).select("user_id", "movie_id")
    rows = []
    for method in ("model", "popular"):
        found = lists[method].join(targets, ["user_id", "movie_id"]).agg(F.count(F.lit(1)), F.count_distinct("user_id")).first() if tested else (0, 0)
        rows.append((method, tested, found[0], found[1] / tested if tested else None))
    return spark.createDataFrame(rows, "method string, users bigint, hits bigint, hit_rate double")


# SQL (DuckDB dialect) stating what the jobs above return; the tests compare each job with it.
_FEED_PARSE_CTE = r"""
WITH parts AS (
    SELECT feed_id, line, string_split(line, '::') AS p FROM rating_feed
), typed AS (
    SELECT feed_id, len(p) AS n,
        CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS user_id,
        CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS movie_id,
        CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(p[3] AS FLOAT) END AS rating,
        CASE WHEN len(p) = 4 AND regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS ts
    FROM parts
), good AS (
    SELECT feed_id, user_id, movie_id, rating, ts FROM typed
    WHERE n IN (3, 4) AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND NOT isinf(rating) AND NOT isnan(rating) AND (n = 3 OR ts IS NOT NULL)
)"""

RATINGS_INGEST_SQL = _FEED_PARSE_CTE + "\nSELECT feed_id, user_id, movie_id, rating, ts FROM good"

FEED_QUARANTINE_SQL = _FEED_PARSE_CTE + """
SELECT t.feed_id, f.line,
    CASE WHEN f.line = '' THEN 'empty line'
         WHEN t.n NOT IN (3, 4) THEN 'expected 3 or 4 fields separated by ::'
         WHEN t.user_id IS NULL THEN 'user id is not a 32-bit integer'
         WHEN t.movie_id IS NULL THEN 'movie id is not a 32-bit integer'
         WHEN t.rating IS NULL OR isinf(t.rating) OR isnan(t.rating) THEN 'rating is not a finite decimal number'
         ELSE 'timestamp is not a 64-bit integer' END AS reason
FROM typed t JOIN rating_feed f USING (feed_id)
WHERE t.feed_id NOT IN (SELECT feed_id FROM good)"""

RATINGS_UPSERT_SQL = _FEED_PARSE_CTE + """,
both_sources AS (
    SELECT user_id, movie_id, rating, ts, 0 AS src, CAST(NULL AS BIGINT) AS fid FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, ts, 1 AS src, feed_id AS fid FROM good
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY ts IS NOT NULL DESC, ts DESC, src DESC, coalesce(fid, -1) DESC, rating DESC) AS rn
    FROM both_sources
)
SELECT user_id, movie_id, rating, ts FROM ranked WHERE rn = 1"""

DISTINCT_RATERS_SQL = "SELECT DISTINCT user_id FROM ratings"

FIRST_USER_IDS_SQL = "SELECT DISTINCT user_id FROM ratings ORDER BY user_id LIMIT 3"

RMSE_MOVIE_MEAN_SQL = """
WITH m AS (SELECT movie_id, avg(CAST(rating AS DOUBLE)) AS mean FROM ratings GROUP BY movie_id)
SELECT CAST(count(*) AS BIGINT) AS rows, sqrt(avg((CAST(rating AS DOUBLE) - mean) * (CAST(rating AS DOUBLE) - mean))) AS rmse
FROM ratings JOIN m USING (movie_id)"""
