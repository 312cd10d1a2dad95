"""Reports on movies and on search keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.text import lower_chars
from featurelab.operators.classify import score_text
from featurelab.plans.classify import train_sentiment_model
from featurelab.plans.tables import read_table
from featurelab.session import scratch_path
from featurelab.sources.feeds import current_ratings


def movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's raters and mean current rating beside the number of its reviews and of the positive ones.

    The sentiment model judges reviews without a label.
    """
    current = current_ratings(read_table(spark, tables_dir, "ratings"))
    rated = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "movie_id", "text", "label")
    model = train_sentiment_model(spark, tables_dir, scratch_path(spark, "sentiment-model"), scratch_path(spark, "sentiment-definition"))
    judged = score_text(model, reviews.where("label is null and text is not null"), "movie_id").select("movie_id", F.col("prediction").alias("label"))
    judged = judged.unionByName(reviews.where("label is not null").select("movie_id", "label"))
    reviewed = judged.groupBy("movie_id").agg(F.count(F.lit(1)).alias("judged_reviews"), F.count_if(F.col("label") == 1).alias("positive_reviews"))
    movies = reviews.select("movie_id").distinct().join(reviewed, "movie_id", "left").join(rated, "movie_id", "full_outer")
    return movies.fillna(0, ["raters", "judged_reviews", "positive_reviews"]).select("movie_id", "raters", "mean_rating", "judged_reviews", "positive_reviews")


def keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's keywords with hits and rank, and how far each rose or fell since the month before.

    Spellings that differ in case or in outer white space are one keyword. Ranks come from how many
    keywords have each number of hits, which are far fewer rows than the keywords.
    """
    keyword = lower_chars(F.regexp_replace("keyword", r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", ""))
    stats = read_table(spark, tables_dir, "keyword_stats").select(F.trunc("captured_at", "month").alias("month"), keyword.alias("keyword"), "hits")
    totals = stats.where("keyword != ''").groupBy("month", "keyword").agg(F.sum("hits").alias("hits"))
    more = Window.partitionBy("month").orderBy(F.desc("hits")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.groupBy("month", "hits").agg(F.count(F.lit(1)).alias("n")).select("month", "hits", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("rank"))
    ranked = totals.join(ranks, ["month", "hits"]).select("month", "keyword", "hits", "rank")
    before = ranked.select(F.add_months("month", 1).alias("month"), "keyword", F.col("rank").alias("previous_rank"))
    return ranked.join(before, ["month", "keyword"], "left").select("*", (F.col("previous_rank") - F.col("rank")).alias("rise"))


# SQL (DuckDB dialect) stating what the job returns; the tests compare the two.
KEYWORD_TRENDS_SQL = """
WITH totals AS (
    SELECT CAST(date_trunc('month', captured_at) AS DATE) AS month, lower(trim(keyword, E' \\t\\n\\x0B\\f\\r')) AS keyword, CAST(sum(hits) AS BIGINT) AS hits
    FROM keyword_stats GROUP BY 1, 2 HAVING keyword <> ''
), ranked AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY hits DESC) AS rank FROM totals)
SELECT r.month, r.keyword, r.hits, r.rank, b.rank AS previous_rank, b.rank - r.rank AS rise
FROM ranked r LEFT JOIN ranked b ON b.keyword = r.keyword AND b.month + INTERVAL 1 MONTH = r.month"""
