"""Physical-plan checks: hot keys are pre-aggregated before a shuffle, no step funnels rows into one task."""

import re

from pyspark.sql import functions as F

from featurelab.operators import ranking, stats
from featurelab.operators import text as X
from featurelab.sources import feeds


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _skewed_ratings(spark):
    # one user holds a third of the rows
    rows = [(7, m % 50, float(m % 5 + 1), m) for m in range(300)] + [(u, u % 50, 3.0, u) for u in range(600)]
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts bigint")


def _exchange_inputs(plan):
    """For each shuffle exchange, the operator line right below it."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line:
            out.append(lines[i + 1] if i + 1 < len(lines) else "")
    return out


def test_groupings_are_partially_aggregated_before_the_shuffle(spark):
    ratings = _skewed_ratings(spark)
    texts = spark.createDataFrame([(1, "a a b"), (2, "a c"), (3, None)], "id long, text string")
    feed = spark.createDataFrame([(1, 7, 1, 4.0, 5)], "feed_id long, user_id int, movie_id int, rating float, ts bigint")
    for df in (
        X.word_counts(texts, "text"),
        stats.rmse_against_group_mean(ratings, "movie_id", "rating"),
        feeds.latest_ratings(ratings, feed),
    ):
        below = _exchange_inputs(_plan(df))
        assert below, "expected a shuffle"
        for line in below:
            assert re.search(r"(HashAggregate|SortAggregate|ObjectHashAggregate)\(.*partial_", line) or "Sort [" in line, line


def test_top_terms_limit_per_document_before_the_shuffle(spark):
    weights = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 0.5)], "id long, term string, w double")
    plan = _plan(X.top_terms(weights, "id", "term", "w", 5))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ranks_need_no_single_partition_window(spark):
    df = spark.createDataFrame([(0, float(v % 7)) for v in range(200)], "k int, v double")
    plan = _plan(ranking.cumulative_counts(df, "k", "v"))
    assert "SinglePartition" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "windowspecdefinition(k#" in line, line


def test_hashed_tf_idf_applies_weights_without_a_join(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "b c"), (3, "  ")], "id long, text string")
    out = X.hashed_tf_idf(docs, "id", "text", 16)
    plan = _plan(out)
    assert "Join" not in plan and "Exchange" not in plan
    rows = {(r.id, r.bucket): r.tf_idf for r in out.collect()}
    assert len(rows) > 0 and all(v >= 0 for v in rows.values())


def test_bounded_broadcast_only(spark):
    """The only explicit broadcast in rank computation is the per-block offset table."""
    df = spark.createDataFrame([(p, float(v)) for p in range(3) for v in range(50)], "k int, v double")
    plan = _plan(ranking.cumulative_counts(df, "k", "v"))
    assert plan.count("BroadcastExchange") <= 1


def test_terms_are_counted_without_a_shuffle(spark):
    docs = spark.createDataFrame([(1, "b a  b"), (2, " "), (3, None), (4, "")], "id long, text string")
    counts = X.term_counts(docs, "id", "text")
    assert "Exchange" not in _plan(counts)
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2)]


def test_join_of_a_hot_term_is_spread(spark):
    counts = spark.range(400).selectExpr("id", "'everywhere' AS term", "1L AS tf")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        weights = X.tf_idf(counts, "id", "term", 400).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(weights) == 400 and len({r.task for r in weights}) > 2
