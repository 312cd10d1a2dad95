"""Ratings over time against SQL and plain Python, with a user who has a third of all rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from featurelab.operators import history as H
from featurelab.plans import history, reports
from featurelab.plans.tables import read_table
from tests.conftest import assert_matches_sql, rows_of


@pytest.mark.parametrize("job, sql", [
    (history.rating_profile_at_time, history.PROFILE_AT_TIME_SQL), (history.movie_means_update, history.MOVIE_MEANS_SQL), (reports.keyword_trends, reports.KEYWORD_TRENDS_SQL),
])
def test_jobs_match_their_sql(spark, sf0001, data_root, job, sql):
    for tables in (sf0001, f"{data_root}/odd"):
        assert_matches_sql(job(spark, tables), sql, tables)


def test_values_as_of_a_time_with_a_hot_user(spark):
    r = random.Random(4)
    facts = [(1 if r.random() < 0.4 else r.randint(2, 9), r.choice([None, *range(60)]), k) for k in range(400)]
    updates = [(r.randint(1, 9), r.randint(0, 60), k, r.choice([None, "x", "y", "z"]), r.choice([None, 1, 2])) for k in range(80)]
    columns = ["u", "t", "fact"]
    df = H.as_of(spark.createDataFrame(facts, "u int, t long, fact int"), spark.createDataFrame(updates, "u int, t long, n int, color string, size int"), "u", "t", "n", ["color", "size"], "changed", 7)

    def newest(fact, k):
        known = [(t, n, row[k]) for row in updates for u, t, n in [row[:3]] if u == fact[0] and fact[1] is not None and t <= fact[1] and row[k] is not None]
        return max(known)[2] if known else None

    assert df.columns == [*columns, "color", "size", "changed"]
    assert rows_of(df) == sorted([(*fact, newest(fact, 3), newest(fact, 4), newest(fact, 1)) for fact in facts], key=repr)


def test_cutting_busy_keys_changes_no_value(spark, monkeypatch):
    r = random.Random(6)
    facts = spark.createDataFrame([(r.choice([1, 1, 1, 2, 3, None]), r.choice([None, *range(60)]), k) for k in range(300)], "u int, t long, fact int")
    updates = spark.createDataFrame([(r.choice([1, 2, 2, 3, None]), r.randint(0, 60), k, r.choice([None, "x", "y"])) for k in range(90)], "u int, t long, n int, color string")
    found = []
    for busy in (1000, 80, 0):
        monkeypatch.setattr(H, "BUSY", busy)
        found.append(rows_of(H.as_of(facts, updates, "u", "t", "n", ["color"], "changed", 5)))
    assert found[0] == found[1] == found[2] and len(found[0]) == 300


def test_means_stay_right_over_several_merges(spark, tmp_path):
    """Made-up feeds: one replaces a rating, one brings a new movie and a NaN leaves again."""
    rate = lambda rows: spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts long")
    rate([(1, 5, 4.0, 10), (1, 5, 2.0, 5), (2, 5, 1.0, None), (3, 6, math.nan, 1)]).write.parquet(f"{tmp_path}/ratings.parquet")
    got = []
    for k, lines in enumerate([["2::5::3::20"], ["1::7::5::30", "3::6::2::31"], ["3::6::2::31"]]):
        feed = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "feed_id long, line string")
        tables = tmp_path / f"day{k}"
        tables.mkdir()
        (tables / "ratings.parquet").symlink_to(tmp_path / "ratings.parquet")
        feed.write.parquet(f"{tables}/rating_feed.parquet")
        got.append({r[0]: tuple(r)[1:] for r in history.movie_means_update(spark, str(tables), str(tmp_path / "means")).collect()})
    assert got[0][5] == (2, 3.5, 2, 2.5) and math.isnan(got[0][6][1])
    assert got[1][7] == (1, 5.0, 0, None) and got[1][6][:2] == (1, 2.0) and got[1][5] == (2, 3.5, 2, 3.5)
    assert got[2] == {5: (2, 3.5, 2, 3.5), 6: (1, 2.0, 1, 2.0), 7: (1, 5.0, 1, 5.0)}


def test_activity_is_within_its_bounds(spark, sf0001):
    rows = [r for r in read_table(spark, sf0001, "ratings").collect() if r.ts is not None]
    first = dt.date(1970, 1, 1)
    day = lambda r: first + dt.timedelta(days=r.ts // 86400)
    got = {r.day: r for r in history.rating_activity(spark, sf0001).collect()}
    assert got.keys() == {day(r) for r in rows}
    for d in sorted(got)[::40]:
        window = [r for r in rows if d - dt.timedelta(days=29) <= day(r) <= d]
        raters, stars = len({r.user_id for r in window}), [r.rating for r in window]
        assert got[d].ratings == len(window) and abs(got[d].raters - raters) <= max(1, 0.03 * raters)
        for q, value in ((0.25, got[d].rating_p25), (0.5, got[d].rating_p50), (0.75, got[d].rating_p75)):
            assert value in stars
            assert sum(s < value for s in stars) <= (q + 0.01) * len(stars) and sum(s <= value for s in stars) >= (q - 0.01) * len(stars)


def test_a_new_day_reads_and_adds_that_day_only(spark, tmp_path):
    rows = [(1, 4.0, 5), (1, 2.0, 86400), (2, math.nan, 86401), (3, 1.0, None), (3, 1.0, 2**62), (2, 3.0, 3 * 86400)]
    spark.createDataFrame(rows, "user_id int, rating float, ts long").write.parquet(f"{tmp_path}/ratings")
    ratings, path = spark.read.parquet(f"{tmp_path}/ratings"), str(tmp_path / "days")
    history.write_summaries(ratings.where(H.on_days("ts", 0, 1)), path)
    one_day = ratings.where(H.on_days("ts", 3))
    assert "GreaterThanOrEqual(ts,259200)" in one_day._jdf.queryExecution().toString()
    history.write_summaries(one_day, path)
    days = spark.read.parquet(path)
    assert days.count() == 3
    between = lambda a, b: tuple(H.activity_between(days, a, b, [0.5]).first())
    assert between("1970-01-01", "1970-01-04") == (4, 2, 3.0) and between("1970-01-04", "1970-01-04") == (1, 1, 3.0)
    assert math.isnan(H.activity_between(days, "1970-01-02", "1970-01-02", [0.75]).first().q75)
    assert days.where(F.col("day") == "1970-01-02").first().nans == 1
