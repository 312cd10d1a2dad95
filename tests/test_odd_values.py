"""Single odd values must not stop a job or lose other rows. All rows are made up for the tests."""

import datetime as dt

import pytest
from featurelab.operators import text
from featurelab.sources import profiles
from featurelab.streaming import feed

NOON = 1740830400
T0 = dt.datetime(2025, 3, 1, 12)
YEAR_AHEAD, LARGEST, SMALLEST = NOON + 365 * 86400, 2**63 - 1, -(2**63)
FEED_SCHEMA = "feed_id bigint, line string, received_at timestamp"


def test_counts_of_words_with_unusual_line_separators_come_back(spark):
    words = [("a\u0085b", 1), (" ", 2), ("x ,(y)", 3), ("plain", 4)]
    df = spark.createDataFrame(words, "word string, count bigint")
    assert sorted(map(tuple, text.parse_pair_lines(text.pair_lines(df, "word", "count"), "word", "count").collect())) == sorted(words)


@pytest.mark.parametrize("time", [LARGEST, SMALLEST, 253402300800])
def test_an_update_without_an_ordinary_date_is_left_out(spark, time):
    payloads = [(1, f'{{"id":7,"name":"Odd","updated_at":{time}}}'), (2, f'{{"id":7,"name":"Ann","updated_at":{NOON}}}')]
    updates = profiles.latest_updates(profiles.parse_profiles(spark.createDataFrame(payloads, "record_id long, payload string")))
    people = spark.createDataFrame([], "person_id long, name string, age int, job string, favorite_color string, favorite_numbers array<int>, salary long, updated_at timestamp")
    assert [(r.person_id, r.name) for r in profiles.upsert_people(people, updates).collect()] == [(7, "Ann")]


def _deliver(spark, folder, run, deliveries):
    """Run after each delivery, each time from the checkpoint alone, and once more at the end."""
    for lines in [*deliveries, []]:
        if lines:
            spark.createDataFrame(lines, FEED_SCHEMA).write.mode("append").parquet(f"{folder}/landing")
        run(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/checkpoint", FEED_SCHEMA)


def _deliveries(days=1):
    """A good line a delivery, an odd one in the first, and the first good line again in all."""
    lines, number = [], 0
    for k in range(3):
        at = T0 + dt.timedelta(days=days * k)
        sent = [f"1::{10 + k}::4::{NOON + days * k * 86400}", f"1::10::4::{NOON}"]
        sent += [f"2::20::5::{time}" for time in (YEAR_AHEAD, LARGEST, SMALLEST)] if k != 1 else []
        lines.append([(number + j, line, at) for j, line in enumerate(sent)])
        number += len(sent)
    return lines


def test_odd_times_lose_no_other_line_of_the_distinct_feed(spark, tmp_path):
    _deliver(spark, str(tmp_path), feed.distinct_ratings_stream, _deliveries())
    got = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()))
    assert got == [(1, 10 + k, 4.0, NOON + k * 86400) for k in range(3)] + [(2, 20, 5.0, YEAR_AHEAD), (2, 20, 5.0, LARGEST)]


def test_odd_times_lose_no_other_line_of_the_hourly_counts(spark, tmp_path):
    _deliver(spark, str(tmp_path), feed.hourly_movie_counts_stream, _deliveries())
    got = {(r.movie_id, r.event_hour.year): r.ratings for r in feed.latest_counts(spark, f"{tmp_path}/out", ["movie_id", "event_hour"], "ratings").collect()}
    assert got == {(10, 2025): 2, (11, 2025): 1, (12, 2025): 1, (20, 2026): 2}
