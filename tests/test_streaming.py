import datetime as dt

from featurelab.operators.text import word_counts
from featurelab.sources import feeds
from featurelab.streaming import feed as SF
from featurelab.streaming import reviews as SR
from tests.conftest import rows_of

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

# Made-up feed deliveries for the test: good lines, bad lines and a repeat.
DELIVERIES = [
    [(1, "1::10::4::1740830400", T0), (2, "2::10::3.5", T0), (3, "", T0), (4, " 3 :: 10 :: 4 ", T0)],
    [(5, "1::11::5::1740834000", T0 + dt.timedelta(hours=1)), (6, "1::10::4::1740830400", T0 + dt.timedelta(hours=1)),
     (7, "9::9::NaN", T0 + dt.timedelta(hours=1)), (8, "4::12::2::1740837600\r", T0 + dt.timedelta(hours=1))],
    [(9, "5::10::1::1740841200", T0 + dt.timedelta(hours=2)), (10, "99999999999::1::1", T0 + dt.timedelta(hours=2))],
]
FEED_SCHEMA = "feed_id bigint, line string, received_at timestamp"


def test_feed_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    all_rows = []
    for delivery in DELIVERIES:
        all_rows += delivery
        spark.createDataFrame(delivery, FEED_SCHEMA).write.mode("append").parquet(landing)
        SF.ingest_feed_stream(spark, landing, out, ckpt, FEED_SCHEMA)
    # a restart with nothing new adds nothing
    SF.ingest_feed_stream(spark, landing, out, ckpt, FEED_SCHEMA)
    got = SF.ingested_ratings(spark, out)
    expected = feeds.good_ratings(feeds.parse_rating_lines(spark.createDataFrame(all_rows, FEED_SCHEMA)))
    assert rows_of(got) == rows_of(expected)
    assert sorted(r.feed_id for r in got.collect()) == [1, 2, 5, 6, 9]
    quarantined = SF.quarantined_lines(spark, out).collect()
    assert sorted(r.feed_id for r in quarantined) == [3, 4, 7, 8, 10]


def test_hourly_counts_leave_out_late_lines_only(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    noon = 1740830400  # T0 in epoch seconds
    # Made-up lines for the test: (minutes after noon of the rating, minutes after noon of its arrival).
    times = [(0, 5), (30, 31), (60, 180), (59, 180), (200, 201), (90, 210), (89, 210), (150, 260)]
    lines = [(k, f"{k}::10::4::{noon + 60 * own}", T0 + dt.timedelta(minutes=seen)) for k, (own, seen) in enumerate(times)]
    for start in (0, 4):
        # several files a delivery
        spark.createDataFrame(lines[start : start + 4], FEED_SCHEMA).repartition(4).write.mode("append").parquet(landing)
        SF.hourly_movie_counts_stream(spark, landing, out, ckpt, FEED_SCHEMA)
    counts = {r.event_hour.hour: r.ratings for r in SF.latest_counts(spark, out, ["movie_id", "event_hour"], "ratings").collect()}
    assert counts == {12: 2, 13: 2, 14: 1, 15: 1}


def test_lines_sent_again_are_dropped(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    noon = 1740830400
    later = T0 + dt.timedelta(hours=70)
    # Made-up lines for the test: one sent three times, one late, one without a time sent twice.
    first = [(1, f"1::10::4::{noon}", T0), (2, f"1::10::4.0::{noon}", T0), (3, "2::10::5", T0)]
    second = [(4, f"1::10::4::{noon}", later), (5, f"3::10::2::{noon - 72000}", later), (6, "2::10::5", later)]
    for delivery in (first, second, []):
        if delivery:
            spark.createDataFrame(delivery, FEED_SCHEMA).write.mode("append").parquet(landing)
        SF.distinct_ratings_stream(spark, landing, out, ckpt, FEED_SCHEMA)
    assert rows_of(spark.read.parquet(out)) == [(1, 10, 4.0, noon), (2, 10, 5.0, None), (2, 10, 5.0, None)]


def test_word_count_stream_matches_batch(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    schema = "review_id bigint, text string, created_at timestamp"
    # Made-up review texts for the test.
    batches = [
        [(1, "Plot, plot  dull\tthe", T0), (2, None, T0)],
        [(3, "the the  ", T0), (4, "", T0), (5, "Plot, café", T0)],
    ]
    everything = []
    for b in batches:
        everything += b
        spark.createDataFrame(b, schema).write.mode("append").parquet(landing)
        SR.word_count_stream(spark, landing, out, ckpt, schema)
    SR.word_count_stream(spark, landing, out, ckpt, schema)
    got = SF.latest_counts(spark, out, ["word"], "count")
    want = word_counts(spark.createDataFrame(everything, schema), "text")
    assert rows_of(got) == rows_of(want)


def test_compacted_counts_equal_the_full_log(spark, tmp_path):
    landing, out, ckpt, compacted = (str(tmp_path / n) for n in ("landing", "out", "ckpt", "compacted"))
    schema = "review_id bigint, text string, created_at timestamp"
    # Made-up review texts for the test.
    batches = [[(1, "a b a", T0)], [(2, "b c", T0)], [(3, "a", T0)]]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, schema).write.mode("append").parquet(landing)
        SR.word_count_stream(spark, landing, out, ckpt, schema)
        if i == 1:
            SF.compact_counts(spark, out, ["word"], "count", compacted)
    full = rows_of(SF.latest_counts(spark, out, ["word"], "count"))
    assert rows_of(SF.latest_counts(spark, out, ["word"], "count", compacted)) == full
    assert dict((w, c) for w, c in full) == {"a": 3, "b": 2, "c": 1}
