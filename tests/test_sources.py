import datetime as dt
from featurelab.sources import jdbc


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jdbc_options_hide_password_and_split_ranges():
    cred = jdbc.Credentials("reader", "not-a-real-password")  # made-up credentials for the test
    assert "not-a-real-password" not in repr(cred)
    opts = jdbc.read_options("jdbc:example://db", "kw", cred, partition_column="kw_id", lower_bound=1, upper_bound=200, num_partitions=4)
    assert opts["partitionColumn"] == "kw_id" and opts["numPartitions"] == "4"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "200")


def test_text_column_types_fit_longest_value(spark):
    df = spark.createDataFrame([("abc ", 1), ("Ærø", 2), (None, 3)], "keyword string, n int")
    assert jdbc.text_column_types(df) == {"keyword": "VARCHAR(8)"}


def test_feed_ingest_strict_names_first_bad_line_and_refuses_existing_target(spark, tmp_path):
    import pytest

    from featurelab.sources import feeds

    feed = tmp_path / "feed"
    # made-up feed lines for the test
    spark.createDataFrame(
        [(5, "1::2::3"), (9, "bad line"), (7, "1::2::x")], "feed_id bigint, line string"
    ).write.parquet(str(feed))
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    with pytest.raises(feeds.BadFeedLine, match="feed line 7"):
        feeds.ingest_rating_feed(spark, str(feed), out, bad, strict=True)
    good, quarantined = feeds.ingest_rating_feed(spark, str(feed), out, bad)
    assert [r.feed_id for r in good.collect()] == [5]
    assert sorted(r.feed_id for r in quarantined.collect()) == [7, 9]
    with pytest.raises(Exception, match="(?i)already exists"):
        feeds.ingest_rating_feed(spark, str(feed), out, bad)


def test_snapshot_commit_skips_an_unfinished_write(spark, tmp_path):
    from featurelab.sources import snapshots

    root = str(tmp_path / "table")
    snapshots.commit(spark.range(3), root)
    # a write that died before its commit marker
    spark.range(100).write.parquet(snapshots.snapshot_path(root, 2))
    (tmp_path / "table" / "snapshot=000000002" / "_SUCCESS").unlink()
    assert snapshots.committed_snapshots(spark, root) == [1]
    assert snapshots.read_latest(spark, root).count() == 3
    path = snapshots.commit(spark.range(5), root)
    assert path.endswith("snapshot=000000003")
    assert snapshots.read_latest(spark, root).count() == 5


def test_scratch_paths_live_under_the_session_checkpoint_folder(spark):
    from featurelab.session import checkpoint_base, scratch_path

    base = checkpoint_base(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert base == configured.rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a.startswith(base + "/job-") and a != b
