"""Streaming jobs over the ratings feed: parse with quarantine, and hourly counts per movie.

Both read feed files from a landing folder as they arrive and keep their progress in a checkpoint
folder, so stopping and restarting never loses or repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.times import FIRST_SECOND, LAST_SECOND
from featurelab.sources import feeds, snapshots
from featurelab.streaming.runs import append_with_batch_id, file_stream, run_until_caught_up

#: Seconds after its own time at which a line still counts in its hour, and is still told from one sent again.
COUNTED_DELAY, RESENT_DELAY = 2 * 3600, 72 * 3600


def ingest_feed_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> None:
    """Parse newly arrived feed lines into typed ratings and a quarantine of bad lines.

    One pass over each micro-batch writes both to a Parquet file sink partitioned by
    ``outcome`` (``rating`` or ``quarantine``). The sink's commit log makes the output
    append-only and exactly-once: a micro-batch replayed after a failure is not added twice.
    """
    stream = file_stream(spark.readStream, "parquet", source_dir, schema, max_files_per_trigger)
    parsed = feeds.parse_rating_lines(stream.select("feed_id", "line"))
    rows = parsed.select(
        "feed_id",
        *feeds.RATING_COLUMNS,
        F.when(~F.col("good"), F.col("line")).alias("line"),
        "reason",
        F.when(F.col("good"), F.lit("rating")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    run_until_caught_up(writer)


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed ratings committed by :func:`ingest_feed_stream` (reads only the ``rating`` folder)."""
    rows = spark.read.parquet(out_dir)
    return rows.where(F.col("outcome") == "rating").select("feed_id", *feeds.RATING_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bad lines committed by :func:`ingest_feed_stream`, with the reason each failed."""
    rows = spark.read.parquet(out_dir)
    return rows.where(F.col("outcome") == "quarantine").select("feed_id", "line", "reason")


def hourly_movie_counts_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema,
    lateness_seconds: int = COUNTED_DELAY,
) -> None:
    """Count good ratings per movie and event hour, without lines that arrive too late.

    The event time is the line's own timestamp; lines without one, or with one outside the years 1 to
    9999, have no event hour and are not counted. A line is late when it was received more than
    ``lateness_seconds`` after that, whatever arrived before it. State is kept per open (movie, hour)
    window and dropped once the window has been over for that long on the clock of arrivals, so one
    line dated far ahead closes nothing. Each micro-batch appends the windows it changed, with their
    running counts and its batch id.
    """

    def stream():
        return file_stream(spark.readStream, "parquet", source_dir, schema, None)

    good = feeds.parse_rating_lines(stream().select("feed_id", "line", "received_at")).where("good").where(F.col("ts").between(FIRST_SECOND, LAST_SECOND))
    timed = good.where(~feeds.is_late(lateness_seconds)).select("movie_id", F.timestamp_seconds("ts").alias("event_time"))
    # A stream's clock is its slowest watermark. This one sees every line arrive and passes none on.
    clock = stream().withWatermark("received_at", f"{lateness_seconds} seconds").where(F.col("received_at") < F.timestamp_seconds(F.lit(FIRST_SECOND)))
    counts = (
        timed.withWatermark("event_time", f"{lateness_seconds} seconds")
        .unionByName(clock.select(F.lit(None).cast("int").alias("movie_id"), F.col("received_at").alias("event_time")))
        .groupBy("movie_id", F.window("event_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("ratings"))
        .select("movie_id", F.col("hour.start").alias("event_hour"), "ratings")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(append_with_batch_id(out_dir)).option("checkpointLocation", checkpoint_dir)
    run_until_caught_up(writer)


def distinct_ratings_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, schema, lateness_seconds: int = RESENT_DELAY
) -> None:
    """Append good ratings to a Parquet folder, each once even if its line is sent again.

    Lines received more than ``lateness_seconds`` after their own time are left out, whatever arrived
    before them. A line is remembered for that long after its own time or, if that is later, its
    arrival, on the clock of arrivals. A line without a time cannot be told from a new rating and stays.
    """

    def good():
        stream = file_stream(spark.readStream, "parquet", source_dir, schema, None)
        return feeds.parse_rating_lines(stream.select("line", "received_at")).where("good")

    delay = f"{lateness_seconds} seconds"
    latest = F.least(F.greatest("ts", F.unix_seconds("received_at")), F.lit(LAST_SECOND))
    timed = (
        good()
        .where("ts is not null")
        .where(~feeds.is_late(lateness_seconds))
        .withColumn("remembered_from", F.timestamp_seconds(latest))
        .withWatermark("remembered_from", delay)
        .dropDuplicatesWithinWatermark(feeds.RATING_COLUMNS)
    )
    # A stream's clock is its slowest watermark: this one, as it sees every line when it arrives. The
    # condition names the arrival time so that Spark keeps it behind the watermark.
    untimed = good().withWatermark("received_at", delay).where("ts is null or received_at is null")
    rows = timed.select(feeds.RATING_COLUMNS).unionByName(untimed.select(feeds.RATING_COLUMNS))
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint_dir))


def latest_counts(
    spark: SparkSession, out_dir: str, key_cols: list[str], count_col: str, compacted_root: str | None = None
) -> DataFrame:
    """Current value of running counts written as per-batch updates.

    Running counts only grow, so the largest value per key is the latest one, and a replayed
    batch's repeated rows change nothing. With ``compacted_root`` (see :func:`compact_counts`)
    only the updates after the newest compacted snapshot are read next to that snapshot.
    """
    updates = spark.read.parquet(out_dir)
    if compacted_root and snapshots.committed_snapshots(spark, compacted_root):
        snap = snapshots.read_latest(spark, compacted_root)
        upto = snap.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            updates = updates.where(F.col("batch_id") > F.lit(upto))
        updates = updates.select(*key_cols, count_col, "batch_id").unionByName(snap.select(*key_cols, count_col, "batch_id"))
    return updates.groupBy(*key_cols).agg(F.max(count_col).alias(count_col))


def compact_counts(spark: SparkSession, out_dir: str, key_cols: list[str], count_col: str, compacted_root: str) -> str:
    """Commit the current counts as the next snapshot under ``compacted_root``.

    Readers passing the same root to :func:`latest_counts` then read this snapshot plus only the
    batches appended after it, so the cost of a read stops growing with the stream's age. The
    update folder itself is left untouched.
    """
    upto = spark.read.parquet(out_dir).agg(F.max("batch_id")).first()[0]
    current = latest_counts(spark, out_dir, key_cols, count_col, compacted_root)
    return snapshots.commit(current.withColumn("batch_id", F.lit(upto).cast("bigint")), compacted_root)
