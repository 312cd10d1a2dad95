"""Streaming jobs over arriving reviews: running word counts and sentiment scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from featurelab.functions.text import words
from featurelab.operators.classify import positive_probability
from featurelab.streaming.runs import append_with_batch_id, file_stream, run_until_caught_up


def word_count_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> None:
    """Running case-sensitive word counts over review files as they arrive.

    The counts live in the query's state store (checkpointed with the offsets, so a restart
    neither recounts nor skips a review); each micro-batch appends the words it changed with their
    new totals and its batch id. Read the current counts with ``feed.latest_counts``.
    """
    stream = file_stream(spark.readStream, "parquet", source_dir, schema, max_files_per_trigger)
    counts = stream.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(append_with_batch_id(out_dir)).option("checkpointLocation", checkpoint_dir)
    run_until_caught_up(writer)


def score_stream(
    spark: SparkSession,
    model_dir: str,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> None:
    """Score arriving unlabelled reviews with a saved sentiment pipeline into an append-only table.

    Scoring is stateless; the Parquet file sink's commit log makes the output exactly-once.
    """
    model = PipelineModel.load(model_dir)
    stream = file_stream(spark.readStream, "parquet", source_dir, schema, max_files_per_trigger)
    todo = stream.where(F.col("label").isNull() & F.col("text").isNotNull())
    scored = model.transform(todo).select(
        "review_id", positive_probability().alias("probability"), F.col("prediction").cast("double").alias("prediction")
    )
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    run_until_caught_up(writer)
