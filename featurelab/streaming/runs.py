"""Running a streaming query incrementally: process what has arrived, commit, stop.

Each call starts the query from its checkpoint with an ``availableNow`` trigger, so a scheduled
job (or a restart after a failure) resumes exactly after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_caught_up(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has processed all input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def file_stream(df_reader, fmt: str, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file source over ``source_dir``; each new file is read once, in arrival order."""
    reader = df_reader.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def append_with_batch_id(out_dir: str):
    """A foreachBatch writer appending each micro-batch's rows with its batch id.

    A batch replayed after a failure appends the same rows again under the same id; readers
    take the latest value per key, so the repeat changes nothing and no file is ever removed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)

    return write
