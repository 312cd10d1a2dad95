"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.session import scratch_path

#: Ids are broadcast up to this many rows (about 110 MB); a larger set is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: it outlives lost executors and cuts lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_keys(df: DataFrame, name: str, column: str = "row_key") -> DataFrame:
    """``df`` stored with ``column``, a number of its own for each row, whatever ids the rows have."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), name)


def by_size(small: DataFrame) -> DataFrame:
    """``small``, a stored table of a few narrow columns, marked for broadcast if it is small enough."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small
