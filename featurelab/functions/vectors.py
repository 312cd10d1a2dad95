"""Helpers for ML vector columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(vector: Column) -> Column:
    """The stored entries of an ML vector as ``array<struct<index int, value double>>``.

    A sparse vector yields only its stored (non-zero) entries, so a wide hashed or count vector
    is never densified; a dense vector yields every position.
    """
    parts = F.unwrap_udt(vector)
    indices = F.coalesce(parts["indices"], F.sequence(F.lit(0), parts["size"] - 1))
    return F.arrays_zip(indices.alias("index"), parts["values"].alias("value"))
