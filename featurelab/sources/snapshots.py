"""Tables kept as numbered Parquet snapshots under one root folder.

A merge writes the whole new table as the next snapshot in a single Spark write job; the job's
commit marker (``_SUCCESS``) is the commit point. Readers take the newest committed snapshot, so
they see either the old table or the new one, never a half-written mix. Older snapshots stay
for readers still using them; removing them is left to the table's owner.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _snapshot_folders(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """``(number, committed)`` for every snapshot folder under ``root``."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _SNAPSHOT.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found.append((int(m.group(1)), bool(fs.exists(marker))))
    return sorted(found)


def committed_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the snapshots under ``root`` whose write job committed, ascending."""
    return [n for n, done in _snapshot_folders(spark, root) if done]


def snapshot_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/snapshot={number:09d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot of the table at ``root``."""
    snaps = committed_snapshots(spark, root)
    if not snaps:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(snapshot_path(root, snaps[-1]))


def read_latest_or(spark: SparkSession, root: str, first: DataFrame) -> DataFrame:
    """The newest committed snapshot, or ``first`` for a table that has none yet."""
    return read_latest(spark, root) if committed_snapshots(spark, root) else first


def commit(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot of ``root`` in one write job; returns its path.

    The number is one past every existing snapshot folder, committed or not, so a write that
    died half-way is skipped (and never read) rather than reused; the target folder is new, so
    the write fails rather than clobbering if another writer took the same number first.
    """
    spark = df.sparkSession
    folders = _snapshot_folders(spark, root)
    target = snapshot_path(root, (folders[-1][0] + 1) if folders else 1)
    df.write.mode("errorifexists").parquet(target)
    return target
