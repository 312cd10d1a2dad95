"""Relational databases over JDBC: parallel range reads and table writes.

Credentials are supplied by the caller, passed to Spark as connection properties and never put
into log messages, exceptions or ``repr`` output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Credentials:
    """A database user and password; the password is hidden from ``repr``."""

    user: str
    password: str = field(repr=False)


def read_options(
    url: str,
    table: str,
    credentials: Credentials,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
) -> dict[str, str]:
    """Options for a JDBC read; with a partition column the table is read as parallel ranges.

    Spark issues one query per range of ``partition_column`` between the bounds (the first and
    last ranges are open-ended, so rows outside the bounds are still read exactly once).
    """
    opts = {"url": url, "dbtable": table, "user": credentials.user, "password": credentials.password}
    if driver:
        opts["driver"] = driver
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(max(upper_bound, lower_bound + 1)),
            numPartitions=str(num_partitions),
        )
    if fetch_size:
        opts["fetchsize"] = str(fetch_size)
    return opts


def column_bounds(spark: SparkSession, url: str, table: str, column: str, credentials: Credentials, driver: str | None = None) -> tuple[int, int] | None:
    """``(min, max)`` of an integer column, computed by the database; None for an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**read_options(url, query, credentials, driver)).load().first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    credentials: Credentials,
    driver: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int | None = 10_000,
) -> DataFrame:
    """Read a whole table; with ``partition_column`` (an integer key) as ``num_partitions`` ranges."""
    opts = read_options(url, table, credentials, driver, fetch_size=fetch_size)
    if partition_column:
        bounds = column_bounds(spark, url, table, partition_column, credentials, driver)
        if bounds is not None:
            opts = read_options(url, table, credentials, driver, partition_column, bounds[0], bounds[1], num_partitions, fetch_size)
    return spark.read.format("jdbc").options(**opts).load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    credentials: Credentials,
    driver: str | None = None,
    mode: str = "errorifexists",
    column_types: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` as a database table; fails if it exists unless ``mode`` says otherwise.

    ``column_types`` declares database types for created columns (for example ``VARCHAR(400)``
    wide enough for every value), so text is neither truncated nor padded.
    """
    opts = {"url": url, "dbtable": table, "user": credentials.user, "password": credentials.password, "batchsize": str(batch_size)}
    if driver:
        opts["driver"] = driver
    if column_types:
        opts["createTableColumnTypes"] = ", ".join(f"{c} {t}" for c, t in column_types.items())
    df.write.format("jdbc").mode(mode).options(**opts).save()


def text_column_types(df: DataFrame, margin: int = 2) -> dict[str, str]:
    """``VARCHAR(n)`` for each string column, ``n`` the longest value (in characters) times ``margin``."""
    from pyspark.sql import functions as F

    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not strings:
        return {}
    row = df.agg(*[F.max(F.length(c)).alias(c) for c in strings]).first()
    return {c: f"VARCHAR({max(1, int(row[c] or 1) * margin)})" for c in strings}
