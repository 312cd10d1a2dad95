import datetime
import math
import os
import re

import pytest

from featurelab.session import local_session

TABLES = [
    "ratings", "rating_feed", "people", "profile_json", "reviews", "observations", "keyword_stats",
    "customer", "supplier", "part", "orders", "lineitem", "events", "documents", "embeddings",
    "pages", "labels", "conversations", "nation", "region", "benchmark",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session("featurelab-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


def run_duckdb(sql, tables_dir):
    """Execute ``sql`` on DuckDB with the tables it names registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if re.search(rf"\b{name}\b", sql):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()], [d[0] for d in con.description]


def _norm(v, digits):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, sql, tables_dir, digits=9):
    """The DataFrame and the SQL give the same multiset of rows (floats rounded)."""
    expected, cols = run_duckdb(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df, digits)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
