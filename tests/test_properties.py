"""Property tests: column expressions against plain-Python versions on generated inputs."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featurelab.functions import text as T
from featurelab.sources import feeds

WS = " \t\n\x0b\f\r"


def py_tokens(text):
    low = "".join(c.lower() if c not in "İΣ" else {"İ": "i", "Σ": "σ"}[c] for c in text)
    kept = low.rstrip(WS)
    if kept == "" and low != "":
        return []
    return re.split(r"[ \t\n\x0b\f\r]", kept)


def py_rating(line):
    parts = line.split("::")
    if len(parts) not in (3, 4):
        return None
    if not all(re.fullmatch(r"-?[0-9]+", p) for p in parts[:2]):
        return None
    u, m = int(parts[0]), int(parts[1])
    if not (-(2**31) <= u < 2**31 and -(2**31) <= m < 2**31):
        return None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", parts[2]):
        return None
    r = float(parts[2])
    if math.isinf(r) or abs(r) > 3.4028235e38:
        return None
    ts = None
    if len(parts) == 4:
        if not re.fullmatch(r"-?[0-9]+", parts[3]):
            return None
        ts = int(parts[3])
        if not (-(2**63) <= ts < 2**63):
            return None
    return (u, m, ts)


texts = st.text(alphabet=st.sampled_from(list("aBcΣİé" + WS + ",.!")), max_size=20)
fields = st.sampled_from(["1", "-2", "07", "2147483648", "3.5", "4.", ".5", "1e3", "1e39", "NaN", " 4", "x", "", "9223372036854775808"])
lines = st.lists(fields, min_size=1, max_size=5).map("::".join) | st.text(alphabet=st.sampled_from(list("12:.,- \r")), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_tokenize_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    from pyspark.sql import functions as F

    got = {r.i: r.tok for r in df.select("i", T.tokenize(F.col("t")).alias("tok")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == py_tokens(t), repr(t)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=80))
def test_rating_parser_matches_python(spark, batch):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(batch)], "feed_id bigint, line string")
    got = {r.feed_id: r for r in feeds.parse_rating_lines(df).collect()}
    for i, line in enumerate(batch):
        want = py_rating(line)
        r = got[i]
        assert r.good == (want is not None), repr(line)
        if want is not None:
            assert (r.user_id, r.movie_id, r.ts) == want


def py_lines(text):
    parts = re.split(r"\r\n|\r|\n", text)
    return parts[:-1] if parts[-1] == "" else parts


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_words_and_lines_match_python(spark, batch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    rows = {r.i: r for r in df.select("i", T.words(F.col("t")).alias("w"), T.lines(F.col("t")).alias("l")).collect()}
    for i, t in enumerate(batch):
        assert rows[i].w == [w for w in re.split(r"[ \t\n\x0b\f\r]+", t) if w != ""], repr(t)
        assert rows[i].l == py_lines(t), repr(t)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(0, 12).map(float)), min_size=1, max_size=40), st.integers(2, 5))
def test_exact_quantiles_match_python(spark, values, bins):
    from fractions import Fraction

    from featurelab.operators.ranking import exact_quantiles

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", [Fraction(i, bins) for i in range(1, bins)])
    present = sorted(v for v in values if v is not None)
    if not present:
        assert all(g is None for g in got)
        return
    n = len(present)
    want = [next(v for v in present if sum(1 for w in present if w <= v) * bins >= i * n) for i in range(1, bins)]
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2), st.sampled_from([1.0, 2.0, 3.5]), st.one_of(st.none(), st.integers(0, 3))), max_size=15),
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2), st.sampled_from([1.0, 4.0]), st.one_of(st.none(), st.integers(0, 3))), max_size=15),
)
def test_latest_rating_merge_matches_python(spark, history, feed):
    hist_df = spark.createDataFrame(history, "user_id int, movie_id int, rating float, ts bigint")
    feed_rows = [(100 + i, *r) for i, r in enumerate(feed)]
    feed_df = spark.createDataFrame(feed_rows, "feed_id bigint, user_id int, movie_id int, rating float, ts bigint")
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in feeds.latest_ratings(hist_df, feed_df).collect()}

    def key(row, src, fid):
        u, m, rating, ts = row
        return (ts is not None, ts if ts is not None else 0, src, fid, rating)

    best = {}
    for row in history:
        k = key(row, 0, -1)
        if (row[0], row[1]) not in best or k > best[(row[0], row[1])][0]:
            best[(row[0], row[1])] = (k, (row[2], row[3]))
    for fid, *row in feed_rows:
        k = key(tuple(row), 1, fid)
        if (row[0], row[1]) not in best or k > best[(row[0], row[1])][0]:
            best[(row[0], row[1])] = (k, (row[2], row[3]))
    assert got == {k: v for k, (_, v) in best.items()}
