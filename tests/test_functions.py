from pyspark.sql import functions as F

from featurelab.functions import text as T
from featurelab.sources import feeds, profiles


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


def test_tokenize_edges(spark):
    assert _one(spark, T.tokenize, "") == [""]
    assert _one(spark, T.tokenize, " \t\n") == []
    assert _one(spark, T.tokenize, None) is None
    assert _one(spark, T.tokenize, " A  b C\n") == ["", "a", "", "b c"]
    assert _one(spark, T.tokenize, "ΣΟΦΟΣ İz") == ["σοφοσ", "iz"]
    assert _one(spark, T.tokenize, "a \u0085") == ["a", "\u0085"]


def test_sql_tokenizer_matches_column_tokenizer(spark):
    texts = ["", "  ", "Hello,  World!\t", "ΣΟΦΟΣ\x0bx\x0cy\r", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    a = [r.t for r in df.select(T.tokenize(F.col("text")).alias("t")).collect()]
    b = [r.t for r in df.selectExpr(f"{T.tokenize_sql('text')} AS t").collect()]
    assert a == b


def test_words_and_lines(spark):
    assert _one(spark, T.words, "  Plot,\tplot \n") == ["Plot,", "plot"]
    assert _one(spark, T.lines, "a\r\nb\rc\n\nd\n") == ["a", "b", "c", "", "d"]
    assert _one(spark, T.lines, "") == []
    assert _one(spark, T.lines, "\n") == [""]
    assert _one(spark, T.lines, "x") == ["x"]


def test_rating_line_parser(spark):
    # Made-up feed lines for the test, good and bad.
    lines = {
        "1::2::3": (1, 2, 3.0, None),
        "-1::2::4.5::-7": (-1, 2, 4.5, -7),
        "1::2::5e-1::9223372036854775807": (1, 2, 0.5, 9223372036854775807),
        "1::2::3\r": None,
        " 1::2::3": None,
        "1:2:3": None,
        "1::2::NaN": None,
        "1::2::1e39": None,
        "1::2::4.": None,
        "2147483648::2::3": None,
        "1::2::3::9223372036854775808": None,
        "1::2::3::4::5": None,
        "": None,
        "1::2::3::": None,
    }
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "feed_id bigint, line string")
    parsed = {r.line: r for r in feeds.parse_rating_lines(df).collect()}
    for line, want in lines.items():
        r = parsed[line]
        assert r.good == (want is not None), line
        if want is None:
            assert r.reason
        else:
            assert (r.user_id, r.movie_id, r.rating, r.ts) == want


def test_latest_rating_rules(spark):
    hist = spark.createDataFrame(
        [(1, 1, 3.0, None), (1, 2, 2.0, 100), (1, 3, 1.0, 50), (1, 3, 5.0, 50)], "user_id int, movie_id int, rating float, ts bigint"
    )
    feed = spark.createDataFrame(
        [(10, 1, 1, 4.0, None), (11, 1, 2, 1.0, 100), (12, 1, 2, 2.5, 100), (13, 2, 9, 3.0, 5)],
        "feed_id bigint, user_id int, movie_id int, rating float, ts bigint",
    )
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in feeds.latest_ratings(hist, feed).collect()}
    assert got == {(1, 1): (4.0, None), (1, 2): (2.5, 100), (1, 3): (5.0, 50), (2, 9): (3.0, 5)}
    again = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in feeds.latest_ratings(feeds.latest_ratings(hist, feed), feed).collect()}
    assert again == got


def test_profile_parser_types_and_validity(spark):
    # Made-up profile payloads for the test.
    payloads = [
        (1, ' {"id": 5, "name": "\\u0141ucja", "age": "34 years", "address": {"city": "X", "zip": 123}, "favorite_numbers": [1, 2]}\n'),
        (2, '{"id": 6, "name": "Bo", "age": 7.5, "favorite_numbers": [1, "2"], "updated_at": 1700000000}'),
        (3, '{"id": 7, "name": "trunc'),
        (4, '[1, 2]'),
        (5, '{"id": 8} trailing'),
        (6, '{"id": null, "name": null, "age": 40, "favorite_numbers": []}'),
    ]
    df = spark.createDataFrame(payloads, "record_id bigint, payload string")
    rows = {r.record_id: r for r in profiles.profile_rows(profiles.parse_profiles(df)).collect()}
    assert rows[1].valid and rows[1].name == "Łucja" and rows[1].age is None and rows[1].city == "X" and rows[1].zip is None
    assert rows[1].favorite_numbers == [1, 2] and rows[1].updated_at is None
    assert rows[2].valid and rows[2].age is None and rows[2].favorite_numbers is None and rows[2].updated_at == 1700000000
    for bad in (3, 4, 5):
        assert not rows[bad].valid and rows[bad].person_id is None and rows[bad].name is None
    assert rows[6].valid and rows[6].person_id is None and rows[6].age == 40 and rows[6].favorite_numbers == []


def test_empty_inputs(spark):
    from featurelab.operators import features as FT
    from featurelab.operators import text as X

    docs = spark.createDataFrame([], "id long, text string")
    assert X.hashed_tf_idf(docs, "id", "text", 8).count() == 0
    assert X.word_counts(docs, "text").count() == 0
    assert X.top_terms(X.tf_idf(X.term_counts(docs, "id", "text"), "id", "term", 0), "id", "term", "tf_idf", 5).count() == 0
    hours = spark.createDataFrame([(None,), (None,)], "hour double")
    assert FT.fit_exact_bins(hours, "hour", 3) == []
    assert FT.fit_one_hot(spark.createDataFrame([(None,)], "c double"), ["c"]) == {"c": 0}
