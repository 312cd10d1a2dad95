"""Edge cases of the numeric and text operators on rows made up here, against numpy or plain Python."""

import math
from collections import Counter

import numpy as np
import pytest

from featurelab.operators import classify as C
from featurelab.operators import features as FT
from featurelab.operators import stats as ST
from featurelab.operators import text as X

NAN = float("nan")


def _vectors(spark, rows):
    return spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "id int, x array<double>")


def test_correlations_with_a_constant_and_ties(spark):
    data = np.array([[3.0, -1.5, 8.0], [3.0, 2.5, 8.0], [-7.0, 2.5, 8.0], [12.0, 40.0, 8.0], [0.5, -6.0, 8.0]])
    df = _vectors(spark, data.tolist())
    ranks = np.array([[(np.sum(col < v) + np.sum(col <= v) + 1) / 2 for v in col] for col in data.T])
    for got, want in ((ST.pearson_matrix(df, "x", 3), data.T), (ST.spearman_matrix(df, "id", "x", 3), ranks)):
        cells = {(r.feature_a, r.feature_b): r.corr for r in got.collect()}
        assert math.isclose(cells[0, 1], np.corrcoef(want[0], want[1])[0, 1]) and cells[0, 1] == cells[1, 0]
        assert cells[2, 2] == 1.0 and cells[0, 2] is None and cells[2, 1] is None


def test_chi_square_counts_empty_cells(spark):
    pairs = [(0.0, 7.0)] * 5 + [(1.0, 7.0)] * 2 + [(1.0, 9.0)] * 4
    row = ST.chi_square_tests(spark.createDataFrame(pairs, "label double, kind double"), ["kind"], "label").first()
    table = np.array([[5, 0], [2, 4]])
    expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    assert row.dof == 1 and math.isclose(row.statistic, ((table - expected) ** 2 / expected).sum())


def test_summaries_by_weight(spark):
    values, weights = np.array([[1.5, -4.0], [2.5, 6.0], [9.0, 0.0]]), np.array([0.5, 3.0, 0.0])
    df = spark.createDataFrame([(v.tolist(), float(w)) for v, w in zip(values, weights)], "x array<double>, w double")
    total, mean = weights.sum(), weights @ values / weights.sum()
    variance = weights @ (values - mean) ** 2 / (total - (weights**2).sum() / total)
    got = sorted(ST.vector_summary(df, "x", "w").collect())
    assert np.allclose([(r.mean, r.variance) for r in got], np.stack([mean, variance], 1))
    assert [r.variance for r in ST.vector_summary(df.limit(1), "x").collect()] == [0.0, 0.0]


def test_one_hot_width_and_bad_indexes(spark):
    df = spark.createDataFrame([(3.0,), (None,), (0.0,)], "kind double")
    assert FT.fit_one_hot(df, ["kind"]) == {"kind": 3}
    assert [r.v for r in df.select(FT.one_hot("kind", 3).alias("v")).collect()] == [[0.0] * 3, None, [1.0, 0.0, 0.0]]
    for bad in (-2.0, 0.25):
        with pytest.raises(ValueError):
            FT.fit_one_hot(spark.createDataFrame([(bad,)], "kind double"), ["kind"])


def test_imputation_of_null_and_nan(spark):
    df = spark.createDataFrame([(6.0,), (NAN,), (-1.0,), (None,)], "level double")
    mean = FT.fit_means(df, ["level"])["level"]
    assert [r.v for r in df.select(FT.impute("level", mean).alias("v")).collect()] == [6.0, 2.5, -1.0, 2.5]
    with pytest.raises(ValueError):
        FT.fit_means(df.where("isnan(level) or level is null"), ["level"])


def test_exact_bins_with_many_ties(spark):
    df = spark.createDataFrame([(float(v),) for v in [4] * 7 + [11, 12]], "size double")
    splits = FT.fit_exact_bins(df, "size", 3)
    assert splits == [4.0]
    assert Counter(r.b for r in df.select(FT.bucketize("size", splits).alias("b")).collect()) == {1.0: 9}


def test_scaling_keeps_nan_as_the_stock_scalers_do(spark):
    from pyspark.ml.feature import MinMaxScaler, StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    fit = _vectors(spark, [[2.0, 5.0, -3.0], [8.0, 5.0, 0.0], [5.0, 5.0, 9.0]])
    data = _vectors(spark, [[2.0, 5.0, -3.0], [NAN, NAN, NAN], [20.0, 5.0, 1.0]])
    lo, hi = FT.fit_min_max(fit, "x", 3)
    own = data.select("id", FT.scale_by_std("x", FT.fit_std(fit, "x", 3)).alias("s"), FT.min_max_scale("x", lo, hi).alias("m"))
    vectors = [df.select("id", array_to_vector("x").alias("v")) for df in (fit, data)]
    for name, scaler in (("s", StandardScaler(inputCol="v", outputCol="o")), ("m", MinMaxScaler(inputCol="v", outputCol="o"))):
        stock = scaler.fit(vectors[0]).transform(vectors[1]).select("id", vector_to_array("o").alias("o"))
        a, b = ([list(r)[1] for r in df.orderBy("id").collect()] for df in (own.select("id", name), stock))
        assert np.allclose(a, b, equal_nan=True) and np.isnan(a[1]).all()


def test_normalisation_of_zero_and_nan_vectors(spark):
    df = _vectors(spark, [[3.0, -1.0], [0.0, 0.0], [NAN, 1.0], None])
    got = [r.v for r in df.orderBy("id").select(FT.normalize("x", 1.0).alias("v")).collect()]
    assert got[0] == [0.75, -0.25] and got[1] == [0.0, 0.0] and all(map(math.isnan, got[2])) and got[3] is None


@pytest.mark.parametrize("width", [3, 17])
def test_projection_of_vectors_of_another_length_is_null(spark, width):
    rows = _vectors(spark, [[1.0] * width, [1.0] * (width - 1), [1.0] * (width + 1), None])
    got = [r.p for r in rows.orderBy("id").select(FT.project("x", np.full((1, width), 0.5)).alias("p")).collect()]
    assert got == [[width / 2], None, None, None]


def test_word_and_line_counts(spark):
    text = "tea  milk\ntea\n\nmilk tea\ntea"
    df = spark.createDataFrame([(text,), (None,)], "text string")
    assert {r.word: r["count"] for r in X.word_counts(df, "text").collect()} == {"tea": 4, "milk": 2}
    lines = {r.line: r["count"] for r in X.line_counts(df, "text").collect()}
    assert lines["tea"] == 2 and lines["tea  milk"] == 1 and lines["milk tea"] == 1


def test_vocabulary_by_count_then_term(spark):
    docs = spark.createDataFrame([(0, "owl fox owl"), (1, "fox elk"), (2, "elk owl yak yak yak yak")], "id int, text string")
    counts = X.term_counts(docs, "id", "text")
    assert X.learn_vocabulary(counts, "term", 2, 2) == ["owl", "elk"]  # yak is in one text; elk ties with fox
    assert X.learn_vocabulary(counts, "term", 9, 0.3, n_docs=3) == ["yak", "owl", "elk", "fox"]


def test_text_classifier_learns_a_word(spark):
    train = [(k, f"{'rain' if k % 2 else 'sun'} day{k} walk", float(k % 2)) for k in range(12)]
    model = C.text_classifier(num_features=1000, max_iter=10, reg_param=0.001).fit(spark.createDataFrame(train, "id long, text string, label double"))
    new = spark.createDataFrame([(1, "sun again"), (2, "more rain"), (3, "rain rain")], "id long, text string")
    assert {r.id: r.prediction for r in C.score_text(model, new, "id").collect()} == {1: 0.0, 2: 1.0, 3: 1.0}
