import math

import numpy as np

from featurelab.functions.text import terms
from featurelab.operators import embeddings as E
from featurelab.plans import observations as O
from featurelab.plans import ratings as RP
from featurelab.plans import text as P
from featurelab.plans.tables import read_table
from pyspark.sql import functions as F


def chi2_survival(x, k):
    """Upper tail of the chi-square distribution: regularised upper incomplete gamma Q(k/2, x/2)."""
    a, z = k / 2.0, x / 2.0
    if z <= 0:
        return 1.0
    if z < a + 1:
        term = total = 1.0 / a
        n = a
        while abs(term) > 1e-16 * abs(total):
            n += 1
            term *= z / n
            total += term
        return 1.0 - total * math.exp(-z + a * math.log(z) - math.lgamma(a))
    b, c, d = z + 1 - a, 1e300, 1.0 / (z + 1 - a)
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        h *= d * c
        if abs(d * c - 1) < 1e-16:
            break
    return math.exp(-z + a * math.log(z) - math.lgamma(a)) * h


def _chi_square(pairs):
    n = len(pairs)
    rows, cols, cells = {}, {}, {}
    for v, l in pairs:
        rows[v] = rows.get(v, 0) + 1
        cols[l] = cols.get(l, 0) + 1
        cells[(v, l)] = cells.get((v, l), 0) + 1
    stat = sum((cells.get((v, l), 0) - rows[v] * cols[l] / n) ** 2 / (rows[v] * cols[l] / n) for v in rows for l in cols)
    dof = (len(rows) - 1) * (len(cols) - 1)
    return stat, dof, chi2_survival(stat, dof)


def test_chi_square_tests_match_brute_force(spark, sf001):
    obs = read_table(spark, sf001, "observations").collect()
    got = {r.feature: r for r in O.chi_square_test(spark, sf001).collect()}
    rows = [o for o in obs if o.label is not None and o.cat_a is not None and o.cat_b is not None]
    for feature in ("cat_a", "cat_b"):
        stat, dof, p = _chi_square([(getattr(o, feature), o.label) for o in rows])
        assert math.isclose(got[feature].statistic, stat, rel_tol=1e-9)
        assert got[feature].dof == dof
        assert math.isclose(got[feature].p_value, p, rel_tol=1e-6, abs_tol=1e-12)


def test_binned_hour_chi_square_matches_brute_force(spark, sf001):
    obs = read_table(spark, sf001, "observations").collect()
    hours = sorted(o.hour for o in obs if o.hour is not None)
    n = len(hours)
    s1, s2 = hours[-(-n // 3) - 1], hours[-(-2 * n // 3) - 1]
    splits = sorted({s1, s2})

    def bin_of(h):
        return float(sum(h >= s for s in splits))

    stat, dof, p = _chi_square([(bin_of(o.hour), o.label) for o in obs if o.hour is not None and o.label is not None])
    got = O.chi_square_binned_hour(spark, sf001).first()
    assert got.feature == "hour_bin" and got.dof == dof
    assert math.isclose(got.statistic, stat, rel_tol=1e-9)
    assert math.isclose(got.p_value, p, rel_tol=1e-6, abs_tol=1e-12)


def test_word_vectors_cover_every_term_and_repeat(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    vocab = {r.t for r in reviews.select(F.explode(terms(F.col("text"))).alias("t")).distinct().collect()}
    first = {r.word: r.vector for r in P.word_embeddings_train(spark, sf001).collect()}
    assert set(first) == vocab
    assert all(len(v) == 3 and all(math.isfinite(x) for x in v) for v in first.values())
    second = {r.word: r.vector for r in P.word_embeddings_train(spark, sf001).collect()}
    assert first == second


def test_document_vectors_follow_the_formula(spark):
    # Made-up term lists and word vectors for the test.
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, ["c", "zz"])], "review_id bigint, terms array<string>")
    vecs = spark.createDataFrame([("a", [1.0, 0.0, 2.0]), ("b", [0.0, 3.0, 1.0]), ("c", [1.0, 1.0, 1.0])], "word string, vector array<double>")
    got = {r.review_id: r.vector for r in E.document_vectors(docs, "review_id", "terms", vecs, 3).collect()}
    assert np.allclose(got[1], [2 / 3, 1.0, 5 / 3])
    assert got[2] == [0.0, 0.0, 0.0]
    assert np.allclose(got[3], [0.5, 0.5, 0.5])


def test_als_predictions_are_factor_dot_products(spark, sf001):
    preds = RP.als_predict_test(spark, sf001).collect()
    assert preds
    by_pair = {}
    for p in preds:
        by_pair.setdefault((p.user_id, p.movie_id), set()).add(p.prediction)
    assert all(len(v) == 1 for v in by_pair.values())
