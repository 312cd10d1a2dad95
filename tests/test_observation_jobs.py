import math

import numpy as np
import pytest

from featurelab.plans import observations as P
from tests.conftest import assert_matches_sql, run_duckdb


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.one_hot_encode, P.ONE_HOT_SQL),
        (P.impute_mean, P.IMPUTE_MEAN_SQL),
        (P.quantile_bins_exact, P.EXACT_BINS_SQL),
        (P.normalize_l1, P.NORMALIZE_L1_SQL),
        (P.normalize_linf, P.NORMALIZE_LINF_SQL),
        (P.standard_scale, P.STANDARD_SCALE_SQL),
        (P.min_max_scale, P.MIN_MAX_SQL),
        (P.pearson_matrix, P.PEARSON_SQL),
        (P.spearman_matrix, P.SPEARMAN_SQL),
        (P.weighted_summary, P.WEIGHTED_SUMMARY_SQL),
        (P.vector_summary, P.VECTOR_SUMMARY_SQL),
        (P.observations_libsvm_roundtrip, P.LIBSVM_ROUNDTRIP_SQL),
    ],
)
def test_observation_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001, digits=7)


def test_chi_square_statistics_match_sql(spark, sf001):
    got = {r.feature: r for r in P.chi_square_test(spark, sf001).collect()}
    rows, _ = run_duckdb(P.CHI_SQUARE_STATISTICS_SQL, sf001)
    for feature, statistic, dof in rows:
        assert got[feature].dof == dof
        assert math.isclose(got[feature].statistic, statistic, rel_tol=1e-9)
        assert 0.0 <= got[feature].p_value <= 1.0


def test_approx_bins_within_allowed_error(spark, sf001):
    exact = {r.obs_id: r.bin for r in P.quantile_bins_exact(spark, sf001).collect()}
    approx = P.quantile_bins_approx(spark, sf001).collect()
    hours = sorted(r.hour for r in approx if r.hour is not None)
    n = len(hours)
    changed = [r for r in approx if r.bin != exact[r.obs_id]]
    # only hours within the rank tolerance of a split may change bin
    for r in changed:
        rank = sum(1 for h in hours if h <= r.hour)
        assert any(abs(rank - k * n / 3) <= 0.001 * n + 1 for k in (1, 2)) or r.hour is None


def test_pca_components_are_orthonormal_eigenvectors(spark, sf001):
    rows = P.pca_project(spark, sf001).collect()
    assert all(len(r.pc) == 3 for r in rows)
    x = np.array([r for r in spark.read.parquet(f"{sf001}/observations.parquet")
                  .where("features is not null").select("features").toPandas()["features"]
                  if not np.isnan(np.array(r)).any()])
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:3]].T
    for i in range(3):
        if top[i, np.argmax(np.abs(top[i]))] < 0:
            top[i] = -top[i]
    want = x @ top.T
    got = np.array(sorted((r.pc for r in rows), key=lambda v: v[0]))
    want = np.array(sorted(want.tolist(), key=lambda v: v[0]))
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6)
