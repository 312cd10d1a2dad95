"""Jobs on the numeric ``observations`` table: encodings, imputation, bins, scaling and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import features as FT
from featurelab.operators import stats as ST
from featurelab.plans.tables import read_table
from featurelab.session import scratch_path
from featurelab.sources import files

DIMS = 6
PCA_COMPONENTS = 3
HOUR_BINS = 3
APPROX_RANK_ERROR = 0.001


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator arrays for cat_a and cat_b, widths learned from the largest index seen."""
    obs = _obs(spark, tables_dir).select("obs_id", "cat_a", "cat_b")
    widths = FT.fit_one_hot(obs, ["cat_a", "cat_b"])
    return obs.select(
        "obs_id",
        FT.one_hot("cat_a", widths["cat_a"]).alias("cat_a_vec"),
        FT.one_hot("cat_b", widths["cat_b"]).alias("cat_b_vec"),
    )


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (null or NaN) values of a and b replaced by each column's mean."""
    obs = _obs(spark, tables_dir).select("obs_id", "a", "b")
    means = FT.fit_means(obs, ["a", "b"])
    return obs.select("obs_id", FT.impute("a", means["a"]).alias("a"), FT.impute("b", means["b"]).alias("b"))


def quantile_bins_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour in one of three equal-frequency bins with exact split points."""
    obs = _obs(spark, tables_dir).select("obs_id", "hour")
    splits = FT.fit_exact_bins(obs, "hour", HOUR_BINS)
    return obs.select("obs_id", "hour", FT.bucketize("hour", splits).alias("bin"))


def quantile_bins_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour in one of three equal-frequency bins with splits within 0.001 relative rank error."""
    obs = _obs(spark, tables_dir).select("obs_id", "hour")
    splits = FT.fit_approx_bins(obs, "hour", HOUR_BINS, APPROX_RANK_ERROR)
    return obs.select("obs_id", "hour", FT.bucketize("hour", splits).alias("bin"))


def normalize_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays scaled to unit L1 norm."""
    return _obs(spark, tables_dir).select("obs_id", FT.normalize("features", 1.0).alias("features"))


def normalize_linf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays divided by their largest absolute element."""
    return _obs(spark, tables_dir).select("obs_id", FT.normalize("features", float("inf")).alias("features"))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features divided by their sample standard deviation, not centred."""
    obs = _obs(spark, tables_dir).select("obs_id", "features")
    std = FT.fit_std(obs, "features", DIMS)
    return obs.select("obs_id", FT.scale_by_std("features", std).alias("features"))


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features rescaled to [0, 1] with minima and maxima learned from the table."""
    obs = _obs(spark, tables_dir).select("obs_id", "features")
    lo, hi = FT.fit_min_max(obs, "features", DIMS)
    return obs.select("obs_id", FT.min_max_scale("features", lo, hi).alias("features"))


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean feature rows projected onto the top three principal components (not centred)."""
    obs = _obs(spark, tables_dir).select("obs_id", "features").where(FT.clean_vector("features", DIMS))
    comps = FT.fit_pca(obs, "features", DIMS, PCA_COMPONENTS)
    return obs.select("obs_id", FT.project("features", comps).alias("pc"))


def _clean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _obs(spark, tables_dir).where(FT.clean_vector("features", DIMS))


def pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the six features."""
    return ST.pearson_matrix(_clean_features(spark, tables_dir).select("features"), "features", DIMS)


def spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of the six features."""
    return ST.spearman_matrix(_clean_features(spark, tables_dir).select("obs_id", "features"), "obs_id", "features", DIMS)


def chi_square_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square independence test of cat_a and cat_b against the label."""
    obs = _obs(spark, tables_dir).where(F.col("label").isNotNull() & F.col("cat_a").isNotNull() & F.col("cat_b").isNotNull())
    return ST.chi_square_tests(obs, ["cat_a", "cat_b"], "label")


def chi_square_binned_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of the exact three-bin hour against the label."""
    obs = _obs(spark, tables_dir).select("label", "hour")
    splits = FT.fit_exact_bins(obs, "hour", HOUR_BINS)
    binned = obs.where(F.col("label").isNotNull() & F.col("hour").isNotNull()).select(
        "label", FT.bucketize("hour", splits).alias("hour_bin")
    )
    return ST.chi_square_tests(binned, ["hour_bin"], "label")


def weighted_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted mean and variance of each feature."""
    rows = _clean_features(spark, tables_dir).where(F.col("weight").isNotNull())
    return ST.vector_summary(rows, "features", "weight")


def vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample variance of each feature."""
    return ST.vector_summary(_clean_features(spark, tables_dir), "features")


def observations_libsvm_roundtrip(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Labelled clean feature rows written as libsvm text and read back as (label, features)."""
    out = out_path or scratch_path(spark, "observations-libsvm")
    rows = _clean_features(spark, tables_dir).where(F.col("label").isNotNull())
    files.write_libsvm(rows, out, "label", "features")
    return files.read_libsvm(spark, out, DIMS)


# SQL (DuckDB dialect) stating what the jobs above return; the tests compare each job with it.
_CLEAN = "features IS NOT NULL AND len(list_filter(features, lambda x: isnan(x))) = 0"

ONE_HOT_SQL = """
WITH w AS (SELECT CAST(max(cat_a) AS INTEGER) AS wa, CAST(max(cat_b) AS INTEGER) AS wb FROM observations)
SELECT obs_id,
    CASE WHEN cat_a IS NULL THEN NULL
         ELSE list_transform(range(wa), lambda i: CASE WHEN i = cat_a THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS cat_a_vec,
    CASE WHEN cat_b IS NULL THEN NULL
         ELSE list_transform(range(wb), lambda i: CASE WHEN i = cat_b THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS cat_b_vec
FROM observations, w"""

# A NaN test through text: DuckDB folds isnan() on a Parquet column to false from its statistics.
IMPUTE_MEAN_SQL = """
WITH m AS (
    SELECT avg(CASE WHEN CAST(a AS VARCHAR) = 'nan' THEN NULL ELSE a END) AS ma,
           avg(CASE WHEN CAST(b AS VARCHAR) = 'nan' THEN NULL ELSE b END) AS mb
    FROM observations
)
SELECT obs_id,
    coalesce(CASE WHEN CAST(a AS VARCHAR) = 'nan' THEN NULL ELSE a END, ma) AS a,
    coalesce(CASE WHEN CAST(b AS VARCHAR) = 'nan' THEN NULL ELSE b END, mb) AS b
FROM observations, m"""

EXACT_BINS_SQL = """
WITH h AS (SELECT hour, row_number() OVER (ORDER BY hour) AS r FROM observations WHERE hour IS NOT NULL),
n AS (SELECT count(*) AS n FROM h),
s AS (
    SELECT (SELECT hour FROM h, n WHERE r = (n + 2) // 3) AS s1,
           (SELECT hour FROM h, n WHERE r = (2 * n + 2) // 3) AS s2
)
SELECT obs_id, hour,
    CASE WHEN hour IS NULL THEN NULL
         ELSE CAST(CAST(hour >= s1 AS INTEGER) + CAST(hour >= s2 AND s2 <> s1 AS INTEGER) AS DOUBLE) END AS bin
FROM observations, s"""

NORMALIZE_L1_SQL = """
SELECT obs_id,
    CASE WHEN features IS NULL THEN NULL
         WHEN list_sum(list_transform(features, lambda x: abs(x))) = 0 THEN features
         ELSE list_transform(features, lambda x: x / list_sum(list_transform(features, lambda y: abs(y)))) END AS features
FROM observations"""

NORMALIZE_LINF_SQL = """
SELECT obs_id,
    CASE WHEN features IS NULL THEN NULL
         WHEN list_max(list_transform(features, lambda x: abs(x))) = 0 THEN features
         ELSE list_transform(features, lambda x: x / list_max(list_transform(features, lambda y: abs(y)))) END AS features
FROM observations"""

STANDARD_SCALE_SQL = f"""
WITH clean AS (SELECT features FROM observations WHERE {_CLEAN}),
long AS (SELECT generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM clean),
st AS (SELECT pos, stddev_samp(v) AS s FROM long GROUP BY pos),
agg AS (SELECT list(s ORDER BY pos) AS s FROM st)
SELECT obs_id,
    CASE WHEN features IS NULL THEN NULL
         ELSE list_transform(features, lambda x, i: CASE WHEN CAST(x AS VARCHAR) = 'nan' THEN x WHEN s[i] = 0 THEN 0.0 ELSE x / s[i] END) END AS features
FROM observations, agg"""

MIN_MAX_SQL = f"""
WITH clean AS (SELECT features FROM observations WHERE {_CLEAN}),
long AS (SELECT generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM clean),
st AS (SELECT pos, min(v) AS lo, max(v) AS hi FROM long GROUP BY pos),
agg AS (SELECT list(lo ORDER BY pos) AS lo, list(hi ORDER BY pos) AS hi FROM st)
SELECT obs_id,
    CASE WHEN features IS NULL THEN NULL
         ELSE list_transform(features, lambda x, i: CASE WHEN CAST(x AS VARCHAR) = 'nan' THEN x WHEN hi[i] = lo[i] THEN 0.5 ELSE (x - lo[i]) / (hi[i] - lo[i]) END) END
         AS features
FROM observations, agg"""

PEARSON_SQL = f"""
WITH clean AS (SELECT obs_id, features FROM observations WHERE {_CLEAN}),
long AS (SELECT obs_id, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS pos, unnest(features) AS v FROM clean),
pairs AS (SELECT a.pos AS feature_a, b.pos AS feature_b, corr(a.v, b.v) AS c FROM long a JOIN long b USING (obs_id) GROUP BY 1, 2)
SELECT feature_a, feature_b,
    CASE WHEN feature_a = feature_b THEN 1.0 WHEN isnan(c) THEN NULL ELSE c END AS corr
FROM pairs"""

SPEARMAN_SQL = f"""
WITH clean AS (SELECT obs_id, features FROM observations WHERE {_CLEAN}),
long AS (SELECT obs_id, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS pos, unnest(features) AS v FROM clean),
ranked AS (
    SELECT obs_id, pos,
        rank() OVER (PARTITION BY pos ORDER BY v) + (count(*) OVER (PARTITION BY pos, v) - 1) / 2.0 AS r
    FROM long
),
pairs AS (SELECT a.pos AS feature_a, b.pos AS feature_b, corr(a.r, b.r) AS c FROM ranked a JOIN ranked b USING (obs_id) GROUP BY 1, 2)
SELECT feature_a, feature_b,
    CASE WHEN feature_a = feature_b THEN 1.0 WHEN isnan(c) THEN NULL ELSE c END AS corr
FROM pairs"""

WEIGHTED_SUMMARY_SQL = f"""
WITH clean AS (SELECT features, weight AS w FROM observations WHERE {_CLEAN} AND weight IS NOT NULL),
long AS (SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS dim, unnest(features) AS x, w FROM clean),
m AS (SELECT dim, sum(w * x) / sum(w) AS mean, sum(w) AS sw, sum(w * w) AS sw2 FROM long GROUP BY dim)
SELECT m.dim, m.mean,
    CASE WHEN sw - sw2 / sw = 0 THEN 0.0 ELSE sum(l.w * (l.x - m.mean) * (l.x - m.mean)) / (sw - sw2 / sw) END AS variance
FROM m JOIN long l USING (dim)
GROUP BY m.dim, m.mean, sw, sw2"""

VECTOR_SUMMARY_SQL = f"""
WITH clean AS (SELECT features FROM observations WHERE {_CLEAN}),
long AS (SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS dim, unnest(features) AS x FROM clean)
SELECT dim, avg(x) AS mean, coalesce(var_samp(x), 0.0) AS variance FROM long GROUP BY dim"""

CHI_SQUARE_STATISTICS_SQL = """
WITH rows AS (SELECT label, cat_a, cat_b FROM observations WHERE label IS NOT NULL AND cat_a IS NOT NULL AND cat_b IS NOT NULL),
long AS (SELECT 'cat_a' AS feature, cat_a AS v, label FROM rows UNION ALL SELECT 'cat_b', cat_b, label FROM rows),
n AS (SELECT feature, count(*) AS n FROM long GROUP BY feature),
rt AS (SELECT feature, v, count(*) AS rt FROM long GROUP BY feature, v),
ct AS (SELECT feature, label, count(*) AS ct FROM long GROUP BY feature, label),
obs AS (SELECT feature, v, label, count(*) AS o FROM long GROUP BY feature, v, label),
cells AS (
    SELECT rt.feature, rt.v, ct.label, rt.rt * ct.ct * 1.0 / n.n AS e, coalesce(obs.o, 0) AS o
    FROM rt JOIN ct USING (feature) JOIN n USING (feature) LEFT JOIN obs USING (feature, v, label)
)
SELECT feature, sum((o - e) * (o - e) / e) AS statistic,
    CAST((count(DISTINCT v) - 1) * (count(DISTINCT label) - 1) AS INTEGER) AS dof
FROM cells GROUP BY feature"""

LIBSVM_ROUNDTRIP_SQL = f"""
SELECT label, features FROM observations WHERE label IS NOT NULL AND {_CLEAN}"""
