"""Statistics on feature arrays: correlation matrices, chi-square tests, summaries and errors.

Results are long tables (one row per feature or feature pair) so they stay DataFrames and can be
joined, filtered or written like any other result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import ChiSquareTest, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.operators.ranking import average_ranks


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def _pair_table(row_df: DataFrame, dims: int, value) -> DataFrame:
    """Explode a one-row aggregate into ``(feature_a, feature_b, corr)`` rows for every ordered pair."""
    cells = []
    for a in range(dims):
        for b in range(dims):
            v = F.lit(1.0) if a == b else value(min(a, b), max(a, b))
            cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), v.alias("corr")))
    return row_df.select(F.explode(F.array(*cells)).alias("c")).select("c.feature_a", "c.feature_b", "c.corr")


def pearson_matrix(df: DataFrame, col: str, dims: int) -> DataFrame:
    """Pearson correlation of every pair of array positions, in one aggregation pass.

    The diagonal is 1; a pair involving a constant position is null.
    """
    x = F.col(col)
    # covariance over the product of standard deviations; a constant position gives null, not an error
    aggs = [
        F.try_divide(F.covar_samp(x[a], x[b]), F.stddev_samp(x[a]) * F.stddev_samp(x[b])).alias(f"r{a}_{b}")
        for a in range(dims)
        for b in range(a + 1, dims)
    ]
    row = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_n"))
    return _pair_table(row, dims, lambda a, b: _nan_to_null(F.col(f"r{a}_{b}")))


def spearman_matrix(df: DataFrame, id_col: str, col: str, dims: int) -> DataFrame:
    """Spearman correlation: Pearson correlation of per-position ranks, ties at their average rank.

    Ranks come from :func:`average_ranks` (distributed prefix sums over distinct values) and are
    joined back to the rows by ``(position, value)``; a hot value is one row of the rank table, and
    adaptive execution splits the matching skewed partition of the row side.
    """
    long = df.select(id_col, F.posexplode(col).alias("pos", "value"))
    ranks = average_ranks(long, "pos", "value")
    ranked = long.join(ranks, ["pos", "value"])
    rank_arrays = ranked.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("pos", "rank"))).alias("r"))
    wide = rank_arrays.select(F.transform("r", lambda s: s["rank"]).alias("ranks"))
    return pearson_matrix(wide, "ranks", dims)


def chi_square_tests(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> DataFrame:
    """Pearson chi-square independence test of each categorical column against the label.

    Every distinct value is a category; the contingency tables are counted by Spark's
    ``ChiSquareTest``. Returns ``(feature, statistic, dof, p_value)``.
    """
    vec = df.select(
        F.col(label_col).cast("double").alias("label"),
        array_to_vector(F.array(*[F.col(c).cast("double") for c in feature_cols])).alias("features"),
    )
    result = ChiSquareTest.test(vec, "features", "label", flatten=True)
    names = F.array(*[F.lit(c) for c in feature_cols])
    return result.select(
        names[F.col("featureIndex")].alias("feature"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    )


def vector_summary(df: DataFrame, col: str, weight_col: str | None = None) -> DataFrame:
    """Mean and variance of each position in one pass: ``(dim, mean, variance)``.

    With a weight column: ``mean = sum(w x) / W`` and
    ``variance = sum(w (x - mean)^2) / (W - sum(w^2) / W)``, 0 when the denominator is 0;
    zero-weight rows add nothing. Without one, the unbiased sample variance (0 for one row).
    """
    vectors = df.select(array_to_vector(col).alias("_v"), *([F.col(weight_col).cast("double").alias("_w")] if weight_col else []))
    summarizer = Summarizer.metrics("mean", "variance")
    stats = vectors.select(
        (summarizer.summary(F.col("_v"), F.col("_w")) if weight_col else summarizer.summary(F.col("_v"))).alias("s")
    )
    zipped = stats.select(F.arrays_zip(vector_to_array("s.mean").alias("mean"), vector_to_array("s.variance").alias("variance")).alias("z"))
    return zipped.select(F.posexplode("z").alias("dim", "m")).select(
        F.col("dim").cast("int").alias("dim"), F.col("m.mean").alias("mean"), F.col("m.variance").alias("variance")
    )


def rmse_against_group_mean(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """RMSE of predicting each value by its group's mean: ``(rows, rmse)``.

    Per group, ``n * var_pop`` is the squared error of the group mean, so one grouping (with
    map-side partial aggregation, safe for hot groups) and one global sum replace a join back.
    """
    per_group = df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_n"), (F.var_pop(F.col(value_col).cast("double")) * F.count(F.lit(1))).alias("_sse")
    )
    return per_group.agg(
        F.sum("_n").cast("bigint").alias("rows"), F.sqrt(F.sum("_sse") / F.sum("_n")).alias("rmse")
    )


def rmse(label_col: str, prediction_col: str) -> Column:
    """Aggregate expression for the root-mean-square error of predictions."""
    err = F.col(label_col).cast("double") - F.col(prediction_col).cast("double")
    return F.sqrt(F.avg(err * err))
