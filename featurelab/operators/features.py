"""Numeric and categorical features on ``array<double>`` and scalar columns.

Each learned operator has a ``fit_*`` step that reduces the table to a few numbers with one
aggregation (the model, which is all that reaches the driver) and an apply step that is a pure
column expression, so applying a model is a map-only stage inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.operators.ranking import exact_quantiles


# Widest array whose NaN test is unrolled into one expression per position; beyond it the
# generated code would grow more than the interpreted lambda costs.
_UNROLL_LIMIT = 16


def clean_vector(col: str, dims: int | None = None) -> Column:
    """True for a non-null array without NaN elements (the rows models are fitted on).

    With ``dims`` (up to 16) the test is unrolled over the first ``dims`` positions, which keeps it in
    generated code (an array lambda is interpreted row by row); a longer array is still checked
    element by element.
    """
    x = F.col(col)
    whole = ~F.exists(x, lambda v: F.isnan(v))
    if dims is None or dims > _UNROLL_LIMIT:
        return x.isNotNull() & whole
    any_nan = F.lit(False)
    for i in range(dims):
        any_nan = any_nan | F.coalesce(F.isnan(F.get(x, i)), F.lit(False))
    return x.isNotNull() & F.when(F.size(x) <= dims, ~any_nan).otherwise(whole)


def _literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


# --- one-hot encoding -------------------------------------------------------------------------

def _bad_index(c: Column) -> Column:
    return F.isnan(c) | (c < 0) | (c != F.floor(c))


def fit_one_hot(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Width per column = largest non-null index seen. Negative or fractional indices fail."""
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(~F.isnan(c), F.col(c))).alias(f"max_{c}"))
        aggs.append(F.sum(F.when(_bad_index(F.col(c)), 1).otherwise(0)).alias(f"bad_{c}"))
    row = df.agg(*aggs).first()
    widths = {}
    for c in cols:
        if row[f"bad_{c}"]:
            raise ValueError(f"column {c} holds {row[f'bad_{c}']} values that are not non-negative whole numbers")
        widths[c] = int(row[f"max_{c}"]) if row[f"max_{c}"] is not None else 0
    return widths


def one_hot(col: str, width: int) -> Column:
    """Indicator array of ``width`` doubles; the largest index gives all zeros, null gives null."""
    idx = F.col(col)
    vec = F.transform(F.array_repeat(F.lit(0.0), width), lambda x, i: F.when(i == idx, F.lit(1.0)).otherwise(x))
    return (
        F.when(idx.isNull(), F.lit(None).cast("array<double>"))
        .when(_bad_index(idx) | (idx > width), F.raise_error(F.format_string(f"invalid category index %s in {col}", idx)).cast("array<double>"))
        .otherwise(vec)
    )


# --- imputation -------------------------------------------------------------------------------

def _present(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Mean of each column over values that are neither null nor NaN."""
    row = df.agg(*[F.avg(_present(c)).alias(c) for c in cols]).first()
    missing = [c for c in cols if row[c] is None]
    if missing:
        raise ValueError(f"no value to learn a fill value from in {missing}")
    return {c: float(row[c]) for c in cols}


def impute(col: str, fill: float) -> Column:
    """Replace null and NaN with ``fill``."""
    return F.coalesce(_present(col), F.lit(fill))


# --- quantile bins ----------------------------------------------------------------------------

def _bin_probabilities(num_bins: int) -> list[Fraction]:
    return [Fraction(i, num_bins) for i in range(1, num_bins)]


def fit_exact_bins(df: DataFrame, col: str, num_bins: int) -> list[float]:
    """Inner split points at the exact i/num_bins quantiles; equal splits merge."""
    splits = exact_quantiles(df, col, _bin_probabilities(num_bins))
    return sorted({s for s in splits if s is not None})


def fit_approx_bins(df: DataFrame, col: str, num_bins: int, relative_error: float = 0.001) -> list[float]:
    """Inner split points from Spark's Greenwald-Khanna sketch with the given rank error."""
    probs = [float(p) for p in _bin_probabilities(num_bins)]
    splits = df.where(F.col(col).isNotNull()).approxQuantile(col, probs, relative_error)
    return sorted(set(splits))


def bucketize(col: str, inner_splits: Sequence[float]) -> Column:
    """Bin number (a double) for ``[lo, hi)`` bins between ``-inf``, the splits and ``+inf``."""
    c = F.col(col)
    count = F.lit(0)
    for s in inner_splits:
        count = count + F.when(c >= F.lit(float(s)), 1).otherwise(0)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(count.cast("double"))


# --- row normalisation ------------------------------------------------------------------------

def normalize(col: str, p: float) -> Column:
    """``x / ||x||_p``; a zero vector is returned unchanged, a NaN element makes all NaN."""
    x = F.col(col)
    if p == float("inf"):
        norm = F.aggregate(x, F.lit(0.0), lambda acc, v: F.greatest(acc, F.abs(v)))
        norm = F.when(F.exists(x, lambda v: F.isnan(v)), F.lit(float("nan"))).otherwise(norm)
    elif p == 1.0:
        norm = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.abs(v))
    else:
        norm = F.pow(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.pow(F.abs(v), F.lit(p))), F.lit(1.0 / p))
    return F.when(x.isNull(), x).when(norm == 0.0, x).otherwise(F.transform(x, lambda v: v / norm))


# --- scaling ----------------------------------------------------------------------------------

def fit_std(df: DataFrame, col: str, dims: int) -> list[float]:
    """Sample standard deviation per position over rows without null or NaN."""
    fit = df.where(clean_vector(col, dims))
    row = fit.agg(*[F.stddev_samp(F.col(col)[i]).alias(f"s{i}") for i in range(dims)]).first()
    return [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(dims)]


def scale_by_std(col: str, std: Sequence[float]) -> Column:
    """Divide each element by its position's deviation; a zero-deviation position becomes 0, NaN stays NaN."""
    s = _literal_array(std)
    return F.transform(F.col(col), lambda v, i: F.when(F.isnan(v), v).when(s[i] == 0.0, F.lit(0.0)).otherwise(v / s[i]))


def fit_min_max(df: DataFrame, col: str, dims: int) -> tuple[list[float], list[float]]:
    """Per-position minimum and maximum over rows without null or NaN."""
    fit = df.where(clean_vector(col, dims))
    row = fit.agg(
        *[F.min(F.col(col)[i]).alias(f"lo{i}") for i in range(dims)],
        *[F.max(F.col(col)[i]).alias(f"hi{i}") for i in range(dims)],
    ).first()
    return [row[f"lo{i}"] for i in range(dims)], [row[f"hi{i}"] for i in range(dims)]


def min_max_scale(col: str, lo: Sequence[float], hi: Sequence[float]) -> Column:
    """``(x - lo) / (hi - lo)`` per position, 0.5 where ``hi == lo``; not clipped, NaN stays NaN."""
    lo_a, hi_a = _literal_array(lo), _literal_array(hi)
    return F.transform(
        F.col(col),
        lambda v, i: F.when(F.isnan(v), v).when(hi_a[i] == lo_a[i], F.lit(0.5)).otherwise((v - lo_a[i]) / (hi_a[i] - lo_a[i])),
    )


# --- principal components ---------------------------------------------------------------------

def fit_pca(df: DataFrame, col: str, dims: int, k: int) -> np.ndarray:
    """Top-``k`` unit eigenvectors (rows) of the sample covariance, largest loading made positive.

    Spark's PCA accumulates the covariance of mean-centred rows with a tree aggregation (one
    ``dims x dims`` packed matrix per task, merged up the tree) and decomposes it on the driver;
    only that matrix crosses to the driver.
    """
    fit = df.where(clean_vector(col, dims)).select(array_to_vector(col).alias("_x"))
    model = PCA(k=k, inputCol="_x", outputCol="_pc").fit(fit)
    comps = model.pc.toArray().T.copy()
    for r in range(comps.shape[0]):
        if comps[r, np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    return comps


def project(col: str, components: np.ndarray) -> Column:
    """Dot product of the (uncentred) vector with each component; null for a vector of another length."""
    out = []
    for comp in components:
        weights = F.array(*[F.lit(float(w)) for w in comp])
        products = F.zip_with(F.col(col), weights, lambda a, b: a * b)
        out.append(F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v))
    whole = F.size(col) == F.lit(components.shape[1] if components.ndim == 2 else 0)
    return F.when(whole, F.array(*out))
