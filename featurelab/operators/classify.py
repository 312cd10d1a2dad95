"""Binary logistic regression on feature arrays, and a tokenise-hash-classify text pipeline.

Solvers are MLlib's (L-BFGS with standardisation); each iteration broadcasts the weights and
tree-aggregates one gradient, so only model-sized state crosses to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Imputer, OneHotEncoder, QuantileDiscretizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.text import tokenize_sql
from featurelab.session import spread


def logistic(max_iter: int = 10, reg_param: float = 0.01, tol: float = 1e-6, **params) -> LogisticRegression:
    """Binomial, L2-regularised (elastic net 0), intercept on, standardised during fitting."""
    return LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, tol=tol, fitIntercept=True,
        standardization=True, family="binomial", **params,
    )


def as_vectors(df: DataFrame, features_col: str, label_col: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``features`` as an ML vector (and ``label`` as double) next to the ``keep`` columns."""
    cols = [*keep, array_to_vector(features_col).alias("features")]
    if label_col:
        cols.append(F.col(label_col).cast("double").alias("label"))
    return df.select(*cols)


def fit_with_overrides(estimator, df: DataFrame, *param_maps: Mapping):
    """Fit under merged parameter maps; a setting given twice takes its last value."""
    merged: dict = {}
    for m in param_maps:
        merged.update(m)
    return estimator.fit(df, merged)


def coefficient_rows(spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str]) -> DataFrame:
    """``(term, coefficient)`` rows: the intercept first, then one per feature name."""
    coef = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def positive_probability(probability_col: str = "probability") -> F.Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array(probability_col)[1]


def text_classifier(text_col: str = "text", num_features: int = 1000, max_iter: int = 10, reg_param: float = 0.001) -> Pipeline:
    """Three stages: tokenise (SQL expression), hash term counts, logistic regression."""
    tokenizer = SQLTransformer(statement=f"SELECT *, {tokenize_sql(text_col)} AS words FROM __THIS__")
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, fitIntercept=True, family="binomial")
    return Pipeline(stages=[tokenizer, hashing, lr])


def tune_text_classifier(
    df: DataFrame, buckets: Sequence[int], penalties: Sequence[float], folds: int, seed: int, parallelism: int = 3
) -> tuple[list[tuple[int, float, float, bool]], PipelineModel]:
    """Cross-validate every pair of bucket count and penalty on ``df`` (text, label).

    Returns a row (buckets, penalty, mean area under the ROC curve, best) per pair and the model fitted
    on all rows with the best one. Ties go to fewer buckets, then to the larger penalty.
    """
    tokenizer, hashing, lr = text_classifier().getStages()
    # The first of equally good settings wins.
    pairs = [(n, penalty) for n in sorted(buckets) for penalty in sorted(penalties, reverse=True)]
    settings = [{lr.featuresCol: f"features_{n}", lr.regParam: penalty} for n, penalty in pairs]
    search = CrossValidator(
        estimator=lr, estimatorParamMaps=settings, evaluator=_roc_area(), numFolds=folds, foldCol="fold", parallelism=parallelism
    )
    # Nothing is learned before the regression, so texts are tokenised and hashed once for all folds and penalties.
    rows = tokenizer.transform(spread(df.withColumn("fold", F.floor(F.rand(seed) * folds).cast("int"))))
    for n in sorted(set(buckets)):
        rows = hashing.copy({hashing.numFeatures: n, hashing.outputCol: f"features_{n}"}).transform(rows)
    rows = rows.select("label", "fold", *[f"features_{n}" for n in sorted(set(buckets))]).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = search.fit(rows)
    rows.unpersist()
    chosen = max(range(len(pairs)), key=lambda k: (fitted.avgMetrics[k], -k))
    best = PipelineModel([tokenizer, hashing.copy({hashing.numFeatures: pairs[chosen][0]}), fitted.bestModel.setFeaturesCol(hashing.getOutputCol())])
    return [(*pair, float(auc), k == chosen) for k, (pair, auc) in enumerate(zip(pairs, fitted.avgMetrics))], best


def _roc_area() -> BinaryClassificationEvaluator:
    """The exact area under the ROC curve of the probability of label 1, without binning."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0)


def accuracy_report(scores: DataFrame) -> DataFrame:
    """One row (rows, accuracy, auc) about ``scores`` (probability, prediction, label); null without rows."""
    counts = scores.agg(F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    auc = _roc_area().evaluate(scores) if counts["rows"] else None
    return scores.sparkSession.createDataFrame([(counts["rows"], counts["accuracy"], auc)], "rows bigint, accuracy double, auc double")


def prepared_classifier(measures: Sequence[str], categories: Sequence[str], binned: Sequence[str], classifier: LogisticRegression, bins: int = 3) -> Pipeline:
    """A classifier with the preparation of its inputs, all learned from the rows it is fitted on.

    Missing ``measures`` (SQL expressions; null or NaN) become the mean of the rest. ``categories``, and
    ``binned`` measures by equally frequent bins, become indicators. A missing value is a category of
    its own; one not seen while fitting sets no indicator.
    """
    numbers = [f"number_{k}" for k in range(len(measures))]
    names = [f"category_{k}" for k in range(len(categories))]
    inputs = [f"{m} AS {n}" for m, n in zip(measures, numbers)]
    inputs += [f"coalesce(CAST({c} AS STRING), 'missing') AS {n}" for c, n in zip(categories, names)]
    inputs += [f"coalesce({b}, double('NaN')) AS binned_{k}" for k, b in enumerate(binned)]
    bin_names = [f"bin_name_{k}" for k in range(len(binned))]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(inputs)} FROM __THIS__"),
        Imputer(strategy="mean", inputCols=numbers, outputCols=[f"{n}_filled" for n in numbers]),
        *[QuantileDiscretizer(numBuckets=bins, relativeError=0.001, handleInvalid="keep", inputCol=f"binned_{k}", outputCol=f"bin_{k}") for k in range(len(binned))],
        SQLTransformer(statement="SELECT *" + "".join(f", CAST(bin_{k} AS STRING) AS {n}" for k, n in enumerate(bin_names)) + " FROM __THIS__"),
        StringIndexer(inputCols=names + bin_names, outputCols=[f"{n}_index" for n in names + bin_names], handleInvalid="keep"),
        # Values not seen while fitting come last, and the last one has no indicator.
        OneHotEncoder(inputCols=[f"{n}_index" for n in names + bin_names], outputCols=[f"{n}_set" for n in names + bin_names], dropLast=True),
        VectorAssembler(inputCols=[f"{n}_filled" for n in numbers] + [f"{n}_set" for n in names + bin_names], outputCol="inputs"),
        classifier.copy({classifier.featuresCol: "inputs"}),
    ]
    return Pipeline(stages=stages)


def score_text(model: PipelineModel, df: DataFrame, id_col: str) -> DataFrame:
    """``(id, probability, prediction)`` from a fitted text pipeline."""
    return model.transform(df).select(
        id_col, positive_probability().alias("probability"), F.col("prediction").cast("double").alias("prediction")
    )


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a model or pipeline folder; replacing an existing folder only when ``overwrite`` is asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
