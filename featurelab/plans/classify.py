"""Classifier jobs: logistic regression on observations and a sentiment model on reviews."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import classify as C
from featurelab.operators.features import clean_vector
from featurelab.operators.relational import split_label_by_key
from featurelab.plans.tables import read_table
from featurelab.session import scratch_path

FEATURE_NAMES = [f"f{i}" for i in range(6)]
REFIT_THRESHOLD = 0.55
HOLDOUT_FRACTION, HOLDOUT_SEED = 0.2, 11
TUNED_BUCKETS, TUNED_PENALTIES, FOLDS = (20, 1000), (0.001, 0.01, 0.1), 3
YEAR_2025_START = 1735689600  # 2025-01-01T00:00:00Z in epoch seconds
YEAR_2026_START = 1767225600  # 2026-01-01T00:00:00Z


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_table(spark, tables_dir, "observations")
    rows = obs.where(F.col("label").isNotNull() & clean_vector("features"))
    return C.as_vectors(rows, "features", "label", keep=["obs_id"])


def _fit_observations(spark: SparkSession, tables_dir: str):
    return C.logistic(max_iter=10, reg_param=0.01).fit(_training_rows(spark, tables_dir))


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of an L2 logistic regression of label on the six features: (term, coefficient)."""
    return C.coefficient_rows(spark, _fit_observations(spark, tables_dir), FEATURE_NAMES)


def logistic_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of label 1 and 0.5-threshold prediction for every clean observation."""
    model = _fit_observations(spark, tables_dir)
    obs = read_table(spark, tables_dir, "observations").where(clean_vector("features"))
    scored = model.transform(C.as_vectors(obs, "features", keep=["obs_id"]))
    return scored.select("obs_id", C.positive_probability().alias("probability"), F.col("prediction").cast("double"))


def logistic_refit_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit with overridden settings (30 iterations, penalty 0.1, threshold 0.55) and score training rows."""
    lr = C.logistic(max_iter=10, reg_param=0.01)
    rows = _training_rows(spark, tables_dir)
    base = {lr.maxIter: 20}
    overrides = {lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: REFIT_THRESHOLD, lr.probabilityCol: "my_probability"}
    model = C.fit_with_overrides(lr, rows, base, overrides)
    scored = model.transform(rows)
    return scored.select(
        "obs_id", C.positive_probability("my_probability").alias("my_probability"), F.col("prediction").cast("double")
    )


def observation_model_holdout(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, report_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """A classifier on all observation columns, tested on a held-out fifth, and its score for every observation.

    What fills gaps, bins and categories is learned from the training rows only and saved with the
    model. Accuracy and the area under the ROC curve on the test rows are written to ``report_dir``.
    """
    obs = read_table(spark, tables_dir, "observations")
    split = split_label_by_key(["obs_id"], HOLDOUT_FRACTION, HOLDOUT_SEED)
    parts = obs.withColumn("part", F.when(F.col("label").isNull(), "new").otherwise(split))
    pipeline = C.prepared_classifier([*[f"features[{i}]" for i in range(6)], "a", "b"], ["cat_a", "cat_b"], ["hour"], C.logistic(max_iter=10, reg_param=0.01))
    path = model_dir or scratch_path(spark, "observation-model")
    C.save_model(pipeline.fit(parts.where("part = 'train'")), path, overwrite)
    scored = PipelineModel.load(path).transform(parts)
    probability = C.positive_probability()
    scores = scored.select("obs_id", "part", probability.alias("probability"), (probability > 0.5).cast("double").alias("prediction"), "label")
    report = C.accuracy_report(scores.where("part = 'test'"))
    report.write.mode("overwrite" if overwrite else "errorifexists").parquet(report_dir or scratch_path(spark, "observation-report"))
    return scores.drop("label")


def sentiment_model_tune(spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Cross-validated area under the ROC curve of each setting of the sentiment model; the best one's model is saved."""
    labelled = _labelled(_reviews(spark, tables_dir)).select("text", "label")
    rows, best = C.tune_text_classifier(labelled, TUNED_BUCKETS, TUNED_PENALTIES, FOLDS, HOLDOUT_SEED)
    C.save_model(best, model_dir or scratch_path(spark, "tuned-sentiment-model"), overwrite)
    return spark.createDataFrame(rows, "num_features int, reg_param double, auc double, best boolean")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews").select("review_id", "text", "label", "created_at")


def _labelled(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("label").isNotNull() & F.col("text").isNotNull())


def _unlabelled(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("label").isNull() & F.col("text").isNotNull())


def train_sentiment_model(
    spark: SparkSession, tables_dir: str, model_dir: str, definition_dir: str, overwrite: bool = False
) -> PipelineModel:
    """Fit the three-stage sentiment pipeline on labelled reviews; save it and its definition.

    With ``overwrite`` existing folders are replaced; otherwise an existing folder is an error.
    """
    pipeline = C.text_classifier()
    C.save_model(pipeline, definition_dir, overwrite)
    model = pipeline.fit(_labelled(_reviews(spark, tables_dir)))
    C.save_model(model, model_dir, overwrite)
    return model


def text_classifier_train_score(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, definition_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Sentiment pipeline trained on labelled reviews, scoring the unlabelled ones.

    The fitted model and the unfitted definition are saved as folders (new scratch folders
    unless given; given ones are replaced when ``overwrite`` is asked).
    """
    model = train_sentiment_model(
        spark,
        tables_dir,
        model_dir or scratch_path(spark, "sentiment-model"),
        definition_dir or scratch_path(spark, "sentiment-definition"),
        overwrite,
    )
    return C.score_text(model, _unlabelled(_reviews(spark, tables_dir)), "review_id")


def text_model_save_score(spark: SparkSession, tables_dir: str, model_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Unlabelled reviews scored by the sentiment model after saving it and loading it back."""
    path = model_dir or scratch_path(spark, "sentiment-model")
    train_sentiment_model(spark, tables_dir, path, scratch_path(spark, "sentiment-definition"), overwrite)
    return C.score_text(PipelineModel.load(path), _unlabelled(_reviews(spark, tables_dir)), "review_id")


def text_definition_retrain(spark: SparkSession, tables_dir: str, definition_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """The saved unfitted definition, loaded back, fitted on 2025 reviews; scores 2025's unlabelled ones."""
    path = definition_dir or scratch_path(spark, "sentiment-definition")
    C.save_model(C.text_classifier(), path, overwrite)
    reviews = _reviews(spark, tables_dir)
    secs = F.unix_seconds(F.col("created_at"))
    in_2025 = reviews.where((secs >= YEAR_2025_START) & (secs < YEAR_2026_START))
    model = Pipeline.load(path).fit(_labelled(in_2025))
    return C.score_text(model, _unlabelled(in_2025), "review_id")
