import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from featurelab.operators import classify as C
from featurelab.plans import classify as P
from featurelab.plans.tables import read_table


def _sigmoid(z):
    return 1.0 / (1.0 + math.exp(-z))


def test_logistic_fit_beats_majority_and_matches_scores(spark, sf001):
    coef = {r.term: r.coefficient for r in P.logistic_fit(spark, sf001).collect()}
    assert set(coef) == {"intercept", "f0", "f1", "f2", "f3", "f4", "f5"}
    assert all(math.isfinite(v) for v in coef.values())
    obs = read_table(spark, sf001, "observations").collect()
    scored = {r.obs_id: r for r in P.logistic_score(spark, sf001).collect()}
    correct = total = positives = 0
    for o in obs:
        if o.features is None or any(math.isnan(x) for x in o.features):
            assert o.obs_id not in scored
            continue
        p = _sigmoid(coef["intercept"] + sum(coef[f"f{i}"] * x for i, x in enumerate(o.features)))
        assert math.isclose(scored[o.obs_id].probability, p, rel_tol=1e-9, abs_tol=1e-12)
        assert scored[o.obs_id].prediction == (1.0 if p > 0.5 else 0.0)
        if o.label is not None:
            total += 1
            positives += o.label == 1.0
            correct += scored[o.obs_id].prediction == o.label
    assert correct >= max(positives, total - positives)


def test_refit_override_uses_threshold(spark, sf001):
    rows = P.logistic_refit_override(spark, sf001).collect()
    assert rows and all((r.prediction == 1.0) == (r.my_probability > 0.55) for r in rows)


def test_refit_override_uses_penalty_and_iterations(spark, sf001):
    observations = read_table(spark, sf001, "observations").where("label IS NOT NULL AND NOT exists(features, x -> isnan(x))")
    rows = C.as_vectors(observations, "features", "label", keep=["obs_id"])
    refit = {r.obs_id: r.my_probability for r in P.logistic_refit_override(spark, sf001).collect()}

    def furthest(**settings):
        scored = LogisticRegression(**settings).fit(rows).transform(rows).select("obs_id", C.positive_probability().alias("p")).collect()
        assert {r.obs_id for r in scored} == refit.keys()
        return max(abs(r.p - refit[r.obs_id]) for r in scored)

    assert furthest(maxIter=30, regParam=0.1) < 1e-9
    assert furthest(maxIter=30, regParam=0.01) > 1e-3
    assert furthest(maxIter=1, regParam=0.1) > 1e-6


def test_text_model_scores_equal_after_reload(spark, sf001, tmp_path):
    model_dir, def_dir = str(tmp_path / "m"), str(tmp_path / "d")
    model = P.train_sentiment_model(spark, sf001, model_dir, def_dir)
    reviews = read_table(spark, sf001, "reviews")
    unlabelled = reviews.where("label IS NULL AND text IS NOT NULL")
    mem = {r.review_id: r for r in C.score_text(model, unlabelled, "review_id").collect()}
    loaded = {r.review_id: r for r in C.score_text(PipelineModel.load(model_dir), unlabelled, "review_id").collect()}
    assert mem.keys() == loaded.keys() and len(mem) == unlabelled.count()
    for k, r in mem.items():
        assert math.isclose(r.probability, loaded[k].probability, rel_tol=1e-12)
        assert r.prediction == loaded[k].prediction
    labelled = reviews.where("label IS NOT NULL AND text IS NOT NULL")
    train = model.transform(labelled).select("label", "prediction").collect()
    acc = sum(r.label == r.prediction for r in train) / len(train)
    majority = max(sum(r.label == 1.0 for r in train), sum(r.label == 0.0 for r in train)) / len(train)
    assert acc > majority


def test_definition_retrain_scores_2025_only(spark, sf001):
    rows = P.text_definition_retrain(spark, sf001).collect()
    reviews = {r.review_id: r for r in read_table(spark, sf001, "reviews").collect()}
    assert rows
    for r in rows:
        src = reviews[r.review_id]
        assert src.created_at.year == 2025 and src.label is None and src.text is not None
