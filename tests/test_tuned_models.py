"""Laws of the tuned and held-out classifiers and of the movie report that uses one."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from featurelab.operators import classify as C
from featurelab.plans import classify as P
from featurelab.plans import reports
from featurelab.plans.tables import read_table


def test_observations_are_scored_by_what_the_training_rows_taught(spark, sf001, tmp_path):
    obs = read_table(spark, sf001, "observations")
    scores = P.observation_model_holdout(spark, sf001, f"{tmp_path}/model", f"{tmp_path}/report").join(obs.select("obs_id", "label"), "obs_id").collect()
    assert len({r.obs_id for r in scores}) == len(scores) == obs.count()
    assert all((r.part == "new") == (r.label is None) and 0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in scores)
    test = [r for r in scores if r.part == "test"]
    right = sum(r.prediction == r.label for r in test)
    assert right > max(Counter(r.label for r in test).values()) and 0.15 < len(test) / len(scores) < 0.25
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert (report.rows, report.accuracy) == (len(test), pytest.approx(right / len(test)))
    ranked = sorted(test, key=lambda r: r.probability)
    positive = [k for k, r in enumerate(ranked, 1) if r.label == 1]
    assert report.auc == pytest.approx((sum(positive) - len(positive) * (len(positive) + 1) / 2) / (len(positive) * (len(test) - len(positive))), abs=1e-3)
    again = PipelineModel.load(f"{tmp_path}/model").transform(obs).select("obs_id", C.positive_probability().alias("p"))
    assert {r.obs_id: r.p for r in again.collect()} == {r.obs_id: r.probability for r in scores}


def test_missing_values_are_a_category_and_new_ones_set_nothing(spark):
    rows = [(float(k % 2), float(k), None if k % 5 == 0 else float(k % 3), None if k % 7 == 0 else float(k)) for k in range(60)]
    fit = C.prepared_classifier(["x"], ["kind"], ["hour"], C.logistic()).fit(spark.createDataFrame(rows, "label double, x double, kind double, hour double"))
    new = spark.createDataFrame([(0, None, 9.0, None), (1, float("nan"), None, 5.0), (2, 3.0, 1.0, float("nan"))], "id int, x double, kind double, hour double")
    got = {r.id: r for r in fit.transform(new).select("id", *[vector_to_array(c).alias(c) for c in ("inputs", "category_0_set", "bin_name_0_set")]).collect()}
    assert got[0].inputs[0] == got[1].inputs[0] == 29.5 and got[2].inputs[0] == 3.0
    assert [sum(got[k].category_0_set) for k in range(3)] == [0, 1, 1] and [sum(got[k].bin_name_0_set) for k in range(3)] == [1, 1, 1]
    assert got[0].bin_name_0_set == got[2].bin_name_0_set != got[1].bin_name_0_set and len(got[0].category_0_set) == 4


def test_tuning_saves_the_model_of_the_best_setting(spark, sf001, tmp_path):
    rows = P.sentiment_model_tune(spark, sf001, f"{tmp_path}/model").collect()
    assert {(r.num_features, r.reg_param) for r in rows} == {(n, p) for n in P.TUNED_BUCKETS for p in P.TUNED_PENALTIES}
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].auc == max(r.auc for r in rows) and all(0 <= r.auc <= 1 for r in rows)
    labelled = read_table(spark, sf001, "reviews").where("label is not null and text is not null")
    refit = C.text_classifier(num_features=best[0].num_features, reg_param=best[0].reg_param).fit(labelled)
    scores = [{r.review_id: r.probability for r in C.score_text(m, labelled, "review_id").collect()} for m in (refit, PipelineModel.load(f"{tmp_path}/model"))]
    assert all(scores[0][k] == pytest.approx(scores[1][k], abs=1e-6) for k in scores[0])


def test_equal_settings_go_to_fewer_buckets_and_the_larger_penalty(spark):
    df = spark.createDataFrame([("same text", float(k % 2)) for k in range(60)], "text string, label double")
    rows, _ = C.tune_text_classifier(df, (8, 4), (0.1, 0.5), 3, 1)
    assert [row[:2] for row in rows if row[3]] == [(4, 0.5)]


def test_movie_report_adds_up(spark, sf0001):
    rows = reports.movie_report(spark, sf0001).collect()
    ratings, reviews = read_table(spark, sf0001, "ratings"), read_table(spark, sf0001, "reviews")
    assert sum(r.raters for r in rows) == ratings.select("user_id", "movie_id").distinct().count()
    assert {r.movie_id for r in rows} == {r.movie_id for r in ratings.select("movie_id").union(reviews.select("movie_id")).distinct().collect()}
    counts = {r.movie_id: r for r in reviews.groupBy("movie_id").agg(
        F.count_if(F.expr("label is not null or text is not null")).alias("judged"), F.count_if(F.col("label") == 1).alias("liked"),
        F.count_if(F.expr("label is null and text is not null")).alias("open")).collect()}
    for r in rows:
        judged, liked, left = tuple(counts[r.movie_id])[1:] if r.movie_id in counts else (0, 0, 0)
        assert r.judged_reviews == judged and liked <= r.positive_reviews <= liked + left and (r.mean_rating is None) == (r.raters == 0)


def test_tuning_hashes_the_texts_once_for_each_bucket_count(spark, monkeypatch):
    hashed, transform = [], C.HashingTF._transform
    monkeypatch.setattr(C.HashingTF, "_transform", lambda stage, df: hashed.append(stage.getNumFeatures()) or transform(stage, df))
    reviews = spark.createDataFrame([(f"{'good' if k % 2 else 'bad'} film {k % 7}", float(k % 2)) for k in range(90)], "text string, label double")
    rows, best = C.tune_text_classifier(reviews, (20, 50), (0.01, 0.1), folds=3, seed=1)
    assert sorted(hashed) == [20, 50] and len(rows) == 4
    assert best.transform(reviews).where("prediction = label").count() == 90
