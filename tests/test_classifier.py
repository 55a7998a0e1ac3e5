"""Naive Bayes classifier on a small hand-computed case, and its save/load."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chirpflow.plans import classifier as clf
from chirpflow.plans.training import top_predictions

TRAIN = [
    ("neg", "bad bad delay"),
    ("neg", "bad service"),
    ("neg", "delay again"),
    ("neu", "flight today"),
    ("neu", "the flight delay"),
    ("pos", "the good flight"),
]
SETTINGS = clf.ClassifierSettings(min_df=2)


@pytest.fixture(scope="module")
def model(spark):
    train = spark.createDataFrame(TRAIN, "Sentiment string, SentimentText string")
    return clf.fit_classifier(train, SETTINGS)


def test_vocabulary_ties_break_by_term(spark):
    train = spark.createDataFrame(TRAIN, "Sentiment string, SentimentText string")
    vocab = clf.vocabulary(clf.tokenize(train), SETTINGS).orderBy("term_index").collect()
    assert [(r.term, r.doc_freq, r.total_count) for r in vocab] == [("bad", 2, 3), ("delay", 3, 3), ("flight", 3, 3)]


def test_class_order_and_priors(model):
    assert clf.model_labels(model) == ["neg", "neu", "pos"]
    assert clf.model_vocabulary(model) == ["bad", "delay", "flight"]
    pi = [math.exp(x) for x in clf.bayes_stage(model).pi.toArray()]
    assert pi == pytest.approx([4 / 9, 1 / 3, 2 / 9])
    theta = clf.bayes_stage(model).theta.toArray()
    assert [math.exp(x) for x in theta[0]] == pytest.approx([1 / 2, 3 / 8, 1 / 8])
    assert [math.exp(x) for x in theta[1]] == pytest.approx([1 / 6, 1 / 3, 1 / 2])
    assert [math.exp(x) for x in theta[2]] == pytest.approx([1 / 4, 1 / 4, 1 / 2])


EXPECTED = {
    "bad": ([2 / 3, 1 / 6, 1 / 6], 0.0),
    "zzz": ([4 / 9, 1 / 3, 2 / 9], 0.0),
    "": ([4 / 9, 1 / 3, 2 / 9], 0.0),
    "flight delay": ([1 / 5, 8 / 15, 4 / 15], 1.0),
    "flight": ([1 / 6, 1 / 2, 1 / 3], 1.0),
    "flight flight": ([1 / 21, 4 / 7, 8 / 21], 1.0),
}


def test_scores_match_closed_form(spark, model):
    texts = spark.createDataFrame([(t,) for t in EXPECTED] + [(None,)], "SentimentText string")
    rows = clf.score(model, texts).select("SentimentText", "probability", "prediction").collect()
    for row in rows:
        probs, pred = EXPECTED[row.SentimentText]
        assert row.probability == pytest.approx(probs)
        assert sum(row.probability) == pytest.approx(1.0)
        assert row.prediction == pred


def test_unseen_label_gets_null_index(spark, model):
    df = spark.createDataFrame([("bad", "neg"), ("bad", "angry")], "SentimentText string, Sentiment string")
    labels = {r.Sentiment: r.label for r in clf.score(model, df).collect()}
    assert labels == {"neg": 0.0, "angry": None}


def test_top_predictions_rank_by_own_class_probability(spark, model):
    texts = ["flight delay", "flight", "flight flight", "bad"]
    df = spark.createDataFrame([(i, t, "neu") for i, t in enumerate(texts)], "ItemID long, SentimentText string, Sentiment string")
    top = top_predictions(clf.score(model, df), (1,), 10).orderBy("rank").collect()
    assert [r.SentimentText for r in top] == ["flight flight", "flight delay", "flight"]


def test_save_and_load_predict_identically(spark, model, scratch):
    path = clf.save_model(model, f"{scratch}/model")
    loaded = clf.load_model(path)
    texts = spark.createDataFrame([(t,) for t in EXPECTED], "SentimentText string")
    a = clf.score(model, texts).select("SentimentText", "probability", "prediction").orderBy("SentimentText").collect()
    b = clf.score(loaded, texts).select("SentimentText", "probability", "prediction").orderBy("SentimentText").collect()
    assert a == b
    # Saving again replaces the folder.
    clf.save_model(loaded, path)
    assert clf.model_vocabulary(clf.load_model(path)) == ["bad", "delay", "flight"]


def test_scoring_plan_has_no_python_udf(spark, model):
    texts = spark.createDataFrame([("bad",)], "SentimentText string")
    plan = clf.score(model, texts)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_model_parameters_table(spark, model):
    params = clf.model_parameters(spark, model)
    assert params.count() == 9
    row = params.where((F.col("label") == "neu") & (F.col("term") == "flight")).first()
    assert math.exp(row.log_prior) == pytest.approx(1 / 3)
    assert math.exp(row.log_weight) == pytest.approx(1 / 2)


def test_training_job_model_is_reused_by_later_jobs(spark, sf0001):
    from chirpflow.jobs import model_jobs
    from chirpflow.plans import model_store

    model_store.forget()
    summary = model_jobs.train_and_evaluate_classifier(spark, sf0001).first()
    reused = model_jobs.saved_model(spark, sf0001)
    assert len(clf.model_vocabulary(reused)) == summary.vocabulary_size
    assert model_jobs.saved_model(spark, sf0001) is reused
    accuracy = model_jobs.held_out_accuracy(spark, sf0001).first().accuracy
    assert accuracy == pytest.approx(summary.accuracy)
