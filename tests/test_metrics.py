"""Held-out metrics on hand-computed label/prediction tables."""

from __future__ import annotations

import pytest

from chirpflow.plans import evaluation


def test_accuracy_and_weighted_f1(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    acc = evaluation.accuracy(df).first()
    assert (acc.test_rows, acc.correct) == (6, 3)
    assert acc.accuracy == pytest.approx(0.5)
    f1 = evaluation.weighted_f1(df).first()
    assert f1.test_rows == 6
    assert f1.weighted_f1 == pytest.approx(19 / 42)


def test_unseen_label_is_never_correct(spark):
    df = spark.createDataFrame([(None, 0.0), (0.0, 0.0)], "label double, prediction double")
    acc = evaluation.accuracy(df).first()
    assert (acc.test_rows, acc.correct) == (2, 1)


def test_accuracy_of_empty_table_is_null(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    acc = evaluation.accuracy(df).first()
    assert acc.test_rows == 0 and acc.accuracy is None


def test_hard_prediction_auc(spark):
    rows = [(1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 1.0)]
    df = spark.createDataFrame(
        [("negative" if y == 1.0 else "other", p) for y, p in rows], "Sentiment string, prediction double"
    )
    out = evaluation.one_vs_rest_auc(df, positive_index=1).first()
    assert (out.positives, out.negatives) == (3, 2)
    assert out.auc == pytest.approx(7 / 12)


def test_auc_is_null_without_negatives(spark):
    df = spark.createDataFrame([("negative", 0.0)], "Sentiment string, prediction double")
    assert evaluation.one_vs_rest_auc(df, positive_index=0).first().auc is None


def test_confusion_counts_name_predicted_class(spark):
    df = spark.createDataFrame(
        [("neg", 0.0, 0.0), ("neg", 0.0, 1.0), ("pos", None, 1.0)], "Sentiment string, label double, prediction double"
    )
    rows = {(r.label, r.prediction): (r.predicted_label, r.rows) for r in evaluation.confusion_counts(df, ["neg", "neu"]).collect()}
    assert rows == {("neg", 0.0): ("neg", 1), ("neg", 1.0): ("neu", 1), ("pos", 1.0): ("neu", 1)}


def test_table_metrics_agree_with_mllib_evaluators(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    from chirpflow.jobs.model_jobs import held_out
    from chirpflow.plans import classifier as clf

    held = held_out(spark, sf001)
    scored = held.scored_test()
    known = scored.where(F.col("label").isNotNull())
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(known)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(known)
    assert evaluation.accuracy(known).first().accuracy == pytest.approx(acc)
    assert evaluation.weighted_f1(known).first().weighted_f1 == pytest.approx(f1)
    negative = clf.model_labels(held.model).index("negative")
    binary = known.select(
        (F.col("Sentiment") == "negative").cast("double").alias("y"),
        (F.col("prediction") == float(negative)).cast("double").alias("score"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(binary)
    assert evaluation.one_vs_rest_auc(known, negative).first().auc == pytest.approx(auc)


def test_random_split_option_partitions_the_labelled_rows(spark, sf001):
    from chirpflow.jobs.corpus_jobs import prepared_corpus
    from chirpflow.plans.training import labelled_parts

    corpus = prepared_corpus(spark, sf001)
    train, test = labelled_parts(corpus, method="random")
    labelled = corpus.where("Sentiment IS NOT NULL")
    assert train.count() + test.count() == labelled.count()
    assert train.unionByName(test).exceptAll(labelled).count() == 0
