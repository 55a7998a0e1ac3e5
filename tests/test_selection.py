"""Choosing a classifier, and small reports over posts. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from chirpflow.jobs import model_jobs, review_jobs, selection_jobs, status_jobs
from chirpflow.operators import corpus as corpus_ops
from chirpflow.operators import statuses as status_ops
from chirpflow.plans import classifier as clf
from chirpflow.plans import selection
from chirpflow.plans.training import HeldOut
from chirpflow.sources import corpus_csv
from chirpflow.sources.tables import FEED_LINES_SCHEMA, STATUSES_SCHEMA


def test_smoothing_is_chosen_from_a_prepared_csv_and_the_model_saved(spark, sf001, scratch):
    corpus_csv.write_prepared_corpus(model_jobs.prepared_corpus(spark, sf001), f"{scratch}/corpus")
    rows = selection_jobs.choose_smoothing(corpus_csv.read_prepared_corpus(spark, f"{scratch}/corpus"), f"{scratch}/model").collect()
    assert [r.smoothing for r in rows if r.chosen] == [min((-r.correct, r.smoothing) for r in rows)[1]]
    model = clf.load_model(f"{scratch}/model")
    assert clf.bayes_stage(model).getOrDefault("smoothing") == next(r.smoothing for r in rows if r.chosen)


def test_the_best_classifier_is_saved_and_scores_unlabelled_texts(spark, sf001, scratch):
    found = {r.classifier: r for r in selection_jobs.compare_classifiers(spark, sf001, f"{scratch}/best").collect()}
    assert set(found) == {"naive_bayes", "logistic_regression", "linear_svm"} and sum(r.chosen for r in found.values()) == 1
    bayes = found["naive_bayes"]
    assert tuple(model_jobs.held_out_accuracy(spark, sf001).first()) == (bayes.test_rows, bayes.correct, bayes.accuracy)
    assert model_jobs.held_out_weighted_f1(spark, sf001).first()["weighted_f1"] == pytest.approx(bayes.weighted_f1)
    for name, job in (("logistic_regression", model_jobs.logistic_regression_classifier), ("linear_svm", model_jobs.linear_svm_classifier)):
        assert job(spark, sf001).where("label = prediction").count() == found[name].correct
    texts = spark.createDataFrame([("bad flight",), (None,)], "SentimentText string")
    assert clf.score(clf.load_model(f"{scratch}/best"), texts).where("prediction is not null").count() == 2


def test_a_winner_without_probabilities_can_be_saved_and_loaded(spark, scratch, monkeypatch):
    rows = [("neg", "bad delay late"), ("neg", "bad bad"), ("pos", "great flight"), ("pos", "great movie")] * 3
    train = spark.createDataFrame(rows, "Sentiment string, SentimentText string")
    held = HeldOut(clf.fit_classifier(train, clf.ClassifierSettings(min_df=1)), train, train)
    # Only the support vector machine gets anything right.
    truth = selection.evaluation.accuracy
    monkeypatch.setattr(selection.evaluation, "accuracy", lambda scored: truth(scored if "rawPrediction" in scored.columns and "probability" not in scored.columns else scored.withColumn("prediction", F.lit(9.0))))
    found, best = selection.compare(held)
    assert [r.classifier for r in found.where("chosen").collect()] == ["linear_svm"]
    clf.save_model(best, f"{scratch}/best")
    scored = clf.score(clf.load_model(f"{scratch}/best"), train)
    assert scored.where("label = prediction").count() == len(rows)


def test_cross_validation_without_rows(spark):
    train = spark.createDataFrame([], "ItemID long, Sentiment string, SentimentText string")
    assert [(r.rows, r.accuracy) for r in selection.cross_validate(train).collect()] == [(0, None)] * 5


def test_days_are_read_strictly(spark):
    written = {
        "2015-02-24 11:35:52 -0800": "2015-02-24", "2015-02-24 23:59:59 +0530": "2015-02-24", "24/02/2015 11:35": "2015-02-24", "29/02/2016 00:00": "2016-02-29",
        "2015-02-30 11:35:52 -0800": None, "29/02/2015 11:35": None, "2015-02-24 24:00:00 -0800": None, "24/02/2015 11:60": None, "2015-02-24 11:35:52": None,
        "2015-02-24": None, "02/24/2015 11:35": None, " 24/02/2015 11:35": None, "24/02/2015 11:35\n": None, "": None, None: None,
    }
    table = spark.createDataFrame([(w,) for w in written], "w string")
    assert {r.w: r.day for r in table.select("w", corpus_ops.written_day(F.col("w")).cast("string").alias("day")).collect()} == written


def test_copied_texts_equal_a_plain_grouping(spark, sf001):
    first = status_ops.first_deliveries(spark.read.parquet(f"{sf001}/statuses.parquet"))
    groups = {}
    for r in first.collect():
        text = r.extended_tweet.full_text if r.extended_tweet and r.extended_tweet.full_text is not None else r.text
        text = re.sub(r"[\n\r\t]", " ", re.sub(r"https?://[!$-_a-z]+", "", text))
        for size in (1, 2, 3, 4):
            # Line terminators of other kinds never repeat here.
            text = re.sub(r"([^\n\r\x85\u2028\u2029]{%d})\1{2,}" % size, r"\1\1", text)
        groups.setdefault(text, []).append(r)
    expected = {
        (text, len(rows), len({r.user.id for r in rows} - {None}), min(r.created_at for r in rows), max(r.created_at for r in rows))
        for text, rows in groups.items() if len(rows) > 1
    }
    assert set(map(tuple, status_ops.copied_texts(first).collect())) == expected and expected


def test_copied_texts_of_odd_statuses(spark, scratch):
    def status(status_id, second, text, author=1, full_text=None):
        at = dt.datetime(2026, 11, 6, 19, 0, second)
        return status_id, at, at, text, False, (full_text,), (author, "someone"), "en"

    rows = [
        status(1, 1, "sooooo good https://t.co/a"), status(2, 2, "soo good ", author=None), status(3, 3, "cut off", full_text="soo good "),
        # Redeliveries make no copy, whatever text comes with them.
        status(4, 4, "alone"), status(4, 5, "alone"), status(5, 6, "once"), status(5, 7, "soo good "),
        status(6, 8, None, author=7), status(7, 9, None, author=8), status(8, 10, ""), status(9, 11, ""),
        # A status without an id counts, too.
        status(None, 12, "no id", author=3), status(10, 13, "no id", author=4),
    ]
    spark.createDataFrame(rows, STATUSES_SCHEMA).write.parquet(f"{scratch}/statuses.parquet")
    found = {r.cleaned: (r.statuses, r.authors, r.first_created_at.second, r.last_created_at.second) for r in status_jobs.copied_status_texts(spark, scratch).collect()}
    assert found == {"soo good ": (3, 1, 1, 3), None: (2, 2, 8, 9), "": (2, 1, 10, 11), "no id": (2, 2, 12, 13)}


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_copied_status_texts_look_up_the_texts_that_are_shared(spark, sf001, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        expected = status_ops.copied_texts(status_ops.first_deliveries(spark.read.parquet(f"{sf001}/statuses.parquet")))
        found = status_jobs.copied_status_texts(spark, sf001)
        # Texts move with their status only, never as the key of a group.
        moves = re.findall(r"Exchange hashpartitioning\((\w+)#", found._jdf.queryExecution().executedPlan().toString())
        assert set(moves) == {"status_id"}
        assert found.columns == expected.columns and set(found.collect()) == set(expected.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_posts_to_label_of_odd_lines(spark, sf001, scratch, monkeypatch):
    train = spark.createDataFrame([("neg", "bad late"), ("neg", "bad"), ("pos", "good movie"), ("pos", "good")], "Sentiment string, SentimentText string")
    model = clf.fit_classifier(train, clf.ClassifierSettings(min_df=1))
    monkeypatch.setattr(review_jobs, "saved_model", lambda *_: model)
    lines = [
        (3, "Good, movie!"), (2, "good movie"), (2, "good movie"), (4, "movie good"), (5, "bad good"), (6, ""), (7, None), (8, "unheard of"),
        # Lines that share an id keep their own words; a post with a line that has no id is left out.
        (9, "the late"), (9, "bad, bad"), (10, "late movie"), (None, "late movie"),
    ]
    spark.createDataFrame([(i, None, line) for i, line in lines], FEED_LINES_SCHEMA).write.parquet(f"{scratch}/feed_lines.parquet")
    found = review_jobs.posts_to_label_next(spark, scratch, f"{scratch}/csv").collect()
    assert {(r.line_id, r.line) for r in found} == {(2, "good movie"), (4, "movie good"), (5, "bad good"), (9, "the late"), (9, "bad, bad")}
    assert [r.rank for r in found] == [1, 2, 3, 4, 5] and [r.margin for r in found] == sorted(r.margin for r in found)
    assert found[0].line_id == 5 and spark.read.csv(f"{scratch}/csv", header=True).count() == 5


def test_posts_to_label_move_their_words_only(spark, sf001, scratch, monkeypatch):
    plans = []
    kept = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a, **b: plans.append(df._jdf.queryExecution().executedPlan().toString()) or kept(df, *a, **b))
    review_jobs.posts_to_label_next(spark, sf001, f"{scratch}/csv")
    # Neither the line nor a join on its id goes through a shuffle before the posts are chosen.
    assert "SortMergeJoin" not in plans[-1] and "min(struct(line_id" not in plans[-1]


def test_the_adapted_classifier_learns_from_lines_the_saved_one_is_sure_about(spark, sf001, scratch):
    found = {r.model: r for r in review_jobs.adapt_classifier_to_stream(spark, sf001, f"{scratch}/adapted").collect()}
    saved = model_jobs.saved_model(spark, sf001)
    terms = set(clf.model_vocabulary(saved))
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet").select(F.col("line").alias("SentimentText"))
    scored = clf.score(saved, lines).collect()
    assert found["adapted"].taught_rows == len({r.SentimentText for r in scored if max(r.probability) >= 0.95 and terms & set(r.filtered)})
    tokens = [t for r in scored for t in r.filtered]
    for name, model in (("saved", saved), ("adapted", clf.load_model(f"{scratch}/adapted"))):
        known = set(clf.model_vocabulary(model))
        assert (found[name].vocabulary_size, found[name].known_share) == (len(known), pytest.approx(sum(t in known for t in tokens) / len(tokens)))
    assert found["saved"].accuracy == model_jobs.held_out_accuracy(spark, sf001).first()["accuracy"]
    assert found["saved"].training_rows == found["adapted"].training_rows
