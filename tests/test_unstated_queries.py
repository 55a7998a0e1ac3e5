"""Queries without a SQL statement: held-out accuracy, brute force and subsets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chirpflow.jobs import corpus_jobs, model_jobs, window_jobs
from chirpflow.sources.tables import read_table
from chirpflow.streaming import jobs as stream_jobs


@pytest.mark.parametrize("job", [model_jobs.logistic_regression_classifier, model_jobs.linear_svm_classifier])
def test_alternative_classifiers_beat_the_majority_class(spark, sf001, job):
    scored = job(spark, sf001)
    test = model_jobs.held_out(spark, sf001).test
    assert scored.count() == test.count()
    n_classes = len(model_jobs.clf.model_labels(model_jobs.held_out(spark, sf001).model))
    assert scored.where((F.col("prediction") < 0) | (F.col("prediction") >= n_classes)).count() == 0
    accuracy = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = test.groupBy("Sentiment").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority


def test_distinct_author_estimates_within_tolerance(spark, sf001):
    est = window_jobs.approx_distinct_authors_per_window(spark, sf001)
    statuses = read_table(spark, sf001, "statuses")
    exact = statuses.groupBy(F.window("received_at", "20 seconds", "10 seconds").alias("w")).agg(
        F.count_distinct("user.id").alias("exact")
    ).select(F.col("w.start").alias("window_start"), "exact")
    joined = est.join(exact, "window_start", "full_outer")
    assert joined.where(F.col("authors").isNull() | F.col("exact").isNull()).count() == 0
    off = joined.where(F.abs(F.col("authors") - F.col("exact")) > F.greatest(F.col("exact") * 0.05, F.lit(2)))
    assert off.count() == 0


def test_corpus_preview_rows_come_from_the_corpus(spark, sf001):
    preview = corpus_jobs.corpus_preview(spark, sf001)
    assert preview.count() == 5
    assert preview.exceptAll(corpus_jobs.prepared_corpus(spark, sf001)).count() == 0


def test_stream_preview_shows_at_most_ten_windowed_lines_per_batch(spark, sf0001):
    preview = stream_jobs.stream_batch_preview(spark, sf0001)
    per_batch = preview.groupBy("batch_id").count().collect()
    assert per_batch and all(r["count"] <= 10 for r in per_batch)
    lines = read_table(spark, sf0001, "feed_lines").select("line_id", "line")
    # Each line lies in two windows, so it may be shown twice.
    assert preview.select("line_id", "line").distinct().exceptAll(lines).count() == 0
    assert preview.where((F.col("window_end").cast("long") - F.col("window_start").cast("long")) != 20).count() == 0
