"""Physical plans: JVM-only expressions, pruned scans, bounded broadcasts."""

from __future__ import annotations

import pytest

from chirpflow.jobs import corpus_jobs, line_jobs, model_jobs, status_jobs, window_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        corpus_jobs.strip_line_breaks,
        corpus_jobs.regex_word_tokens,
        line_jobs.space_split_tokens,
        line_jobs.squeeze_repeated_groups,
        window_jobs.window_word_counts,
        window_jobs.hashtag_counts_per_window,
        status_jobs.keyword_tracked_statuses,
        status_jobs.score_statuses_batch,
        model_jobs.score_held_out_corpus,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_window_counts_read_only_needed_columns(spark, sf001):
    plan = _plan(window_jobs.window_word_counts(spark, sf001))
    assert "ReadSchema: struct<arrived_at:timestamp,line:string>" in plan


def test_first_delivery_collapse_reads_only_needed_columns(spark, sf001):
    plan = _plan(status_jobs.status_full_text(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "lang" not in scan and "user" not in scan and "truncated" not in scan


def test_top_k_per_window_limits_before_shuffle(spark, sf001):
    plan = _plan(window_jobs.trending_hashtags_per_window(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_vocabulary_lookup_is_a_broadcast_join(spark, sf001):
    plan = _plan(model_jobs.bag_of_words_counts(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, sf001):
    # One author writes a large share of statuses; the per-author counts must be
    # partially aggregated on the map side before rows move.
    plan = _plan(status_jobs.top_authors_by_posts(spark, sf001))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(_groupingexpression" in line)
    assert "partial_count" in lines[exchange + 1]


def test_word_counts_combine_before_the_shuffle(spark, sf001):
    plan = _plan(window_jobs.window_word_counts(spark, sf001))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(window" in line)
    assert "partial_count" in lines[exchange + 1]


def test_words_move_once_a_minute_and_not_once_a_window(spark, sf001):
    # Windows are told apart only after the shuffle, which stands below in the plan.
    plan = _plan(window_jobs.event_time_word_counts(spark, sf001))
    assert "Generate posexplode" in plan.partition("Exchange")[0]
