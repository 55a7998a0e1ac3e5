"""Each report job against its DuckDB statement over the same tables (sf0.01)."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from chirpflow.jobs import corpus_jobs as C
from chirpflow.jobs import line_jobs as L
from chirpflow.jobs import model_jobs as M
from chirpflow.jobs import review_jobs as R
from chirpflow.jobs import selection_jobs as X
from chirpflow.jobs import status_jobs as S
from chirpflow.jobs import window_jobs as W
from chirpflow.streaming import jobs as ST

CASES = [
    (C.prepare_labelled_corpus, C.PREPARE_LABELLED_CORPUS_SQL),
    (C.profile_prepared_corpus, C.CORPUS_PROFILE_SQL),
    (C.corpus_schema, C.CORPUS_SCHEMA_SQL),
    (C.corpus_class_distribution, C.ROWS_PER_LABEL_SQL),
    (C.corpus_duplicate_texts_top20, C.MOST_REPEATED_TEXTS_SQL),
    (C.strip_line_breaks, C.STRIPPED_TEXTS_SQL),
    (C.validate_labelled_posts, C.EXPORT_DEFECTS_SQL),
    (C.train_test_split_assignment, C.SPLIT_ASSIGNMENT_SQL),
    (C.split_row_counts, C.SPLIT_ROW_COUNTS_SQL),
    (C.regex_word_tokens, C.WORD_TOKENS_SQL),
    (C.stop_word_filtered_tokens, C.FILTERED_TOKENS_SQL),
    (M.train_and_evaluate_classifier, M.TRAIN_SUMMARY_SQL),
    (M.corpus_vocabulary, M.VOCABULARY_SQL),
    (M.sentiment_label_index, M.CLASS_ORDER_SQL),
    (M.naive_bayes_parameters, M.BAYES_PARAMETERS_SQL),
    (M.score_held_out_corpus, M.HELD_OUT_SCORES_SQL),
    (M.held_out_accuracy, M.HELD_OUT_ACCURACY_SQL),
    (M.held_out_confusion_counts, M.CONFUSION_COUNTS_SQL),
    (M.top_predictions_per_class, M.TOP_PREDICTIONS_SQL),
    (M.model_save_load_round_trip, M.ROUND_TRIP_SQL),
    (M.held_out_weighted_f1, M.WEIGHTED_F1_SQL),
    (M.negative_vs_rest_auc, M.NEGATIVE_VS_REST_AUC_SQL),
    (S.parse_status_json, S.PARSED_STATUSES_SQL),
    (S.status_json_rejects, S.REJECTED_LINES_SQL),
    (S.distinct_statuses, S.DISTINCT_STATUSES_SQL),
    (S.status_full_text, S.FULL_TEXTS_SQL),
    (S.replace_newlines_and_tabs, S.NEWLINES_AND_TABS_REPLACED_SQL),
    (S.status_authors, S.STATUS_AUTHORS_SQL),
    (S.keyword_tracked_statuses, S.KEYWORD_TRACKED_SQL),
    (S.top_authors_by_posts, S.TOP_AUTHORS_SQL),
    (L.space_split_tokens, L.SPACE_SPLIT_WORDS_SQL),
    (L.remove_http_urls, L.LINKS_REMOVED_SQL),
    (L.approx_heavy_hitter_words, L.FREQUENT_WORDS_SQL),
    (W.hashtag_counts_per_window, W.HASHTAG_COUNTS_SQL),
    (W.ranked_words_per_window, W.RANKED_WORDS_SQL),
    (W.trending_hashtags_per_window, W.TRENDING_HASHTAGS_SQL),
    (W.event_time_word_counts, W.EVENT_TIME_WORD_COUNTS_SQL),
    (W.keyword_hit_rate_per_window, W.KEYWORD_HIT_RATE_SQL),
    (W.window_word_counts, W.WINDOW_WORD_COUNTS_SQL),
    (W.window_record_counts, W.WINDOW_RECORD_COUNTS_SQL),
    (M.bag_of_words_counts, M.BAG_OF_WORDS_SQL),
    (S.score_statuses_batch, S.SCORED_STATUSES_SQL),
    (S.author_sentiment_counts, S.AUTHOR_SENTIMENT_SQL),
    (S.export_status_predictions_csv, S.EXPORTED_PREDICTIONS_SQL),
    (W.sentiment_share_per_window, W.SENTIMENT_SHARE_SQL),
    (W.keyword_sentiment_per_window, W.KEYWORD_SENTIMENT_SQL),
    (W.vocabulary_coverage_per_window, W.VOCABULARY_COVERAGE_SQL),
    (ST.relay_tracked_statuses, ST.RELAYED_POSTS_SQL),
    (ST.capped_status_relay, ST.CAPPED_RELAY_SQL),
    (ST.classify_status_stream, ST.CLASSIFIED_STATUS_LINES_SQL),
    (ST.score_feed_line_stream, ST.SCORED_FEED_LINES_SQL),
    (ST.tracked_word_counts_stream, ST.TRACKED_WORD_COUNTS_SQL),
    (ST.dedupe_status_stream, ST.FIRST_DELIVERIES_SQL),
    (ST.window_word_counts_stream, W.WINDOW_WORD_COUNTS_SQL),
    (ST.ranked_words_per_window, W.RANKED_WORDS_SQL),
    (ST.window_record_counts_stream, W.WINDOW_RECORD_COUNTS_SQL),
    (C.airline_sentiment_per_day, C.AIRLINE_SENTIMENT_SQL),
    (W.watermark_delay_losses, W.WATERMARK_LOSSES_SQL),
    (ST.late_status_window_counts, W.LATE_STATUS_COUNTS_SQL),
    (X.cross_validate_smoothing, X.CROSS_VALIDATION_SQL),
    (X.refit_on_all_labels, X.CHANGED_LABELS_SQL),
    (R.words_behind_errors, R.WORDS_BEHIND_ERRORS_SQL),
    (R.hashtag_opinions, R.HASHTAG_OPINIONS_SQL),
    (R.posts_to_label_next, R.POSTS_TO_LABEL_SQL),
]

TABLES = ("labelled_posts", "statuses", "status_json", "feed_lines")


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    con = _duck(sf001)
    yield con
    con.close()


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = _duck(odd_dir)
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql_statement(spark, duck, sf001, job, sql):
    got = job(spark, sf001)
    want = duck.execute(sql)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in want.description]
    assert _rows(got.collect()) == _rows(want.fetchall())


# The same statements on a small copy of the tables with nulls, repeated rows
# and repeated keys.
ODD_CASES = [
    (C.prepare_labelled_corpus, C.PREPARE_LABELLED_CORPUS_SQL),
    (C.profile_prepared_corpus, C.CORPUS_PROFILE_SQL),
    (C.validate_labelled_posts, C.EXPORT_DEFECTS_SQL),
    (C.split_row_counts, C.SPLIT_ROW_COUNTS_SQL),
    (M.train_and_evaluate_classifier, M.TRAIN_SUMMARY_SQL),
    (M.score_held_out_corpus, M.HELD_OUT_SCORES_SQL),
    (M.held_out_weighted_f1, M.WEIGHTED_F1_SQL),
    (S.status_json_rejects, S.REJECTED_LINES_SQL),
    (S.distinct_statuses, S.DISTINCT_STATUSES_SQL),
    (S.top_authors_by_posts, S.TOP_AUTHORS_SQL),
    (S.score_statuses_batch, S.SCORED_STATUSES_SQL),
    (W.event_time_word_counts, W.EVENT_TIME_WORD_COUNTS_SQL),
    (W.keyword_hit_rate_per_window, W.KEYWORD_HIT_RATE_SQL),
    (ST.dedupe_status_stream, ST.FIRST_DELIVERIES_SQL),
    (ST.relay_tracked_statuses, ST.RELAYED_POSTS_SQL),
    (C.regex_word_tokens, C.WORD_TOKENS_SQL),
    (M.corpus_vocabulary, M.VOCABULARY_SQL),
    (M.negative_vs_rest_auc, M.NEGATIVE_VS_REST_AUC_SQL),
    (L.space_split_tokens, L.SPACE_SPLIT_WORDS_SQL),
    (L.approx_heavy_hitter_words, L.FREQUENT_WORDS_SQL),
    (W.trending_hashtags_per_window, W.TRENDING_HASHTAGS_SQL),
    (W.sentiment_share_per_window, W.SENTIMENT_SHARE_SQL),
    (W.vocabulary_coverage_per_window, W.VOCABULARY_COVERAGE_SQL),
    (ST.ranked_words_per_window, W.RANKED_WORDS_SQL),
    (ST.classify_status_stream, ST.CLASSIFIED_STATUS_LINES_SQL),
    (C.airline_sentiment_per_day, C.AIRLINE_SENTIMENT_SQL),
    (W.watermark_delay_losses, W.WATERMARK_LOSSES_SQL),
    (ST.late_status_window_counts, W.LATE_STATUS_COUNTS_SQL),
    (X.cross_validate_smoothing, X.CROSS_VALIDATION_SQL),
    (X.refit_on_all_labels, X.CHANGED_LABELS_SQL),
    (R.words_behind_errors, R.WORDS_BEHIND_ERRORS_SQL),
    (R.hashtag_opinions, R.HASHTAG_OPINIONS_SQL),
    (R.posts_to_label_next, R.POSTS_TO_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_job_matches_sql_statement_on_odd_rows(spark, duck_odd, odd_dir, job, sql):
    got = job(spark, odd_dir)
    want = duck_odd.execute(sql)
    assert _rows(got.collect()) == _rows(want.fetchall())
