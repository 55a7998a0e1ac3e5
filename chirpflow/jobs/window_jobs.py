"""Sliding 20-second window reports, computed over whole tables.

The window functions in ``chirpflow.operators.windows`` are the same ones the
streaming jobs use; here they run as batch jobs over the full table, which is
the final state a stream reaches once the table has streamed through. Window
keys are ``window_start`` timestamps at whole multiples of 10 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.tokens import has_tracked_keyword
from chirpflow.jobs.corpus_jobs import UNICODE_LOWER_SQL
from chirpflow.jobs.model_jobs import CLASSIFIER_CTES, STOP_WORDS_SQL, saved_model, scored_texts_sql
from chirpflow.operators import lateness
from chirpflow.operators import statuses as status_ops
from chirpflow.operators import windows as win
from chirpflow.plans import classifier as clf
from chirpflow.sources.tables import FEED_LINES, STATUSES, read_table

# Sliding windows in DuckDB: each record falls in the windows starting at
# (floor(t / 10 s) - wk) * 10 s for wk in 0, 1.
WINDOW_KEYS_SQL = "(epoch_us({ts}) // 10000000 - wk) * 10000000"
WINDOW_COLUMNS_SQL = "to_timestamp(ws // 1000000) AS window_start, to_timestamp(ws // 1000000 + 20) AS window_end"
TWO_WINDOWS_SQL = "(VALUES (0), (1)) AS windows(wk)"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def _first(spark: SparkSession, data_dir: str, time_col: str) -> DataFrame:
    """Earliest delivery per status with its text fields and one time column."""
    columns = ("status_id", "text", "extended_tweet", time_col)
    return status_ops.first_deliveries(read_table(spark, data_dir, STATUSES), columns)


def window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, window_end, word, count`` over all lines by arrival time."""
    return win.word_counts(_lines(spark, data_dir), "arrived_at", "line")


WINDOW_WORD_COUNTS_SQL = f"""
WITH x AS (SELECT {WINDOW_KEYS_SQL.format(ts='arrived_at')} AS ws, unnest(string_split({UNICODE_LOWER_SQL.format(x='line')}, ' ')) AS word
           FROM feed_lines, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, word, count(*) AS count FROM x GROUP BY ws, word
"""


def window_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, window_end, records, message`` over all lines by arrival time."""
    return win.record_counts(_lines(spark, data_dir), "arrived_at")


WINDOW_RECORD_COUNTS_SQL = f"""
WITH x AS (SELECT {WINDOW_KEYS_SQL.format(ts='arrived_at')} AS ws FROM feed_lines, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, count(*) AS records, 'Tweets in this batch: ' || count(*) AS message
FROM x GROUP BY ws
"""


def hashtag_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, window_end, word, count`` of words starting with "#"."""
    return win.word_counts(_lines(spark, data_dir), "arrived_at", "line", hashtags_only=True)


HASHTAG_COUNTS_SQL = f"""
WITH x AS (SELECT {WINDOW_KEYS_SQL.format(ts='arrived_at')} AS ws, unnest(string_split({UNICODE_LOWER_SQL.format(x='line')}, ' ')) AS word
           FROM feed_lines, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, word, count(*) AS count FROM x WHERE starts_with(word, '#') GROUP BY ws, word
"""


def ranked_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of each window ranked by count, then word."""
    counts = win.word_counts(_lines(spark, data_dir), "arrived_at", "line")
    return win.rank_words(counts).select("window_start", "window_end", "word", "count", "rank")


RANKED_WORDS_SQL = f"""
SELECT window_start, window_end, word, count,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({WINDOW_WORD_COUNTS_SQL})
"""


def trending_hashtags_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of each window."""
    counts = win.word_counts(_lines(spark, data_dir), "arrived_at", "line", hashtags_only=True)
    return win.rank_words(counts, top=10).select("window_start", "window_end", "rank", "word", "count")


TRENDING_HASHTAGS_SQL = f"""
SELECT window_start, window_end, rank, word, count FROM (
  SELECT window_start, window_end, word, count,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM ({HASHTAG_COUNTS_SQL}))
WHERE rank <= 10
"""


def event_time_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per window of posting time over distinct statuses, late ones included."""
    first = _first(spark, data_dir, "created_at")
    texts = first.select("created_at", status_ops.scoring_text().alias("text"))
    return win.word_counts(texts, "created_at", "text")


EVENT_TIME_WORD_COUNTS_SQL = f"""
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS rn FROM statuses) WHERE rn = 1),
t AS (SELECT created_at,
             replace(replace(replace(coalesce(extended_tweet.full_text, text), chr(10), ' '), chr(13), ' '), chr(9), ' ') AS txt
      FROM first),
x AS (SELECT {WINDOW_KEYS_SQL.format(ts='created_at')} AS ws, unnest(string_split({UNICODE_LOWER_SQL.format(x='txt')}, ' ')) AS word
      FROM t, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, word, count(*) AS count FROM x GROUP BY ws, word
"""


def keyword_hit_rate_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival window: distinct statuses, keyword hits and the hit rate."""
    return win.keyword_hit_rates(_first(spark, data_dir, "received_at"), status_ops.full_text(), "received_at")


KEYWORD_HIT_RATE_SQL = f"""
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS rn FROM statuses) WHERE rn = 1),
x AS (SELECT {WINDOW_KEYS_SQL.format(ts='received_at')} AS ws,
             list_has_any(regexp_extract_all({UNICODE_LOWER_SQL.format(x='coalesce(extended_tweet.full_text, text)')}, '[A-Za-z0-9_]+'),
                          ['movie', 'movies']) AS hit
      FROM first, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, count(*) AS statuses, count(*) FILTER (WHERE hit) AS hits,
       (count(*) FILTER (WHERE hit)) / count(*) AS hit_rate
FROM x GROUP BY ws
"""


def approx_distinct_authors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per arrival window over all deliveries."""
    return win.distinct_authors_estimate(read_table(spark, data_dir, STATUSES), "received_at")


def vocabulary_coverage_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival window: classifier tokens, tokens the vocabulary knows, coverage."""
    terms = clf.model_vocabulary(saved_model(spark, data_dir))
    return win.vocabulary_coverage(_lines(spark, data_dir), "arrived_at", "line", terms)


def _scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir).select("line_id", "arrived_at", F.col("line").alias("SentimentText"))
    return clf.score(saved_model(spark, data_dir), lines)


def sentiment_share_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival window and predicted class: lines and share of the window's lines."""
    return win.class_shares(_scored_lines(spark, data_dir), "arrived_at").select(
        "window_start", "window_end", "prediction", "lines", "share"
    )


def keyword_sentiment_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting-time window and predicted class: keyword-tracked distinct statuses."""
    first = _first(spark, data_dir, "created_at")
    tracked = first.where(has_tracked_keyword(status_ops.full_text())).select(
        "created_at", status_ops.scoring_text().alias("SentimentText")
    )
    scored = clf.score(saved_model(spark, data_dir), tracked)
    return win.class_counts(scored, "created_at", "statuses")



FEED_LINE_TEXTS_SQL = "SELECT line_id AS k, line AS txt FROM feed_lines"

SENTIMENT_SHARE_SQL = scored_texts_sql(
    FEED_LINE_TEXTS_SQL,
    f"""
, x AS (SELECT {WINDOW_KEYS_SQL.format(ts='f.arrived_at')} AS ws, s.prediction
        FROM feed_lines f JOIN tscored s ON s.k = f.line_id, {TWO_WINDOWS_SQL}),
per_class AS (SELECT ws, prediction, count(*) AS lines FROM x GROUP BY ALL)
SELECT {WINDOW_COLUMNS_SQL}, prediction, lines, lines / sum(lines) OVER (PARTITION BY ws) AS share FROM per_class
""",
)

KEYWORD_SENTIMENT_SQL = scored_texts_sql(
    """SELECT status_id AS k,
              replace(replace(replace(coalesce(extended_tweet.full_text, text), chr(10), ' '), chr(13), ' '), chr(9), ' ') AS txt
       FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS rn
                                        FROM statuses) WHERE rn = 1)
       WHERE list_has_any(regexp_extract_all("""
    + UNICODE_LOWER_SQL.format(x="coalesce(extended_tweet.full_text, text)")
    + """, '[A-Za-z0-9_]+'), ['movie', 'movies'])""",
    f"""
, x AS (SELECT {WINDOW_KEYS_SQL.format(ts='st.created_at')} AS ws, s.prediction
        FROM (SELECT status_id, min_by(created_at, received_at) AS created_at FROM statuses GROUP BY status_id) st
        JOIN tscored s ON s.k = st.status_id, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, prediction, count(*) AS statuses FROM x GROUP BY ws, prediction
""",
)

VOCABULARY_COVERAGE_SQL = CLASSIFIER_CTES + f""",
lt AS (
  SELECT line_id, arrived_at, list_filter(regexp_extract_all({UNICODE_LOWER_SQL.format(x='line')}, '[A-Za-z0-9_]+'),
                                          lambda x: lower(x) NOT IN {STOP_WORDS_SQL}) AS toks FROM feed_lines),
lk AS (SELECT line_id, count(*) AS known FROM (SELECT line_id, unnest(toks) AS term FROM lt) JOIN vocab USING (term)
       GROUP BY line_id),
lc AS (SELECT lt.arrived_at, len(toks) AS tokens, coalesce(lk.known, 0) AS known FROM lt LEFT JOIN lk USING (line_id)),
x AS (SELECT {WINDOW_KEYS_SQL.format(ts='arrived_at')} AS ws, tokens, known FROM lc, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, sum(tokens) AS tokens, sum(known) AS known,
       CASE WHEN sum(tokens) > 0 THEN sum(known) / sum(tokens) END AS coverage
FROM x GROUP BY ws
"""


# Watermark delays that are compared, in seconds.
WATERMARK_DELAYS = (0, 10, 60, 300, 600, 1800, 3600)


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``delay_seconds, entries, lost, lost_share``: what each watermark delay would lose of the status stream."""
    return lateness.watermark_losses(read_table(spark, data_dir, STATUSES), WATERMARK_DELAYS)


WATERMARK_LOSSES_SQL = f"""
WITH newest AS (SELECT received_at, max(max(epoch_us(created_at))) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
                FROM statuses GROUP BY received_at),
x AS (SELECT {WINDOW_KEYS_SQL.format(ts='created_at')} + 20000000 AS we, m FROM statuses JOIN newest USING (received_at), {TWO_WINDOWS_SQL}),
d AS (SELECT unnest({list(WATERMARK_DELAYS)}) AS delay_seconds)
SELECT CAST(delay_seconds AS INTEGER) AS delay_seconds, count(we) AS entries,
       count(*) FILTER (we + delay_seconds::BIGINT * 1000000 <= m) AS lost, count(*) FILTER (we + delay_seconds::BIGINT * 1000000 <= m) / nullif(count(we), 0) AS lost_share
FROM d LEFT JOIN x ON true GROUP BY delay_seconds
"""

# Distinct statuses per window of posting time, with those that came after its end.
LATE_STATUS_COUNTS_SQL = f"""
WITH first AS (SELECT status_id, arg_min(created_at, received_at) AS created_at, min(received_at) AS received_at FROM statuses GROUP BY status_id),
x AS (SELECT {WINDOW_KEYS_SQL.format(ts='created_at')} AS ws, received_at FROM first, {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, count(*) AS statuses, count(*) FILTER (epoch_us(received_at) >= ws + 20000000) AS late, max(received_at) AS complete_at
FROM x GROUP BY ws
"""
