"""Line-stream text jobs over ``feed_lines``: word splitting, cleaners, frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import text as text_fns
from chirpflow.jobs.corpus_jobs import UNICODE_LOWER_SQL
from chirpflow.operators.sketches import frequent_words
from chirpflow.sources.tables import FEED_LINES, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def space_split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, word``: every line split at single spaces, lower-cased."""
    words = _lines(spark, data_dir).select("line_id", F.posexplode(text_fns.space_split_words("line")))
    return words.select("line_id", F.col("pos").cast("int").alias("position"), F.col("col").alias("word"))


SPACE_SPLIT_WORDS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT line_id, string_split({UNICODE_LOWER_SQL.format(x='line')}, ' ') AS w FROM feed_lines)
"""


def remove_http_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, cleaned``: lines with http(s) links removed."""
    return _lines(spark, data_dir).select("line_id", text_fns.remove_http_urls("line").alias("cleaned"))


LINKS_REMOVED_SQL = """
SELECT line_id, regexp_replace(line, 'https?://[!$-_a-z]+', '', 'g') AS cleaned FROM feed_lines
"""


def squeeze_repeated_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, squeezed``: runs of 3+ equal characters shortened to two."""
    return _lines(spark, data_dir).select("line_id", text_fns.squeeze_repeated_characters("line").alias("squeezed"))


def squeeze_repeated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, squeezed``: groups of 2, 3, 4 characters repeated 3+ times shortened to two."""
    return _lines(spark, data_dir).select("line_id", text_fns.squeeze_repeated_groups("line").alias("squeezed"))


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """``word, count`` for words that make up at least 1% of all non-empty words.

    Candidates come from a bounded-memory frequent-items pass; their counts are
    then taken exactly, so reported counts carry no error.
    """
    words = _lines(spark, data_dir).select(F.explode(text_fns.space_split_words("line")).alias("word"))
    return frequent_words(words.where(F.col("word") != ""), "word", min_share=min_share, support=min_share / 2)


FREQUENT_WORDS_SQL = f"""
WITH x AS (SELECT word FROM (SELECT unnest(string_split({UNICODE_LOWER_SQL.format(x='line')}, ' ')) AS word FROM feed_lines)
           WHERE word <> '')
SELECT word, CAST(count(*) AS DOUBLE) AS count FROM x GROUP BY word
HAVING count(*) >= 0.01 * (SELECT count(*) FROM x)
"""
