"""Corpus preparation and profiling jobs over the labelled export.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import split as split_rule
from chirpflow.functions import text as text_fns
from chirpflow.operators import corpus as corpus_ops
from chirpflow.plans.classifier import tokenize
from chirpflow.session import work_folder
from chirpflow.sources import corpus_csv
from chirpflow.sources.tables import LABELLED_POSTS, read_table

# The prepared text in DuckDB: line feeds and carriage returns deleted.
PREPARED_TEXT_SQL = "replace(replace(text, chr(10), ''), chr(13), '')"
# Full Unicode lower-casing in DuckDB, as Spark's lower() does it: DuckDB maps
# characters one to one, so the two context rules Spark applies are spelled
# out -- capital dotted I becomes "i" plus a combining dot, and a sigma that
# ends a word becomes the final form.
UNICODE_LOWER_SQL = (
    "regexp_replace(lower(replace({x}, 'İ', 'i' || chr(775))), '(\\p{{L}})σ(\\P{{L}}|$)', '\\1ς\\2', 'g')"
)
SPLIT_BUCKET_SQL = "CAST((('0x' || substr(md5('100:' || tweet_id), 1, 8))::BIGINT % 100) AS INTEGER)"


def prepared_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus ``ItemID, Sentiment, SentimentText`` of the export."""
    return corpus_ops.prepare_corpus(read_table(spark, data_dir, LABELLED_POSTS))


def prepare_labelled_corpus(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Cut the raw export to the prepared corpus, write it as CSV, read it back.

    The CSV has a header, doubles quotes and keeps blanks, so the text survives
    the round trip unchanged, and empty and null texts stay apart.
    """
    path = output_path or work_folder(spark, "prepared-corpus")
    corpus_csv.write_prepared_corpus(prepared_corpus(spark, data_dir), path)
    return corpus_csv.read_prepared_corpus(spark, path)


PREPARE_LABELLED_CORPUS_SQL = f"""
SELECT tweet_id AS ItemID, airline_sentiment AS Sentiment, {PREPARED_TEXT_SQL} AS SentimentText
FROM labelled_posts
"""


def strip_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tweet_id, cleaned``: every text with line feeds and carriage returns deleted."""
    raw = read_table(spark, data_dir, LABELLED_POSTS)
    return raw.select("tweet_id", text_fns.strip_line_breaks("text").alias("cleaned"))


STRIPPED_TEXTS_SQL = f"SELECT tweet_id, {PREPARED_TEXT_SQL} AS cleaned FROM labelled_posts"


def corpus_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the prepared corpus, text not shortened."""
    return prepared_corpus(spark, data_dir).limit(n)


def corpus_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and nullability of the prepared corpus read back from CSV.

    The corpus is written as CSV and read back with types inferred from the
    values, as a user opening the file would.
    """
    path = work_folder(spark, "prepared-corpus")
    corpus_csv.write_prepared_corpus(prepared_corpus(spark, data_dir), path)
    inferred = corpus_csv.read_prepared_corpus(spark, path, infer_schema=True)
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(inferred.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


CORPUS_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'ItemID', 'bigint', true), (2, 'Sentiment', 'string', true),
                      (3, 'SentimentText', 'string', true)) t(position, column_name, data_type, nullable)
"""


def corpus_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, sentiment, rows``: rows per label, largest first, null its own group."""
    return corpus_ops.class_distribution(prepared_corpus(spark, data_dir))


ROWS_PER_LABEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, sentiment ASC NULLS FIRST) AS INTEGER) AS rank, sentiment, rows
FROM (SELECT airline_sentiment AS sentiment, count(*) AS rows FROM labelled_posts GROUP BY 1)
"""


def corpus_duplicate_texts_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, SentimentText, rows``: the twenty most repeated prepared texts."""
    return corpus_ops.most_repeated_texts(prepared_corpus(spark, data_dir), 20)


MOST_REPEATED_TEXTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, SentimentText ASC NULLS FIRST) AS INTEGER) AS rank, SentimentText, rows
FROM (SELECT {PREPARED_TEXT_SQL} AS SentimentText, count(*) AS rows FROM labelled_posts GROUP BY 1)
QUALIFY rank <= 20
"""


def profile_prepared_corpus(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Rows per label and the twenty most repeated texts, as ``section, rank, value, count``.

    With ``show`` it first prints five corpus rows and the corpus schema.
    """
    corpus = prepared_corpus(spark, data_dir)
    if show:
        corpus.show(5, truncate=False)
        corpus.printSchema()
    return corpus_ops.profile_corpus(corpus, 20)


CORPUS_PROFILE_SQL = f"""
SELECT 'label' AS section, rank, sentiment AS value, rows AS count FROM ({ROWS_PER_LABEL_SQL})
UNION ALL
SELECT 'text' AS section, rank, SentimentText AS value, rows AS count FROM ({MOST_REPEATED_TEXTS_SQL})
"""


def validate_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of defect counts of the raw export (nulls, unknown labels, copies...)."""
    return corpus_ops.validate_raw_export(read_table(spark, data_dir, LABELLED_POSTS))


EXPORT_DEFECTS_SQL = """
SELECT
  count(*) AS rows,
  count(*) FILTER (WHERE airline_sentiment IS NULL) AS null_label,
  count(*) FILTER (WHERE airline_sentiment IS NOT NULL AND airline_sentiment NOT IN ('negative', 'neutral', 'positive')) AS unknown_label,
  count(*) FILTER (WHERE text IS NULL) AS null_text,
  count(*) FILTER (WHERE regexp_matches(text, '^\\s*$')) AS empty_text,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labelled_posts)) AS repeated_rows,
  count(*) - count(DISTINCT tweet_id) AS repeated_ids,
  (SELECT count(*) FROM (SELECT tweet_id FROM labelled_posts GROUP BY tweet_id
                         HAVING count(DISTINCT airline_sentiment) >= 2)) AS conflicting_ids,
  count(*) FILTER (WHERE contains(text, chr(10)) OR contains(text, chr(13))) AS texts_with_breaks
FROM labelled_posts
"""


def train_test_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, bucket, split`` for every distinct id under the md5 85/15 rule."""
    ids = read_table(spark, data_dir, LABELLED_POSTS).select(F.col("tweet_id").alias("item_id")).distinct()
    return ids.select(
        "item_id",
        split_rule.split_bucket("item_id").alias("bucket"),
        split_rule.split_name("item_id").alias("split"),
    )


SPLIT_ASSIGNMENT_SQL = f"""
SELECT tweet_id AS item_id, {SPLIT_BUCKET_SQL} AS bucket,
       CASE WHEN {SPLIT_BUCKET_SQL} < 85 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT tweet_id FROM labelled_posts)
"""


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, rows``: labelled rows in the training and test parts (0 if empty)."""
    labelled = prepared_corpus(spark, data_dir).where(F.col("Sentiment").isNotNull())
    counts = labelled.groupBy(split_rule.split_name("ItemID").alias("split")).agg(F.count(F.lit(1)).alias("n"))
    parts = spark.createDataFrame([("train",), ("test",)], "split string")
    joined = parts.join(counts, "split", "left")
    return joined.select("split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"))


SPLIT_ROW_COUNTS_SQL = f"""
SELECT s.split, count(p.tweet_id) AS rows
FROM (VALUES ('train'), ('test')) s(split)
LEFT JOIN (SELECT tweet_id, CASE WHEN {SPLIT_BUCKET_SQL} < 85 THEN 'train' ELSE 'test' END AS split
           FROM labelled_posts WHERE airline_sentiment IS NOT NULL) p USING (split)
GROUP BY s.split
"""


def _distinct_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = prepared_corpus(spark, data_dir).select(
        F.coalesce(F.col("SentimentText"), F.lit("")).alias("SentimentText")
    ).distinct()
    return tokenize(texts)


def regex_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SentimentText, position, token``: the classifier's word tokens of each distinct text."""
    toks = _distinct_text_tokens(spark, data_dir)
    return toks.select("SentimentText", F.posexplode("words").alias("position", "token")).select(
        "SentimentText", F.col("position").cast("int"), "token"
    )


DISTINCT_TEXT_TOKENS_CTE = f"""
WITH t AS (SELECT DISTINCT coalesce({PREPARED_TEXT_SQL}, '') AS SentimentText FROM labelled_posts),
tok AS (SELECT SentimentText, regexp_extract_all({UNICODE_LOWER_SQL.format(x='SentimentText')}, '[A-Za-z0-9_]+') AS words FROM t)
"""

WORD_TOKENS_SQL = DISTINCT_TEXT_TOKENS_CTE + """
SELECT SentimentText, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position, unnest(words) AS token FROM tok
"""


def stop_word_filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SentimentText, position, token`` after removing the stop words."""
    toks = _distinct_text_tokens(spark, data_dir)
    return toks.select("SentimentText", F.posexplode("filtered").alias("position", "token")).select(
        "SentimentText", F.col("position").cast("int"), "token"
    )


FILTERED_TOKENS_SQL = DISTINCT_TEXT_TOKENS_CTE + """,
f AS (SELECT SentimentText, list_filter(words, lambda x: lower(x) NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')) AS filtered FROM tok)
SELECT SentimentText, CAST(generate_subscripts(filtered, 1) - 1 AS INTEGER) AS position, unnest(filtered) AS token FROM f
"""


def airline_sentiment_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``airline, day, posts, negative, neutral, positive, top_reason`` from the raw export."""
    return corpus_ops.sentiment_per_day(read_table(spark, data_dir, LABELLED_POSTS))


AIRLINE_SENTIMENT_SQL = """
WITH p AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(tweet_created, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4}') THEN try_strptime(tweet_created[:19], '%Y-%m-%d %H:%M:%S')
                      WHEN regexp_full_match(tweet_created, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}') THEN try_strptime(tweet_created, '%d/%m/%Y %H:%M') END AS DATE) AS day
  FROM labelled_posts),
r AS (
  SELECT airline, day, negativereason FROM p WHERE airline_sentiment = 'negative' AND negativereason IS NOT NULL GROUP BY airline, day, negativereason
  QUALIFY row_number() OVER (PARTITION BY airline, day ORDER BY count(DISTINCT tweet_id) DESC, negativereason) = 1)
SELECT p.airline, p.day, count(DISTINCT tweet_id) AS posts, count(DISTINCT tweet_id) FILTER (airline_sentiment = 'negative') AS negative,
       count(DISTINCT tweet_id) FILTER (airline_sentiment = 'neutral') AS neutral, count(DISTINCT tweet_id) FILTER (airline_sentiment = 'positive') AS positive,
       any_value(r.negativereason) AS top_reason
FROM p LEFT JOIN r ON r.airline = p.airline AND r.day IS NOT DISTINCT FROM p.day GROUP BY p.airline, p.day
"""
