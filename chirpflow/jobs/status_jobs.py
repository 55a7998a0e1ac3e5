"""Status jobs: decoding raw messages, redelivery collapse, authors and scoring.

Jobs over ``statuses`` first collapse redeliveries to each status's earliest
delivery (``first_deliveries``). Jobs over ``status_json`` decode messages with
a declared schema and set non-status lines aside. Scoring jobs use the saved
sentiment classifier, loaded once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.text import replace_newlines_and_tabs as newlines_and_tabs_to_spaces
from chirpflow.jobs.corpus_jobs import UNICODE_LOWER_SQL
from chirpflow.jobs.model_jobs import saved_model, scored_texts_sql
from chirpflow.operators import statuses as status_ops
from chirpflow.plans import classifier as clf
from chirpflow.session import work_folder
from chirpflow.sources import sinks
from chirpflow.sources.status_json import parse_statuses, reject_lines
from chirpflow.sources.tables import STATUS_JSON, STATUSES, read_table


TEXT_FIELDS = ("status_id", "text", "extended_tweet")


def _first(spark: SparkSession, data_dir: str, columns: tuple[str | Column, ...] = TEXT_FIELDS) -> DataFrame:
    """Earliest delivery per status, carrying only ``columns``."""
    return status_ops.first_deliveries(read_table(spark, data_dir, STATUSES), columns)


# Earliest delivery per status in DuckDB; copies at the same instant are equal.
FIRST_DELIVERIES_CTE = """
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS rn FROM statuses)
  WHERE rn = 1)
"""
FULL_TEXT_SQL = "coalesce(extended_tweet.full_text, text)"
KEYWORD_RULE_SQL = (
    "list_has_any(regexp_extract_all(" + UNICODE_LOWER_SQL.replace("{x}", "{t}") + ", '[A-Za-z0-9_]+'), ['movie', 'movies'])"
)


def parse_status_json(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed statuses decoded from raw messages, written as Parquet and read back."""
    path = output_path or work_folder(spark, "parsed-statuses")
    parse_statuses(read_table(spark, data_dir, STATUS_JSON)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STATUS_LINE_RULE_SQL = (
    "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR' "
    "ELSE false END"
)

PARSED_STATUSES_SQL = f"""
SELECT line_id, received_at,
       CAST(json_extract(value, '$.id') AS BIGINT) AS status_id,
       try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at,
       json_extract_string(value, '$.text') AS text,
       CAST(json_extract(value, '$.truncated') AS BOOLEAN) AS truncated,
       json_extract_string(value, '$.extended_tweet.full_text') AS full_text,
       CAST(json_extract(value, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(value, '$.user.screen_name') AS screen_name,
       json_extract_string(value, '$.lang') AS lang
FROM status_json WHERE {STATUS_LINE_RULE_SQL}
"""


def status_json_rejects(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Non-status lines with the reason, written to a quarantine folder and read back."""
    path = output_path or work_folder(spark, "quarantine")
    reject_lines(read_table(spark, data_dir, STATUS_JSON)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REJECTED_LINES_SQL = f"""
SELECT line_id, received_at,
       CASE WHEN regexp_matches(value, '^\\s*$') THEN 'empty'
            WHEN NOT json_valid(value) THEN 'invalid_json' ELSE 'not_status' END AS reason,
       value
FROM status_json WHERE NOT coalesce({STATUS_LINE_RULE_SQL}, false)
"""


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status with first/last delivery times and the delivery count."""
    return status_ops.distinct_statuses(read_table(spark, data_dir, STATUSES))


DISTINCT_STATUSES_SQL = FIRST_DELIVERIES_CTE + """
SELECT f.status_id, f.created_at, f."user".id AS user_id, f.received_at AS first_received_at,
       d.last_received_at, d.deliveries
FROM first f JOIN (SELECT status_id, max(received_at) AS last_received_at, count(*) AS deliveries
                   FROM statuses GROUP BY status_id) d USING (status_id)
"""


def status_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``status_id, full_text, extended`` from each status's earliest delivery."""
    return status_ops.status_full_texts(_first(spark, data_dir))


FULL_TEXTS_SQL = FIRST_DELIVERIES_CTE + f"""
SELECT status_id, {FULL_TEXT_SQL} AS full_text, extended_tweet.full_text IS NOT NULL AS extended FROM first
"""


def replace_newlines_and_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``status_id, full_text, cleaned`` with each line feed and tab made one space."""
    first = _first(spark, data_dir)
    text = status_ops.full_text()
    return first.select("status_id", text.alias("full_text"), newlines_and_tabs_to_spaces(text).alias("cleaned"))


NEWLINES_AND_TABS_REPLACED_SQL = FIRST_DELIVERIES_CTE + f"""
SELECT status_id, {FULL_TEXT_SQL} AS full_text,
       replace(replace({FULL_TEXT_SQL}, chr(10), ' '), chr(9), ' ') AS cleaned
FROM first
"""


def status_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``status_id, user_id`` (exact decimal text), ``screen_name, cleaned``."""
    return status_ops.status_authors(_first(spark, data_dir, (*TEXT_FIELDS, "user")))


STATUS_AUTHORS_SQL = FIRST_DELIVERIES_CTE + f"""
SELECT status_id, CAST("user".id AS VARCHAR) AS user_id, "user".screen_name AS screen_name,
       replace(replace({FULL_TEXT_SQL}, chr(10), ' '), chr(9), ' ') AS cleaned
FROM first
"""


def keyword_tracked_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses whose full text holds "movie" or "movies" as a word, any case."""
    return status_ops.keyword_tracked(_first(spark, data_dir))


KEYWORD_TRACKED_SQL = FIRST_DELIVERIES_CTE + f"""
SELECT status_id, {FULL_TEXT_SQL} AS full_text FROM first
WHERE {KEYWORD_RULE_SQL.format(t=FULL_TEXT_SQL)}
"""


def top_authors_by_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty authors with the most distinct statuses."""
    return status_ops.top_authors(_first(spark, data_dir, ("status_id", "created_at", "user")), 20)


TOP_AUTHORS_SQL = FIRST_DELIVERIES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, posts
FROM (SELECT "user".id AS user_id, count(*) AS posts,
             arg_max("user".screen_name, (created_at, status_id)) AS screen_name
      FROM first GROUP BY 1)
QUALIFY rank <= 20
"""


def scored_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest deliveries scored by the saved classifier (all model columns kept)."""
    first = _first(spark, data_dir, (*TEXT_FIELDS, "created_at", "received_at", "user"))
    texts = first.select(
        "status_id", "created_at", "received_at", F.col("user.id").alias("user_id"),
        status_ops.full_text().alias("full_text"), status_ops.scoring_text().alias("SentimentText"),
    )
    return clf.score(saved_model(spark, data_dir), texts)


def score_statuses_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``status_id, user_id, SentimentText, prediction, probability`` per distinct status."""
    scored = scored_statuses(spark, data_dir)
    own = F.element_at(F.col("probability"), F.col("prediction").cast("int") + 1)
    return scored.select("status_id", "user_id", "SentimentText", "prediction", own.alias("probability"))


def author_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, prediction, posts``: each author's distinct statuses per predicted class."""
    scored = scored_statuses(spark, data_dir)
    return scored.groupBy("user_id", "prediction").agg(F.count(F.lit(1)).alias("posts"))


def export_status_predictions_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write scored status texts as a multi-part, header-less CSV folder and read it back."""
    path = output_path or work_folder(spark, "status-predictions")
    scored = score_statuses_batch(spark, data_dir).select("SentimentText", "prediction")
    sinks.write_predictions_csv(scored, path, header=False)
    return sinks.read_predictions_csv(spark, path, header=False)


# Scored earliest deliveries in DuckDB (texts keyed by status_id).
SCORING_TEXT_SQL = "replace(replace(replace(coalesce(extended_tweet.full_text, text), chr(10), ' '), chr(13), ' '), chr(9), ' ')"
FIRST_DELIVERY_TEXTS_SQL = (
    "SELECT status_id AS k, " + SCORING_TEXT_SQL + " AS txt FROM (" + FIRST_DELIVERIES_CTE + " SELECT * FROM first)"
)

SCORED_STATUSES_SQL = scored_texts_sql(
    FIRST_DELIVERY_TEXTS_SQL,
    f"""
SELECT f.status_id, f."user".id AS user_id, {SCORING_TEXT_SQL} AS SentimentText, s.prediction, s.probability
FROM ({FIRST_DELIVERIES_CTE} SELECT * FROM first) f JOIN tscored s ON s.k = f.status_id
""",
)

AUTHOR_SENTIMENT_SQL = scored_texts_sql(
    FIRST_DELIVERY_TEXTS_SQL,
    f"""
SELECT f."user".id AS user_id, s.prediction, count(*) AS posts
FROM ({FIRST_DELIVERIES_CTE} SELECT * FROM first) f JOIN tscored s ON s.k = f.status_id GROUP BY ALL
""",
)

EXPORTED_PREDICTIONS_SQL = scored_texts_sql(
    FIRST_DELIVERY_TEXTS_SQL,
    f"""
SELECT t.txt AS SentimentText, s.prediction FROM texts t JOIN tscored s USING (k)
""",
)


def copied_status_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that two or more statuses share once cleaned, with their statuses and authors.

    Most texts stand alone, so statuses are grouped by a digest of their text. The
    groups found are written to the work folder, and only then one text for each is
    read. Their size is known by then, so Spark sends them to the statuses if they
    are few, and joins by key if not.
    """
    digest = F.unhex(F.sha2(status_ops.copied_text(status_ops.full_text()), 256)).alias("digest")
    first = _first(spark, data_dir, ("status_id", "created_at", F.struct("user.id").alias("user"), digest))
    path = work_folder(spark, "copied-texts")
    status_ops.copied_texts(first, F.col("digest"), examples=True).drop("cleaned").write.parquet(path)
    copied = spark.read.parquet(path)
    texts = read_table(spark, data_dir, STATUSES).select("status_id", "received_at", status_ops.full_text().alias("text"))
    examples = status_ops.first_deliveries(texts.join(copied, "status_id", "left_semi"), ("status_id", "text"))
    return examples.join(copied, "status_id").select(
        status_ops.copied_text(F.col("text")).alias("cleaned"), "statuses", "authors", "first_created_at", "last_created_at"
    )
