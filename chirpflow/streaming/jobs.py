"""Streaming jobs as bounded replays over a data folder.

Each function treats the data folder as the stream's landing folder, runs the
streaming job until everything present is processed (``availableNow``), and
returns what the job wrote. Outputs and checkpoints go to a fresh folder under
the session's shared checkpoint folder. The same ``start_*`` functions, given
``LIVE_TRIGGER``, run the jobs continuously with a micro-batch every 10 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.jobs.corpus_jobs import UNICODE_LOWER_SQL
from chirpflow.jobs.model_jobs import saved_model, scored_texts_sql
from chirpflow.jobs.status_jobs import FIRST_DELIVERIES_CTE, STATUS_LINE_RULE_SQL
from chirpflow.jobs.window_jobs import TWO_WINDOWS_SQL, WINDOW_COLUMNS_SQL, WINDOW_KEYS_SQL
from chirpflow.operators.windows import format_count_message
from chirpflow.session import work_folder
from chirpflow.sources.status_json import with_decoded
from chirpflow.sources.tables import FEED_LINES, STATUS_JSON, STATUSES, read_table, read_table_stream
from chirpflow.streaming import counts, dedupe, late_counts, relay, scoring
from chirpflow.streaming.core import REPLAY_TRIGGER, run_replay, start, write_batch_parquet

# Posts the relay forwards before it stops.
RELAY_CAP = 1999
# Files that one micro-batch of a replay reads.
REPLAY_FILES = 64


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    out = work_folder(spark, name)
    return out, f"{out}/_checkpoint"


def relay_tracked_statuses(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Relay keyword-tracked posts of the raw message stream; returns the relayed rows."""
    out, ckpt = _folders(spark, "status-relay")
    query, _ = relay.start_relay(spark, read_table_stream(spark, data_dir, STATUS_JSON, files_per_batch), out, ckpt, REPLAY_TRIGGER)
    run_replay(query)
    return spark.read.parquet(f"{out}/records").select("line_id", "received_at", "user_id", "screen_name", "line")


def capped_status_relay(spark: SparkSession, data_dir: str, cap: int = RELAY_CAP, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Relay only the first ``cap`` tracked posts in arrival order, then stop."""
    out, ckpt = _folders(spark, "capped-relay")
    query, _ = relay.start_relay(
        spark, read_table_stream(spark, data_dir, STATUS_JSON, files_per_batch), out, ckpt, REPLAY_TRIGGER, cap=cap
    )
    run_replay(query)
    return relay.first_posts(spark.read.parquet(f"{out}/records"), cap).select("line_id", "received_at", "line")


def classify_status_stream(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Relay and score tracked posts with the saved classifier; returns the predictions."""
    model = saved_model(spark, data_dir)
    out, ckpt = _folders(spark, "status-classification")
    query, _ = relay.start_relay(
        spark, read_table_stream(spark, data_dir, STATUS_JSON, files_per_batch), out, ckpt, REPLAY_TRIGGER, model=model
    )
    run_replay(query)
    return spark.read.parquet(f"{out}/scored").select("line_id", "SentimentText", "prediction")


def score_feed_line_stream(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Score every line of the line stream with the saved classifier."""
    model = saved_model(spark, data_dir)
    out, ckpt = _folders(spark, "line-scoring")
    query = scoring.start_line_scoring(
        spark, read_table_stream(spark, data_dir, FEED_LINES, files_per_batch), model, out, ckpt, REPLAY_TRIGGER
    )
    run_replay(query)
    return spark.read.parquet(f"{out}/scored").select("line_id", "arrived_at", "SentimentText", "prediction")


def window_word_counts_stream(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Final word counts per sliding 20 s window of the line stream."""
    out, ckpt = _folders(spark, "window-word-counts")
    query = counts.start_word_counts(
        read_table_stream(spark, data_dir, FEED_LINES, files_per_batch), "arrived_at", "line", out, ckpt, REPLAY_TRIGGER, watermark=None
    )
    run_replay(query)
    return counts.read_final(spark, out, ["window_start", "window_end", "word"], ["count"])


def ranked_words_per_window(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Every word of each 20 s line-stream window ranked by count, then word.

    The stream ranks each window in the micro-batch that closes it; the windows
    still open when the replay ends are ranked then.
    """
    out, ckpt = _folders(spark, "ranked-window-words")
    query = counts.start_ranked_words(
        read_table_stream(spark, data_dir, FEED_LINES, files_per_batch), "arrived_at", "line", out, ckpt, REPLAY_TRIGGER, watermark=None
    )
    run_replay(query)
    return counts.read_ranked_words(spark, out)


def window_record_counts_stream(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Final record counts and messages per sliding 20 s window of the line stream."""
    out, ckpt = _folders(spark, "window-record-counts")
    query = counts.start_record_counts(read_table_stream(spark, data_dir, FEED_LINES, files_per_batch), "arrived_at", out, ckpt, REPLAY_TRIGGER, watermark=None)
    run_replay(query)
    final = counts.read_final(spark, out, ["window_start", "window_end"], ["records"])
    return final.withColumn("message", format_count_message(F.col("records")))


def tracked_word_counts_stream(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Decode, keep keyword posts, clean and count words per 20 s arrival window.

    Two queries share the message stream: one quarantines non-status lines, the
    other counts words of the relayed posts.
    """
    out, ckpt = _folders(spark, "tracked-word-counts")
    decoded = with_decoded(read_table_stream(spark, data_dir, STATUS_JSON, files_per_batch))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(relay.rejected(batch), f"{out}/quarantine", batch_id)

    rejects = start(decoded.where(F.col("kind") != "status"), "status-quarantine", f"{ckpt}/quarantine", quarantine, REPLAY_TRIGGER)
    posts = relay.relayed_posts(decoded)
    words = counts.start_word_counts(posts, "received_at", "line", out, f"{ckpt}/counts", REPLAY_TRIGGER, watermark=None, name="tracked-word-counts")
    run_replay(rejects)
    run_replay(words)
    return counts.read_final(spark, out, ["window_start", "window_end", "word"], ["count"])


def dedupe_status_stream(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """First delivery of every status from the status stream."""
    out, ckpt = _folders(spark, "status-dedupe")
    run_replay(dedupe.start_dedupe(read_table_stream(spark, data_dir, STATUSES, files_per_batch), out, ckpt, REPLAY_TRIGGER))
    return dedupe.read_first(spark, out)


def late_status_window_counts(spark: SparkSession, data_dir: str, files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """Distinct statuses per window of posting time, none lost, with those that came late."""
    out, ckpt = _folders(spark, "late-status-counts")
    run_replay(late_counts.start_corrected_counts(read_table_stream(spark, data_dir, STATUSES, files_per_batch), out, ckpt, REPLAY_TRIGGER))
    return late_counts.read_corrected_counts(spark, out)


def live_window_counts_with_losses(spark: SparkSession, data_dir: str, delay: str = "60 seconds", batches: int = 8) -> DataFrame:
    """Deliveries per window of posting time, counted as they come, and those too late to be counted.

    The table is dealt into files by arrival first, one for each micro-batch, as a live stream lands them.
    """
    out, ckpt = _folders(spark, "live-status-counts")
    arrived = read_table(spark, data_dir, STATUSES).select("created_at", "received_at")
    arrived.repartitionByRange(batches, "received_at").write.parquet(f"{out}/arrived")
    landed = spark.readStream.schema(arrived.schema).option("maxFilesPerTrigger", 1).parquet(f"{out}/arrived")
    run_replay(late_counts.start_bounded_counts(landed, out, ckpt, delay, REPLAY_TRIGGER))
    return late_counts.read_bounded_counts(spark, out)


def stream_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten elements of each micro-batch of the windowed line stream, as printed."""
    out, ckpt = _folders(spark, "line-preview")
    query = counts.start_preview(read_table_stream(spark, data_dir, FEED_LINES), "arrived_at", out, ckpt, REPLAY_TRIGGER)
    run_replay(query)
    return spark.read.parquet(f"{out}/preview").select("batch_id", "window_start", "window_end", "line_id", "line")


# Relayed posts in DuckDB: status lines passing the keyword rule, cleaned.
_MESSAGE_FULL_TEXT_SQL = "coalesce(json_extract_string(value, '$.extended_tweet.full_text'), json_extract_string(value, '$.text'))"
RELAYED_POSTS_SQL = f"""
SELECT line_id, received_at, CAST(json_extract(value, '$.user.id') AS BIGINT)::VARCHAR AS user_id,
       json_extract_string(value, '$.user.screen_name') AS screen_name,
       replace(replace(replace({_MESSAGE_FULL_TEXT_SQL}, chr(10), ' '), chr(13), ' '), chr(9), ' ') AS line
FROM status_json
WHERE {STATUS_LINE_RULE_SQL}
  AND list_has_any(regexp_extract_all({UNICODE_LOWER_SQL.format(x=_MESSAGE_FULL_TEXT_SQL)}, '[A-Za-z0-9_]+'),
                   ['movie', 'movies'])
"""

CAPPED_RELAY_SQL = f"""
SELECT line_id, received_at, line FROM ({RELAYED_POSTS_SQL}) ORDER BY received_at, line_id LIMIT {RELAY_CAP}
"""

CLASSIFIED_STATUS_LINES_SQL = scored_texts_sql(
    f"SELECT line_id AS k, line AS txt FROM ({RELAYED_POSTS_SQL})",
    "SELECT t.k AS line_id, t.txt AS SentimentText, s.prediction FROM texts t JOIN tscored s USING (k)",
)

SCORED_FEED_LINES_SQL = scored_texts_sql(
    "SELECT line_id AS k, line AS txt FROM feed_lines",
    "SELECT f.line_id, f.arrived_at, f.line AS SentimentText, s.prediction FROM feed_lines f JOIN tscored s ON s.k = f.line_id",
)

TRACKED_WORD_COUNTS_SQL = f"""
WITH x AS (SELECT {WINDOW_KEYS_SQL.format(ts='received_at')} AS ws,
                  unnest(string_split({UNICODE_LOWER_SQL.format(x='line')}, ' ')) AS word
           FROM ({RELAYED_POSTS_SQL}), {TWO_WINDOWS_SQL})
SELECT {WINDOW_COLUMNS_SQL}, word, count(*) AS count FROM x GROUP BY ws, word
"""

FIRST_DELIVERIES_SQL = FIRST_DELIVERIES_CTE + "SELECT * FROM first"


__all__ = [
    "capped_status_relay",
    "classify_status_stream",
    "dedupe_status_stream",
    "late_status_window_counts",
    "live_window_counts_with_losses",
    "ranked_words_per_window",
    "relay_tracked_statuses",
    "score_feed_line_stream",
    "stream_batch_preview",
    "tracked_word_counts_stream",
    "window_record_counts_stream",
    "window_word_counts_stream",
]
