"""Windowed counts over streams: records and words per sliding window.

The aggregations are the batch ones from ``chirpflow.operators.windows`` on a
stream with an event-time watermark. Spark keeps one state entry per open
window (and word) in the checkpointed state store and drops it once the
watermark passes the window's end, so state stays bounded however long the
stream runs. The queries run in update mode: each micro-batch emits the
windows whose counts changed, printed and written to ``updates/batch_id=N``;
the final count of a window is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.windows import flatten_window, sliding_window
from chirpflow.operators import windows as win
from chirpflow.streaming.core import batch_folder, latest_versions, start, write_batch_parquet

# Lines may arrive this much out of order and still be counted.
DEFAULT_WATERMARK = "1 minute"


def _watermarked(lines: DataFrame, ts_col: str, watermark: str | None) -> DataFrame:
    return lines.withWatermark(ts_col, watermark) if watermark else lines


def start_word_counts(
    lines: DataFrame,
    ts_col: str,
    text_col: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str | None = DEFAULT_WATERMARK,
    hashtags_only: bool = False,
    echo: bool = True,
    name: str = "window-word-counts",
) -> StreamingQuery:
    """Start counting words per sliding window of ``ts_col``; without a watermark no late line is dropped."""
    counts = win.word_counts(_watermarked(lines, ts_col, watermark), ts_col, text_col, hashtags_only)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept, so that printing doesn't update the state once more.
        batch = batch.persist()
        write_batch_parquet(batch, f"{out_dir}/updates", batch_id)
        if echo:
            batch.orderBy("window_start", F.col("count").desc(), "word").show(10, truncate=False)
        batch.unpersist()

    return start(counts, name, checkpoint, handle, trigger, output_mode="update")


def start_ranked_words(
    lines: DataFrame,
    ts_col: str,
    text_col: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str | None = DEFAULT_WATERMARK,
    top: int | None = None,
    hashtags_only: bool = False,
    echo: bool = True,
) -> StreamingQuery:
    """Start ranking words of each window once the window has closed.

    Every micro-batch writes the counts it changed to ``updates/batch_id=N``. Of the
    windows touched since they were last ranked, it ranks those that end before
    the newest one begins, into ``ranked/batch_id=N``, and leaves the others in
    ``open/batch_id=N``. A late line thus has its window ranked again, and the
    newer ranks replace the earlier ones.
    """
    spark = lines.sparkSession
    counts = win.word_counts(_watermarked(lines, ts_col, watermark), ts_col, text_col, hashtags_only)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_parquet(batch, f"{out_dir}/updates", batch_id)
        touched = batch.select("window_start", "window_end")
        if batch_id > 0:
            touched = touched.union(spark.read.parquet(batch_folder(f"{out_dir}/open", batch_id - 1)))
        touched = touched.distinct().persist()
        newest = touched.agg(F.max("window_start")).first()[0]
        closed = F.col("window_end") <= F.lit(newest)
        write_batch_parquet(touched.where(~closed), f"{out_dir}/open", batch_id)
        ranked = win.rank_words(_latest_counts(spark, out_dir, touched.where(closed), batch_id), top)
        write_batch_parquet(ranked, f"{out_dir}/ranked", batch_id)
        if echo:
            ranked.where(F.col("rank") <= 3).orderBy("window_start", "rank").show(10, truncate=False)
        touched.unpersist()
        batch.unpersist()

    return start(counts, "ranked-window-words", checkpoint, handle, trigger, output_mode="update")


def _latest_counts(spark: SparkSession, out_dir: str, windows: DataFrame, batch_id: int) -> DataFrame:
    """The words of the given windows with their counts after batch ``batch_id``."""
    first, last = windows.agg(F.min("window_start"), F.max("window_start")).first()
    updates = spark.read.parquet(f"{out_dir}/updates").where(F.col("batch_id") <= batch_id)
    # The range lets the scan skip most files of older windows.
    near = updates.where((F.col("window_start") >= F.lit(first)) & (F.col("window_start") <= F.lit(last)))
    return latest_versions(near.join(windows.select("window_start"), "window_start", "left_semi"), ["window_start", "window_end", "word"], ["count"])


def read_ranked_words(spark: SparkSession, out_dir: str, top: int | None = None) -> DataFrame:
    """``window_start, window_end, word, count, rank`` of all windows so far, those still open included."""
    columns = ["window_start", "window_end", "word", "count", "rank"]
    ranked = spark.read.parquet(f"{out_dir}/ranked")
    newest = ranked.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    closed = ranked.join(newest, ["window_start", "batch_id"]).select(*columns)
    still_open = spark.read.parquet(f"{out_dir}/open")
    last = still_open.agg(F.max("batch_id")).first()[0]
    if last is None:
        return closed
    counts = _latest_counts(spark, out_dir, still_open.where(F.col("batch_id") == last), last)
    return closed.unionByName(win.rank_words(counts, top).select(*columns))


def start_record_counts(
    lines: DataFrame,
    ts_col: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str | None = DEFAULT_WATERMARK,
    echo: bool = True,
) -> StreamingQuery:
    """Start counting records per sliding window, with the message for each; see ``start_word_counts``."""
    counts = win.record_counts(_watermarked(lines, ts_col, watermark), ts_col)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_parquet(batch, f"{out_dir}/updates", batch_id)
        if echo:
            for row in batch.orderBy("window_start").select("message").toLocalIterator():
                print(row["message"])
        batch.unpersist()

    return start(counts, "window-record-counts", checkpoint, handle, trigger, output_mode="update")


def start_preview(
    lines: DataFrame, ts_col: str, out_dir: str, checkpoint: str, trigger: dict | None = None, n: int = 10
) -> StreamingQuery:
    """Print the first ``n`` elements of each micro-batch of the windowed line stream."""
    windowed = flatten_window(lines.select(sliding_window(ts_col).alias("window"), "line_id", "line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("window_start", "line_id").limit(n).withColumn("batch_id", F.lit(batch_id))
        first = first.persist()
        first.show(n, truncate=False)
        first.write.mode("overwrite").parquet(f"{out_dir}/preview/batch={batch_id}")
        first.unpersist()

    return start(windowed, "windowed-line-preview", checkpoint, handle, trigger)


def read_final(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Final counts from update-mode output: each key's row from its latest batch."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    return latest_versions(updates, keys, values)
