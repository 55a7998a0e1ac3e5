"""Streams read a table stored as a folder of part files, and late lines count in a replay."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from chirpflow.jobs import window_jobs
from chirpflow.sources.tables import FEED_LINES, read_table_stream
from chirpflow.streaming import jobs


def test_replay_of_a_folder_equals_replay_of_a_file(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    lines.repartition(4).write.parquet(f"{scratch}/feed_lines.parquet")
    assert read_table_stream(spark, scratch, FEED_LINES).isStreaming
    for job in (jobs.window_record_counts_stream, jobs.ranked_words_per_window):
        one, many = job(spark, sf0001), job(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def _land_newest_first(spark, folder: str, table: str, order: str, landing: str):
    """The table as four files in ``landing``, the last quarter by ``order`` landing first."""
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    quarters = rows.withColumn("quarter", F.ntile(4).over(Window.orderBy(order)))
    for quarter in (4, 3, 2, 1):
        quarters.where(F.col("quarter") == quarter).drop("quarter").coalesce(1).write.mode("append").parquet(f"{landing}/{table}.parquet")
    return rows


def test_small_batches_with_the_newest_lines_first_count_every_line(spark, sf0001, scratch):
    lines = _land_newest_first(spark, sf0001, "feed_lines", "line_id", scratch)
    records = jobs.window_record_counts_stream(spark, scratch, files_per_batch=1)
    assert records.agg(F.sum("records")).first()[0] == 2 * lines.count()
    words = jobs.window_word_counts_stream(spark, scratch, files_per_batch=1)
    expected = window_jobs.window_word_counts(spark, sf0001).select(words.columns)
    assert words.count() == expected.count() and words.exceptAll(expected).isEmpty()
    ranked = jobs.ranked_words_per_window(spark, scratch, files_per_batch=1)
    expected = window_jobs.ranked_words_per_window(spark, sf0001)
    assert ranked.count() == expected.count() and ranked.exceptAll(expected).isEmpty()


def test_the_capped_relay_keeps_the_earliest_posts_when_the_newest_land_first(spark, sf001, scratch):
    _land_newest_first(spark, sf001, "status_json", "line_id", scratch)
    for cap in (25, 100_000):
        kept = jobs.capped_status_relay(spark, scratch, cap, files_per_batch=1)
        expected = jobs.capped_status_relay(spark, sf001, cap)
        assert kept.count() == expected.count() > 0 and kept.exceptAll(expected).isEmpty()


def test_redeliveries_are_removed_when_the_newest_land_first(spark, sf0001, scratch):
    _land_newest_first(spark, sf0001, "statuses", "received_at", scratch)
    kept, expected = jobs.dedupe_status_stream(spark, scratch, files_per_batch=1), jobs.dedupe_status_stream(spark, sf0001)
    assert kept.count() == expected.count() > 0 and kept.exceptAll(expected).isEmpty()
