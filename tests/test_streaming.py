"""Streaming jobs against their batch counterparts, over several micro-batches.

Each test builds a landing folder holding a table in several files, streams it
one file per micro-batch, and compares the stream's final output with the batch
job over the same rows. Restart tests stop after some files, add the rest, and
resume from the same checkpoint.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from chirpflow.operators import statuses as status_ops
from chirpflow.operators import windows as win
from chirpflow.plans import classifier as clf
from chirpflow.sources.sinks import read_predictions_csv
from chirpflow.sources.status_json import parse_statuses, with_decoded
from chirpflow.sources.tables import read_table, read_table_stream
from chirpflow.streaming import counts, dedupe, relay, scoring
from chirpflow.streaming.core import REPLAY_TRIGGER, dropped_rows, run_replay, run_reporting

PARTS = 3


def _land(src_dir: str, table: str, order_col: str, landing: str, parts: range) -> None:
    """Copy a table into ``landing`` as files ``<table>-<k>.parquet``, split by ``order_col``."""
    os.makedirs(landing, exist_ok=True)
    con = duckdb.connect()
    for k in parts:
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{src_dir}/{table}.parquet') "
            f"QUALIFY ntile({PARTS}) OVER (ORDER BY {order_col}) = {k}) "
            f"TO '{landing}/{table}-{k}.parquet' (FORMAT parquet)"
        )
    con.close()


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_word_counts_stream_equals_batch_after_restart(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(sf001, "feed_lines", "line_id", landing, range(1, PARTS))
    ckpt = f"{out}/_checkpoint"
    q = counts.start_word_counts(
        read_table_stream(spark, landing, "feed_lines", max_files_per_trigger=1), "arrived_at", "line", out, ckpt,
        REPLAY_TRIGGER, echo=False,
    )
    run_replay(q)
    assert q.lastProgress["batchId"] >= 1
    _land(sf001, "feed_lines", "line_id", landing, range(PARTS, PARTS + 1))
    q = counts.start_word_counts(
        read_table_stream(spark, landing, "feed_lines", max_files_per_trigger=1), "arrived_at", "line", out, ckpt,
        REPLAY_TRIGGER, echo=False,
    )
    run_replay(q)
    final = counts.read_final(spark, out, ["window_start", "window_end", "word"], ["count"])
    batch = win.word_counts(read_table(spark, sf001, "feed_lines"), "arrived_at", "line")
    assert _same(final, batch.select("window_start", "window_end", "word", "count"))
    assert q.lastProgress["eventTime"].get("watermark") is not None


def test_relay_resumes_without_losing_or_repeating(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(sf001, "status_json", "line_id", landing, range(1, PARTS))
    ckpt = f"{out}/_checkpoint"
    q, _ = relay.start_relay(spark, read_table_stream(spark, landing, "status_json", 1), out, ckpt, REPLAY_TRIGGER, echo=False)
    run_replay(q)
    _land(sf001, "status_json", "line_id", landing, range(PARTS, PARTS + 1))
    q, _ = relay.start_relay(spark, read_table_stream(spark, landing, "status_json", 1), out, ckpt, REPLAY_TRIGGER, echo=False)
    run_replay(q)
    records = spark.read.parquet(f"{out}/records").drop("batch_id")
    assert records.count() == records.select("line_id").distinct().count()
    batch = relay.relayed_posts(with_decoded(read_table(spark, sf001, "status_json")))
    assert _same(records, batch)
    lines = spark.read.text(f"{out}/lines")
    assert lines.count() == records.count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined + parse_statuses(read_table(spark, sf001, "status_json")).count() == read_table(spark, sf001, "status_json").count()


def test_capped_relay_keeps_first_posts_in_arrival_order(spark, sf001, scratch):
    out = f"{scratch}/out"
    q, limiter = relay.start_relay(
        spark, read_table_stream(spark, sf001, "status_json"), out, f"{out}/_checkpoint", REPLAY_TRIGGER, cap=25, echo=False
    )
    relay.run_until_cap(q, limiter)
    got = spark.read.parquet(f"{out}/records").select("line_id").collect()
    want = relay.relayed_posts(with_decoded(read_table(spark, sf001, "status_json"))).orderBy("received_at", "line_id").limit(25)
    assert sorted(r.line_id for r in got) == sorted(r.line_id for r in want.collect())
    assert limiter.reached.is_set()


def test_dedupe_stream_keeps_first_delivery(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(sf001, "statuses", "received_at", landing, range(1, PARTS + 1))
    q = dedupe.start_dedupe(read_table_stream(spark, landing, "statuses", 1), out, f"{out}/_checkpoint", REPLAY_TRIGGER)
    run_replay(q)
    statuses = read_table(spark, sf001, "statuses")
    first = status_ops.first_deliveries(statuses).select(*dedupe.STATUS_COLUMNS)
    assert _same(dedupe.read_first(spark, out), first)


def test_line_scoring_stream_equals_batch(spark, sf0001, scratch):
    train = spark.createDataFrame(
        [("neg", "bad delay late"), ("neg", "bad bad"), ("pos", "great flight"), ("pos", "great movie")] * 3,
        "Sentiment string, SentimentText string",
    )
    model = clf.fit_classifier(train, clf.ClassifierSettings(min_df=1))
    out = f"{scratch}/out"
    q = scoring.start_line_scoring(
        spark, read_table_stream(spark, sf0001, "feed_lines"), model, out, f"{out}/_checkpoint", REPLAY_TRIGGER, echo=False
    )
    run_replay(q)
    streamed = spark.read.parquet(f"{out}/scored").drop("batch_id")
    lines = read_table(spark, sf0001, "feed_lines")
    batch = clf.score(model, lines.select("line_id", "arrived_at", F.col("line").alias("SentimentText"))).select(
        "line_id", "arrived_at", "SentimentText", "prediction"
    )
    assert _same(streamed, batch)
    csv = read_predictions_csv(spark, f"{out}/predictions", header=True)
    assert csv.columns[:2] == ["SentimentText", "prediction"]
    assert csv.count() == lines.count()


def test_ranked_words_rank_closed_windows_then_open_ones(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(sf001, "feed_lines", "line_id", landing, range(1, PARTS + 1))
    q = counts.start_ranked_words(
        read_table_stream(spark, landing, "feed_lines", 1), "arrived_at", "line", out, f"{out}/_checkpoint",
        REPLAY_TRIGGER, echo=False,
    )
    run_replay(q)
    cols = ["window_start", "window_end", "word", "count", "rank"]
    assert spark.read.parquet(f"{out}/ranked").count() > 0
    lines = read_table(spark, sf001, "feed_lines")
    batch = win.rank_words(win.word_counts(lines, "arrived_at", "line")).select(*cols)
    assert _same(counts.read_ranked_words(spark, out), batch)


def test_word_counts_survive_an_empty_batch_and_a_late_line(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(sf001, "feed_lines", "line_id", landing, range(1, PARTS + 1))
    con = duckdb.connect()
    # An empty file, then a made-up line stamped 30 s before the newest line
    # (late, but within the watermark delay).
    con.execute(
        f"COPY (SELECT * FROM read_parquet('{sf001}/feed_lines.parquet') LIMIT 0) "
        f"TO '{landing}/feed_lines-{PARTS + 1}.parquet' (FORMAT parquet)"
    )
    con.execute(
        f"COPY (SELECT max(line_id) + 1 AS line_id, max(arrived_at) - INTERVAL 30 SECOND AS arrived_at, "
        f"'late  Line' AS line FROM read_parquet('{sf001}/feed_lines.parquet')) "
        f"TO '{landing}/feed_lines-{PARTS + 2}.parquet' (FORMAT parquet)"
    )
    con.close()
    q = counts.start_word_counts(
        read_table_stream(spark, landing, "feed_lines", 1), "arrived_at", "line", out, f"{out}/_checkpoint",
        REPLAY_TRIGGER, echo=False,
    )
    run_replay(q)
    assert q.lastProgress["batchId"] >= PARTS + 1
    final = counts.read_final(spark, out, ["window_start", "window_end", "word"], ["count"])
    everything = spark.read.parquet(*[f"{landing}/feed_lines-{k}.parquet" for k in range(1, PARTS + 3)])
    batch = win.word_counts(everything, "arrived_at", "line").select("window_start", "window_end", "word", "count")
    assert _same(final, batch)
    assert final.where("word = 'late'").count() == 2


def test_lines_later_than_the_delay_are_reported(spark, scratch, capsys):
    # Made-up lines: the last comes ten minutes late and lies in two windows.
    for k, minute in enumerate((0, 20, 20, 10)):
        lines = spark.createDataFrame([(k, f"2026-11-06 19:{minute:02}:00", "a line")], "line_id long, at string, line string")
        lines.select("line_id", F.to_timestamp("at").alias("arrived_at"), "line").coalesce(1).write.mode("append").parquet(f"{scratch}/feed_lines.parquet")
    reported = []
    for delay in ("1 minute", "15 minutes"):
        out = f"{scratch}/{delay[:2].strip()}"
        stream = read_table_stream(spark, scratch, "feed_lines", 1)
        q = counts.start_record_counts(stream, "arrived_at", out, f"{out}/_checkpoint", REPLAY_TRIGGER, delay, echo=False)
        run_reporting(q)
        reported.append((sum(dropped_rows(q).values()), "too late in batch 3: 2" in capsys.readouterr().out))
    assert reported == [(2, True), (0, False)]


def test_dedupe_stream_resumes_from_its_checkpoint(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    ckpt = f"{out}/_checkpoint"
    _land(sf001, "statuses", "received_at", landing, range(1, PARTS))
    run_replay(dedupe.start_dedupe(read_table_stream(spark, landing, "statuses", 1), out, ckpt, REPLAY_TRIGGER))
    _land(sf001, "statuses", "received_at", landing, range(PARTS, PARTS + 1))
    q = dedupe.start_dedupe(read_table_stream(spark, landing, "statuses", 1), out, ckpt, REPLAY_TRIGGER)
    run_replay(q)
    # Files came in order, so nothing was written twice, and copies of earlier statuses were dropped.
    assert spark.read.parquet(f"{out}/first").count() == dedupe.read_first(spark, out).count()
    first = status_ops.first_deliveries(read_table(spark, sf001, "statuses")).select(*dedupe.STATUS_COLUMNS)
    assert _same(dedupe.read_first(spark, out), first)


@pytest.mark.parametrize(
    "job",
    [
        "relay_tracked_statuses", "capped_status_relay", "window_record_counts_stream",
        "tracked_word_counts_stream", "dedupe_status_stream", "stream_batch_preview",
    ],
)
def test_bounded_stream_jobs_leave_no_query_running(spark, sf0001, job):
    from chirpflow.streaming import jobs as stream_jobs

    result = getattr(stream_jobs, job)(spark, sf0001)
    assert result.count() > 0
    assert spark.streams.active == []
