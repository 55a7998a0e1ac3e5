"""Sliding-window counts on a small hand-made line table."""

from __future__ import annotations

import datetime as dt

from chirpflow.operators import windows as win

UTC = dt.timezone.utc


def _ts(sec: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(sec, UTC)


def _lines(spark):
    rows = [(1, _ts(1), "a b"), (2, _ts(9), "A  #x"), (3, _ts(10), "b"), (4, _ts(35), "#X")]
    return spark.createDataFrame(rows, "line_id long, ts timestamp, line string")


def _key(ts) -> int:
    return int(ts.replace(tzinfo=UTC).timestamp()) if ts.tzinfo is None else int(ts.timestamp())


def test_record_counts_and_messages(spark):
    rows = win.record_counts(_lines(spark), "ts").collect()
    got = {_key(r.window_start): (r.records, r.message) for r in rows}
    assert got == {
        -10: (2, "Tweets in this batch: 2"),
        0: (3, "Tweets in this batch: 3"),
        10: (1, "Tweets in this batch: 1"),
        20: (1, "Tweets in this batch: 1"),
        30: (1, "Tweets in this batch: 1"),
    }
    assert all((r.window_end - r.window_start).total_seconds() == 20 for r in rows)


def test_word_counts_keep_empty_word(spark):
    rows = win.word_counts(_lines(spark), "ts", "line").collect()
    got = {}
    for r in rows:
        got.setdefault(_key(r.window_start), {})[r.word] = r["count"]
    assert got == {
        -10: {"a": 2, "b": 1, "#x": 1, "": 1},
        0: {"a": 2, "b": 2, "#x": 1, "": 1},
        10: {"b": 1},
        20: {"#x": 1},
        30: {"#x": 1},
    }


def test_word_counts_at_the_edges_of_minutes(spark):
    seconds = [-60.000001, -60, -0.000001, 0, 9.999999, 10, 49.999999, 50, 59.999999, 60, 69.999999, 70, 3599, 3600]
    times = [dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=round(s * 1e6)) for s in seconds]
    rows = [(t, text) for t in times for text in ("a b", "a", None)] + [(None, "a")]
    expected = {}
    for t in times:
        last = (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(seconds=10) * 10
        for start in (last - 10, last):
            for word in ("a", "b", "a"):
                expected[start, word] = expected.get((start, word), 0) + 1
    found = win.word_counts(spark.createDataFrame(rows, "ts timestamp, line string"), "ts", "line").selectExpr(
        "unix_seconds(window_start) AS start", "unix_seconds(window_end) AS end", "word", "count"
    ).collect()
    assert {(r.start, r.word): r["count"] for r in found} == expected and len(found) == len(expected)
    assert all(r.end - r.start == 20 for r in found)


def test_word_counts_of_other_windows(spark):
    rows = win.word_counts(_lines(spark), "ts", "line", length="10 seconds", slide="10 seconds").collect()
    assert {(_key(r.window_start), r.word, r["count"]) for r in rows} == {(0, "a", 2), (0, "b", 1), (0, "#x", 1), (0, "", 1), (10, "b", 1), (30, "#x", 1)}


def test_every_record_lies_in_two_windows(spark):
    total = sum(r.records for r in win.record_counts(_lines(spark), "ts").collect())
    assert total == 2 * 4


def test_hashtags_and_ranking(spark):
    tags = win.word_counts(_lines(spark), "ts", "line", hashtags_only=True).collect()
    assert {(_key(r.window_start), r.word, r["count"]) for r in tags} == {(-10, "#x", 1), (0, "#x", 1), (20, "#x", 1), (30, "#x", 1)}
    ranked = win.rank_words(win.word_counts(_lines(spark), "ts", "line")).where("window_start = timestamp'1970-01-01 00:00:00'")
    order = [r.word for r in ranked.orderBy("rank").collect()]
    assert order == ["a", "b", "", "#x"]
    top1 = win.rank_words(win.word_counts(_lines(spark), "ts", "line"), top=1).collect()
    assert all(r.rank == 1 for r in top1) and len(top1) == 5
