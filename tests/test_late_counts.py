"""Window counts of late statuses: corrected ones for any order of files, bounded ones with their losses."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from chirpflow.operators.lateness import watermark_losses
from chirpflow.streaming import late_counts
from chirpflow.streaming.core import REPLAY_TRIGGER, run_replay

START = dt.datetime(2026, 11, 6, 19, 0, 0)


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def deliveries():
    """Made-up ``status_id, created, received`` in seconds: late ones, redeliveries, ties, and earlier deliveries with another posting time."""
    random.seed(4)
    rows = []
    for k in range(200):
        received = random.randint(0, 600)
        created = received - random.choice([0, 1, 2, 5, 30, 200])
        rows.append((k, created, received))
        if k % 5 == 0:
            rows.append((k, created, received + random.randint(0, 90)))
        if k % 20 == 0:
            rows.append((k, created - 45, received - 1))
    return rows + rows[:3]


def _write(spark, rows, folder):
    columns = "status_id long, created_at timestamp, received_at timestamp"
    table = spark.createDataFrame([(i, _at(c), _at(r)) for i, c, r in rows], columns)
    table.coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema("status_id long, created_at timestamp, received_at timestamp").option("maxFilesPerTrigger", 1).parquet(folder)


def _windows(created):
    start = created // 10 * 10
    return start - 10, start


@pytest.mark.parametrize("order", ["newest first", "shuffled"])
def test_late_statuses_correct_windows_already_written(spark, deliveries, scratch, order):
    rows = sorted(deliveries, key=lambda r: -r[2]) if order == "newest first" else random.Random(1).sample(deliveries, len(deliveries))
    size = len(rows) // 4 + 1
    for part in range(0, 3 * size, size):
        _write(spark, rows[part : part + size], f"{scratch}/in")
    # A stop after three files, then the last one.
    run_replay(late_counts.start_corrected_counts(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt", REPLAY_TRIGGER))
    _write(spark, rows[3 * size :], f"{scratch}/in")
    run_replay(late_counts.start_corrected_counts(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt", REPLAY_TRIGGER))

    first = {}
    for status, created, received in deliveries:
        first[status] = min(first.get(status, (received, created)), (received, created))
    expected = defaultdict(list)
    for received, created in first.values():
        for start in _windows(created):
            expected[start].append(received)
    found = late_counts.read_corrected_counts(spark, f"{scratch}/out").collect()
    assert {r.window_start: (r.window_end, r.statuses, r.late, r.complete_at) for r in found} == {
        _at(s): (_at(s + 20), len(times), sum(t >= s + 20 for t in times), _at(max(times))) for s, times in expected.items()
    }


def test_live_counts_report_what_they_drop(spark, deliveries, scratch):
    rows = sorted(deliveries, key=lambda r: r[2])
    for part in range(0, len(rows), 50):
        _write(spark, rows[part : part + 50], f"{scratch}/in")
    for _ in range(2):  # The second run has nothing left to do.
        run_replay(late_counts.start_bounded_counts(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt", "60 seconds", REPLAY_TRIGGER))
    found = {r.window_start: r for r in late_counts.read_bounded_counts(spark, f"{scratch}/out").collect()}
    entries = Counter(start for _, created, _ in rows for start in _windows(created))
    may_drop = Counter(
        start for _, created, received in rows for start in _windows(created) if start + 20 + 60 <= max(c for _, c, r in rows if r <= received)
    )
    assert {s: r.deliveries for s, r in found.items()} == {_at(s): n for s, n in entries.items()}
    assert all(r.counted + r.dropped == r.deliveries and r.dropped <= may_drop[int((s - START).total_seconds())] for s, r in found.items())
    assert sum(r.dropped for r in found.values()) > 0


def test_losses_at_each_delay_equal_brute_force(spark, deliveries):
    table = spark.createDataFrame([(_at(c), _at(r)) for _, c, r in deliveries], "created_at timestamp, received_at timestamp")
    expected = []
    for delay in (0, 10, 100):
        lost = 0
        for _, created, received in deliveries:
            newest = max((c for _, c, r in deliveries if r < received), default=-10**9)
            lost += sum(start + 20 + delay <= newest for start in _windows(created))
        expected.append((delay, 2 * len(deliveries), lost, lost / (2 * len(deliveries))))
    assert sorted(map(tuple, watermark_losses(table, (0, 10, 100)).collect())) == expected
    assert [tuple(r) for r in watermark_losses(table.limit(0), (5,)).collect()] == [(5, 0, 0, None)]


