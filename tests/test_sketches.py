"""Frequent words and distinct-author estimates against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from chirpflow.operators.sketches import frequent_words
from chirpflow.operators.windows import distinct_authors_estimate


def test_frequent_words_match_exact_counts(spark):
    rng = random.Random(7)
    # Made-up word stream: a few hot words, a long tail, and odd words.
    hot = ["movie"] * 400 + ["the"] * 250 + ["#film"] * 60 + ["ok"] * 30
    tail = [f"w{rng.randint(0, 5000)}" for _ in range(4000)]
    words = hot + tail + ["", "É", "é"]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    got = {r.word: r["count"] for r in frequent_words(df, "word", min_share=0.01, support=0.005).collect()}
    counts = Counter(words)
    total = len(words)
    want = {w: float(c) for w, c in counts.items() if c >= 0.01 * total}
    assert got == want


def test_distinct_authors_within_tolerance(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 11, 6, 19, 0, 0)
    rows = []
    for i in range(6000):
        author = 1712345678901234567 if i % 3 == 0 else rng.randint(1, 3000)
        rows.append((base + dt.timedelta(seconds=rng.randint(0, 59)), (author, "x")))
    df = spark.createDataFrame(rows, "received_at timestamp, user struct<id:bigint,screen_name:string>")
    est = {r.window_start: r.authors for r in distinct_authors_estimate(df).collect()}
    exact = df.groupBy(F.window("received_at", "20 seconds", "10 seconds").alias("w")).agg(
        F.count_distinct("user.id").alias("n")
    )
    for r in exact.collect():
        assert abs(est[r.w.start] - r.n) <= max(0.05 * r.n, 2)
