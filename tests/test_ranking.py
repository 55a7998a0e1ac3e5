"""Distributed row numbers against Spark's window row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chirpflow.operators.ranking import rank_rows


def test_rank_rows_matches_window_row_number(spark):
    rng = random.Random(11)
    # Made-up counts: one group holds most rows, others are small; a null group too.
    rows = [("big", f"w{i}", rng.randint(1, 30)) for i in range(3000)]
    rows += [(f"g{k}", f"w{i}", rng.randint(1, 5)) for k in range(20) for i in range(rng.randint(1, 15))]
    rows += [(None, "x", 3), (None, "y", 3), ("big", "", 30)]
    df = spark.createDataFrame(rows, "g string, word string, n int").repartition(7)
    order = [F.col("n").desc(), F.col("word").asc()]
    got = rank_rows(df, order, ["g"], "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_rows_without_groups(spark):
    df = spark.createDataFrame([(i % 13, f"k{i}") for i in range(500)], "n int, k string").repartition(5)
    order = [F.col("n").desc(), F.col("k").asc()]
    got = [r["rank"] for r in rank_rows(df, order).orderBy("rank").collect()]
    assert got == list(range(1, 501))
    top = rank_rows(df, order).where("rank = 1").first()
    assert (top.n, top.k) == (12, "k103")
