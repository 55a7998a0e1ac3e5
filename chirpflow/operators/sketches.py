"""Bounded-memory frequent-word search.

``frequent_words`` finds every word whose share of all words is at least
``min_share`` and reports its count, in two passes over the data:

1. ``DataFrame.stat.freqItems`` (the Karp-Schenker-Papadimitriou frequent-items
   algorithm) keeps at most ``1 / support`` counters per task and returns a
   superset of the words above ``support`` -- no frequent word is missed.
2. The candidates (at most ``1 / support`` words, a size fixed by the
   parameter) are counted exactly in one aggregation; every other word falls
   into one null group, which also yields the total word count.

Memory per task is bounded by the support, not by the vocabulary of the stream,
and the reported counts are exact, so the only approximation is which words
between ``support`` and ``min_share`` are considered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_words(words: DataFrame, word_col: str = "word", min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """``word, count`` for words making up at least ``min_share`` of all words."""
    if not 0 < support <= min_share:
        raise ValueError("support must be positive and at most min_share")
    found = words.stat.freqItems([word_col], support).collect()[0][0]
    candidates = sorted({w for w in found if w is not None})
    bucket = F.when(F.col(word_col).isin(candidates), F.col(word_col)) if candidates else F.lit(None).cast("string")
    counts = words.select(bucket.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # The counted table has one row per candidate plus one: tiny.
    total = F.sum("n").over(Window.partitionBy())
    ranked = counts.withColumn("total", total)
    return ranked.where(F.col("word").isNotNull() & (F.col("n") >= F.col("total") * min_share)).select(
        "word", F.col("n").cast("double").alias("count")
    )

