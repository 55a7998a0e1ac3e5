"""Sliding-window reports over timestamped texts.

Every function takes a DataFrame with a timestamp column and returns rows keyed
by ``window_start`` (and ``window_end``). They are written with ``F.window`` and
``groupBy`` only, so the same function serves a batch table and a streaming
DataFrame (with a watermark, Spark keeps one state entry per open window and
key). Each record falls in two windows; Spark expands it inside the scan stage
and the aggregation combines partial counts before the shuffle, so a burst or
a very common word does not put all its rows on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.text import space_split_words
from chirpflow.functions.tokens import classifier_tokens, has_tracked_keyword
from chirpflow.functions.windows import WINDOW_LENGTH, WINDOW_SLIDE, flatten_window, sliding_window
from chirpflow.operators.ranking import rank_rows

MESSAGE_PREFIX = "Tweets in this batch: "


def record_counts(df: DataFrame, ts_col: str, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """``window_start, window_end, records, message`` for windows with records."""
    counts = df.groupBy(sliding_window(ts_col, length, slide).alias("window")).agg(F.count(F.lit(1)).alias("records"))
    return flatten_window(counts).withColumn("message", format_count_message(F.col("records")))


def format_count_message(count) -> F.Column:
    """'Tweets in this batch: N' for a count column."""
    return F.concat(F.lit(MESSAGE_PREFIX), count.cast("string"))


def words(df: DataFrame, ts_col: str, text_col: str) -> DataFrame:
    """``ts, word`` rows: one per space-split, lower-cased word (empty words kept)."""
    return df.select(F.col(ts_col).alias("ts"), F.explode(space_split_words(text_col)).alias("word"))


def word_counts(
    df: DataFrame, ts_col: str, text_col: str, hashtags_only: bool = False,
    length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """``window_start, window_end, word, count`` per window and distinct word.

    With ``hashtags_only`` only words starting with "#" are counted. A table's
    windows are counted a minute at a time, so that a word moves once a minute and
    not once a window. A stream keeps its counts by window, as a window is done when
    the watermark passes it; so do windows of other lengths.
    """
    w = words(df, ts_col, text_col)
    if hashtags_only:
        w = w.where(F.col("word").startswith("#"))
    if not df.isStreaming and (length, slide) == (WINDOW_LENGTH, WINDOW_SLIDE):
        return _counts_by_minute(w)
    counts = w.groupBy(sliding_window("ts", length, slide).alias("window"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return flatten_window(counts)


def _counts_by_minute(w: DataFrame) -> DataFrame:
    """Counts of ``word`` in the six 20-second windows that start in each minute.

    These windows cover the minute and the ten seconds after it. Each of the seven
    ten-second steps has a counter; a window's count is the sum of two neighbours.
    """
    covered = w.select(sliding_window("ts", "70 seconds", "60 seconds").alias("covered"), "ts", "word")
    step = F.floor((F.unix_micros("ts") - F.unix_micros("covered.start")) / 10_000_000)
    steps = covered.select(F.col("covered.start").alias("window"), "word", step.alias("step"))
    minutes = steps.groupBy("window", "word").agg(*[F.count_if(F.col("step") == i).alias(f"step_{i}") for i in range(7)])
    sums = F.array(*[F.col(f"step_{i}") + F.col(f"step_{i + 1}") for i in range(6)])
    counts = minutes.select("window", "word", F.posexplode(sums).alias("place", "count")).where("count > 0")
    start = F.unix_micros("window") + F.col("place") * 10_000_000
    return counts.select(F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + 20_000_000).alias("window_end"), "word", "count")


def rank_words(counts: DataFrame, top: int | None = None) -> DataFrame:
    """Rank words within each window by count descending, then word.

    With ``top`` only the first ``top`` ranks are kept; Spark then applies the
    limit per window on the map side before the shuffle (group limit), so a
    window with many distinct words ships only its candidates. Without ``top``
    every word is ranked with ``rank_rows``, which spreads the busiest window
    over several tasks instead of sorting it in one.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    if top is None:
        return rank_rows(counts, order, ["window_start"])
    ranking = Window.partitionBy("window_start").orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= top)


def keyword_hit_rates(first: DataFrame, text, ts_col: str = "received_at") -> DataFrame:
    """``window_start, window_end, statuses, hits, hit_rate`` for windows with statuses."""
    flagged = first.select(F.col(ts_col).alias("ts"), has_tracked_keyword(text).alias("hit"))
    counts = flagged.groupBy(sliding_window("ts").alias("window")).agg(
        F.count(F.lit(1)).alias("statuses"), F.count_if(F.col("hit")).alias("hits")
    )
    return flatten_window(counts).withColumn("hit_rate", F.col("hits") / F.col("statuses"))


def distinct_authors_estimate(statuses: DataFrame, ts_col: str = "received_at", rsd: float = 0.01) -> DataFrame:
    """``window_start, window_end, authors``: HyperLogLog++ estimate of distinct authors.

    Each task keeps a fixed-size sketch per window (about 1% relative standard
    error at the default ``rsd``), whatever the number of rows or authors.
    Redeliveries repeat an author and so never change the estimate.
    """
    counts = statuses.groupBy(sliding_window(ts_col).alias("window")).agg(
        F.approx_count_distinct(F.col("user.id"), rsd).cast("double").alias("authors")
    )
    return flatten_window(counts)


# Largest lookup table shipped whole to every task; larger ones are joined by key.
BROADCAST_MAX_ROWS = 1_000_000


def vocabulary_coverage(lines: DataFrame, ts_col: str, text_col: str, terms: Sequence[str]) -> DataFrame:
    """``window_start, window_end, tokens, known, coverage`` per window with lines.

    ``terms`` is the classifier's vocabulary (at most its ``vocab_size``
    terms). Up to ``BROADCAST_MAX_ROWS`` terms it is broadcast, so the token
    stream is never shuffled for the lookup; a larger list is joined by key.
    """
    vocabulary = lines.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    if len(terms) <= BROADCAST_MAX_ROWS:
        vocabulary = F.broadcast(vocabulary)
    toks = lines.select(F.col(ts_col).alias("ts"), F.explode_outer(classifier_tokens(text_col)).alias("token"))
    known = toks.join(vocabulary, toks["token"] == vocabulary["term"], "left")
    counts = known.groupBy(sliding_window("ts").alias("window")).agg(
        F.count("token").alias("tokens"), F.count("term").alias("known")
    )
    coverage = F.when(F.col("tokens") > 0, F.col("known") / F.col("tokens"))
    return flatten_window(counts).withColumn("coverage", coverage)


def class_counts(scored: DataFrame, ts_col: str, count_name: str) -> DataFrame:
    """``window_start, window_end, prediction, <count_name>`` per window and class."""
    counts = scored.groupBy(sliding_window(ts_col).alias("window"), "prediction").agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return flatten_window(counts)


def class_shares(scored: DataFrame, ts_col: str) -> DataFrame:
    """Per window and class: ``lines`` and ``share`` of the window's lines."""
    counts = class_counts(scored, ts_col, "lines")
    total = F.sum("lines").over(Window.partitionBy("window_start"))
    return counts.withColumn("share", F.col("lines") / total)
