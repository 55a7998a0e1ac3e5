"""Cleaners, splitters and tokenisers on small hand-made texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from chirpflow.functions import text as T
from chirpflow.functions import tokens as K


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_strip_line_breaks_joins_words(spark):
    assert _one(spark, T.strip_line_breaks, "a\r\nb\tc") == "ab\tc"
    assert _one(spark, T.strip_line_breaks, None) is None


def test_replace_newlines_and_tabs_keeps_carriage_return(spark):
    out = _one(spark, T.replace_newlines_and_tabs, "a\r\nb\tc")
    assert out == "a\r b c"
    assert len(out) == len("a\r\nb\tc")


def test_relay_cleaner_replaces_all_three(spark):
    assert _one(spark, T.replace_line_breaks_and_tabs, "a\r\nb\tc") == "a  b c"


@pytest.mark.parametrize(
    "text,words",
    [("a  B ", ["a", "", "b", ""]), ("", [""]), ("#Movies @X!", ["#movies", "@x!"]), ("x\ry", ["x\ry"])],
)
def test_space_split_keeps_empty_words(spark, text, words):
    assert _one(spark, T.space_split_words, text) == words


def test_remove_http_urls(spark):
    assert _one(spark, T.remove_http_urls, "see https://example.com/a?b=1#top now") == "see #top now"
    # Upper-case schemes are not links; "~" and blanks end a link.
    assert _one(spark, T.remove_http_urls, "HTTP://x.y http://a.b~c d") == "HTTP://x.y ~c d"


def test_squeeze_repeated_characters(spark):
    assert _one(spark, T.squeeze_repeated_characters, "soooo good!!!") == "soo good!!"
    assert _one(spark, T.squeeze_repeated_characters, "aAa aa") == "aAa aa"
    assert _one(spark, T.squeeze_repeated_characters, "🎬🎬🎬") == "🎬🎬"


def test_squeeze_repeated_groups(spark):
    assert _one(spark, T.squeeze_repeated_groups, "hahahaha abcabcabc") == "haha abcabc"
    assert _one(spark, T.squeeze_repeated_groups, "wxyzwxyzwxyz ab") == "wxyzwxyz ab"


def _python_squeeze_groups(s: str) -> str:
    for k in (2, 3, 4):
        s = re.sub(r"(.{%d})\1{2,}" % k, r"\1\1", s)
    return s


def test_squeeze_passes_are_idempotent_and_match_python(spark):
    # Made-up strings with runs of every group size, plus odd characters.
    samples = ["", "abababab", "aaaaaaa", "xyzxyzxyzxyz!", "é é é é", "12121212 343434", "a\nbababa"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    rows = df.select("s", T.squeeze_repeated_groups("s").alias("r")).collect()
    for row in rows:
        assert row["r"] == _python_squeeze_groups(row["s"])
    again = df.select(T.squeeze_repeated_characters(T.squeeze_repeated_characters("s")).alias("r"))
    once = df.select(T.squeeze_repeated_characters("s").alias("r"))
    assert again.collect() == once.collect()


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("RT @a_b: Can't wait &amp; see https://t.co/Xy1", ["rt", "a_b", "can", "t", "wait", "amp", "see", "https", "t", "co", "xy1"]),
        ("Café crème", ["caf", "cr", "me"]),
        ("映画 🎬", []),
        ("", []),
        (None, []),
    ],
)
def test_word_tokens(spark, text, tokens):
    assert _one(spark, K.word_tokens, text) == tokens


def test_stop_words_keep_repeats_and_order(spark):
    out = _one(spark, lambda c: K.classifier_tokens(c), "The cat and THE rt dog and co")
    assert out == ["cat", "and", "dog", "and", "co"]


@pytest.mark.parametrize(
    "text,hit",
    [("Great MOVIE!", True), ("#movies tonight", True), ("movie's end", True), ("moviegoer", False),
     ("filmmovie", False), ("film", False), (None, False)],
)
def test_tracked_keyword(spark, text, hit):
    assert _one(spark, K.has_tracked_keyword, text) is hit
