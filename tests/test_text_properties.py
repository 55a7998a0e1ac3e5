"""Cleaners and splitters against plain Python on seeded random texts.

The texts are made up for the test: random mixes of letters, digits, blanks,
tabs, line breaks, punctuation, non-ASCII letters, emoji and link fragments.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from chirpflow.functions import text as T
from chirpflow.functions import tokens as K

ALPHABET = list("aAbBzZ019_ .,!?#@:/-~$=&%\"'") + ["\t", "\n", "\r", "é", "ß", "İ", "Σ", "映", "🎬", "\u2028"]
FRAGMENTS = ["http://", "https://", "HTTP://", "soooo", "hahaha", "abcabcabc", "&amp;", "RT @x: ", "  ", "movie", "Movies!"]


def _texts(n: int = 2000, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", "\t", "\r\n"]
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 12)):
            if rng.random() < 0.3:
                parts.append(rng.choice(FRAGMENTS))
            else:
                parts.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 6))))
        out.append("".join(parts))
    return out


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "id long, s string")


def _check(texts, expr, python):
    rows = texts.select("s", expr(F.col("s")).alias("r")).collect()
    bad = [(r.s, r.r, python(r.s)) for r in rows if r.r != python(r.s)]
    assert not bad, bad[:3]


def test_strip_line_breaks(texts):
    _check(texts, T.strip_line_breaks, lambda s: s.replace("\n", "").replace("\r", ""))


def test_replace_newlines_and_tabs(texts):
    _check(texts, T.replace_newlines_and_tabs, lambda s: s.replace("\n", " ").replace("\t", " "))


def test_remove_http_urls(texts):
    _check(texts, T.remove_http_urls, lambda s: re.sub(r"https?://[!$-_a-z]+", "", s))


def test_squeeze_repeated_characters(texts):
    # Python's "." also skips only "\n"; Java's skips "\r", U+0085 and U+2028/9 too.
    _check(texts, T.squeeze_repeated_characters, lambda s: re.sub(r"([^\n\r\u0085\u2028\u2029])\1{2,}", r"\1\1", s))


def test_squeeze_repeated_groups(texts):
    def python(s):
        for k in (2, 3, 4):
            s = re.sub(r"([^\n\r\u0085\u2028\u2029]{%d})\1{2,}" % k, r"\1\1", s)
        return s

    _check(texts, T.squeeze_repeated_groups, python)


def test_space_split_words(texts):
    _check(texts, T.space_split_words, lambda s: s.lower().split(" "))


def test_word_tokens(texts):
    _check(texts, K.word_tokens, lambda s: re.findall(r"[A-Za-z0-9_]+", s.lower()))


def test_tracked_keyword(texts):
    _check(
        texts,
        K.has_tracked_keyword,
        lambda s: bool({"movie", "movies"} & set(re.findall(r"[A-Za-z0-9_]+", s.lower()))),
    )
