"""Word tokens as the classifier and the keyword filter see them.

The classifier's tokeniser lower-cases a text and splits it at every character
outside ``A-Z a-z 0-9 _`` (Java's ASCII ``\\W``), dropping empty tokens. So
non-ASCII letters split words ("café" gives "caf") and emoji or CJK text gives
no tokens. The same rule decides whether a post holds a tracked keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions.columns import ColumnOrName, as_column

# Word characters of the tokeniser; everything else separates tokens.
WORD_PATTERN = r"[A-Za-z0-9_]+"

# Stop words of the sentiment classifier. This list replaces Spark's default
# English list, so words like "a", "and" and "co" stay.
STOP_WORDS = ("http", "https", "amp", "rt", "t", "c", "the")

# Keywords the status stream tracks.
TRACKED_KEYWORDS = ("movie", "movies")


def word_tokens(c: ColumnOrName) -> Column:
    """Lower-cased word tokens of a text; null is read as the empty text."""
    return F.regexp_extract_all(F.lower(F.coalesce(as_column(c), F.lit(""))), F.lit(WORD_PATTERN), 0)


def remove_stop_words(tokens: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats stay.

    ``F.filter`` keeps repeated tokens, which ``array_except`` would drop.
    """
    stops = F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(as_column(tokens), lambda t: ~F.array_contains(stops, F.lower(t)))


def classifier_tokens(c: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Word tokens with stop words removed: the classifier's bag of words."""
    return remove_stop_words(word_tokens(c), stop_words)


def has_tracked_keyword(c: ColumnOrName, keywords: Sequence[str] = TRACKED_KEYWORDS) -> Column:
    """True when a word token of the text equals one of the keywords.

    "MOVIE!", "#movies" and "movie's" match "movie"/"movies"; "moviegoer" does
    not. Null text never matches.
    """
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.coalesce(F.arrays_overlap(word_tokens(c), wanted), F.lit(False))
