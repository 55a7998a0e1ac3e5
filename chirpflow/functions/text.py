"""Text cleaners for post texts, as Column -> Column expressions.

Every function here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation on both batch and streaming DataFrames and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions.columns import ColumnOrName, as_column

# The link pattern of the status relay: "http://" or "https://" followed by
# characters from "!", the range U+0024..U+005F ("$" to "_", which includes
# digits, upper case, "/", "?", "=", "&", ".", ":" and "@") and a to z.
HTTP_URL_PATTERN = r"https?://[!$-_a-z]+"

# A code point repeated three or more times in a row ("." skips line terminators).
REPEATED_CHARACTER_PATTERN = r"(.)\1{2,}"


def repeated_group_pattern(k: int) -> str:
    """Pattern for a group of ``k`` code points repeated three or more times."""
    return "(.{%d})\\1{2,}" % k


def strip_line_breaks(c: ColumnOrName) -> Column:
    """Delete every line feed and carriage return; nothing is put in their place.

    Words on either side of a break join ("a\\r\\nb" gives "ab"). Null stays null.
    """
    return F.translate(as_column(c), "\n\r", "")


def replace_newlines_and_tabs(c: ColumnOrName) -> Column:
    """Replace each line feed and tab by one space; carriage returns stay.

    Runs are not collapsed, so the length never changes.
    """
    return F.translate(as_column(c), "\n\t", "  ")


def replace_line_breaks_and_tabs(c: ColumnOrName) -> Column:
    """Replace each line feed, carriage return and tab by one space.

    This is the cleaner used before a text is emitted as one line of a line
    stream: no record can then be split across two lines.
    """
    return F.translate(as_column(c), "\n\r\t", "   ")


def remove_http_urls(c: ColumnOrName) -> Column:
    """Remove every http(s) link, scanning left to right; blanks around stay."""
    return F.regexp_replace(as_column(c), HTTP_URL_PATTERN, "")


def squeeze_repeated_characters(c: ColumnOrName) -> Column:
    """Shorten any code point repeated three or more times in a row to two."""
    return F.regexp_replace(as_column(c), REPEATED_CHARACTER_PATTERN, "$1$1")


def squeeze_repeated_groups(c: ColumnOrName, sizes: tuple[int, ...] = (2, 3, 4)) -> Column:
    """Shorten groups of 2, then 3, then 4 code points repeated 3+ times to two copies.

    Each pass works on the output of the previous one.
    """
    out = as_column(c)
    for k in sizes:
        out = F.regexp_replace(out, repeated_group_pattern(k), "$1$1")
    return out


def space_split_words(c: ColumnOrName) -> Column:
    """Split at every single space (U+0020) and lower-case each word.

    ``k`` spaces give ``k + 1`` words: empty words between adjacent spaces and
    at either end are kept, as are punctuation, "#", "@", tabs and carriage
    returns inside words. An empty text gives one empty word.
    """
    return F.split(F.lower(as_column(c)), " ", -1)
