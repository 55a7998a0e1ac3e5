"""Status-level operators: redelivery collapse, full text, authors, keywords.

The stream redelivers statuses, so most reports first collapse ``statuses`` to
one row per ``status_id`` taken from its earliest delivery. That is a single
aggregation keyed by ``status_id`` (``min_by`` over the row, partial on the map
side); a status has only a handful of deliveries, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.text import (
    remove_http_urls,
    replace_line_breaks_and_tabs,
    replace_newlines_and_tabs,
    squeeze_repeated_characters,
    squeeze_repeated_groups,
)
from chirpflow.functions.tokens import has_tracked_keyword
from chirpflow.sources.tables import STATUSES_SCHEMA

STATUS_COLUMNS = tuple(f.name for f in STATUSES_SCHEMA.fields)


def full_text() -> Column:
    """The extended text when it and its ``full_text`` are non-null, else ``text``."""
    return F.coalesce(F.col("extended_tweet.full_text"), F.col("text"))


def first_deliveries(statuses: DataFrame, columns: tuple[str | Column, ...] = STATUS_COLUMNS) -> DataFrame:
    """One row per ``status_id``: the delivery with the smallest ``received_at``.

    Rows equal in ``status_id`` and ``received_at`` are copies, so any of them
    may be kept. Adds ``deliveries`` and ``last_received_at``. Only ``columns``
    are carried through the aggregation, so a report that needs a few fields
    reads only those from the scan. A column may also be an expression with a
    name; it is computed before the shuffle, so a report can carry just what it
    makes of a long field.
    """
    row = F.struct(*[c for c in columns if isinstance(c, Column) or c != "status_id"])
    agg = statuses.groupBy("status_id").agg(
        F.min_by(row, F.col("received_at")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select("status_id", "first.*", "deliveries", "last_received_at")


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    """Delivery summary per status, content from its earliest delivery."""
    first = first_deliveries(statuses, ("status_id", "created_at", "received_at", "user"))
    return first.select(
        "status_id",
        "created_at",
        F.col("user.id").alias("user_id"),
        F.col("received_at").alias("first_received_at"),
        "last_received_at",
        "deliveries",
    )


def status_full_texts(first: DataFrame) -> DataFrame:
    """``status_id, full_text, extended`` (true when the extended text was used)."""
    extended = F.col("extended_tweet.full_text").isNotNull()
    return first.select("status_id", full_text().alias("full_text"), extended.alias("extended"))


def status_authors(first: DataFrame) -> DataFrame:
    """Author id as exact decimal text, screen name and the relay-cleaned text."""
    return first.select(
        "status_id",
        F.col("user.id").cast("string").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        replace_newlines_and_tabs(full_text()).alias("cleaned"),
    )


def keyword_tracked(first: DataFrame) -> DataFrame:
    """Statuses whose full text holds a tracked keyword as a word."""
    text = full_text()
    return first.where(has_tracked_keyword(text)).select("status_id", text.alias("full_text"))


def scoring_text() -> Column:
    """Text a status is scored on: full text with LF, CR and tab made spaces."""
    return replace_line_breaks_and_tabs(full_text())


def top_authors(first: DataFrame, n: int = 20) -> DataFrame:
    """``rank, user_id, screen_name, posts`` for the ``n`` most active authors.

    ``posts`` counts distinct statuses. The screen name is the one on the
    author's latest status (by ``created_at``, ties by larger ``status_id``).
    Posts per author are a hash aggregation combined on the map side, so an
    author with a large share of all statuses never gathers on one task; the
    screen names are then looked up for the ``n`` winners only (a broadcast of
    ``n`` ids), instead of aggregating a string over every status.
    """
    user_id = F.col("user.id")
    per_author = first.groupBy(user_id.alias("user_id")).agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("user_id").asc()]
    top = per_author.orderBy(*order).limit(n)
    winners = F.broadcast(top.select(F.col("user_id").alias("winner_id")))
    theirs = first.join(winners, user_id.eqNullSafe(F.col("winner_id")))
    names = theirs.groupBy("winner_id").agg(
        F.max_by(F.col("user.screen_name"), F.struct(F.col("created_at"), F.col("status_id"))).alias("screen_name")
    )
    ranked = top.join(names, F.col("user_id").eqNullSafe(F.col("winner_id")), "left").select(
        "user_id", "screen_name", "posts"
    )
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "screen_name", "posts"
    )


def copied_text(text: Column) -> Column:
    """What copies of ``text`` have in common: links, line breaks, tabs and stretched letters are cleaned away."""
    return squeeze_repeated_groups(squeeze_repeated_characters(replace_line_breaks_and_tabs(remove_http_urls(text))))


def copied_texts(first: DataFrame, text: Column | None = None, examples: bool = False) -> DataFrame:
    """``cleaned, statuses, authors, first_created_at, last_created_at`` of texts that several statuses share.

    ``text`` is what statuses share, by default the ``copied_text`` of their full text. With
    ``examples`` the smallest ``status_id`` of each text is added. An author's
    statuses combine first, so a text that everyone copies is counted from partial
    counts, without a set of its authors.
    """
    cleaned = copied_text(full_text()) if text is None else text
    times = [F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at")]
    by_author = first.groupBy(cleaned.alias("cleaned"), F.col("user.id").alias("author")).agg(F.count(F.lit(1)).alias("statuses"), *times, F.min("status_id").alias("status_id"))
    texts = by_author.groupBy("cleaned").agg(
        F.sum("statuses").alias("statuses"), F.count("author").alias("authors"), F.min("first_created_at").alias("first_created_at"), F.max("last_created_at").alias("last_created_at"),
        F.min("status_id").alias("status_id"),
    ).where("statuses >= 2")
    return texts if examples else texts.drop("status_id")
