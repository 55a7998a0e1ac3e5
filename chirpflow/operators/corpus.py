"""Prepare, validate and profile the labelled corpus.

The raw export has 15 columns; training needs three. ``prepare_corpus`` keeps
``tweet_id, airline_sentiment, text`` under the names ``ItemID, Sentiment,
SentimentText`` and deletes line breaks from the text. The profile reports are
plain aggregations: one shuffle each, with map-side partial counts, and a
distributed top-k wherever only the first rows are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.text import strip_line_breaks
from chirpflow.operators.ranking import rank_rows
from chirpflow.sources.tables import LABELLED_POSTS_SCHEMA, MissingColumnsError

# Raw export column -> prepared corpus column.
KEPT_COLUMNS = (("tweet_id", "ItemID"), ("airline_sentiment", "Sentiment"), ("text", "SentimentText"))
EXPECTED_COLUMNS = tuple(f.name for f in LABELLED_POSTS_SCHEMA.fields)
# Labels the annotators use; anything else is reported as unknown.
KNOWN_LABELS = ("negative", "neutral", "positive")


def check_columns(df: DataFrame, expected: Sequence[str] = EXPECTED_COLUMNS) -> None:
    """Fail before any work if an expected column is missing.

    ``DataFrame.drop`` silently ignores unknown names, so the check is explicit.
    """
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"raw export lacks columns: {', '.join(missing)}")


def prepare_corpus(raw: DataFrame) -> DataFrame:
    """Cut the raw export to ``ItemID, Sentiment, SentimentText``.

    One row per input row; repeated rows and nulls stay. Line feeds and carriage
    returns are deleted from the text with nothing put in their place.
    """
    check_columns(raw)
    (id_src, id_dst), (label_src, label_dst), (text_src, text_dst) = KEPT_COLUMNS
    return raw.select(
        F.col(id_src).cast("bigint").alias(id_dst),
        F.col(label_src).alias(label_dst),
        strip_line_breaks(text_src).alias(text_dst),
    )


def _rank(order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(window).cast("int")


def class_distribution(corpus: DataFrame, label_col: str = "Sentiment") -> DataFrame:
    """``rank, sentiment, rows``: rows per exact label value, null its own group.

    All groups are returned, ranked by rows descending then label (null first).
    Ranking happens after the aggregation, over one row per distinct label, and
    is distributed (``rank_rows``), so a dirty label column with very many
    distinct values is never ranked in one task.
    """
    counts = corpus.groupBy(F.col(label_col).alias("sentiment")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("sentiment").asc_nulls_first()]
    return rank_rows(counts, order).select("rank", "sentiment", "rows")


def most_repeated_texts(corpus: DataFrame, n: int = 20, text_col: str = "SentimentText") -> DataFrame:
    """``rank, SentimentText, rows`` for the ``n`` texts with the most rows.

    Texts compare exactly; null is its own group. Sorting with a limit runs as a
    per-partition top-k merged on one task, never a global sort of all texts.
    """
    counts = corpus.groupBy(F.col(text_col)).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(text_col).asc_nulls_first()]
    top = counts.orderBy(*order).limit(n)
    return top.select(_rank(order).alias("rank"), text_col, "rows")


def profile_corpus(corpus: DataFrame, n_texts: int = 20) -> DataFrame:
    """Both profile sections in one table: ``section, rank, value, count``."""
    labels = class_distribution(corpus).select(
        F.lit("label").alias("section"), "rank", F.col("sentiment").alias("value"), F.col("rows").alias("count")
    )
    texts = most_repeated_texts(corpus, n_texts).select(
        F.lit("text").alias("section"), "rank", F.col("SentimentText").alias("value"), F.col("rows").alias("count")
    )
    return labels.unionByName(texts)


def validate_raw_export(raw: DataFrame) -> DataFrame:
    """One row of defect counts that training has to handle.

    Two aggregations and no join: identical rows are collapsed first (grouping
    treats nulls as equal, so this is the exact distinct-row count), then the
    distinct rows are grouped by ``tweet_id`` and the per-row defect counts are
    carried through both levels weighted by how often each row occurs. Partial
    aggregation on each level keeps a hot id or a much-copied row off a single
    reducer.
    """
    check_columns(raw)
    label, text = F.col("airline_sentiment"), F.col("text")
    flags = {
        "null_label": label.isNull(),
        "unknown_label": label.isNotNull() & ~label.isin(*KNOWN_LABELS),
        "null_text": text.isNull(),
        "empty_text": F.coalesce(text.rlike(r"^\s*$"), F.lit(False)),
        "texts_with_breaks": F.coalesce(text.contains("\n") | text.contains("\r"), F.lit(False)),
    }
    rows = raw.groupBy(*EXPECTED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.select("tweet_id", "airline_sentiment", "n", *[
        F.when(flag, F.col("n")).otherwise(F.lit(0)).alias(name) for name, flag in flags.items()
    ])
    per_id = rows.groupBy("tweet_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("airline_sentiment").alias("labels"),
        *[F.sum(name).alias(name) for name in flags],
    )
    total = per_id.agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("labels") >= 2).alias("conflicting_ids"),
        *[F.sum(name).alias(name) for name in flags],
    )
    zero = F.lit(0).cast("bigint")
    return total.select(
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("null_label").cast("bigint"), zero).alias("null_label"),
        F.coalesce(F.col("unknown_label").cast("bigint"), zero).alias("unknown_label"),
        F.coalesce(F.col("null_text").cast("bigint"), zero).alias("null_text"),
        F.coalesce(F.col("empty_text").cast("bigint"), zero).alias("empty_text"),
        F.coalesce((F.col("rows") - F.col("distinct_rows")).cast("bigint"), zero).alias("repeated_rows"),
        F.coalesce((F.col("rows") - F.col("distinct_ids")).cast("bigint"), zero).alias("repeated_ids"),
        F.col("conflicting_ids").cast("bigint").alias("conflicting_ids"),
        F.coalesce(F.col("texts_with_breaks").cast("bigint"), zero).alias("texts_with_breaks"),
    )


# Written times of the export, and the patterns that read them strictly.
_WRITTEN_TIMES = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}\z", 19, "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z", 16, "dd/MM/yyyy HH:mm"),
)


def written_day(created: Column) -> Column:
    """The date as written in ``YYYY-MM-DD hh:mm:ss -0800`` or ``DD/MM/YYYY hh:mm``; null for other forms and impossible times."""
    times = [F.when(created.rlike(form), F.try_to_timestamp(F.substring(created, 1, length), F.lit(pattern))) for form, length, pattern in _WRITTEN_TIMES]
    return F.coalesce(*times).cast("date")


def sentiment_per_day(posts: DataFrame) -> DataFrame:
    """``airline, day, posts, negative, neutral, positive, top_reason`` over distinct posts.

    A post with two labels counts under both. ``top_reason`` is the reason that
    most negative posts of the group name, the first in order of equals.
    """
    day = posts.select("airline", written_day(F.col("tweet_created")).alias("day"), "tweet_id", "airline_sentiment", "negativereason")
    group = ["airline", "day"]
    # Copies of a post combine first, so counting needs no sets of ids.
    marks = [F.max(F.coalesce((F.col("airline_sentiment") == label).cast("int"), F.lit(0))).alias(label) for label in KNOWN_LABELS]
    counts = day.groupBy(*group, "tweet_id").agg(*marks).groupBy(*group).agg(F.count("tweet_id").alias("posts"), *[F.sum(label).alias(label) for label in KNOWN_LABELS])
    named = day.where((F.col("airline_sentiment") == "negative") & F.col("negativereason").isNotNull()).select(*group, "tweet_id", "negativereason").distinct()
    reasons = named.groupBy(*group, "negativereason").agg(F.count("tweet_id").alias("n"))
    top = reasons.groupBy(*group).agg(F.min(F.struct(-F.col("n"), "negativereason"))["negativereason"].alias("top_reason"))
    top = top.withColumnsRenamed({"airline": "of_airline", "day": "of_day"})
    same = F.col("airline").eqNullSafe(F.col("of_airline")) & F.col("day").eqNullSafe(F.col("of_day"))
    return counts.join(top, same, "left").select(*group, "posts", *KNOWN_LABELS, "top_reason")
