"""Jobs that look at what the saved classifier says: its mistakes, its doubts, and how it fares on the movie stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions.text import space_split_words
from chirpflow.functions.tokens import classifier_tokens
from chirpflow.jobs.corpus_jobs import UNICODE_LOWER_SQL, prepared_corpus
from chirpflow.jobs.model_jobs import CLASSIFIER_CTES, STOP_WORDS_SQL, held_out, saved_model, scored_texts_sql
from chirpflow.jobs.status_jobs import FIRST_DELIVERIES_CTE, FIRST_DELIVERY_TEXTS_SQL, scored_statuses
from chirpflow.operators.windows import BROADCAST_MAX_ROWS
from chirpflow.plans import classifier as clf
from chirpflow.plans import evaluation
from chirpflow.plans.training import labelled_parts
from chirpflow.session import shared_dir, work_folder
from chirpflow.sources.tables import FEED_LINES, read_table

# A line teaches when its predicted class is at least this likely.
TAUGHT_FROM = 0.95
POSTS_TO_LABEL = 500


def _label(model: PipelineModel, index: Column) -> Column:
    """The label text of a class index."""
    return F.element_at(F.array(*[F.lit(label) for label in clf.model_labels(model)]), index.cast("int") + 1)


def _vocabulary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    terms = clf.model_vocabulary(model)
    table = spark.createDataFrame([(t,) for t in terms], "term string")
    return F.broadcast(table) if len(terms) <= BROADCAST_MAX_ROWS else table


def words_behind_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, predicted_label, term, rows, occurrences, pull``: how strongly words pulled held-out rows to a wrong class."""
    held = held_out(spark, data_dir)
    scored = held.scored_test().where(F.col("label").isNotNull() & (F.col("label") != F.col("prediction")))
    # Numbered before the words are exploded, so that a row's words share its number.
    wrong = scored.withColumn("row", F.monotonically_increasing_id()).select("row", F.col("label").cast("int").alias("own"), F.col("prediction").cast("int").alias("wrong"), F.explode(clf.FILTERED_COL).alias("term"))
    counts = wrong.groupBy("own", "wrong", "term").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("row").alias("rows"))
    weights = clf.model_parameters(spark, held.model).groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label_index", "log_weight"))).alias("weights"))
    pull = F.col("occurrences") * (F.col("weights")[F.col("wrong")] - F.col("weights")[F.col("own")])
    return counts.join(weights, "term").select(
        _label(held.model, F.col("own")).alias("label"), _label(held.model, F.col("wrong")).alias("predicted_label"), "term", "rows", "occurrences", pull.alias("pull")
    )


WORDS_BEHIND_ERRORS_SQL = CLASSIFIER_CTES + """,
wrong AS (SELECT c.rid, cl.label_index AS own, CAST(s.prediction AS INTEGER) AS wrong FROM c JOIN scored s USING (rid) JOIN classes cl ON cl.label = c.Sentiment WHERE cl.label_index <> s.prediction),
n AS (SELECT own, wrong, term, count(*) AS rows, sum(cnt)::BIGINT AS occurrences FROM wrong JOIN doc USING (rid) GROUP BY ALL)
SELECT o.label, w.label AS predicted_label, n.term, rows, occurrences, occurrences * (w.log_weight - o.log_weight) AS pull
FROM n JOIN params o ON o.label_index = own AND o.term = n.term JOIN params w ON w.label_index = wrong AND w.term = n.term
"""


def hashtag_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hashtag, statuses, authors, negative, neutral, positive``: what the stream thinks of each hashtag, one voice per author.

    An author's voice is what the classifier says of their latest status with the hashtag.
    """
    scored = scored_statuses(spark, data_dir)
    tags = F.array_distinct(F.filter(space_split_words("SentimentText"), lambda word: word.startswith("#")))
    said = scored.select("user_id", "status_id", "created_at", _label(saved_model(spark, data_dir), F.col("prediction")).alias("said"), F.explode(tags).alias("hashtag"))
    # An author's statuses combine first, so that a busy account or tag loads no single task.
    voices = said.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("statuses"), F.max(F.struct("created_at", "status_id", "said"))["said"].alias("voice"))
    known = F.col("user_id").isNotNull()
    return voices.groupBy("hashtag").agg(
        F.sum("statuses").alias("statuses"), F.count("user_id").alias("authors"),
        *[F.count_if(known & (F.col("voice") == label)).alias(label) for label in ("negative", "neutral", "positive")],
    )


HASHTAG_OPINIONS_SQL = scored_texts_sql(
    FIRST_DELIVERY_TEXTS_SQL,
    f"""
, said AS (
  SELECT DISTINCT t.k, f.created_at, f."user".id AS author, cl.label, unnest(list_filter(string_split({UNICODE_LOWER_SQL.format(x='t.txt')}, ' '), lambda w: starts_with(w, '#'))) AS hashtag
  FROM texts t JOIN ({FIRST_DELIVERIES_CTE} SELECT * FROM first) f ON f.status_id = t.k JOIN tscored s USING (k) JOIN classes cl ON cl.label_index = CAST(s.prediction AS INTEGER)),
voices AS (SELECT hashtag, author, count(*) AS n, arg_max(label, (created_at, k)) AS voice FROM said GROUP BY ALL)
SELECT hashtag, sum(n)::BIGINT AS statuses, count(author) AS authors, count(author) FILTER (voice = 'negative') AS negative,
       count(author) FILTER (voice = 'neutral') AS neutral, count(author) FILTER (voice = 'positive') AS positive
FROM voices GROUP BY hashtag
""",
)


def posts_to_label_next(spark: SparkSession, data_dir: str, output_path: str | None = None, posts: int = POSTS_TO_LABEL) -> DataFrame:
    """``rank, line_id, line, margin``: the stream lines that the classifier is least sure about, also written as CSV.

    Lines with the same words in the same order are one post. ``margin`` is by how
    much the likeliest class leads the next. The words are all that the classifier
    sees, so a post is told apart and scored by them, and the lines themselves are
    read for the chosen posts only.
    """
    model = saved_model(spark, data_dir)
    lines = read_table(spark, data_dir, FEED_LINES).select("line_id", "line")
    # Tokens hold no blanks, so joined ones stay apart.
    said = F.array_join(classifier_tokens("line"), " ")
    terms = lines.select("line_id", said.alias("said")).select("line_id", "said", F.explode(F.array_distinct(F.split("said", " "))).alias("term"))
    known = terms.join(_vocabulary(spark, model), "term").groupBy("said")
    # A line without an id leaves its post without a smallest one.
    distinct = known.agg(F.min("line_id").alias("line_id"), F.bool_and(F.col("line_id").isNotNull()).alias("numbered")).where("numbered")
    scored = clf.score(model, distinct.withColumn(clf.TEXT_COL, F.col("said")))
    likely = F.sort_array("probability", asc=False)
    margin = F.round(likely[0] - F.coalesce(F.get(likely, F.lit(1)), F.lit(0.0)), 6)
    order = ["margin", "line_id"]
    chosen = scored.select("said", "line_id", margin.alias("margin")).orderBy(*order).limit(posts)
    # Only ``posts`` rows are broadcast. Should lines share an id, the words tell which is meant.
    shown = lines.join(F.broadcast(chosen), "line_id").groupBy("said", "line_id", "margin").agg(F.min(F.when(said == F.col("said"), F.col("line"))).alias("line"))
    ranked = shown.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "line_id", "line", "margin")
    shared_dir(spark)
    ranked = ranked.checkpoint()
    ranked.coalesce(1).write.mode("overwrite").csv(output_path or work_folder(spark, "posts-to-label"), header=True, escape='"')
    return ranked


POSTS_TO_LABEL_SQL = scored_texts_sql(
    "SELECT line_id AS k, line AS txt FROM feed_lines",
    f"""
, margins AS (SELECT k, e / sum(e) OVER (PARTITION BY k) AS p, row_number() OVER (PARTITION BY k ORDER BY e DESC) AS place FROM tnorm),
posts AS (
  SELECT min(k) AS k FROM texts WHERE k IN (SELECT k FROM tdoc)
  GROUP BY list_filter(regexp_extract_all({UNICODE_LOWER_SQL.format(x='txt')}, '[A-Za-z0-9_]+'), lambda x: lower(x) NOT IN {STOP_WORDS_SQL})),
m AS (SELECT k, round(sum(CASE place WHEN 1 THEN p WHEN 2 THEN -p ELSE 0 END), 6) AS margin FROM margins JOIN posts USING (k) GROUP BY k)
SELECT CAST(row_number() OVER (ORDER BY margin, k) AS INTEGER) AS rank, k AS line_id, txt AS line, margin
FROM m JOIN texts USING (k) QUALIFY rank <= {POSTS_TO_LABEL}
""",
)


def adapt_classifier_to_stream(spark: SparkSession, data_dir: str, model_path: str | None = None, taught_from: float = TAUGHT_FROM) -> DataFrame:
    """``model, training_rows, taught_rows, vocabulary_size, known_share, accuracy`` of the saved classifier and an adapted one.

    The adapted one also learns from distinct stream lines that the saved one is
    sure about, and is saved beside it.
    """
    shared_dir(spark)
    saved = saved_model(spark, data_dir)
    train, test = labelled_parts(prepared_corpus(spark, data_dir))
    train, test = (part.select(clf.LABEL_COL, clf.TEXT_COL) for part in (train, test))
    lines = read_table(spark, data_dir, FEED_LINES).select(F.col("line").alias(clf.TEXT_COL))

    scored = clf.score(saved, lines.distinct())
    sure = scored.where(F.array_max("probability") >= taught_from).select(clf.TEXT_COL, clf.FILTERED_COL, _label(saved, F.col("prediction")).alias(clf.LABEL_COL))
    known = sure.select(clf.TEXT_COL, F.explode(F.array_distinct(clf.FILTERED_COL)).alias("term")).join(_vocabulary(spark, saved), "term").select(clf.TEXT_COL).distinct()
    taught = sure.join(known, clf.TEXT_COL, "left_semi").select(clf.LABEL_COL, clf.TEXT_COL).checkpoint()

    path = model_path or work_folder(spark, "adapted-model")
    clf.save_model(clf.fit_classifier(train.unionByName(taught)), path)
    tokens = lines.select(F.explode(classifier_tokens(clf.TEXT_COL)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).persist()
    total, rows = tokens.agg(F.sum("n")).first()[0], []
    for name, model, extra in (("saved", saved, 0), ("adapted", clf.load_model(path), taught.count())):
        seen = tokens.join(_vocabulary(spark, model), "term").agg(F.sum("n")).first()[0] or 0
        quality = evaluation.accuracy(clf.score(model, test)).first()
        rows.append((name, train.count(), extra, len(clf.model_vocabulary(model)), seen / total if total else None, quality["accuracy"]))
    tokens.unpersist()
    return spark.createDataFrame(rows, "model string, training_rows bigint, taught_rows bigint, vocabulary_size int, known_share double, accuracy double")
