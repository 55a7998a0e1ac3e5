"""Classifier jobs: vocabulary, class order, fit, held-out scoring and metrics.

Every job starts from the labelled export, prepares the corpus, splits the
labelled rows with the md5 85/15 rule and fits the naive Bayes pipeline on the
training part (see ``chirpflow.plans.classifier``). The ``*_SQL`` constants are
the closed-form statement of the same results in DuckDB SQL; they share
``CLASSIFIER_CTES``, which derives the corpus, tokens, vocabulary, classes,
parameters and held-out scores from ``labelled_posts`` alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.jobs.corpus_jobs import PREPARED_TEXT_SQL, SPLIT_BUCKET_SQL, UNICODE_LOWER_SQL, prepared_corpus
from chirpflow.operators.windows import BROADCAST_MAX_ROWS
from chirpflow.plans import classifier as clf
from chirpflow.plans import evaluation
from chirpflow.plans import model_store
from chirpflow.plans.training import HeldOut, fit_held_out, labelled_parts, top_predictions, train_and_evaluate
from chirpflow.session import work_folder
from chirpflow.sources.tables import LABELLED_POSTS, read_table


def train_and_evaluate_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None, show: bool = True
) -> DataFrame:
    """Fit on the training part, save the model, report held-out accuracy (one row).

    With ``show`` it also prints the corpus profile, the part sizes and the most
    confident test predictions. The saved model becomes the one later jobs of
    this application score with.
    """
    path = model_path or work_folder(spark, "sentiment-model")
    summary = train_and_evaluate(spark, prepared_corpus(spark, data_dir), path, show=show)
    model_store.register(spark, read_table(spark, data_dir, LABELLED_POSTS), path)
    return summary


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The classifier trained on the export, saved and loaded back from its folder.

    Jobs that score other tables use the loaded model, exactly as a separate
    scoring job would after training; it is fitted once per application.
    """
    source = read_table(spark, data_dir, LABELLED_POSTS)
    return model_store.stored_model(spark, prepared_corpus(spark, data_dir), source)[1]


def held_out(spark: SparkSession, data_dir: str) -> HeldOut:
    """The saved classifier with the labelled training and test parts of the export."""
    source = read_table(spark, data_dir, LABELLED_POSTS)
    return model_store.held_out(spark, prepared_corpus(spark, data_dir), source)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_index, term, doc_freq, total_count`` of the training part's vocabulary."""
    train, _ = labelled_parts(prepared_corpus(spark, data_dir))
    return clf.vocabulary(clf.tokenize(train))


def sentiment_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label_index, label, training_rows``: class order by training frequency."""
    train, _ = labelled_parts(prepared_corpus(spark, data_dir))
    return clf.label_index(train)


def bag_of_words_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SentimentText, term_index, term, count`` per distinct text and vocabulary term.

    The vocabulary has at most ``vocab_size`` terms; within the broadcast limit
    it is broadcast to the tasks that hold the texts, so the texts are never
    shuffled for the lookup, and beyond it the two sides are joined by key.
    """
    corpus = prepared_corpus(spark, data_dir)
    train, _ = labelled_parts(corpus)
    settings = clf.ClassifierSettings()
    vocab = clf.vocabulary(clf.tokenize(train), settings).select("term_index", "term")
    if settings.vocab_size <= BROADCAST_MAX_ROWS:
        vocab = F.broadcast(vocab)
    texts = corpus.select(F.coalesce(F.col("SentimentText"), F.lit("")).alias("SentimentText")).distinct()
    toks = clf.tokenize(texts).select("SentimentText", F.explode("filtered").alias("term"))
    known = toks.join(vocab, "term")
    counts = known.groupBy("SentimentText", "term_index", "term").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("SentimentText", "term_index", "term", "count")


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label_index, label, term_index, term, log_prior, log_weight`` of the fitted model."""
    held = held_out(spark, data_dir)
    return clf.model_parameters(spark, held.model)


def _held_out_scores(spark: SparkSession, data_dir: str):
    held = held_out(spark, data_dir)
    return held, held.scored_test()


def score_held_out_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with its class index, class probabilities and prediction."""
    _, scored = _held_out_scores(spark, data_dir)
    return scored.select("ItemID", "SentimentText", "Sentiment", "label", "probability", "prediction")


def held_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``test_rows, correct, accuracy`` on the held-out part."""
    _, scored = _held_out_scores(spark, data_dir)
    return evaluation.accuracy(scored)


def held_out_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (true label, predicted class)."""
    held, scored = _held_out_scores(spark, data_dir)
    return evaluation.confusion_counts(scored, clf.model_labels(held.model))


def held_out_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """``test_rows, weighted_f1`` over test rows with a known label."""
    _, scored = _held_out_scores(spark, data_dir)
    return evaluation.weighted_f1(scored)


def negative_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the hard prediction "negative" versus the rest."""
    held, scored = _held_out_scores(spark, data_dir)
    labels = clf.model_labels(held.model)
    positive = labels.index("negative") if "negative" in labels else None
    return evaluation.one_vs_rest_auc(scored, positive)


def top_predictions_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most confident held-out predictions of classes 0 and 1."""
    _, scored = _held_out_scores(spark, data_dir)
    return top_predictions(scored, (0, 1), 10)


def model_save_load_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, load it back, and count rows scored differently (expect 0)."""
    held = fit_held_out(prepared_corpus(spark, data_dir))
    path = work_folder(spark, "sentiment-model")
    clf.save_model(held.model, path)
    loaded = clf.load_model(path)
    test = held.test.select("ItemID", "SentimentText", "Sentiment")
    # Score each row with both models side by side, so rows compare one to one.
    first = clf.score(held.model, test).select(
        "ItemID", "SentimentText", "Sentiment",
        F.col("probability").alias("probability_fitted"), F.col("prediction").alias("prediction_fitted"),
    )
    both = clf.score(loaded, first)
    differs = (F.col("prediction") != F.col("prediction_fitted")) | (F.col("probability") != F.col("probability_fitted"))
    summary = both.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).alias("mismatches"))
    return summary.select(
        F.coalesce(F.col("rows_scored"), F.lit(0)).cast("bigint").alias("rows_scored"),
        F.coalesce(F.col("mismatches"), F.lit(0)).cast("bigint").alias("mismatches"),
        F.lit(len(clf.model_vocabulary(loaded))).cast("int").alias("vocabulary_size"),
        F.lit(len(clf.model_labels(loaded))).cast("int").alias("class_count"),
    )


def _alternative_classifier(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    held = held_out(spark, data_dir)
    featurizer = PipelineModel(stages=held.model.stages[:-1])
    train = featurizer.transform(held.train.withColumn("SentimentText", F.coalesce("SentimentText", F.lit(""))))
    # A computed label drops the index's metadata, which counts unknown labels as one more class.
    fitted = estimator.fit(train.select("features", (F.col("label") + F.lit(0.0)).alias("label")))
    model = PipelineModel(stages=[*featurizer.stages, fitted])
    test = held.test.withColumn("SentimentText", F.coalesce("SentimentText", F.lit("")))
    scored = model.transform(test)
    n_classes = len(clf.model_labels(held.model))
    return scored.select(
        "ItemID", "SentimentText", "Sentiment",
        F.when(F.col("label") < n_classes, F.col("label")).alias("label"), "prediction",
    )


def logistic_regression_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an L2 logistic regression (10 iterations, reg 0.3) on the same features."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=10, regParam=0.3, elasticNetParam=0.0)
    return _alternative_classifier(spark, data_dir, lr)


def linear_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of linear SVMs (10 iterations, reg 0.1), one versus rest.

    The per-class SVMs are fitted concurrently (one driver thread per class),
    so their small per-iteration jobs share the cluster instead of queueing.
    """
    classes = len(clf.model_labels(held_out(spark, data_dir).model))
    svm = LinearSVC(maxIter=10, regParam=0.1)
    ovr = OneVsRest(classifier=svm, featuresCol="features", labelCol="label", parallelism=max(classes, 1))
    return _alternative_classifier(spark, data_dir, ovr)


# ---------------------------------------------------------------------------
# Closed-form statement of the classifier in DuckDB SQL.

STOP_WORDS_SQL = "('http', 'https', 'amp', 'rt', 't', 'c', 'the')"

CLASSIFIER_CTES = f"""
WITH c AS (
  SELECT row_number() OVER () AS rid, tweet_id AS ItemID, airline_sentiment AS Sentiment,
         coalesce({PREPARED_TEXT_SQL}, '') AS SentimentText,
         CASE WHEN {SPLIT_BUCKET_SQL} < 85 THEN 'train' ELSE 'test' END AS split
  FROM labelled_posts WHERE airline_sentiment IS NOT NULL),
tok AS (
  SELECT rid, unnest(list_filter(regexp_extract_all({UNICODE_LOWER_SQL.format(x='SentimentText')}, '[A-Za-z0-9_]+'),
                                 lambda x: lower(x) NOT IN {STOP_WORDS_SQL})) AS term FROM c),
st AS (
  SELECT term, count(DISTINCT rid) AS doc_freq, count(*) AS total_count
  FROM tok JOIN c USING (rid) WHERE split = 'train' GROUP BY term HAVING count(DISTINCT rid) >= 5),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_index,
         term, doc_freq, total_count FROM st QUALIFY term_index < 10000),
classes AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Sentiment) - 1 AS INTEGER) AS label_index,
         Sentiment AS label, count(*) AS training_rows FROM c WHERE split = 'train' GROUP BY Sentiment),
sizes AS (
  SELECT (SELECT count(*) FROM c WHERE split = 'train') AS n, (SELECT count(*) FROM classes) AS k,
         (SELECT count(*) FROM vocab) AS v),
ct AS (
  SELECT c.Sentiment AS label, tok.term, count(*) AS n_ct
  FROM tok JOIN c USING (rid) JOIN vocab USING (term) WHERE c.split = 'train' GROUP BY ALL),
tot AS (SELECT label, sum(n_ct) AS s FROM ct GROUP BY label),
priors AS (
  SELECT cl.label_index, cl.label, ln(cl.training_rows + 1) - ln(sizes.n + sizes.k) AS log_prior
  FROM classes cl, sizes),
params AS (
  SELECT pr.label_index, pr.label, v.term_index, v.term, pr.log_prior,
         ln(coalesce(ct.n_ct, 0) + 1) - ln(coalesce(tot.s, 0) + sizes.v) AS log_weight
  FROM priors pr CROSS JOIN vocab v CROSS JOIN sizes
  LEFT JOIN ct ON ct.label = pr.label AND ct.term = v.term LEFT JOIN tot ON tot.label = pr.label),
doc AS (SELECT rid, term, count(*) AS cnt FROM tok JOIN c USING (rid) JOIN vocab USING (term)
        WHERE split = 'test' GROUP BY ALL),
dl AS (SELECT d.rid, p.label_index, sum(d.cnt * p.log_weight) AS s FROM doc d JOIN params p USING (term) GROUP BY ALL),
raw AS (
  SELECT c.rid, pr.label_index, pr.log_prior + coalesce(dl.s, 0) AS score
  FROM c CROSS JOIN priors pr LEFT JOIN dl ON dl.rid = c.rid AND dl.label_index = pr.label_index
  WHERE c.split = 'test'),
norm AS (SELECT rid, label_index, exp(score - max(score) OVER (PARTITION BY rid)) AS e, score FROM raw),
scored AS (
  SELECT rid,
         CAST(first(label_index ORDER BY score DESC, label_index) AS DOUBLE) AS prediction,
         list(e / 1.0 ORDER BY label_index) AS e_list, sum(e) AS e_sum
  FROM norm GROUP BY rid),
held_out AS (
  SELECT c.ItemID, c.SentimentText, c.Sentiment, CAST(cl.label_index AS DOUBLE) AS label,
         list_transform(s.e_list, lambda x: x / s.e_sum) AS probability, s.prediction
  FROM c JOIN scored s USING (rid) LEFT JOIN classes cl ON cl.label = c.Sentiment)
"""

VOCABULARY_SQL = CLASSIFIER_CTES + "SELECT term_index, term, doc_freq, total_count FROM vocab"

CLASS_ORDER_SQL = CLASSIFIER_CTES + "SELECT label_index, label, training_rows FROM classes"

BAYES_PARAMETERS_SQL = CLASSIFIER_CTES + "SELECT label_index, label, term_index, term, log_prior, log_weight FROM params"

HELD_OUT_SCORES_SQL = CLASSIFIER_CTES + "SELECT ItemID, SentimentText, Sentiment, label, probability, prediction FROM held_out"

HELD_OUT_ACCURACY_SQL = CLASSIFIER_CTES + """
SELECT count(*) AS test_rows, count(*) FILTER (WHERE label = prediction) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = prediction)) / count(*) END AS accuracy
FROM held_out
"""

TRAIN_SUMMARY_SQL = CLASSIFIER_CTES + """
SELECT (SELECT n FROM sizes) AS train_rows, count(*) AS test_rows,
       CAST((SELECT v FROM sizes) AS INTEGER) AS vocabulary_size, CAST((SELECT k FROM sizes) AS INTEGER) AS class_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = prediction)) / count(*) END AS accuracy
FROM held_out
"""

CONFUSION_COUNTS_SQL = CLASSIFIER_CTES + """
SELECT h.Sentiment AS label, h.label AS label_index, h.prediction, cl.label AS predicted_label, count(*) AS rows
FROM held_out h LEFT JOIN classes cl ON cl.label_index = CAST(h.prediction AS INTEGER)
GROUP BY ALL
"""

WEIGHTED_F1_SQL = CLASSIFIER_CTES + """,
k AS (SELECT label, prediction, count(*) AS n FROM held_out WHERE label IS NOT NULL GROUP BY ALL),
per AS (
  SELECT t.c, t.support, coalesce(t.tp, 0) AS tp, coalesce(p.predicted, 0) AS predicted
  FROM (SELECT label AS c, sum(n) AS support, sum(n) FILTER (WHERE label = prediction) AS tp FROM k GROUP BY label) t
  LEFT JOIN (SELECT prediction AS c, sum(n) AS predicted FROM k GROUP BY prediction) p USING (c)),
f AS (
  SELECT support,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr, tp / support AS re FROM per)
SELECT CAST(coalesce(sum(support), 0) AS BIGINT) AS test_rows,
       CASE WHEN sum(support) > 0 THEN
         sum(support * CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END) / sum(support) END AS weighted_f1
FROM f
"""

NEGATIVE_VS_REST_AUC_SQL = CLASSIFIER_CTES + """,
y AS (
  SELECT Sentiment = 'negative' AS pos,
         coalesce(prediction = (SELECT CAST(label_index AS DOUBLE) FROM classes WHERE label = 'negative'), false) AS hit
  FROM held_out)
SELECT count(*) FILTER (WHERE pos) AS positives, count(*) FILTER (WHERE NOT pos) AS negatives,
       CASE WHEN count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0 THEN
         ((count(*) FILTER (WHERE pos AND hit)) / (count(*) FILTER (WHERE pos))
          + (count(*) FILTER (WHERE NOT pos AND NOT hit)) / (count(*) FILTER (WHERE NOT pos))) / 2 END AS auc
FROM y
"""

TOP_PREDICTIONS_SQL = CLASSIFIER_CTES + """
SELECT prediction, CAST(rank AS INTEGER) AS rank, ItemID, SentimentText, Sentiment, label, probability
FROM (
  SELECT prediction, ItemID, SentimentText, Sentiment, label,
         probability[CAST(prediction AS INTEGER) + 1] AS probability,
         row_number() OVER (PARTITION BY prediction
                            ORDER BY probability[CAST(prediction AS INTEGER) + 1] DESC, SentimentText, ItemID, Sentiment) AS rank
  FROM held_out WHERE prediction IN (0, 1))
WHERE rank <= 10
"""

ROUND_TRIP_SQL = CLASSIFIER_CTES + """
SELECT count(*) AS rows_scored, CAST(0 AS BIGINT) AS mismatches,
       CAST((SELECT v FROM sizes) AS INTEGER) AS vocabulary_size, CAST((SELECT k FROM sizes) AS INTEGER) AS class_count
FROM held_out
"""

# Closed-form scoring of any text table with the classifier above. Append after
# CLASSIFIER_CTES with the texts to score as ``texts(k, txt)``, one row per key k;
# ``tscored`` then holds ``k, prediction, probability`` (of the predicted class).
SCORED_TEXTS_CTES = f"""
ttok AS (
  SELECT k, unnest(list_filter(regexp_extract_all({UNICODE_LOWER_SQL.format(x="coalesce(txt, '')")}, '[A-Za-z0-9_]+'),
                               lambda x: lower(x) NOT IN {STOP_WORDS_SQL})) AS term FROM texts),
tdoc AS (SELECT k, term, count(*) AS cnt FROM ttok JOIN vocab USING (term) GROUP BY ALL),
tdl AS (SELECT d.k, p.label_index, sum(d.cnt * p.log_weight) AS s FROM tdoc d JOIN params p USING (term) GROUP BY ALL),
traw AS (
  SELECT t.k, pr.label_index, pr.log_prior + coalesce(tdl.s, 0) AS score
  FROM texts t CROSS JOIN priors pr LEFT JOIN tdl ON tdl.k = t.k AND tdl.label_index = pr.label_index),
tnorm AS (SELECT k, label_index, score, exp(score - max(score) OVER (PARTITION BY k)) AS e FROM traw),
tscored AS (
  SELECT k, CAST(first(label_index ORDER BY score DESC, label_index) AS DOUBLE) AS prediction, 1.0 / sum(e) AS probability
  FROM tnorm GROUP BY k)
"""


def scored_texts_sql(texts: str, select: str) -> str:
    """Statement that scores ``texts`` (a SELECT giving ``k, txt``) and ends with ``select``."""
    return CLASSIFIER_CTES + f",\ntexts AS ({texts}),\n" + SCORED_TEXTS_CTES + select


BAG_OF_WORDS_SQL = CLASSIFIER_CTES + f""",
dt AS (SELECT DISTINCT coalesce({PREPARED_TEXT_SQL}, '') AS SentimentText FROM labelled_posts),
dtok AS (
  SELECT SentimentText, unnest(list_filter(regexp_extract_all({UNICODE_LOWER_SQL.format(x='SentimentText')}, '[A-Za-z0-9_]+'),
                                           lambda x: lower(x) NOT IN {STOP_WORDS_SQL})) AS term FROM dt)
SELECT SentimentText, term_index, term, count(*) AS count FROM dtok JOIN vocab USING (term) GROUP BY ALL
"""
