"""Bag-of-words naive Bayes sentiment classifier on MLlib.

The fitted model is an ordinary ``PipelineModel`` of five stages:

1. ``RegexTokenizer`` -- lower-case, split at ``\\W`` (ASCII), drop empty tokens.
2. ``StopWordsRemover`` -- remove the fixed stop-word list, ignoring case.
3. ``CountVectorizerModel`` -- raw term counts over the vocabulary.
4. ``StringIndexerModel`` -- sentiment label -> class index, most frequent first.
5. ``NaiveBayesModel`` -- multinomial, add-one smoothing.

Two stages are not fitted by their estimators because their tie order is not
defined: the vocabulary (terms in at least ``min_df`` training rows, the
``vocab_size`` largest by total count, ties by term) and the class order
(training rows descending, ties by label) are computed here with DataFrame
aggregations and handed to ``CountVectorizerModel.from_vocabulary`` and
``StringIndexerModel.from_labels``. Only the vocabulary (at most ``vocab_size``
terms) and the class labels reach the driver; everything that grows with the
corpus stays in distributed aggregations.

Scoring is ``model.transform``: every stage is a JVM expression, so a scored
table or stream never passes rows through Python. A saved model loads with
``PipelineModel.load`` in any Spark job; its label stage skips itself when the
input has no label column, so unlabelled streams score directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions.tokens import STOP_WORDS

TEXT_COL = "SentimentText"
LABEL_COL = "Sentiment"
WORDS_COL = "words"
FILTERED_COL = "filtered"
FEATURES_COL = "features"
INDEX_COL = "label"


@dataclass(frozen=True)
class ClassifierSettings:
    """Parameters of the classifier; the defaults are the project's settings."""

    text_col: str = TEXT_COL
    label_col: str = LABEL_COL
    stop_words: Sequence[str] = field(default=STOP_WORDS)
    vocab_size: int = 10_000
    min_df: int = 5
    smoothing: float = 1.0


def token_stages(settings: ClassifierSettings = ClassifierSettings()) -> list:
    """Tokeniser and stop-word stages (stateless; shared by fit and scoring)."""
    tokenizer = RegexTokenizer(
        inputCol=settings.text_col, outputCol=WORDS_COL, pattern="\\W", gaps=True, toLowercase=True, minTokenLength=1
    )
    # A fixed locale keeps case-insensitive stop-word matching the same on
    # every machine, whatever the JVM's default locale.
    remover = StopWordsRemover(
        inputCol=WORDS_COL, outputCol=FILTERED_COL, stopWords=list(settings.stop_words), caseSensitive=False,
        locale="en_US",
    )
    return [tokenizer, remover]


def tokenize(df: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> DataFrame:
    """Add ``words`` and ``filtered`` token arrays; null text is read as empty."""
    df = df.withColumn(settings.text_col, F.coalesce(F.col(settings.text_col), F.lit("")))
    for stage in token_stages(settings):
        df = stage.transform(df)
    return df


def term_statistics(tokens: DataFrame, tokens_col: str = FILTERED_COL) -> DataFrame:
    """``term, doc_freq, total_count`` over all rows of a tokenised table.

    One explode of each row's tokens plus its distinct tokens, flagged, feeds one
    aggregation keyed by term: one shuffle, with map-side partial aggregation so
    frequent terms do not pile up on one reducer.
    """
    toks = F.col(tokens_col)
    flagged = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(toks), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))),
    )
    exploded = tokens.select(F.explode(flagged).alias("e")).select("e.*")
    return exploded.groupBy("term").agg(
        F.sum("doc").cast("bigint").alias("doc_freq"), F.sum("occ").cast("bigint").alias("total_count")
    )


def vocabulary(tokens: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> DataFrame:
    """The vocabulary as ``term_index, term, doc_freq, total_count``.

    Terms in at least ``min_df`` rows; the ``vocab_size`` with the largest total
    count, ties by term; ``term_index`` is the position in that order. The
    sort-and-limit runs as a distributed top-k, so at most ``vocab_size`` rows
    are ever ranked together.
    """
    stats = term_statistics(tokens).where(F.col("doc_freq") >= settings.min_df)
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(settings.vocab_size)
    ranked = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.select("term_index", "term", "doc_freq", "total_count")


def label_index(train: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> DataFrame:
    """Class order as ``label_index, label, training_rows``: rows descending, then label.

    One row per distinct label of labelled training rows; the table is as small
    as the set of classes.
    """
    counts = (
        train.where(F.col(settings.label_col).isNotNull())
        .groupBy(F.col(settings.label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("training_rows"))
    )
    order = [F.col("training_rows").desc(), F.col("label").asc()]
    ranked = counts.withColumn("label_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.select("label_index", "label", "training_rows")


def fit_classifier(train: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> PipelineModel:
    """Fit the five-stage classifier on labelled training rows.

    Rows with a null label are left out of the fit; null text is read as empty.
    """
    labelled = train.where(F.col(settings.label_col).isNotNull())
    # Kept for the vocabulary, the class order and the fit, so that the corpus is read once.
    tokens = tokenize(labelled, settings).select(settings.label_col, FILTERED_COL).persist()

    terms = [r["term"] for r in vocabulary(tokens, settings).orderBy("term_index").collect()]
    labels = [r["label"] for r in label_index(tokens, settings).orderBy("label_index").collect()]
    if not terms:
        raise ValueError("the training rows give an empty vocabulary; lower min_df or add data")
    if not labels:
        raise ValueError("no labelled training rows")

    vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol=FILTERED_COL, outputCol=FEATURES_COL)
    indexer = StringIndexerModel.from_labels(labels, inputCol=settings.label_col, outputCol=INDEX_COL, handleInvalid="keep")
    featurized = indexer.transform(vectorizer.transform(tokens)).select(FEATURES_COL, INDEX_COL)
    bayes = NaiveBayes(
        featuresCol=FEATURES_COL, labelCol=INDEX_COL, smoothing=settings.smoothing, modelType="multinomial"
    ).fit(featurized)
    tokens.unpersist()
    return PipelineModel(stages=[*token_stages(settings), vectorizer, indexer, bayes])


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted model to a folder, replacing earlier content."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved model."""
    return PipelineModel.load(path)


def model_vocabulary(model: PipelineModel) -> list[str]:
    return list(_stage(model, CountVectorizerModel).vocabulary)


def model_labels(model: PipelineModel) -> list[str]:
    return list(_stage(model, StringIndexerModel).labels)


def bayes_stage(model: PipelineModel) -> NaiveBayesModel:
    return _stage(model, NaiveBayesModel)


def _stage(model: PipelineModel, kind: type):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise ValueError(f"model has no {kind.__name__} stage")


def score(model: PipelineModel, df: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> DataFrame:
    """Score a table or stream: adds ``prediction`` and, for models that have them, ``probability`` (array).

    Null text is read as empty, which gets the class priors. When the label
    column is present, ``label`` holds its class index, or null for a label
    the model never saw.
    """
    scored = model.transform(df.withColumn(settings.text_col, F.coalesce(F.col(settings.text_col), F.lit(""))))
    if "probability" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("probability"))
    if settings.label_col in df.columns:
        n_classes = len(model_labels(model))
        scored = scored.withColumn(INDEX_COL, F.when(F.col(INDEX_COL) < n_classes, F.col(INDEX_COL)))
    return scored


def model_parameters(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Log priors and log term weights, one row per class and vocabulary term.

    The table has classes x vocabulary rows, bounded by the model's own size
    (at most ``vocab_size`` terms per class), and is built from the fitted
    model that scoring uses.
    """
    bayes = bayes_stage(model)
    labels = model_labels(model)
    terms = model_vocabulary(model)
    pi = bayes.pi.toArray().tolist()
    theta = bayes.theta.toArray().tolist()
    rows = [
        (c, labels[c], t, terms[t], float(pi[c]), float(theta[c][t]))
        for c in range(len(labels))
        for t in range(len(terms))
    ]
    schema = "label_index int, label string, term_index int, term string, log_prior double, log_weight double"
    return spark.createDataFrame(rows, schema)
