"""Train, evaluate and save the sentiment classifier: the training job.

``train_and_evaluate`` is the one entry point of training. It takes the prepared
corpus and a model folder, splits labelled rows with the seeded md5 rule, fits
the naive Bayes pipeline on the training part, saves it (replacing the folder),
scores the held-out part and returns one summary row. With ``show=True`` it
also prints the corpus profile, the part sizes and the ten most confident test
predictions of classes 0 and 1, as an analyst running it by hand wants to see.

Run it from the command line::

    python -m chirpflow.plans.training --data-dir DATA --model-dir MODEL
    python -m chirpflow.plans.training --corpus-csv PREPARED.csv --model-dir MODEL
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions.split import split_name
from chirpflow.operators import corpus as corpus_ops
from chirpflow.plans import classifier as clf
from chirpflow.plans.evaluation import accuracy


@dataclass
class HeldOut:
    """A fitted model with the labelled training and test parts it came from."""

    model: PipelineModel
    train: DataFrame
    test: DataFrame

    def scored_test(self) -> DataFrame:
        return clf.score(self.model, self.test)


def labelled_parts(
    corpus: DataFrame, id_col: str = "ItemID", label_col: str = "Sentiment", method: str = "hash"
) -> tuple[DataFrame, DataFrame]:
    """Training and test parts of the labelled rows.

    ``method="hash"`` (the default) applies the md5 85/15 rule to the id, which
    does not depend on partitioning and keeps repeated ids together.
    ``method="random"`` uses ``randomSplit([0.85, 0.15], seed=100)``, whose
    result changes with the input's partitioning.
    """
    labelled = corpus.where(F.col(label_col).isNotNull())
    if method == "random":
        train, test = labelled.randomSplit([0.85, 0.15], seed=100)
        return train, test
    if method != "hash":
        raise ValueError(f"unknown split method: {method}")
    labelled = labelled.withColumn("split", split_name(id_col))
    train = labelled.where(F.col("split") == "train").drop("split")
    test = labelled.where(F.col("split") == "test").drop("split")
    return train, test


def fit_held_out(corpus: DataFrame, settings: clf.ClassifierSettings = clf.ClassifierSettings()) -> HeldOut:
    """Split the corpus and fit the classifier on its training part."""
    train, test = labelled_parts(corpus, label_col=settings.label_col)
    return HeldOut(clf.fit_classifier(train, settings), train, test)


def top_predictions(
    scored: DataFrame, classes: tuple[int, ...] = (0, 1), n: int = 10, by_vector: bool = False
) -> DataFrame:
    """The ``n`` most confident predictions of each class in ``classes``.

    Rows predicted ``k`` rank by the probability of class ``k``, then text, id
    and label. With ``by_vector`` they rank by the whole probability vector
    compared element by element (so by P(class 0) first), as sorting on the
    vector column does. Spark applies the per-class limit before the shuffle,
    so only ``n`` candidates per class and task move.
    """
    picked = scored.where(F.col("prediction").isin([float(k) for k in classes]))
    own = F.element_at(F.col("probability"), F.col("prediction").cast("int") + 1)
    key = F.col("probability") if by_vector else own
    ranking = Window.partitionBy("prediction").orderBy(
        key.desc(), F.col("SentimentText").asc(), F.col("ItemID").asc(), F.col("Sentiment").asc()
    )
    ranked = picked.withColumn("rank", F.row_number().over(ranking).cast("int")).where(F.col("rank") <= n)
    return ranked.select(
        "prediction", "rank", "ItemID", "SentimentText", "Sentiment", "label", own.alias("probability")
    )


def train_and_evaluate(
    spark: SparkSession,
    corpus: DataFrame,
    model_path: str,
    settings: clf.ClassifierSettings = clf.ClassifierSettings(),
    show: bool = False,
) -> DataFrame:
    """Fit, save and evaluate; one row ``train_rows, test_rows, vocabulary_size, class_count, accuracy``."""
    if show:
        corpus.show(5, truncate=False)
        corpus.printSchema()
        corpus_ops.class_distribution(corpus).show(truncate=False)
        corpus_ops.most_repeated_texts(corpus, 20).show(truncate=False)
    held = fit_held_out(corpus, settings)
    clf.save_model(held.model, model_path)
    scored = held.scored_test().select("ItemID", clf.TEXT_COL, clf.LABEL_COL, clf.INDEX_COL, "probability", "prediction").persist()
    if show:
        top_predictions(scored).show(20, truncate=30)
    quality = accuracy(scored).first()
    scored.unpersist()
    row = held.train.count(), quality["test_rows"], len(clf.model_vocabulary(held.model)), len(clf.model_labels(held.model)), quality["accuracy"]
    schema = "train_rows bigint, test_rows bigint, vocabulary_size int, class_count int, accuracy double"
    out = spark.createDataFrame([row], schema)
    if show:
        out.show(truncate=False)
    return out


def main(argv: list[str] | None = None) -> None:
    from chirpflow.session import build_session
    from chirpflow.sources import corpus_csv
    from chirpflow.sources.tables import LABELLED_POSTS, read_table

    parser = argparse.ArgumentParser(description="Train and evaluate the sentiment classifier.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder holding labelled_posts.parquet (the raw export)")
    source.add_argument("--corpus-csv", help="prepared corpus CSV (ItemID,Sentiment,SentimentText)")
    parser.add_argument("--model-dir", required=True, help="folder to save the fitted model to (replaced)")
    args = parser.parse_args(argv)

    spark = build_session("train-sentiment-classifier")
    if args.data_dir:
        corpus = corpus_ops.prepare_corpus(read_table(spark, args.data_dir, LABELLED_POSTS))
    else:
        corpus = corpus_csv.read_prepared_corpus(spark, args.corpus_csv)
    train_and_evaluate(spark, corpus, args.model_dir, show=True).show(truncate=False)


if __name__ == "__main__":
    main()
