"""Fit the classifier once per application and reuse the saved model.

Scoring and evaluation jobs need the classifier that training fits on the
labelled export. Fitting costs full aggregations over the corpus; scoring is one
pass over the scored table. Within one Spark application the store fits a model
once per training input -- the exact list and state of input files -- and settings, saves
it under the shared folder, loads it back, and hands that loaded model to every
later job, exactly as separate scoring jobs would load the saved model.

The store lives in the driver process only, so a new application (and new
code) always fits afresh.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from chirpflow.plans import classifier as clf
from chirpflow.plans.training import HeldOut, fit_held_out, labelled_parts
from chirpflow.session import work_folder

_STORE: dict[tuple, tuple[str, PipelineModel]] = {}


def _key(spark: SparkSession, source: DataFrame, settings: clf.ClassifierSettings) -> tuple:
    """The application, every input file with its size and time of change, and the settings."""
    hadoop, files = spark.sparkContext._jvm.org.apache.hadoop.fs, []
    for name in sorted(source.inputFiles()):
        path = hadoop.Path(spark.sparkContext._jvm.java.net.URI(name))
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        files.append((name, status.getLen(), status.getModificationTime()))
    return (spark.sparkContext.applicationId, tuple(files), settings)


def stored_model(
    spark: SparkSession, corpus: DataFrame, source: DataFrame, settings: clf.ClassifierSettings = clf.ClassifierSettings()
) -> tuple[str, PipelineModel]:
    """Path and loaded model fitted on ``corpus`` (derived from the table ``source``)."""
    key = _key(spark, source, settings)
    if key not in _STORE:
        path = work_folder(spark, "sentiment-model")
        clf.save_model(fit_held_out(corpus, settings).model, path)
        _STORE[key] = (path, clf.load_model(path))
    return _STORE[key]


def register(
    spark: SparkSession, source: DataFrame, path: str, settings: clf.ClassifierSettings = clf.ClassifierSettings()
) -> PipelineModel:
    """Record a model saved at ``path`` (fitted on ``source``) and return it loaded.

    The training job calls this after saving, so later jobs in the application
    score with the model it saved instead of fitting their own.
    """
    model = clf.load_model(path)
    _STORE[_key(spark, source, settings)] = (path, model)
    return model


def held_out(
    spark: SparkSession, corpus: DataFrame, source: DataFrame, settings: clf.ClassifierSettings = clf.ClassifierSettings()
) -> HeldOut:
    """The stored model with the training and test parts of ``corpus``."""
    _, model = stored_model(spark, corpus, source, settings)
    train, test = labelled_parts(corpus, label_col=settings.label_col)
    return HeldOut(model, train, test)


def forget() -> None:
    """Drop every stored model (they will be fitted again on next use)."""
    _STORE.clear()
