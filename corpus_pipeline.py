"""A corpus made ready for training: filtered, deduplicated, mixed and tokenised.

Every stage is a function of (spark, docs, data folder) on all documents that
the stage before kept, and returns the columns of ``documents``; the last one
adds the token ids. ``run`` writes each stage's result and reads it again, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import bpe, jaccard, language, mixing, quality
from chirpflow.llm.queries import vocabulary_file
from chirpflow.llm.tables import read_corpus_table
from chirpflow.session import work_folder

# Documents less likely than this to be of good quality go.
LEAST_QUALITY = 0.5


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with every column but ``text`` named by its place, so that no name is in the way."""
    return docs.toDF(*[c if c == "text" else f"_{k}" for k, c in enumerate(docs.columns)])


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names; ``found`` comes from ``_numbered``."""
    return found.select(*_numbered(docs).columns).toDF(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = quality.fit_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = quality.score_quality(_numbered(docs), model)
    return _restored(scored.where(F.col("score") >= LEAST_QUALITY), docs)


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which none of the corpus's languages can be made out.

    If no document names its language, all texts with letters stay.
    """
    model = language.fit_language(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = language.predict_language(_numbered(docs), model)
    return _restored(predicted.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= model.least)), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids as ``ids``; a column of that name is replaced."""
    docs = docs.drop("ids")
    vocabulary = bpe.ByteBpe(vocabulary_file())
    encoded = bpe.encode(_numbered(docs), vocabulary.with_lexicon(bpe.frequent_pieces(docs, vocabulary)))
    return encoded.toDF(*docs.columns, "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_language),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the data folder."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        written = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
