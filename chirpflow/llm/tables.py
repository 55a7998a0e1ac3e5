"""Reading the corpus tables, id folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``pages``...) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of the id, written as text, falls into ``fold``; false for a null id."""
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(False))


# Labels whose rows are counted before the sample is drawn; any other holds less than this share of all rows.
COUNTED_LABELS = 10_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int, rows: int, columns: tuple[str, ...] = ()) -> DataFrame:
    """A bounded, repeatable training sample: ``text``, ``label`` and the given further columns.

    ``labels`` holds ``doc_id`` and the column ``label``; null ids and labels are
    ignored, and a document labelled twice takes its smallest label. Each label
    value gives at most ``per_label`` documents and the whole sample has at most
    ``rows``, chosen by a hash of the id, rare labels first. Only ids are ranked;
    the texts are fetched afterwards by a broadcast of the chosen ids, whose
    number ``rows`` bounds.

    Before the ranking, a frequent label keeps only the ids with the smallest
    hashes, about twice as many as it needs, so that no task ranks a whole label.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
        .withColumn("order", F.xxhash64("doc_id"))
    )
    enough = 2 * per_label + 100
    frequent = known.groupBy("label").count().where(F.col("count") > enough).orderBy(F.desc("count"), "label").limit(COUNTED_LABELS)
    # Hashes spread evenly over the 64-bit numbers, so this bound keeps the share enough / count of a label.
    bounds = frequent.select("label", (enough / F.col("count") * 2.0**64 - 2.0**63).alias("bound"))
    early = known.join(F.broadcast(bounds), "label", "left").where(F.col("bound").isNull() | (F.col("order") <= F.col("bound")))
    by_label = Window.partitionBy("label").orderBy("order", "doc_id")
    chosen = (
        early.withColumn("place", F.row_number().over(by_label))
        .where(F.col("place") <= per_label)
        .orderBy("place", "order")
        .limit(rows)
        .select("doc_id", "label")
    )
    return (
        documents.select("doc_id", "text", *columns)
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("label"), *columns)
    )
