"""Sinks for scored texts and relayed lines.

* Predictions go out as CSV ``SentimentText,prediction`` in Spark's default
  dialect (quotes escaped by backslash), with leading and trailing blanks
  kept so texts read back unchanged. A folder of part files is written in
  parallel; ``single_file=True`` gathers one small batch into one part file.
* Relayed posts go out as UTF-8 text, one newline-terminated line per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chirpflow.sources.corpus_csv import NEVER_WRITTEN

PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField("SentimentText", T.StringType()), T.StructField("prediction", T.DoubleType())]
)


def write_predictions_csv(scored: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write ``SentimentText, prediction`` rows as CSV, replacing earlier content."""
    out = scored.select("SentimentText", "prediction")
    if single_file:
        out = out.repartition(1)
    (
        out.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_predictions_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a predictions CSV folder back with its declared schema.

    Texts may hold a bare carriage return inside a quoted field, so records are
    parsed across lines.
    """
    return (
        spark.read.option("header", str(header).lower())
        .option("multiLine", "true")
        .option("nullValue", NEVER_WRITTEN)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(PREDICTIONS_SCHEMA)
        .csv(path)
    )
