"""CSV edges of the corpus: the raw export scan and the prepared-corpus file.

Both use one dialect: a header row, fields quoted with ``"`` and quotes inside
fields doubled (``escape='"'``), leading and trailing blanks kept. Reading the
file back with the same dialect returns the written text unchanged. Records may
span lines (the raw export keeps line breaks inside quoted texts), so readers
use ``multiLine``; such a file is read by one task, and a large corpus is kept
as many part files, which Spark reads in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chirpflow.sources.tables import LABELLED_POSTS_SCHEMA, MissingColumnsError

PREPARED_CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("ItemID", T.LongType()),
        T.StructField("Sentiment", T.StringType()),
        T.StructField("SentimentText", T.StringType()),
    ]
)

CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Spark reads a quoted empty text as null when it equals the null value, so that is set to a
# character that never occurs; unquoted empty fields are null all the same.
NEVER_WRITTEN = "\ue000"


def read_raw_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw 15-column export from CSV with its declared schema.

    The header is checked first (only the first line is read), so an export
    that lacks a column fails before any work; the data is then parsed with the
    declared types.
    """
    header = spark.read.options(**CSV_DIALECT).csv(path)
    missing = [f.name for f in LABELLED_POSTS_SCHEMA.fields if f.name not in header.columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks columns: {', '.join(missing)}")
    return spark.read.options(**CSV_DIALECT).option("enforceSchema", "false").schema(LABELLED_POSTS_SCHEMA).csv(path)


def write_prepared_corpus(corpus: DataFrame, path: str) -> None:
    """Write the prepared corpus as one CSV data set with header, replacing old output."""
    corpus.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def read_prepared_corpus(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read a prepared corpus back, with its declared schema or types inferred from values."""
    reader = spark.read.options(**CSV_DIALECT).option("nullValue", NEVER_WRITTEN)
    if infer_schema:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(PREPARED_CORPUS_SCHEMA).csv(path)
