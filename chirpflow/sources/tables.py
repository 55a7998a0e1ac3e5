"""Declared schemas and readers for the four input tables.

Inputs are Parquet data sets named ``<name>.parquet`` inside one data folder:

* ``labelled_posts`` -- the raw 15-column export of annotated posts (training).
* ``statuses`` -- typed status records of the keyword-tracked stream.
* ``status_json`` -- raw stream messages, one JSON text per line.
* ``feed_lines`` -- cleaned post texts, one per line, as a line listener gets them.

Schemas are declared, never inferred, so a streaming read needs no sampling
pass and a missing or retyped column fails at analysis time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELLED_POSTS = "labelled_posts"
STATUSES = "statuses"
STATUS_JSON = "status_json"
FEED_LINES = "feed_lines"

# The labelled export's columns, in file order.
LABELLED_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("airline_sentiment", T.StringType()),
        T.StructField("airline_sentiment_confidence", T.DoubleType()),
        T.StructField("negativereason", T.StringType()),
        T.StructField("negativereason_confidence", T.DoubleType()),
        T.StructField("airline", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("negativereason_gold", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("tweet_coord", T.StringType()),
        T.StructField("tweet_created", T.StringType()),
        T.StructField("tweet_location", T.StringType()),
        T.StructField("user_timezone", T.StringType()),
    ]
)

USER_TYPE = T.StructType([T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())])
EXTENDED_TWEET_TYPE = T.StructType([T.StructField("full_text", T.StringType())])

STATUSES_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("extended_tweet", EXTENDED_TWEET_TYPE),
        T.StructField("user", USER_TYPE),
        T.StructField("lang", T.StringType()),
    ]
)

STATUS_JSON_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    LABELLED_POSTS: LABELLED_POSTS_SCHEMA,
    STATUSES: STATUSES_SCHEMA,
    STATUS_JSON: STATUS_JSON_SCHEMA,
    FEED_LINES: FEED_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class MissingColumnsError(ValueError):
    """An input lacks columns a job expects."""


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check that ``df`` has every column of ``schema``, then cast to its types.

    Reading with a declared schema alone would fill a missing column with
    nulls; the check makes a missing column an error before any work runs.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table, checked against and cast to its declared schema.

    The columns come from the Parquet footers (no data is read to find them),
    and only the columns a job selects are read afterwards.
    """
    path = table_path(data_dir, name)
    return conform(spark.read.parquet(path), SCHEMAS[name], path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table.

    The data folder is treated as a landing folder: every file named like the
    table (``<name>.parquet`` or parts ``<name>*.parquet`` dropped later) becomes
    input, in arrival order of the files. A table may also be a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A line stream from a TCP text source, as ``line_id, arrived_at, line``.

    Each received line becomes a record stamped with its arrival time. The
    socket source cannot replay after a failure, so it suits demonstrations;
    production streams should land files in a folder and use
    ``read_table_stream``. The source gives no line key, so ``line_id`` is the
    arrival time in microseconds: it grows with arrival, but lines received
    together share it.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(
        F.unix_micros(F.col("timestamp")).alias("line_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("line"),
    )
