"""Decode raw stream messages into typed statuses, and set the rest aside.

A line is a status when its value parses as a JSON object with a string field
``text``. Other lines -- empty lines, rate-limit and deletion notices, messages
cut off in transit -- are quarantined with a reason instead of failing the job.
Of a key that an object repeats, the last value counts. A message is parsed once, strictly, and its fields are read with a declared
schema, so decoding runs row by row inside the JVM on batch and streaming input
alike. An id that isn't a 64-bit integer reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of a status message as the stream delivers it. ``id`` and ``user.id``
# are read as 64-bit integers, so ids above 2^53 keep every digit.
STATUS_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("id_str", T.StringType()),
                    T.StructField("screen_name", T.StringType()),
                ]
            ),
        ),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
    ]
)

# Format of ``created_at`` in a message, for example "Fri Nov 06 19:00:08 +0000 2026".
# Spark's parser does not accept day-of-week text, so the leading "Fri " is cut
# off first and the rest is parsed with this pattern.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
DAY_OF_WEEK_PREFIX = r"^[A-Za-z]{3} "

REJECT_EMPTY = "empty"
REJECT_INVALID_JSON = "invalid_json"
REJECT_NOT_STATUS = "not_status"
END_MARK = "end of line"


def parse_created_at(text: Column) -> Column:
    """UTC timestamp of a message's ``created_at`` text; null when it does not parse."""
    return F.try_to_timestamp(F.regexp_replace(text, DAY_OF_WEEK_PREFIX, ""), F.lit(CREATED_AT_FORMAT))


def _is_blank(value: Column) -> Column:
    return F.coalesce(value.rlike(r"^\s*$"), F.lit(True))


def with_decoded(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``msg`` (parsed struct) and ``kind`` (status / reject reason) columns.

    A line is a status when it is a JSON object whose ``text`` field is a JSON
    string. Rejects are ``empty`` (blank), ``invalid_json`` or ``not_status``
    (valid JSON of another shape, such as rate-limit and deletion notices).
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col(value_col)
    # The parser ignores what follows the first value. In an array that ends with a mark,
    # a line that holds more or less than one value moves the mark from its place.
    out = lines.withColumn("_parsed", F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]'))))

    def part(path: str) -> Column:
        return F.try_variant_get("_parsed", path, "variant")

    one_value = F.coalesce(F.try_variant_get("_parsed", "$[1]", "string") == END_MARK, F.lit(False)) & part("$[2]").isNull()
    kind = (
        F.when(_is_blank(value), F.lit(REJECT_EMPTY))
        .when(~one_value, F.lit(REJECT_INVALID_JSON))
        .when(F.schema_of_variant(part("$[0].text")) == "STRING", F.lit("status"))
        .otherwise(F.lit(REJECT_NOT_STATUS))
    )
    msg = F.try_variant_get("_parsed", "$[0]", STATUS_MESSAGE_SCHEMA.simpleString())
    # Reading alone would turn 1.5 and "1" into 1.
    for field in ("id", "user.id"):
        whole = F.schema_of_variant(part(f"$[0].{field}")) == "BIGINT"
        msg = msg.withField(field, F.when(whole, F.try_variant_get("_parsed", f"$[0].{field}", "bigint")))
    return out.withColumn("msg", msg).withColumn("kind", kind).drop("_parsed")


def parse_statuses(lines: DataFrame) -> DataFrame:
    """Typed statuses of the status lines; one row per status line, redeliveries kept."""
    decoded = with_decoded(lines).where(F.col("kind") == "status")
    return decoded.select(
        "line_id",
        "received_at",
        F.col("msg.id").alias("status_id"),
        parse_created_at(F.col("msg.created_at")).alias("created_at"),
        F.col("msg.text").alias("text"),
        F.col("msg.truncated").alias("truncated"),
        F.col("msg.extended_tweet.full_text").alias("full_text"),
        F.col("msg.user.id").alias("user_id"),
        F.col("msg.user.screen_name").alias("screen_name"),
        F.col("msg.lang").alias("lang"),
    )


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not statuses, with the reason; the value is copied unchanged."""
    decoded = with_decoded(lines).where(F.col("kind") != "status")
    return decoded.select("line_id", "received_at", F.col("kind").alias("reason"), "value")
