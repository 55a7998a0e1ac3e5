"""Status relay: raw messages in, keyword-tracked posts out as text lines.

One streaming query reads the raw message log. Each micro-batch is decoded
once and persisted, then fans out to:

* ``records/`` -- relayed posts ``line_id, received_at, user_id, screen_name, line``;
* ``lines/`` -- the same posts as UTF-8 text, one newline-terminated line each;
* ``quarantine/`` -- lines that are not statuses, with the reason;
* ``predictions/`` (when a model is given) -- CSV ``SentimentText,prediction``
  with a header, plus ``scored/`` keeping ``line_id`` for reconciliation.

Every output goes to ``batch_id=N`` folders that a replayed batch overwrites,
so a restart from the checkpoint neither loses nor repeats a line. With a
``cap``, a batch relays only posts that are among the first ``cap`` of all so
far, in order of arrival (``received_at``, then ``line_id``), and a live query is
stopped once there are that many. When files come out of order, posts relayed
earlier may be displaced; ``first_posts`` gives the ones that count.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.text import replace_line_breaks_and_tabs
from chirpflow.functions.tokens import has_tracked_keyword
from chirpflow.plans import classifier as clf
from chirpflow.sources import sinks
from chirpflow.sources.status_json import with_decoded
from chirpflow.streaming.core import batch_folder, start, write_batch_parquet

RELAY_SCHEMA = "line_id bigint, received_at timestamp, user_id string, screen_name string, line string"


def relayed_posts(decoded: DataFrame) -> DataFrame:
    """Status lines whose full text holds a tracked keyword, as relay rows."""
    statuses = decoded.where(F.col("kind") == "status")
    full = F.coalesce(F.col("msg.extended_tweet.full_text"), F.col("msg.text"))
    return statuses.where(has_tracked_keyword(full)).select(
        "line_id",
        "received_at",
        F.col("msg.user.id").cast("string").alias("user_id"),
        F.col("msg.user.screen_name").alias("screen_name"),
        replace_line_breaks_and_tabs(full).alias("line"),
    )


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("kind") != "status").select(
        "line_id", "received_at", F.col("kind").alias("reason"), "value"
    )


def first_posts(posts: DataFrame, cap: int) -> DataFrame:
    """The first ``cap`` posts in order of arrival."""
    return posts.orderBy("received_at", "line_id").limit(cap)


class RelayCap:
    """Lets only the first ``cap`` posts of all batches pass, and tells when there are as many."""

    def __init__(self, spark: SparkSession, records_root: str, cap: int):
        self.spark, self.records_root, self.cap = spark, records_root, cap
        self.reached = threading.Event()

    def relayed(self, before_batch: int) -> DataFrame:
        """Posts that earlier batches relayed; a replayed batch sees the same ones as its first run."""
        written = self.spark.read.schema(f"{RELAY_SCHEMA}, batch_id int").parquet(self.records_root)
        return written.where(F.col("batch_id") < before_batch)

    def admitted(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Posts of the batch that are among the first ``cap`` so far; at most ``cap`` rows."""
        first = first_posts(posts, self.cap)
        if batch_id == 0:
            return first
        both = first_posts(self.relayed(batch_id).select(*posts.columns, F.lit(False).alias("new")).unionByName(first.withColumn("new", F.lit(True))), self.cap)
        return both.where("new").drop("new")


def start_relay(
    spark: SparkSession,
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    model: PipelineModel | None = None,
    cap: int | None = None,
    echo: bool = True,
    single_file: bool = False,
) -> tuple[StreamingQuery, RelayCap | None]:
    """Start the relay (and, with ``model``, the classification) of a message stream.

    With ``single_file`` each batch's predictions go to one CSV part file.
    """
    decoded = with_decoded(messages)
    records_root = f"{out_dir}/records"
    limiter = RelayCap(spark, records_root, cap) if cap is not None else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            posts = relayed_posts(batch)
            if limiter is not None:
                posts = limiter.admitted(posts, batch_id)
            posts = posts.persist()
            write_batch_parquet(posts, records_root, batch_id)
            posts.select("line").write.mode("overwrite").text(batch_folder(f"{out_dir}/lines", batch_id))
            write_batch_parquet(rejected(batch), f"{out_dir}/quarantine", batch_id)
            if model is not None:
                scored = clf.score(model, posts.select("line_id", F.col("line").alias("SentimentText")))
                scored = scored.select("line_id", "SentimentText", "prediction").persist()
                sinks.write_predictions_csv(
                    scored, batch_folder(f"{out_dir}/predictions", batch_id), header=True, single_file=single_file
                )
                write_batch_parquet(scored, f"{out_dir}/scored", batch_id)
                if echo:
                    scored.select("SentimentText", "prediction").show(truncate=False)
                    print(f"Classified in batch {batch_id}: {scored.count()}")
                scored.unpersist()
            elif echo:
                print(f"Relayed in batch {batch_id}: {posts.count()}")
            if limiter is not None and limiter.relayed(batch_id + 1).count() >= cap:
                limiter.reached.set()
            posts.unpersist()
        finally:
            batch.unpersist()

    query = start(decoded, "status-relay", checkpoint, handle, trigger)
    return query, limiter


def run_until_cap(query: StreamingQuery, limiter: RelayCap | None, poll_seconds: float = 1.0) -> None:
    """Wait for the relay to end, stopping it as soon as the cap is reached."""
    while query.isActive:
        if limiter is not None and limiter.reached.is_set():
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"status relay failed: {error}")
