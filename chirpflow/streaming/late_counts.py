"""Counts per window of posting time when statuses come late, in any order.

Two streams over status deliveries, for two needs:

* ``start_corrected_counts`` loses nothing. Every batch corrects the windows that
  its statuses touch, however old, also when an earlier delivery of a known
  status turns up. It keeps each status's first delivery as a table on disk.
* ``start_bounded_counts`` counts live. Entries of windows that ended longer ago
  than ``delay`` are reported as dropped instead of counted, so a written count
  stays as it is once its window is that old, and nothing is kept per window.

A batch writes to its own ``batch_id=N`` folders and only looks at those of
earlier batches, so a batch that runs again after a stop gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.windows import flatten_window, sliding_window
from chirpflow.streaming.core import batch_folder, latest_versions, start, write_batch_parquet
from chirpflow.streaming.dedupe import write_sorted, written_near

_FIRST = "status_id bigint, created_at timestamp, received_at timestamp"
_SPAN = "first_received timestamp, last_received timestamp, latest timestamp"
_COUNTS = ["statuses", "late", "complete_at"]


def _corrections(new: DataFrame, first_root: str, batch_id: int) -> DataFrame:
    """Of the batch's statuses, ``status_id, new``, those it brings first, and those it moves to another posting time.

    The latter keep their old ``created_at`` and have a null ``received_at``.
    """
    near = written_near(new.sparkSession, first_root, _FIRST, batch_id, new)
    known = near.where("received_at is not null").groupBy("status_id").agg(F.min_by(F.struct("created_at", "received_at"), "received_at").alias("old"))
    both = new.join(known, "status_id", "left").where(F.col("old").isNull() | (F.col("new.received_at") < F.col("old.received_at")))
    gone = F.when(F.col("old.created_at") != F.col("new.created_at"), F.struct("old.created_at", F.lit(None).cast("timestamp").alias("received_at")))
    changes = F.explode(F.array_compact(F.array("new", gone))).alias("row")
    return both.select("status_id", changes).select("status_id", "row.*")


def _recount(spark: SparkSession, first_root: str, batch_id: int, length: str, slide: str) -> DataFrame:
    """The windows that the batch's corrections touch, counted anew from all first deliveries."""
    corrected = spark.read.schema(_FIRST).parquet(batch_folder(first_root, batch_id))
    touched = corrected.select(sliding_window("created_at", length, slide).alias("window")).distinct()
    start_at, end_at = touched.agg(F.min("window.start"), F.max("window.end")).first()
    every = spark.read.schema(f"{_FIRST}, batch_id bigint").parquet(first_root)
    every = every.where((F.col("batch_id") <= batch_id) & (F.col("created_at") >= F.lit(start_at)) & (F.col("created_at") < F.lit(end_at)))
    # The latest word on a status at one posting time holds.
    current = every.groupBy("status_id", "created_at").agg(F.max_by("received_at", "batch_id").alias("received_at"))
    entries = current.where("received_at is not null").select("received_at", sliding_window("created_at", length, slide).alias("window"))
    counts = entries.groupBy("window").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("received_at") >= F.col("window.end")).alias("late"),
        F.max("received_at").alias("complete_at"),
    )
    # A window that lost its last status stays with a count of 0, which replaces its earlier count.
    return flatten_window(touched.join(counts, "window", "left")).fillna(0, ["statuses", "late"])


def start_corrected_counts(
    statuses: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, length: str = "20 seconds", slide: str = "10 seconds"
) -> StreamingQuery:
    """Start counting distinct statuses per window of ``created_at`` into ``out_dir/updates``."""
    spark = statuses.sparkSession
    first_root = f"{out_dir}/first"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("status_id").agg(F.min_by(F.struct("created_at", "received_at"), "received_at").alias("new")).persist()
        write_sorted(_corrections(new, first_root, batch_id), first_root, batch_id)
        new.unpersist()
        write_batch_parquet(_recount(spark, first_root, batch_id, length, slide), f"{out_dir}/updates", batch_id)

    return start(statuses.select("status_id", "created_at", "received_at"), "corrected-window-counts", checkpoint, handle, trigger)


def read_corrected_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``window_start, window_end, statuses, late, complete_at``: each window as last corrected.

    ``late`` counts statuses first received after the window's end, ``complete_at``
    is when the last of its statuses came.
    """
    updates = spark.read.parquet(f"{out_dir}/updates")
    return latest_versions(updates, ["window_start", "window_end"], _COUNTS).where("statuses > 0")


def start_bounded_counts(
    statuses: DataFrame, out_dir: str, checkpoint: str, delay: str = "60 seconds", trigger: dict | None = None, echo: bool = True
) -> StreamingQuery:
    """Start counting deliveries per window of ``created_at``, dropping entries more than ``delay`` late.

    An entry is late by the newest posting time among the deliveries of earlier
    batches that were received before any of its own batch.
    """
    spark = statuses.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        span = batch.agg(F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"), F.max("created_at").alias("latest"))
        write_batch_parquet(span, f"{out_dir}/spans", batch_id)
        began = spark.read.parquet(batch_folder(f"{out_dir}/spans", batch_id)).first()["first_received"]
        spans = spark.read.schema(f"{_SPAN}, batch_id bigint").parquet(f"{out_dir}/spans")
        before = spans.where((F.col("batch_id") < batch_id) & (F.col("last_received") <= F.lit(began)))
        limit = before.agg((F.max("latest") - F.expr(f"INTERVAL {delay}")).alias("limit")).first()["limit"]
        too_late = F.coalesce(F.col("window.end") <= F.lit(limit), F.lit(False))
        entries = batch.groupBy(sliding_window("created_at").alias("window")).agg(F.count(F.lit(1)).alias("entries"))
        counts = flatten_window(entries.select("window", F.when(too_late, 0).otherwise(F.col("entries")).alias("counted"), F.when(too_late, F.col("entries")).otherwise(0).alias("dropped")))
        write_batch_parquet(counts, f"{out_dir}/counts", batch_id)
        if echo:
            dropped = spark.read.parquet(batch_folder(f"{out_dir}/counts", batch_id)).agg(F.sum("dropped")).first()[0]
            print(f"Dropped as too late in batch {batch_id}: {dropped or 0}")
        batch.unpersist()

    return start(statuses.select("created_at", "received_at"), "bounded-window-counts", checkpoint, handle, trigger)


def read_bounded_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``window_start, window_end, deliveries, counted, dropped`` of every window so far."""
    counts = spark.read.parquet(f"{out_dir}/counts").groupBy("window_start", "window_end")
    totals = counts.agg(F.sum("counted").alias("counted"), F.sum("dropped").alias("dropped"))
    return totals.select("window_start", "window_end", (F.col("counted") + F.col("dropped")).alias("deliveries"), "counted", "dropped")
