"""Shared streaming plumbing: triggers, idempotent batch output, replay runs.

Per-batch outputs are written to ``<root>/batch_id=<N>`` with overwrite. When a
query restarts from its checkpoint, Spark re-runs the last uncommitted batch
with the same id and the same input, so its folder is simply replaced: no
batch is lost and none is written twice. Readers take the whole root and get
``batch_id`` as a partition column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# A live stream runs one micro-batch every 10 seconds.
LIVE_TRIGGER = {"processingTime": "10 seconds"}
# A bounded replay processes everything present, in as many batches as the
# source's per-trigger limits give, then stops.
REPLAY_TRIGGER = {"availableNow": True}


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch_parquet(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def latest_versions(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Final value per key from update-mode output: the row of the latest batch.

    One aggregation keyed by ``keys``; each key has at most one row per batch.
    One ``max_by`` per value column keeps the aggregation buffer fixed-width for
    numeric values, so Spark uses hash aggregation rather than sorting.
    """
    latest = [F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values]
    return updates.groupBy(*keys).agg(*latest)


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint folder."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def dropped_rows(query: StreamingQuery, after_batch: int = -1) -> dict[int, int]:
    """Rows that the watermark made each recent batch after ``after_batch`` drop, as Spark reports them."""
    return {
        p["batchId"]: sum(state["numRowsDroppedByWatermark"] for state in p["stateOperators"])
        for p in query.recentProgress if p["batchId"] > after_batch
    }


def run_reporting(query: StreamingQuery, poll_seconds: float = 10.0) -> StreamingQuery:
    """Wait for a stream to end, and print the rows that each batch dropped as too late."""
    last, running = -1, True
    while running:
        running = not query.awaitTermination(poll_seconds)
        for batch, dropped in dropped_rows(query, last).items():
            last = batch
            if dropped:
                print(f"Dropped as too late in batch {batch}: {dropped}")
    return run_replay(query)


def run_replay(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded replay to finish; re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
    return query

