"""Drop redelivered statuses from a status stream, keeping each first delivery.

A micro-batch keeps the earliest delivery it has of each status, and writes it
unless the statuses written before hold one as early. However late a copy comes,
it is thus dropped, and an earlier delivery that comes later replaces the one
written. Status ids grow with time and every file is sorted by them, so the look
back reads only files of about the batch's own time, and no state is kept in
memory however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.sources.tables import STATUSES_SCHEMA
from chirpflow.streaming.core import start, write_batch_parquet

STATUS_COLUMNS = [f.name for f in STATUSES_SCHEMA.fields]


def earliest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each status's row with the smallest ``received_at``; of copies any one."""
    return rows.groupBy("status_id").agg(F.min_by(F.struct(*columns), "received_at").alias("first")).select("first.*")


def written_near(spark: SparkSession, root: str, schema: str, batch_id: int, new: DataFrame) -> DataFrame:
    """What batches before ``batch_id`` wrote to ``root`` about statuses within the range of ids of ``new``."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    least, most = new.agg(F.min("status_id"), F.max("status_id")).first()
    written = spark.read.schema(f"{schema}, batch_id bigint").parquet(root)
    return written.where((F.col("batch_id") < batch_id) & F.col("status_id").between(least, most)).drop("batch_id")


def write_sorted(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch's rows sorted by status, so that later batches can skip files."""
    write_batch_parquet(rows.repartitionByRange("status_id").sortWithinPartitions("status_id"), root, batch_id)


def start_dedupe(statuses: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start deduplicating a status stream into ``out_dir/first``; ``read_first`` reads the result."""
    spark, root = statuses.sparkSession, f"{out_dir}/first"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = earliest(batch, STATUS_COLUMNS).persist()
        before = written_near(spark, root, "status_id bigint, received_at timestamp", batch_id, new)
        before = before.groupBy("status_id").agg(F.min("received_at").alias("before"))
        known = new.join(before, "status_id", "left")
        write_sorted(known.where(F.col("before").isNull() | (F.col("received_at") < F.col("before"))).select(*STATUS_COLUMNS), root, batch_id)
        new.unpersist()

    return start(statuses, "status-dedupe", checkpoint, handle, trigger)


def read_first(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per status: its first delivery so far."""
    return earliest(spark.read.schema(STATUSES_SCHEMA).parquet(f"{out_dir}/first"), STATUS_COLUMNS)
