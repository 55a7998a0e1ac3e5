"""Session settings and the shared work folder.

Jobs that write intermediate or output data (saved models, prepared corpora,
stream sinks and checkpoints) put it under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, so every executor and a restarted driver see
the same files. Only a local session without that setting gets a private
folder; a cluster session without it is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "chirpflow", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    UTC session time; adaptive execution, which coalesces small shuffle
    partitions and splits skewed join partitions at run time; RocksDB for
    streaming state, so windows with many distinct words keep their state off
    the JVM heap; cleanup of unreferenced checkpointed data; no web UI. On a large cluster also size
    ``spark.sql.shuffle.partitions`` to about input size / 200 MB and let
    adaptive execution coalesce it down.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        # Remove checkpointed intermediate data once it is no longer referenced,
        # so long-running streams that rank every micro-batch do not accumulate it.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a private temporary folder. On a cluster
    such a folder would be invisible to other machines, so there the setting is
    required.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not context.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's folder.
        if configured:
            context.setCheckpointDir(configured)
        elif re.fullmatch(r"local(\[.*\])?", context.master):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="chirpflow-"))
        else:
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that every machine of the cluster can reach")
    return (configured or context.getCheckpointDir()).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/chirpflow/{name}-{uuid.uuid4().hex[:12]}"
