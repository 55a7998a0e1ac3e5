"""Row numbers within groups without gathering a group into one task.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task.
For a group that may hold a large share of all rows -- the busiest window of a
burst, or a global ranking -- that task becomes the job's tail. ``rank_rows``
computes the same row numbers in a distributed way:

1. A global ``orderBy(group, order...)`` range-partitions the rows into
   balanced, internally sorted partitions (Spark samples the keys), so a large
   group spans several partitions.
2. ``monotonically_increasing_id`` numbers the rows; the id holds the partition
   index in its upper bits and grows with the sort order. The numbered rows are
   checkpointed to the shared checkpoint folder, so both uses below read the
   same ids even if tasks are retried.
3. A small table of (partition, group) -> first id and row count gives each
   group's offset in every partition (rows of the group in earlier partitions).
4. ``rank = id - first id in partition + offset + 1``.

Only the small offset table (one row per partition and group present in it) is
joined back, so no step needs a whole group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.session import shared_dir

_ID, _PART, _FIRST, _N, _BEFORE = "_row_id", "_row_part", "_row_first", "_row_n", "_row_before"


def rank_rows(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col``: 1-based row number within ``groups`` by ``order``.

    ``order`` must make rows unique within a group for the numbering to be
    deterministic (as ``row_number`` also requires).
    """
    shared_dir(df.sparkSession)  # make sure a checkpoint folder is set
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in groups], *order)
    numbered = ordered.withColumn(_ID, F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn(_PART, F.shiftrightunsigned(F.col(_ID), 33))

    stats = numbered.groupBy(_PART, *groups).agg(F.min(_ID).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))

    cond = [numbered[_PART] == offsets[_PART]] + [numbered[g].eqNullSafe(offsets[g]) for g in groups]
    joined = numbered.join(offsets, cond).select(numbered["*"], offsets[_FIRST], offsets[_BEFORE])
    rank = (F.col(_ID) - F.col(_FIRST) + F.col(_BEFORE) + 1).cast("int")
    return joined.withColumn(rank_col, rank).drop(_ID, _PART, _FIRST, _BEFORE)
