"""Seeded, partitioning-independent train/test assignment.

A row trains when ``bucket < train_percent`` where ``bucket`` is the first
8 hex digits of ``md5(seed || ':' || id)`` read as an unsigned integer, mod 100.
The rule depends on the id alone, so repeated ids share a part and the result
does not change with row order, partition count or retries -- unlike
``DataFrame.randomSplit``, whose output depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions.columns import ColumnOrName, as_column

SPLIT_SEED = 100
TRAIN_PERCENT = 85


def split_fold(id_col: ColumnOrName, folds: int, seed: int = SPLIT_SEED) -> Column:
    """Fold 0..folds-1 of an id under the md5 rule."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(id_col).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % folds).cast("int")


def split_bucket(id_col: ColumnOrName, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..99 of an id under the md5 rule."""
    return split_fold(id_col, 100, seed)


def split_name(id_col: ColumnOrName, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' for an id."""
    return F.when(split_bucket(id_col, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))
