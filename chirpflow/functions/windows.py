"""Sliding time windows.

Windows are ``length`` long and start every ``slide`` at whole multiples of
``slide`` since the epoch, so with the defaults (20 s every 10 s) every record
lies in exactly two windows ``[start, start + 20 s)``. ``F.window`` does the
assignment on batch and streaming DataFrames alike; the helpers below only
flatten its struct into the two timestamp columns the reports carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.columns import ColumnOrName, as_column

WINDOW_LENGTH = "20 seconds"
WINDOW_SLIDE = "10 seconds"


def sliding_window(ts: ColumnOrName, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> Column:
    """The ``window`` struct for a timestamp column (one row per window on grouping)."""
    return F.window(as_column(ts), length, slide)


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a ``window`` struct column by ``window_start`` and ``window_end``."""
    others = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *others,
    )
