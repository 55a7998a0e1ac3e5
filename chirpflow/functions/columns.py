"""Small helpers shared by the Column functions."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_column(c: ColumnOrName) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c
