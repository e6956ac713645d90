"""Attaching single-row aggregates.

Global figures (counts, means, deviations, fences) are one-row aggregates.
They reach every row of a table through a broadcast of that single row;
combining several such rows side by side gives one row again.  Nothing here
pairs the rows of two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (a global aggregate, exactly one row) to every row of ``df``."""
    return df.crossJoin(F.broadcast(one_row))
