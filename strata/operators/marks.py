"""High-water marks and batch selection over a batch-time column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import BATCH_COLUMN


def high_water_mark(df: DataFrame, col: str = BATCH_COLUMN) -> DataFrame:
    """One row, column ``mark``: the largest value of ``col``, NULL when empty."""
    return df.agg(F.max(col).alias("mark"))


def latest_batch(df: DataFrame, col: str = BATCH_COLUMN) -> DataFrame:
    """Rows whose ``col`` equals its table-wide maximum; none when the table is empty.

    Written as an uncorrelated scalar subquery, which Spark runs first and then
    pushes into the scan as a filter (a partition filter on tables partitioned by
    ``col``).
    """
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def oldest_pending(df: DataFrame, col: str) -> DataFrame:
    """Rows sharing the smallest value of ``col``: the next batch to process."""
    first = df.agg(F.min(col).alias("__first"))
    return df.join(first, F.col(col) == F.col("__first"), "left_semi")
