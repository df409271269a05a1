"""Layers computed straight from the tabular landing export, without writing.

These are the lazy plans behind the marts and diagnostics: each reads the
export's parquet tables from ``folder`` and returns a DataFrame that Spark
optimises end to end (filters and column pruning reach the scans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.layers import bronze_from_raw, silver_from_bronze
from strata.session import use_utc
from strata.sources.landing import clustered_by_transaction, raw_from_tables, raw_lines, read_table


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "landing_files")


def landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "landing_rows")


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of every CSV upload in the export."""
    return raw_from_tables(landing_files(spark, folder), landing_rows(spark, folder))


def raw_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with their ``file_id`` and ``line_no``."""
    return raw_lines(landing_files(spark, folder), landing_rows(spark, folder))


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of every CSV upload in the export."""
    return bronze_from_raw(raw(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of every CSV upload in the export; the rows are shuffled once."""
    return silver_from_bronze(bronze_from_raw(clustered_by_transaction(raw_with_lines(spark, folder))))
