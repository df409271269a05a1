"""The tables of one deployment under a warehouse root.

Layer tables keep their schema and are changed by versions (see
``strata.sinks.versions``): writing a batch again replaces exactly that batch, and
a retried write never duplicates rows. Gold tables are snapshots replaced in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.schemas import RAW_SCHEMA, REPORT_SCHEMA, TXN_SCHEMA
from strata.sinks import versions


@dataclass(frozen=True)
class Warehouse:
    """Locations of every table of one deployment, one folder per namespace."""

    root: str

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    @property
    def raw(self) -> str:
        return self.path("raw", "transactions")

    @property
    def bronze(self) -> str:
        return self.path("bronze", "transactions")

    @property
    def silver(self) -> str:
        return self.path("silver", "transactions")

    @property
    def quarantine(self) -> str:
        return self.path("silver", "quarantine")

    @property
    def silver_current(self) -> str:
        return self.path("silver", "transactions_current")

    @property
    def ledger(self) -> str:
        return self.path("meta", "batch_ledger")

    @property
    def audit_history(self) -> str:
        return self.path("quality", "data_quality_report")

    def gold(self, table: str) -> str:
        return self.path("gold", table)


LAYER_SCHEMAS = {"raw": RAW_SCHEMA, "bronze": TXN_SCHEMA, "silver": TXN_SCHEMA}


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists (it may hold no rows)."""
    fs, place = versions.file_system(spark, path)
    return fs.exists(place)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty, with ``schema``, when absent.

    A table that is there but can't be read is an error, never an empty table.
    Plain Parquet folders, which keep no schema of their own, are read with ``schema``.
    """
    if versions.current(spark, path):
        return versions.read_table(spark, path)
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batches(df: DataFrame, path: str, batches: Iterable[dt.datetime] = (), gathered: bool = False) -> None:
    """Write ``df`` into the table at ``path``, replacing the batches it contains and all of ``batches``.

    The table is made on first use, with the columns of ``df``. ``gathered``: see :func:`versions.stage`.
    """
    versions.stage(df, path, gathered=gathered).add(versions.as_micros(b) for b in batches)


def append(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, which has no batches; it is made on first use."""
    versions.stage(df, path, by_batch=False).add()


def read_layer(spark: SparkSession, warehouse: Warehouse, layer: str) -> DataFrame:
    return read_or_empty(spark, getattr(warehouse, layer), LAYER_SCHEMAS[layer])


def read_report(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_or_empty(spark, warehouse.audit_history, REPORT_SCHEMA)
