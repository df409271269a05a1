"""The batch ledger: one row per batch a layer has finished writing.

Parquet folders have no atomic commit across partitions, so a layer's
high-water mark is taken from this ledger, appended only after the batch's
data write succeeded. A crash between the two leaves the batch unrecorded and
the next run rewrites it (dynamic overwrite makes that safe). The ledger also
records batches that produced no rows, such as header-only uploads, so they do
not block the queue. Assumes one writer per warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sinks.tables import Warehouse, read_or_empty
from strata.sinks.versions import as_time

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("batch_ts", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType(), False),
    ]
)


def read_ledger(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_or_empty(spark, warehouse.ledger, LEDGER_SCHEMA)


def finished_batches(spark: SparkSession, warehouse: Warehouse, layer: str) -> DataFrame:
    """Distinct batch times the layer has finished."""
    return read_ledger(spark, warehouse).where(F.col("layer") == layer).select("batch_ts").distinct()


def times(df: DataFrame, col: str = "batch_ts") -> list[dt.datetime]:
    """The distinct times in ``col``, oldest first and in UTC, whatever the driver's own zone."""
    return [as_time(r[0]) for r in df.select(F.unix_micros(col).alias("t")).distinct().orderBy("t").collect()]


def mark(spark: SparkSession, warehouse: Warehouse, layer: str) -> dt.datetime | None:
    """The layer's high-water mark: its newest finished batch, None when it has none."""
    newest = read_ledger(spark, warehouse).where(F.col("layer") == layer).agg(F.max(F.unix_micros("batch_ts"))).first()[0]
    return None if newest is None else as_time(newest)


def record(
    spark: SparkSession, warehouse: Warehouse, layer: str, batches: Sequence[dt.datetime]
) -> None:
    """Record ``batches`` as finished for ``layer``."""
    if not batches:
        return
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(layer, b, now) for b in batches]
    # A plain folder of files, as streams follow it file by file.
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(warehouse.ledger)
