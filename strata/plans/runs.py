"""Incremental runs: landing -> raw -> bronze -> silver -> audit, and rebuilds.

Each layer takes every upstream batch newer than its own high-water mark, so a
run that stopped between layers is caught up by the next one. Marks come from
the batch ledger (see ``strata.sinks.ledger``), and a write replaces the batches
it is for, so a rerun or a retried write changes nothing.
Only marks, pending batch times and the audit report reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import clean_lower
from strata.plans import gold
from strata.plans.layers import bronze_from_raw, gather_batches, silver_from_bronze
from strata.plans.quality import Rule, audit, blocked, gate, report_only
from strata.schemas import BATCH_COLUMN, BRONZE_TABLE, RAW_SCHEMA, REPORT_SCHEMA, SILVER_TABLE, TXN_SCHEMA
from strata.session import use_utc
from strata.sinks import ledger
from strata.sinks.snapshots import latest_version, read_snapshot, replace_snapshot
from strata.sinks.tables import (
    LAYER_SCHEMAS,
    Warehouse,
    append,
    read_layer,
    table_exists,
    write_batches,
)
from strata.sinks.versions import create_table, current, read_table, stage, widen_table
from strata.sources.landing import csv_uploads, lie_together, raw_from_tables
from strata.sources.objects import list_csv_objects, read_csv_uploads

logger = logging.getLogger(__name__)

UPSTREAM = {"bronze": "raw", "silver": "bronze"}


def layer_rows(layer: str, source: DataFrame) -> DataFrame:
    """Rows of 'bronze' or 'silver' from the layer before it, with the columns that a deployment added."""
    if layer == "silver":
        return silver_from_bronze(source)
    return bronze_from_raw(source, keep=tuple(c for c in source.columns if c not in RAW_SCHEMA.names))


def add_columns(spark: SparkSession, warehouse: Warehouse, names: Sequence[str]) -> None:
    """Take in text columns that the uploads have gained; NULL in the batches loaded so far, which stay as they are.

    ``names`` are header names, trimmed, in lower case and with '_' for spaces.
    """
    for layer in LAYER_SCHEMAS:
        widen_table(spark, getattr(warehouse, layer), [T.StructField(n, T.StringType()) for n in names])


def ensure_layers(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create the namespaces and empty typed tables when absent."""
    create_table(spark, warehouse.raw, RAW_SCHEMA)
    create_table(spark, warehouse.bronze, TXN_SCHEMA)
    create_table(spark, warehouse.silver, TXN_SCHEMA)
    create_table(spark, warehouse.audit_history, REPORT_SCHEMA)


# ---------------------------------------------------------------- raw ingest


def ingest_csv(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, max_batches: int | None = None
) -> list[dt.datetime]:
    """Append the landing folder's pending CSV objects to raw; returns the batches loaded.

    Pending means modified strictly after raw's mark (all objects on a first
    run); objects with equal modified times form one batch. By default every
    pending batch is loaded in one job; ``max_batches=1`` loads the oldest only.
    """
    use_utc(spark)
    mark = ledger.mark(spark, warehouse, "raw")
    manifest = list_csv_objects(spark, landing_dir)
    if mark is not None:
        manifest = manifest.where(F.col("modified_ts") > F.lit(mark))
    times = ledger.times(manifest, "modified_ts")[:max_batches]
    if not times:
        return []
    chosen = manifest.where(F.col("modified_ts") <= F.lit(times[-1]))
    columns = [c for c in read_layer(spark, warehouse, "raw").columns if c != BATCH_COLUMN]
    write_batches(read_csv_uploads(spark, landing_dir, chosen, columns), warehouse.raw, times)
    ledger.record(spark, warehouse, "raw", times)
    return times


def ingest_tables(
    spark: SparkSession,
    files: DataFrame,
    rows: DataFrame,
    warehouse: Warehouse,
    max_batches: int | None = None,
) -> list[dt.datetime]:
    """Append the tabular landing export's pending CSV uploads to raw.

    The same rules as ``ingest_csv``: uploads strictly newer than raw's mark,
    equal modified times as one batch, header-only uploads recorded as batches.
    """
    use_utc(spark)
    mark = ledger.mark(spark, warehouse, "raw")
    pending = csv_uploads(files)
    if mark is not None:
        pending = pending.where(F.col("modified_ts") > F.lit(mark))
    times = ledger.times(pending, "modified_ts")[:max_batches]
    if not times:
        return []
    chosen = pending.where(F.col("modified_ts") <= F.lit(times[-1]))
    write_batches(raw_from_tables(chosen, rows), warehouse.raw, times, lie_together(rows))
    ledger.record(spark, warehouse, "raw", times)
    return times


# ---------------------------------------------------------------- bronze, silver


def pending_batches(spark: SparkSession, warehouse: Warehouse, layer: str) -> list[dt.datetime]:
    """Upstream batches finished after the layer's own mark, oldest first."""
    own = ledger.mark(spark, warehouse, layer)
    upstream = ledger.finished_batches(spark, warehouse, UPSTREAM[layer])
    if own is not None:
        upstream = upstream.where(F.col("batch_ts") > F.lit(own))
    return ledger.times(upstream)


def build_layer(spark: SparkSession, warehouse: Warehouse, layer: str) -> list[dt.datetime]:
    """Build ``layer`` ('bronze' or 'silver') for every pending upstream batch.

    Reads only the pending batches (a partition filter on ``batch_ts``) and
    replaces exactly those batches in the layer. Returns the batches built.
    """
    use_utc(spark)
    batches = pending_batches(spark, warehouse, layer)
    if not batches:
        return []
    source = read_layer(spark, warehouse, UPSTREAM[layer]).where(
        F.col(BATCH_COLUMN).between(F.lit(batches[0]), F.lit(batches[-1]))
    )
    if layer == "silver":
        source = gather_batches(source, current(spark, warehouse.bronze).batches)
    write_batches(layer_rows(layer, source), getattr(warehouse, layer), batches, gathered=True)
    ledger.record(spark, warehouse, layer, batches)
    return batches


def freshness(spark: SparkSession, warehouse: Warehouse) -> tuple[dt.datetime | None, dt.datetime | None, bool]:
    """(raw mark, bronze mark, has_new_data): downstream must run when raw is newer."""
    source = ledger.mark(spark, warehouse, "raw")
    target = ledger.mark(spark, warehouse, "bronze")
    if source is None:
        return source, target, False
    return source, target, target is None or source > target


# ---------------------------------------------------------------- audit


def audited_tables(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame | None]:
    """Bronze and silver by table name; None for one that does not exist."""
    paths = {"bronze": warehouse.bronze, "silver": warehouse.silver}
    found = {layer: read_layer(spark, warehouse, layer) if table_exists(spark, p) else None for layer, p in paths.items()}
    return {BRONZE_TABLE: found["bronze"], SILVER_TABLE: found["silver"]}


def audit_and_save(
    spark: SparkSession,
    tables: dict[str, DataFrame | None],
    rules: Sequence[Rule],
    run_ts: dt.datetime,
    history_path: str,
    raise_on_block: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Audit, append the report to the history, then gate.

    Returns the report with each rule's ``critical`` flag, and the tables that
    could not be audited. Each table is audited by itself: one that is missing or
    fails, as under a rule for an unknown column, leaves the others' rows as they
    are. The report has one row per rule, so it is small; it is materialised once
    so that the saved rows and the returned rows are the same rows.
    """
    report, _ = audit(spark, {}, [], run_ts, with_critical=True)
    rows, failed = [], []
    for name in dict.fromkeys(r.table_name for r in rules):
        try:
            part, missing = audit(spark, tables, [r for r in rules if r.table_name == name], run_ts, with_critical=True)
            rows += part.collect()
            failed += missing
        except PySparkException as error:
            logger.warning("could not audit %s: %s", name, error)
            failed.append(name)
    report = spark.createDataFrame(rows, report.schema)
    if rows:
        append(report_only(report), history_path)
    if raise_on_block:
        gate(report, failed)
    return report, failed


@dataclass
class RunResult:
    raw_batches: list
    bronze_batches: list
    silver_batches: list
    report: DataFrame
    blocked: bool


def incremental_run(
    spark: SparkSession,
    warehouse: Warehouse,
    ingest: Callable[[], list],
    rules: Sequence[Rule],
    run_ts: dt.datetime,
    raise_on_block: bool = True,
) -> RunResult:
    """One scheduled run: ingest, bronze, silver, audit, save the report, gate.

    ``ingest`` appends new uploads to raw (``ingest_csv`` or ``ingest_tables``
    bound to their sources). Bronze and silver are skipped when nothing upstream
    is newer than them. With ``raise_on_block`` false the verdict is returned as
    data instead of raised.
    """
    use_utc(spark)
    ensure_layers(spark, warehouse)
    raw_batches = ingest()
    bronze_batches = build_layer(spark, warehouse, "bronze")
    silver_batches = build_layer(spark, warehouse, "silver")
    tables = audited_tables(spark, warehouse)
    report, failed = audit_and_save(spark, tables, rules, run_ts, warehouse.audit_history, raise_on_block)
    return RunResult(raw_batches, bronze_batches, silver_batches, report, blocked(report, failed))


# ---------------------------------------------------------------- gold and rebuilds


GOLD = {"region_risk_average": gold.region_risk_average, "top_receiving_addresses_sales": gold.top_receiving_addresses_sales}


def set_up(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create every table that is missing, gold included, empty and with its types; others stay as they are."""
    ensure_layers(spark, warehouse)
    empty = read_layer(spark, warehouse, "silver").limit(0)
    for name, table in GOLD.items():
        if latest_version(spark, warehouse.gold(name)) is None:
            replace_snapshot(table(empty), warehouse.gold(name))


def gold_refresh(spark: SparkSession, silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace both gold tables from one silver snapshot; returns ``table_name, row_count``.

    The snapshot is the silver table as read once here; both marts plan from
    that same read. Independent of the audit verdict.
    """
    use_utc(spark)
    tables = {name: table(silver) for name, table in GOLD.items()}
    for name, table in tables.items():
        replace_snapshot(table, warehouse.gold(name))
    written = [(name, read_snapshot(spark, warehouse.gold(name), table.schema).count()) for name, table in tables.items()]
    return spark.createDataFrame(written, "table_name string, row_count long")


def purged_senders(warehouse: Warehouse) -> str:
    return warehouse.path("meta", "purged_senders")


def unpurged(spark: SparkSession, warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """``raw`` without the rows that a purge took out; later rows of the same senders stay."""
    if not table_exists(spark, purged_senders(warehouse)):
        return raw
    gone = read_table(spark, purged_senders(warehouse)).groupBy("sender").agg(F.max("purged_upto").alias("purged_upto"))
    out = (clean_lower("sending_address") == gone["sender"]) & (F.col(BATCH_COLUMN) <= gone["purged_upto"])
    return raw.join(gone, out, "left_anti")


def full_rebuild(
    spark: SparkSession,
    files: DataFrame,
    rows: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule],
    run_ts: dt.datetime,
) -> DataFrame:
    """Rebuild raw, bronze, silver and gold from the whole landing export.

    Each layer is built from the one just written, and all three replace what was
    there once the last is complete; a failure before that changes nothing. Then
    the ledger, gold and the quality report follow; the report's verdict is saved,
    not raised. Returns the silver table.
    """
    use_utc(spark)
    ensure_layers(spark, warehouse)
    raw = stage(unpurged(spark, warehouse, raw_from_tables(files, rows)), warehouse.raw, gathered=lie_together(rows))
    bronze = stage(bronze_from_raw(raw.rows()), warehouse.bronze, gathered=True)
    silver = stage(silver_from_bronze(gather_batches(bronze.rows(), bronze.part.batches)), warehouse.silver, gathered=True)
    for layer in (raw, bronze, silver):
        layer.replace_all()
    known = {layer: set(ledger.times(ledger.finished_batches(spark, warehouse, layer))) for layer in ("raw", "bronze", "silver")}
    times = ledger.times(csv_uploads(files), "modified_ts")
    for layer, done in known.items():
        ledger.record(spark, warehouse, layer, [t for t in times if t not in done])
    gold_refresh(spark, silver.rows(), warehouse)
    audit_and_save(spark, audited_tables(spark, warehouse), rules, run_ts, warehouse.audit_history, False)
    return silver.rows()
