"""Runnable jobs over a folder holding the landing export and the rule tables.

Each job takes ``(spark, folder)`` where ``folder`` holds ``landing_files``,
``landing_rows``, ``quality_rules`` and ``audit_history`` as parquet, writes its
tables into a fresh warehouse under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and returns its result read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import build
from strata.plans import runs as P
from strata.plans.quality import rules_from_table
from strata.session import use_utc, work_dir
from strata.sinks.tables import Warehouse, read_layer, read_or_empty
from strata.schemas import REPORT_SCHEMA
from strata.sources.landing import read_table

# The audit run time used when a job is not given one: a fixed instant, so that
# a job's output is reproducible.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def warehouse_for(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(work_dir(spark, name))


def rules(spark: SparkSession, folder: str):
    return rules_from_table(read_table(spark, folder, "quality_rules"))


def _landing(spark: SparkSession, folder: str):
    return build.landing_files(spark, folder), build.landing_rows(spark, folder)


def load_layers(
    spark: SparkSession, files: DataFrame, rows: DataFrame, warehouse: Warehouse, layers: Sequence[str] = ("bronze", "silver")
) -> None:
    """Every pending upload into raw and then into ``layers``."""
    use_utc(spark)
    P.ensure_layers(spark, warehouse)
    P.ingest_tables(spark, files, rows, warehouse)
    for layer in layers:
        P.build_layer(spark, warehouse, layer)


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw from the landing export, then bronze for every raw batch; returns bronze."""
    wh = warehouse_for(spark, "bronze_load")
    load_layers(spark, *_landing(spark, folder), wh, ["bronze"])
    return read_layer(spark, wh, "bronze")


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, bronze and silver for every upload of the export; returns silver."""
    return silver_load_into(spark, folder, warehouse_for(spark, "silver_load"))


def region_risk_average(spark: SparkSession, folder: str) -> DataFrame:
    """Gold 1 written as a table and read back."""
    from strata.plans import gold
    from strata.sinks.snapshots import read_snapshot, replace_snapshot

    use_utc(spark)
    wh = warehouse_for(spark, "region_risk_average")
    average = gold.region_risk_average(build.silver(spark, folder))
    replace_snapshot(average, wh.gold("region_risk_average"))
    return read_snapshot(spark, wh.gold("region_risk_average"), average.schema)


def top_receiving_addresses_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gold 2 written as a table and read back."""
    from strata.plans import gold
    from strata.sinks.snapshots import read_snapshot, replace_snapshot

    use_utc(spark)
    wh = warehouse_for(spark, "top_receiving_addresses_sales")
    path = wh.gold("top_receiving_addresses_sales")
    top = gold.top_receiving_addresses_sales(build.silver(spark, folder))
    replace_snapshot(top, path)
    return read_snapshot(spark, path, top.schema)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Both gold tables from one silver snapshot; returns their row counts."""
    use_utc(spark)
    wh = warehouse_for(spark, "gold_refresh")
    silver = silver_load_into(spark, folder, wh)
    return P.gold_refresh(spark, silver, wh)


def silver_load_into(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    load_layers(spark, *_landing(spark, folder), wh)
    return read_layer(spark, wh, "silver")


def quality_audit(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Audit bronze and silver of every upload, save the report; returns the report.

    The gate's verdict is part of the returned rows (status per rule); this job
    does not raise on it.
    """
    use_utc(spark)
    wh = warehouse_for(spark, "quality_audit")
    silver_load_into(spark, folder, wh)
    P.audit_and_save(spark, P.audited_tables(spark, wh), rules(spark, folder), run_ts, wh.audit_history, False)
    return read_or_empty(spark, wh.audit_history, REPORT_SCHEMA).where(F.col("run_ts") == F.lit(run_ts))


def incremental_run(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One scheduled run from empty layers; returns its report with ``critical``."""
    use_utc(spark)
    wh = warehouse_for(spark, "incremental_run")
    files, rows = _landing(spark, folder)
    result = P.incremental_run(
        spark, wh, lambda: P.ingest_tables(spark, files, rows, wh), rules(spark, folder), run_ts, False
    )
    return result.report


def full_rebuild(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild every layer from the export; returns the rebuilt silver table."""
    use_utc(spark)
    wh = warehouse_for(spark, "full_rebuild")
    files, rows = _landing(spark, folder)
    P.full_rebuild(spark, files, rows, wh, rules(spark, folder), run_ts)
    return read_layer(spark, wh, "silver")


def batch_gate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of the export: whether the gate would block it, and which critical rules failed."""
    from strata.plans.quality import batch_audit, batch_gate
    from strata.schemas import BRONZE_TABLE, SILVER_TABLE

    use_utc(spark)
    tables = {BRONZE_TABLE: build.bronze(spark, folder), SILVER_TABLE: build.silver(spark, folder)}
    return batch_gate(batch_audit(tables, rules(spark, folder)))
