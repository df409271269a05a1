"""Runnable streaming jobs over a folder holding the landing export.

Each job loads raw from the export in arrival order, runs its stream with a
run-until-caught-up trigger under a checkpoint in a fresh warehouse, and
returns the stream's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import build
from strata.plans import runs as P
from strata.plans.jobs import rules
from strata.plans.layers_sql import with_layers
from strata.schemas import TXN_COLUMNS, TXN_SCHEMA
from strata.session import use_utc, work_dir
from strata.sinks.snapshots import read_snapshot
from strata.sinks.tables import Warehouse, read_layer, read_or_empty
from strata.sinks.versions import read_table
from strata.streaming import layers as S


def _ingested(spark: SparkSession, folder: str, name: str) -> Warehouse:
    use_utc(spark)
    wh = Warehouse(work_dir(spark, name))
    P.ensure_layers(spark, wh)
    P.ingest_tables(spark, build.landing_files(spark, folder), build.landing_rows(spark, folder), wh)
    return wh


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_bronze_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze and silver built by the ledger-driven stream; returns silver."""
    wh = _ingested(spark, folder, "stream_bronze_silver")
    _run(S.start_bronze_silver(spark, wh, wh.path("_checkpoints", "bronze_silver")))
    return read_layer(spark, wh, "silver").select(*TXN_COLUMNS)


def _with_silver(spark: SparkSession, folder: str, name: str) -> Warehouse:
    wh = _ingested(spark, folder, name)
    _run(S.start_bronze_silver(spark, wh, wh.path("_checkpoints", "bronze_silver")))
    return wh


def stream_region_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Region risk averages kept complete while silver batches stream in."""
    wh = _with_silver(spark, folder, "stream_region_risk")
    _run(S.start_region_risk(spark, wh, wh.path("_checkpoints", "region_risk")))
    return read_snapshot(spark, wh.gold("region_risk_average_live"), "region string, average_risk_score double")


def stream_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch audit rows appended as silver finishes each batch."""
    wh = _with_silver(spark, folder, "stream_quality_audit")
    _run(S.start_quality_audit(spark, wh, rules(spark, folder), wh.path("_checkpoints", "audit")))
    report = read_or_empty(spark, wh.path("quality", "batch_report"), S.BATCH_REPORT_SCHEMA)
    return report.select(
        "batch_ts", "table_name", "column_name", "rule", "total_rows", "error_rows", "error_pct", "compliance_pct", "status"
    )


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event-time volume over streamed silver batches; rows over 31 days late are counted apart too."""
    wh = _with_silver(spark, folder, "stream_hourly_volume")
    _run(S.start_hourly_volume(spark, wh, wh.path("_checkpoints", "hourly")))
    return S.hourly_volume(spark, wh)


def stream_dedup_across_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose transaction key no earlier batch holds."""
    wh = _with_silver(spark, folder, "stream_dedup")
    _run(S.start_dedup(spark, wh, wh.path("_checkpoints", "dedup")))
    return read_or_empty(spark, wh.path("silver", "transactions_unique"), TXN_SCHEMA).select(*TXN_COLUMNS)


def stream_blocklist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for payments to receivers that an earlier batch showed to be in phishing or scams."""
    wh = _with_silver(spark, folder, "stream_blocklist_alerts")
    _run(S.start_blocklist_alerts(spark, wh, wh.path("_checkpoints", "blocklist_alerts")))
    return read_table(spark, wh.path("gold", "blocklist_alerts"))


STREAM_BLOCKLIST_ALERTS_SQL = with_layers(
    """SELECT txn_ts, sender, receiver, amount, txn_type, batch_ts, blocked_since FROM silver
JOIN (SELECT receiver, min(batch_ts) AS blocked_since FROM silver WHERE txn_type IN ('phishing', 'scam') GROUP BY receiver) USING (receiver)
WHERE batch_ts > blocked_since"""
)
