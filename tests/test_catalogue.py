"""Upload catalogue and audit-history queries against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import audit_history as A
from strata.plans import uploads as U
from tests.conftest import ODD, SF, compare

CASES = [
    ("landing_manifest", U.landing_manifest_job, U.LANDING_MANIFEST_SQL),
    ("file_modified_time", U.file_modified_time_job, U.FILE_MODIFIED_TIME_SQL),
    ("pending_files", U.pending_files_job, U.PENDING_FILES_SQL),
    ("next_batch", U.next_batch_job, U.NEXT_BATCH_SQL),
    ("upload_inventory", U.upload_inventory_job, U.UPLOAD_INVENTORY_SQL),
    ("upload_batches", U.upload_batches_job, U.UPLOAD_BATCHES_SQL),
    ("overwritten_paths", U.overwritten_paths_job, U.OVERWRITTEN_PATHS_SQL),
    ("schema_drift_report", U.schema_drift_report_job, U.SCHEMA_DRIFT_REPORT_SQL),
    ("normalize_column_names", U.normalize_column_names_job, U.NORMALIZE_COLUMN_NAMES_SQL),
    ("high_water_mark", U.high_water_mark_job, U.HIGH_WATER_MARK_SQL),
    ("freshness_gate", U.freshness_gate_job, U.FRESHNESS_GATE_SQL),
    ("audit_history_dedup", A.audit_history_dedup_job, A.AUDIT_HISTORY_DEDUP_SQL),
    ("quality_trend", A.quality_trend_job, A.QUALITY_TREND_SQL),
    ("latest_rule_status", A.latest_rule_status_job, A.LATEST_RULE_STATUS_SQL),
    ("failing_rule_streaks", A.failing_rule_streaks_job, A.FAILING_RULE_STREAKS_SQL),
    ("gate_history", A.gate_history_job, A.GATE_HISTORY_SQL),
    ("audit_status_recheck", A.audit_status_recheck_job, A.AUDIT_STATUS_RECHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, name, job, sql):
    compare(job(spark, SF), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_tables(spark, name, job, sql):
    compare(job(spark, ODD), sql, ODD)


def test_file_modified_time_fails_on_missing_path(spark):
    with pytest.raises(U.MissingObjects, match="nowhere.csv"):
        U.file_modified_time_job(spark, SF, ["landing/nowhere.csv"])


def test_streaks_on_small_history(spark):
    import datetime as dt

    base = dt.datetime(2025, 1, 1)
    # Made-up audit history for the test: one rule, eight runs 37 minutes apart.
    statuses = ["FAIL", "FAIL", "PASS", "FAIL", "FAIL", "FAIL", "PASS", "FAIL"]
    rows = [
        (base + dt.timedelta(minutes=37 * i), i, "t", "x", "c", "r", 10, 1, 10.0, 90.0, s, None)
        for i, s in enumerate(statuses)
    ]
    schema = (
        "run_ts timestamp, run_id long, tenant string, table_name string, column_name string, rule string, "
        "total_rows long, error_rows long, error_pct double, compliance_pct double, status string, description string"
    )
    out = A.failing_rule_streaks(spark.createDataFrame(rows, schema)).collect()
    assert [(r["longest_fail_streak"], r["current_fail_streak"]) for r in out] == [(3, 1)]
    allfail = [(base + dt.timedelta(hours=i), i, "t", "x", "c", "r", 10, 5, 50.0, 50.0, "FAIL", None) for i in range(5)]
    out = A.failing_rule_streaks(spark.createDataFrame(allfail, schema)).collect()
    assert [(r["longest_fail_streak"], r["current_fail_streak"]) for r in out] == [(5, 5)]
