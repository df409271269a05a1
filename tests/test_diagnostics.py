"""Ingest diagnostics against the DuckDB reference SQL, plus their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import build, diagnostics as D
from tests.conftest import ODD, SF, compare

CASES = [
    ("stage_row_counts", D.stage_row_counts_job, D.STAGE_ROW_COUNTS_SQL),
    ("quarantine_rejects", lambda s, f: D.quarantine_rejects(build.bronze(s, f)), D.QUARANTINE_REJECTS_SQL),
    ("null_token_census", D.null_token_census_job, D.NULL_TOKEN_CENSUS_SQL),
    ("cast_failure_profile", D.cast_failure_profile_job, D.CAST_FAILURE_PROFILE_SQL),
    ("duplicate_key_conflicts", D.duplicate_key_conflicts_job, D.DUPLICATE_KEY_CONFLICTS_SQL),
    ("case_collision_addresses", D.case_collision_addresses_job, D.CASE_COLLISION_ADDRESSES_SQL),
    ("region_value_profile", D.region_value_profile_job, D.REGION_VALUE_PROFILE_SQL),
    ("dedup_first_seen", D.dedup_first_seen_job, D.DEDUP_FIRST_SEEN_SQL),
    ("latest_batch", D.latest_batch_job, D.LATEST_BATCH_SQL),
    ("quarantine_summary", D.quarantine_summary_job, D.QUARANTINE_SUMMARY_SQL),
    ("quarantine_trend", D.quarantine_trend_job, D.QUARANTINE_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, name, job, sql):
    compare(job(spark, SF), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_tables(spark, name, job, sql):
    compare(job(spark, ODD), sql, ODD)


def test_quarantine_plus_silver_is_bronze(spark):
    bronze = build.bronze(spark, SF).groupBy("batch_ts").count().withColumnRenamed("count", "b")
    silver = build.silver(spark, SF).groupBy("batch_ts").count().withColumnRenamed("count", "s")
    q = D.quarantine_rejects(build.bronze(spark, SF)).groupBy("batch_ts").count().withColumnRenamed("count", "q")
    j = bronze.join(silver, "batch_ts", "left").join(q, "batch_ts", "left").fillna(0)
    assert j.where(F.col("b") != F.col("s") + F.col("q")).count() == 0


def test_quarantine_job_writes_partitioned_table(spark):
    df = D.quarantine_rejects_job(spark, SF)
    assert df.count() == D.quarantine_rejects(build.bronze(spark, SF)).count()


def test_coerce_timestamp_cases(spark):
    from strata.functions.times import coerce_timestamp

    cases = [
        ("1700000000", dt.datetime(2023, 11, 14, 22, 13, 20)),
        ("1700000000123456789", dt.datetime(2023, 11, 14, 22, 13, 20, 123456)),
        ("1700000000000", dt.datetime(1970, 1, 1, 0, 28, 20)),
        ("2024-01-01T03:00:00+03:00", dt.datetime(2024, 1, 1, 0, 0)),
        (" 1736000000.0 ", dt.datetime(2025, 1, 4, 14, 13, 20)),
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("none", None),
        ("garbage", None),
        ("99999999999", dt.datetime(5138, 11, 16, 9, 46, 39)),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(coerce_timestamp(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_coerce_timestamp_job_one_row_per_line(spark):
    df = D.coerce_timestamp_job(spark, SF)
    n = build.landing_rows(spark, SF).select("file_id", "line_no").distinct().count()
    assert df.count() == n


def test_batch_gate_history_matches_per_batch_audits(spark):
    from strata.plans import jobs
    from strata.plans.quality import audit, blocked, rules_from_table
    from strata.sources.landing import read_table

    rules = rules_from_table(read_table(spark, SF, "quality_rules"))
    bronze, silver = build.bronze(spark, SF).cache(), build.silver(spark, SF).cache()
    got = {r["batch_ts"]: (r["blocked"], r["failed_critical_rules"]) for r in jobs.batch_gate_history(spark, SF).collect()}
    batches = [r[0] for r in bronze.select("batch_ts").distinct().collect()]
    assert set(got) == set(batches)
    for b in batches:
        tables = {
            "bronze.transactions": bronze.where(F.col("batch_ts") == b),
            "silver.transactions": silver.where(F.col("batch_ts") == b),
        }
        report, missing = audit(spark, tables, rules, dt.datetime(2026, 1, 1), with_critical=True)
        failed = sorted(
            f"{r['table_name']}.{r['column_name']}.{r['rule']}"
            for r in report.collect()
            if r["critical"] and r["status"] == "FAIL"
        )
        assert got[b] == (blocked(report, missing), failed), b
