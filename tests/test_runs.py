"""Incremental runs from the landing tables: laws, catch-up, the gate and the audit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import build, jobs
from strata.plans import runs as P
from strata.plans.layers_sql import BRONZE_SQL, SILVER_SQL, with_layers
from strata.plans.quality import AuditBlocked, Rule, audit, rules_from_table
from strata.session import work_dir
from strata.sinks import ledger
from strata.sinks.tables import Warehouse, read_layer, read_report
from strata.sources.landing import read_table
from tests.conftest import SF, SMALL, compare, duck, rows_of

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _wh(spark, name):
    return Warehouse(work_dir(spark, name))


def _landing(spark):
    return build.landing_files(spark, SF), build.landing_rows(spark, SF)


def _snapshot(spark, wh):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return {layer: sorted(read_layer(spark, wh, layer).collect(), key=key) for layer in ("raw", "bronze", "silver")}


def test_rerun_without_new_uploads_changes_nothing(spark):
    wh = _wh(spark, "rerun")
    files, rows = _landing(spark)
    rules = rules_from_table(read_table(spark, SF, "quality_rules"))
    first = P.incremental_run(spark, wh, lambda: P.ingest_tables(spark, files, rows, wh), rules, RUN, False)
    before = _snapshot(spark, wh)
    second = P.incremental_run(spark, wh, lambda: P.ingest_tables(spark, files, rows, wh), rules, RUN, False)
    assert second.raw_batches == [] and second.bronze_batches == [] and second.silver_batches == []
    assert _snapshot(spark, wh) == before
    counts = lambda r: sorted((x["table_name"], x["column_name"], x["total_rows"], x["error_rows"]) for x in r.report.collect())
    assert counts(first) == counts(second)


def test_one_batch_at_a_time_equals_all_at_once(spark):
    files, rows = _landing(spark)
    together = _wh(spark, "together")
    P.ensure_layers(spark, together)
    P.ingest_tables(spark, files, rows, together)
    P.build_layer(spark, together, "bronze")
    P.build_layer(spark, together, "silver")
    single = _wh(spark, "single")
    P.ensure_layers(spark, single)
    while P.ingest_tables(spark, files, rows, single, max_batches=1):
        P.build_layer(spark, single, "bronze")
        P.build_layer(spark, single, "silver")
    assert _snapshot(spark, single) == _snapshot(spark, together)


def test_layers_match_reference(spark):
    compare(jobs.bronze_load(spark, SF), BRONZE_SQL)
    compare(jobs.silver_load(spark, SF), SILVER_SQL)
    compare(jobs.full_rebuild(spark, SF), SILVER_SQL)


def test_failure_between_bronze_and_silver_is_caught_up(spark):
    wh = _wh(spark, "resume")
    files, rows = _landing(spark)
    P.ensure_layers(spark, wh)
    P.ingest_tables(spark, files.where(F.col("file_id") < 4), rows, wh)
    P.build_layer(spark, wh, "bronze")
    # The run stops here; the next run brings new uploads.
    rules = rules_from_table(read_table(spark, SF, "quality_rules"))
    P.incremental_run(spark, wh, lambda: P.ingest_tables(spark, files, rows, wh), rules, RUN, False)
    compare(read_layer(spark, wh, "silver"), SILVER_SQL)
    assert ledger.mark(spark, wh, "silver") == ledger.mark(spark, wh, "raw")


def test_freshness_gate_skips_when_nothing_is_new(spark):
    wh = _wh(spark, "gate")
    files, rows = _landing(spark)
    P.ensure_layers(spark, wh)
    assert P.freshness(spark, wh)[2] is False
    P.ingest_tables(spark, files, rows, wh)
    assert P.freshness(spark, wh)[2] is True
    P.build_layer(spark, wh, "bronze")
    assert P.freshness(spark, wh)[2] is False


def _audit_sql(rules):
    parts = []
    for r in rules:
        table = "bronze" if r.table_name.startswith("bronze") else "silver"
        parts.append(
            f"SELECT '{r.table_name}' AS table_name, '{r.column_name}' AS column_name, '{r.rule}' AS rule, "
            f"count(*) AS total_rows, count(*) FILTER (WHERE {r.error_condition}) AS error_rows FROM {table}"
        )
    return with_layers(" UNION ALL ".join(parts))


def test_quality_audit_matches_reference_counts(spark):
    rules = rules_from_table(read_table(spark, SF, "quality_rules"))
    report = jobs.quality_audit(spark, SF)
    expected = rows_of(duck(SF).sql(_audit_sql(rules)).fetchall())
    got = rows_of(tuple(r) for r in report.select("table_name", "column_name", "rule", "total_rows", "error_rows").collect())
    assert sorted(got) == sorted(expected)
    for r in report.collect():
        t, e = r["total_rows"], r["error_rows"]
        assert r["error_pct"] == pytest.approx(round(e * 100 / t + 1e-12, 2), abs=0.0051)
        assert r["run_ts"].replace(tzinfo=dt.timezone.utc) == RUN


def test_gate_thresholds(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "x long")
    crit = [Rule("t", "x", "r", f"x < {n}", "d", True) for n in (1, 2)]
    soft = [Rule("t", "x", "s", f"x < {n}", "d", False) for n in (5, 6)]
    report, missing = audit(spark, {"t": df}, crit + soft, RUN, with_critical=True)
    status = [(r["critical"], r["error_rows"], r["status"]) for r in report.orderBy("critical", "error_rows").collect()]
    assert status == [(False, 5, "PASS"), (False, 6, "FAIL"), (True, 1, "PASS"), (True, 2, "FAIL")]
    big = spark.range(100000)
    rep, _ = audit(spark, {"t": big}, [Rule("t", "id", "r", "id < 1001", "d", True)], RUN)
    row = rep.first()
    assert row["status"] == "FAIL" and row["compliance_pct"] == 99.0


def test_empty_table_gives_no_rows_and_missing_table_blocks(spark):
    rules = [Rule("a", "x", "r", "x IS NULL", "d", True), Rule("b", "x", "r", "x IS NULL", "d", True)]
    empty = spark.createDataFrame([], "x long")
    report, missing = audit(spark, {"a": empty, "b": None}, rules, RUN, with_critical=True)
    assert report.count() == 0 and missing == ["b"]
    with pytest.raises(AuditBlocked):
        from strata.plans.quality import gate

        gate(report, missing)


def test_incremental_run_raises_after_saving_when_blocked(spark):
    wh = _wh(spark, "blocked")
    files, rows = _landing(spark)
    strict = [Rule("silver.transactions", "region", "never", "region IS NOT NULL", "d", True)]
    with pytest.raises(AuditBlocked):
        P.incremental_run(spark, wh, lambda: P.ingest_tables(spark, files, rows, wh), strict, RUN, True)
    assert read_report(spark, wh).count() == 1


def test_gold_refresh_reports_sizes(spark):
    out = {r["table_name"]: r["row_count"] for r in jobs.gold_refresh(spark, SF).collect()}
    regions = duck(SF).sql(with_layers("SELECT count(DISTINCT coalesce(region, '<null>')) FROM silver")).fetchall()[0][0]
    assert out == {"region_risk_average": regions, "top_receiving_addresses_sales": 3}


def test_a_table_that_fails_its_audit_leaves_the_others_saved(spark):
    wh = _wh(spark, "bad_tables")
    good = Rule("bronze.transactions", "amount", "not_null", "amount IS NULL AND false", None, True)
    bad = Rule("silver.transactions", "nowhere", "not_null", "nowhere IS NULL", None, False)
    jobs.silver_load_into(spark, SMALL, wh)
    tables = P.audited_tables(spark, wh)
    for silver in (tables["silver.transactions"], None):
        with pytest.raises(AuditBlocked, match="silver.transactions"):
            P.audit_and_save(spark, tables | {"silver.transactions": silver}, [bad, good], RUN, wh.audit_history)
    assert [r["table_name"] for r in read_report(spark, wh).collect()] == ["bronze.transactions"] * 2


def test_a_table_never_made_counts_as_missing(spark):
    assert P.audited_tables(spark, _wh(spark, "no_tables")) == {"bronze.transactions": None, "silver.transactions": None}
