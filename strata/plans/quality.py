"""Declarative data-quality rules, the audit report and the run gate.

A rule names a table, a column, a rule kind and a SQL predicate that is true for
an *erroneous* row. All rules of one table are evaluated in a single aggregate,
so each audited table is scanned once however many rules it has. A rule passes
when its compliance reaches 99% (critical rules) or 95% (the others).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import half_up_pct
from strata.schemas import REPORT_COLUMNS

CRITICAL_THRESHOLD = 99
DEFAULT_THRESHOLD = 95


@dataclass(frozen=True)
class Rule:
    table_name: str
    column_name: str
    rule: str
    error_condition: str
    description: str | None
    critical: bool
    rule_id: int | None = None
    active: bool = True


def not_null(table: str, column: str, critical: bool, description: str | None = None) -> Rule:
    """Error when the value is NULL."""
    return Rule(table, column, "not_null", f"{column} IS NULL", description, critical)


def non_negative_and_not_null(table: str, column: str, critical: bool, description: str | None = None) -> Rule:
    """Error when the value is NULL or below zero."""
    return Rule(table, column, "non_negative_and_not_null", f"{column} IS NULL OR {column} < 0", description, critical)


def valid_region(
    table: str, column: str, critical: bool, description: str | None = None, invalid=("0", "", "nan")
) -> Rule:
    """Error when the value is NULL or one of the ``invalid`` texts (a deny-list)."""
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in invalid)
    return Rule(table, column, "valid_region", f"{column} IS NULL OR {column} IN ({listed})", description, critical)


class AuditBlocked(RuntimeError):
    """Raised after the report is saved when a critical rule failed or a table was unreadable."""


def rules_from_table(rules: DataFrame, active_only: bool = True) -> list[Rule]:
    """Rules from a rules table (rule_id, table_name, column_name, rule,
    error_condition, description, critical, active), ordered by rule_id.

    Rules are configuration: a handful of rows, brought to the driver to build
    one aggregate per audited table.
    """
    if active_only:
        rules = rules.where(F.col("active"))
    out = []
    for r in rules.orderBy("rule_id").collect():
        out.append(
            Rule(
                table_name=r["table_name"],
                column_name=r["column_name"],
                rule=r["rule"],
                error_condition=r["error_condition"],
                description=r["description"],
                critical=bool(r["critical"]),
                rule_id=r["rule_id"],
                active=bool(r["active"]),
            )
        )
    return out


def rule_status(error_rows: Column, total_rows: Column, critical: Column) -> Column:
    """'PASS' when unrounded compliance reaches the rule's threshold, else 'FAIL'.

    Compared in integers: ``(total - errors) * 100 >= threshold * total``.
    """
    threshold = F.when(critical, F.lit(CRITICAL_THRESHOLD)).otherwise(F.lit(DEFAULT_THRESHOLD))
    ok = (total_rows - error_rows) * F.lit(100) >= threshold * total_rows
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def report_metrics(error_rows: Column, total_rows: Column, critical: Column) -> list[Column]:
    """error_pct, compliance_pct and status of a rule's counts."""
    return [
        half_up_pct(error_rows, total_rows).alias("error_pct"),
        half_up_pct(total_rows - error_rows, total_rows).alias("compliance_pct"),
        rule_status(error_rows, total_rows, critical).alias("status"),
    ]


def rule_counts(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One scan of ``table``: ``total_rows`` and an error count per rule.

    Returns one row per rule with the rule's fields, ``total_rows`` and
    ``error_rows``. A NULL predicate does not count as an error.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(F.expr(r.error_condition)).alias(f"e{i}") for i, r in enumerate(rules)
    ]
    counts = table.agg(*aggs)
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.table_name).alias("table_name"),
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.description).cast("string").alias("description"),
                F.lit(r.critical).alias("critical"),
                F.col(f"e{i}").alias("error_rows"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select("total_rows", F.inline(per_rule))


def audit(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    rules: Sequence[Rule],
    run_ts: dt.datetime,
    with_critical: bool = False,
) -> tuple[DataFrame, list[str]]:
    """The report of one audit run and the names of tables that could not be audited.

    ``tables`` maps each audited table name to its rows, or to None when the
    table is missing. A table with no rows gives no report rows and no failure.
    Every report row carries the same ``run_ts``.
    """
    parts: list[DataFrame] = []
    missing: list[str] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table_name, []).append(r)
    for name, table_rules in by_table.items():
        df = tables.get(name)
        if df is None:
            missing.append(name)
            continue
        counts = rule_counts(df, table_rules).where(F.col("total_rows") > 0)
        parts.append(counts)
    cols = [
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "table_name",
        "column_name",
        "rule",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("error_rows").cast("long").alias("error_rows"),
        *report_metrics(F.col("error_rows"), F.col("total_rows"), F.col("critical")),
        "description",
    ]
    if with_critical:
        cols.append("critical")
    if not parts:
        empty = spark.createDataFrame(
            [], "total_rows long, table_name string, column_name string, rule string, "
            "description string, critical boolean, error_rows long"
        )
        return empty.select(*cols), missing
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(*cols), missing


def blocked(report: DataFrame, missing: Sequence[str]) -> bool:
    """True when a critical rule failed or a table could not be audited."""
    if missing:
        return True
    if "critical" not in report.columns:
        raise ValueError("report needs the critical column to be gated")
    failed = report.where(F.col("critical") & (F.col("status") == "FAIL")).limit(1)
    return len(failed.collect()) > 0


def gate(report: DataFrame, missing: Sequence[str]) -> None:
    """Raise ``AuditBlocked`` when the run must stop; call after saving the report."""
    if blocked(report, missing):
        detail = f" unreadable tables: {', '.join(missing)}" if missing else ""
        raise AuditBlocked("data-quality gate failed: a critical rule did not reach its threshold." + detail)


def report_only(report: DataFrame) -> DataFrame:
    """The stored report columns, without the rule's critical flag."""
    return report.select(*REPORT_COLUMNS)


def batch_gate(report: DataFrame) -> DataFrame:
    """Per batch: whether a critical rule failed, and which (``table.column.rule``, sorted).

    ``report`` holds one row per batch and rule with ``critical`` and ``status``.
    """
    failed = F.when(
        F.col("critical") & (F.col("status") == "FAIL"),
        F.concat_ws(".", "table_name", "column_name", "rule"),
    )
    return report.groupBy("batch_ts").agg(
        F.array_sort(F.collect_set(failed)).alias("failed_critical_rules"),
        F.count(F.lit(1)).alias("rules"),
    ).select(
        "batch_ts",
        (F.size("failed_critical_rules") > 0).alias("blocked"),
        "failed_critical_rules",
        "rules",
    )


def batch_audit(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Per batch_ts and rule: counts over that batch's rows, as in the table audit.

    One scan per table: the rule counts of every batch come from one grouped
    aggregate. A batch without rows in a table gives no rows for its rules.
    """
    parts = []
    for name, df in tables.items():
        table_rules = [r for r in rules if r.table_name == name]
        if not table_rules:
            continue
        aggs = [F.count(F.lit(1)).alias("total_rows")] + [
            F.count_if(F.expr(r.error_condition)).alias(f"e{i}") for i, r in enumerate(table_rules)
        ]
        per_rule = F.array(
            *[
                F.struct(
                    F.lit(r.table_name).alias("table_name"),
                    F.lit(r.column_name).alias("column_name"),
                    F.lit(r.rule).alias("rule"),
                    F.lit(r.critical).alias("critical"),
                    F.col(f"e{i}").alias("error_rows"),
                )
                for i, r in enumerate(table_rules)
            ]
        )
        parts.append(df.groupBy("batch_ts").agg(*aggs).select("batch_ts", "total_rows", F.inline(per_rule)))
    if not parts:
        raise ValueError("no rule applies to the given tables")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "batch_ts",
        "table_name",
        "column_name",
        "rule",
        "total_rows",
        "error_rows",
        *report_metrics(F.col("error_rows"), F.col("total_rows"), F.col("critical")),
        "critical",
    )
