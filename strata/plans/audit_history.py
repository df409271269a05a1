"""Analysis of the audit history that runs of many deployments have appended.

Report rows stored twice are identical, so every query here starts from the
distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import int_div
from strata.operators.ranking import keep_first
from strata.plans.quality import rule_status
from strata.sinks.versions import stage
from strata.session import use_utc, work_dir
from strata.sources.landing import read_table

RULE_KEY = ["table_name", "column_name", "rule"]
GROUP = ["tenant", *RULE_KEY]


def distinct_reports(history: DataFrame) -> DataFrame:
    """One row per distinct report row; NULL descriptions compare equal."""
    return history.distinct()


def quality_trend(history: DataFrame) -> DataFrame:
    """Monthly runs, failures, mean and minimum compliance per deployment and rule."""
    month = F.trunc(F.to_date("run_ts"), "month").alias("month")
    return distinct_reports(history).groupBy(*GROUP, month).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAIL").alias("failed_runs"),
        F.avg("compliance_pct").alias("mean_compliance"),
        F.min("compliance_pct").alias("min_compliance"),
    )


def latest_rule_status(history: DataFrame) -> DataFrame:
    """The latest audit of each rule in each deployment (ties to the larger run_id)."""
    latest = keep_first(distinct_reports(history), GROUP, [F.col("run_ts").desc(), F.col("run_id").desc()])
    return latest.select(*GROUP, "run_ts", "run_id", "status", "compliance_pct", "error_rows")


# Fail streaks are computed as a fold of per-chunk summaries, so no window has
# to hold a rule's whole history in one task. A chunk is one hour of runs of one
# rule in one deployment; its summary is (n, pre, suf, best): rows, FAIL rows
# before the first PASS, FAIL rows after the last PASS, longest FAIL run.


def _chunk_summaries(reports: DataFrame) -> DataFrame:
    chunk = F.date_trunc("hour", "run_ts")
    is_pass = (F.col("status") != "FAIL").cast("int")
    w = (
        Window.partitionBy(*GROUP, "chunk")
        .orderBy("run_ts", "run_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = reports.select(*GROUP, chunk.alias("chunk"), "run_ts", "run_id", is_pass.alias("p"))
    islands = rows.withColumn("passes_before", F.sum("p").over(w) - F.col("p"))
    # FAIL rows of one island share the number of PASS rows before them.
    per_island = islands.groupBy(*GROUP, "chunk", "passes_before").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("p").alias("p"),
        F.count_if(F.col("p") == 0).alias("fails_after"),
    )
    # Group k holds the FAIL rows after the k-th PASS and the PASS that ends them.
    return per_island.groupBy(*GROUP, "chunk").agg(
        F.sum("n").alias("n"),
        F.sum("p").alias("passes"),
        F.max(F.struct("passes_before", "fails_after")).alias("last"),
        F.min(F.struct("passes_before", "fails_after")).alias("first"),
        F.max("fails_after").alias("best"),
    )


def _fold(summaries: Column) -> Column:
    """Combine ordered chunk summaries: (pre, suf, best, all_fail, n)."""
    start = F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("pre"),
        F.lit(0).cast("long").alias("suf"),
        F.lit(0).cast("long").alias("best"),
    )

    def step(acc, s):
        all_fail_acc = acc["pre"] == acc["n"]
        all_fail_s = s["pre"] == s["n"]
        return F.struct(
            (acc["n"] + s["n"]).alias("n"),
            F.when(all_fail_acc, acc["n"] + s["pre"]).otherwise(acc["pre"]).alias("pre"),
            F.when(all_fail_s, s["n"] + acc["suf"]).otherwise(s["suf"]).alias("suf"),
            F.greatest(acc["best"], s["best"], acc["suf"] + s["pre"]).alias("best"),
        )

    return F.aggregate(summaries, start, step)


def failing_rule_streaks(history: DataFrame) -> DataFrame:
    """Longest and current runs of consecutive failed audits per deployment and rule.

    Rows are ordered by run_ts, then run_id. Runs without a row for the rule do
    not break a streak. The current streak is the FAIL run ending at the latest row.
    """
    s = _chunk_summaries(distinct_reports(history))
    # Leading FAILs: the island with no PASS before it, when it is the first row set.
    pre = F.when(F.col("first.passes_before") == 0, F.col("first.fails_after")).otherwise(F.lit(0))
    # No group exists past the last PASS when no FAIL follows it.
    suf = F.when(F.col("last.passes_before") == F.col("passes"), F.col("last.fails_after")).otherwise(F.lit(0))
    summary = F.struct(
        F.col("chunk"),
        F.col("n").cast("long").alias("n"),
        F.when(F.col("passes") == 0, F.col("n")).otherwise(pre).cast("long").alias("pre"),
        F.when(F.col("passes") == 0, F.col("n")).otherwise(suf).cast("long").alias("suf"),
        F.col("best").cast("long").alias("best"),
    )
    per_group = s.groupBy(*GROUP).agg(F.array_sort(F.collect_list(summary)).alias("chunks"))
    folded = per_group.select(
        *GROUP, _fold(F.transform("chunks", lambda c: c.dropFields("chunk"))).alias("f")
    )
    return folded.select(
        *GROUP,
        F.col("f.best").alias("longest_fail_streak"),
        F.col("f.suf").alias("current_fail_streak"),
    )


def rule_flags(rules: DataFrame) -> DataFrame:
    """Critical flag per (table_name, column_name, rule), active or not."""
    return rules.groupBy(*RULE_KEY).agg(F.max(F.col("critical").cast("int")).cast("boolean").alias("critical"))


def gate_history(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Per run: rules reported, critical rules failed and whether the gate blocked."""
    r = distinct_reports(history).join(rule_flags(rules), RULE_KEY, "left")
    crit_fail = F.coalesce(F.col("critical"), F.lit(False)) & (F.col("status") == "FAIL")
    agg = r.groupBy("run_id").agg(
        F.min("tenant").alias("tenant"),
        F.min("run_ts").alias("run_ts"),
        F.count_distinct(*[F.col(c) for c in RULE_KEY]).alias("rules"),
        F.count_distinct(F.when(crit_fail, F.struct(*RULE_KEY))).alias("critical_failures"),
    )
    return agg.select("run_id", "tenant", "run_ts", "rules", "critical_failures", (F.col("critical_failures") > 0).alias("blocked"))


def audit_status_recheck(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Report rows whose stored verdict or error_pct disagrees with their counts.

    Rows with total_rows 0 are always listed (their expected status is NULL).
    Error percentages are compared in whole hundredths, so a stored value one
    hundredth off (a different rounding of a tie) is not flagged.
    """
    r = distinct_reports(history).join(rule_flags(rules), RULE_KEY, "inner")
    t, e = F.col("total_rows"), F.col("error_rows")
    expected = F.when(t > 0, rule_status(e, t, F.col("critical")))
    expected_hundredths = int_div(e * F.lit(20000) + t, t * F.lit(2))
    stored_hundredths = F.round(F.col("error_pct") * F.lit(100))
    off = F.abs(stored_hundredths - expected_hundredths) > 1
    flagged = (t == 0) | (F.col("status") != expected) | off
    return r.where(flagged).select(
        "run_id", *RULE_KEY, F.col("status").alias("stored_status"), expected.alias("expected_status")
    )


# ---------------------------------------------------------------- jobs


def _history(spark, folder):
    use_utc(spark)
    return read_table(spark, folder, "audit_history")


def audit_history_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compacted audit history and return it."""
    path = work_dir(spark, "audit_history") + "/quality/data_quality_report"
    compacted = stage(distinct_reports(_history(spark, folder)), path, by_batch=False)
    compacted.replace_all()
    return compacted.rows()


def quality_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality_trend(_history(spark, folder))


def latest_rule_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_rule_status(_history(spark, folder))


def failing_rule_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return failing_rule_streaks(_history(spark, folder))


def gate_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return gate_history(_history(spark, folder), read_table(spark, folder, "quality_rules"))


def audit_status_recheck_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_status_recheck(_history(spark, folder), read_table(spark, folder, "quality_rules"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_D = "(SELECT DISTINCT * FROM audit_history)"

AUDIT_HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM audit_history"

QUALITY_TREND_SQL = f"""SELECT tenant, table_name, column_name, rule, CAST(date_trunc('month', timezone('UTC', run_ts)) AS DATE) AS month,
  count(*) AS runs, count(*) FILTER (WHERE status = 'FAIL') AS failed_runs,
  avg(compliance_pct) AS mean_compliance, min(compliance_pct) AS min_compliance
FROM {_D} GROUP BY ALL"""

LATEST_RULE_STATUS_SQL = f"""SELECT tenant, table_name, column_name, rule, run_ts, run_id, status, compliance_pct, error_rows
FROM {_D} QUALIFY row_number() OVER (PARTITION BY tenant, table_name, column_name, rule ORDER BY run_ts DESC, run_id DESC) = 1"""

FAILING_RULE_STREAKS_SQL = f"""WITH o AS (
  SELECT *, sum(CASE WHEN status = 'FAIL' THEN 0 ELSE 1 END) OVER (
    PARTITION BY tenant, table_name, column_name, rule ORDER BY run_ts, run_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passes
  FROM {_D}),
isl AS (
  SELECT tenant, table_name, column_name, rule, passes, count(*) FILTER (WHERE status = 'FAIL') AS fails
  FROM o GROUP BY ALL),
g AS (SELECT tenant, table_name, column_name, rule, max(passes) AS last_island, max(fails) AS longest
  FROM isl GROUP BY ALL)
SELECT g.tenant, g.table_name, g.column_name, g.rule, g.longest AS longest_fail_streak,
  coalesce(i.fails, 0) AS current_fail_streak
FROM g LEFT JOIN isl i ON i.tenant = g.tenant AND i.table_name = g.table_name
  AND i.column_name = g.column_name AND i.rule = g.rule AND i.passes = g.last_island"""

_FLAGS = "(SELECT table_name, column_name, rule, bool_or(critical) AS critical FROM quality_rules GROUP BY ALL)"

GATE_HISTORY_SQL = f"""SELECT run_id, min(tenant) AS tenant, min(run_ts) AS run_ts,
  count(DISTINCT (table_name, column_name, rule)) AS rules,
  count(DISTINCT (table_name, column_name, rule)) FILTER (WHERE coalesce(critical, false) AND status = 'FAIL') AS critical_failures,
  count(DISTINCT (table_name, column_name, rule)) FILTER (WHERE coalesce(critical, false) AND status = 'FAIL') > 0 AS blocked
FROM {_D} d LEFT JOIN {_FLAGS} USING (table_name, column_name, rule) GROUP BY run_id"""

AUDIT_STATUS_RECHECK_SQL = f"""WITH j AS (
  SELECT d.*, f.critical,
    CASE WHEN total_rows > 0 THEN
      CASE WHEN (total_rows - error_rows) * 100 >= (CASE WHEN f.critical THEN 99 ELSE 95 END) * total_rows
      THEN 'PASS' ELSE 'FAIL' END END AS expected_status,
    CASE WHEN total_rows > 0 THEN (error_rows * 20000 + total_rows) // (2 * total_rows) END AS expected_h
  FROM {_D} d JOIN {_FLAGS} f USING (table_name, column_name, rule))
SELECT run_id, table_name, column_name, rule, status AS stored_status, expected_status FROM j
WHERE total_rows = 0 OR status <> expected_status OR abs(round(error_pct * 100) - expected_h) > 1"""
