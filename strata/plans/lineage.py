"""What became of every uploaded line, and which line took its place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ranking import full_row_order
from strata.plans import build
from strata.plans.layers import bronze_from_raw, normalize, silver_order
from strata.plans.layers_sql import WS, with_layers
from strata.schemas import BATCH_COLUMN, REQUIRED, TXN_COLUMNS, TXN_KEY
from strata.sources.landing import csv_uploads, raw_lines

LINE = ["file_id", "line_no"]


def line_lineage(files: DataFrame, rows: DataFrame) -> DataFrame:
    """``file_id, line_no, outcome, kept_file_id, kept_line_no`` of every line.

    'not_ingested', 'duplicate', 'missing_required' and 'negative_amount' lines never
    reached silver; 'superseded' ones did, but another row of their key is the
    current one. The line kept instead is named for 'duplicate' and 'superseded'.
    Of rows that tie in every column the first uploaded line is kept.
    """
    bronze = bronze_from_raw(raw_lines(files, rows), keep=tuple(LINE))
    copies = Window.partitionBy(BATCH_COLUMN, *TXN_KEY).orderBy(*silver_order(bronze.select(*TXN_COLUMNS)), *LINE)
    line = F.struct(*LINE)
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    judged = bronze.withColumn("kept", F.first(line).over(copies)).withColumn(
        "outcome",
        F.when(F.col("kept") != line, "duplicate").when(missing, "missing_required").when(F.col("amount") < 0, "negative_amount"),
    )
    silver = normalize(judged.where("outcome is null").select(*TXN_COLUMNS, *LINE))
    newest = full_row_order(silver, [F.col(BATCH_COLUMN).desc(), F.col("amount").desc_nulls_last()], [BATCH_COLUMN, *TXN_KEY, "amount", *LINE])
    current = silver.withColumn("kept", F.first(line).over(Window.partitionBy(*TXN_KEY).orderBy(*newest, *LINE)))
    current = current.withColumn("outcome", F.when(F.col("kept") == line, "current").otherwise("superseded"))
    others = rows.join(csv_uploads(files), "file_id", "left_anti").select(*LINE, F.lit("not_ingested").alias("outcome"))
    told = judged.where("outcome is not null").select(*LINE, "outcome", "kept").unionByName(current.select(*LINE, "outcome", "kept"))
    told = told.unionByName(others, allowMissingColumns=True)
    other = F.when(F.col("outcome").isin("duplicate", "superseded"), F.col("kept"))
    return told.select(*LINE, "outcome", other["file_id"].alias("kept_file_id"), other["line_no"].alias("kept_line_no"))


def line_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_lineage(build.landing_files(spark, folder), build.landing_rows(spark, folder))


_ORDER = """amount DESC NULLS LAST, txn_type ASC NULLS FIRST, region ASC NULLS FIRST, ip_prefix ASC NULLS FIRST,
    login_frequency ASC NULLS FIRST, session_duration ASC NULLS FIRST, purchase_pattern ASC NULLS FIRST,
    age_group ASC NULLS FIRST, risk_score ASC NULLS FIRST, risk_category ASC NULLS FIRST, file_id, line_no"""

_CLEAN = ", ".join(f"lower(trim({c}, {WS})) AS {c}" for c in ("sender", "receiver", "txn_type", "ip_prefix", "purchase_pattern", "age_group", "risk_category"))

LINE_LINEAGE_SQL = with_layers(
    f""", judged AS (SELECT *, first_value(file_id) OVER w AS kept_file, first_value(line_no) OVER w AS kept_line FROM bronze_lines
  WINDOW w AS (PARTITION BY batch_ts, txn_ts, sender, receiver ORDER BY {_ORDER})),
reasons AS (SELECT *, CASE WHEN (kept_file, kept_line) <> (file_id, line_no) THEN 'duplicate'
  WHEN txn_ts IS NULL OR sender IS NULL OR receiver IS NULL OR amount IS NULL THEN 'missing_required' WHEN amount < 0 THEN 'negative_amount' END AS outcome FROM judged),
stored AS (SELECT * EXCLUDE (kept_file, kept_line, outcome) REPLACE ({_CLEAN}, CASE WHEN trim(region, {WS}) NOT IN ('0', '') THEN lower(trim(region, {WS})) END AS region) FROM reasons WHERE outcome IS NULL),
latest AS (SELECT file_id, line_no, first_value(file_id) OVER w AS kept_file, first_value(line_no) OVER w AS kept_line FROM stored
  WINDOW w AS (PARTITION BY txn_ts, sender, receiver ORDER BY batch_ts DESC, {_ORDER}))
SELECT file_id, line_no, outcome, CASE WHEN outcome = 'duplicate' THEN kept_file END AS kept_file_id, CASE WHEN outcome = 'duplicate' THEN kept_line END AS kept_line_no
FROM reasons WHERE outcome IS NOT NULL
UNION ALL SELECT file_id, line_no, CASE WHEN same THEN 'current' ELSE 'superseded' END, CASE WHEN NOT same THEN kept_file END, CASE WHEN NOT same THEN kept_line END
FROM (SELECT *, (kept_file, kept_line) = (file_id, line_no) AS same FROM latest)
UNION ALL SELECT file_id, line_no, 'not_ingested', NULL, NULL FROM lines ANTI JOIN csv_uploads USING (file_id)"""
)
