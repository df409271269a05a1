"""Diagnostics of the ingest: what each stage keeps, rejects, fails to parse or merges.

These read raw and bronze rather than silver, to explain how silver came to be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import parse_decimal, parse_double, parse_epoch_seconds
from strata.functions.text import clean_lower, clean_region, is_csv_path
from strata.functions.times import coerce_timestamp as coerce_ts
from strata.operators.ranking import keep_first
from strata.plans import build, jobs
from strata.plans.layers import bronze_from_raw, silver_order
from strata.plans.layers_sql import TOKENS, WS, with_layers
from strata.schemas import BATCH_COLUMN, LANDING_COLUMNS, NULL_TOKENS, REQUIRED, TXN_COLUMNS, TXN_KEY
from strata.sinks.tables import write_batches
from strata.sinks.versions import read_latest_batch, read_table
from strata.session import use_utc, work_dir

_RN = "__rn"


def _ranked(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their place under silver's per-batch deduplication order."""
    w = Window.partitionBy(BATCH_COLUMN, *TXN_KEY).orderBy(*silver_order(bronze))
    return bronze.select(*TXN_COLUMNS).withColumn(_RN, F.row_number().over(w))


def _valid() -> F.Column:
    cond = F.col("amount") >= 0
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def stage_row_counts(bronze: DataFrame) -> DataFrame:
    """Rows per batch at 'raw', 'bronze', 'deduplicated' and 'silver', with rows removed.

    Bronze has exactly the raw rows, so all four counts come from one
    aggregation over the deduplication window's output.
    """
    ranked = _ranked(bronze)
    counts = ranked.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col(_RN) == 1).alias("deduplicated"),
        F.count_if((F.col(_RN) == 1) & _valid()).alias("silver"),
    )
    def stage(order: int, name: str, rows, removed):
        return F.struct(
            F.lit(order).alias("o"),
            F.lit(name).alias("stage"),
            rows.cast("long").alias("rows"),
            removed.cast("long").alias("removed"),
        )

    raw_n, dedup_n, silver_n = F.col("raw"), F.col("deduplicated"), F.col("silver")
    stages = F.array(
        stage(1, "raw", raw_n, F.lit(0)),
        stage(2, "bronze", raw_n, F.lit(0)),
        stage(3, "deduplicated", dedup_n, raw_n - dedup_n),
        stage(4, "silver", silver_n, dedup_n - silver_n),
    )
    return counts.select(BATCH_COLUMN, F.inline(stages)).select(BATCH_COLUMN, "stage", "rows", "removed")


def quarantine_rejects(bronze: DataFrame) -> DataFrame:
    """Every bronze row that silver rejects, with the reason.

    'duplicate' when it lost the per-batch deduplication, else
    'missing_required', else 'negative_amount'. Per batch, silver rows plus
    quarantined rows equal bronze rows.
    """
    ranked = _ranked(bronze)
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(F.col(_RN) > 1, F.lit("duplicate"))
        .when(missing, F.lit("missing_required"))
        .when(F.col("amount") < 0, F.lit("negative_amount"))
    )
    return ranked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*TXN_COLUMNS, "reason")


def null_token_census(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Occurrences of each null-token spelling (or 'MISSING' for SQL NULL) per landing column."""
    csv = files.where(is_csv_path("path")).select("file_id")
    lines = rows.join(csv, "file_id", "left_semi")
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in LANDING_COLUMNS])
    cells = lines.select(F.inline(fields))
    hits = cells.where(F.col("v").isNull() | F.col("v").isin(NULL_TOKENS))
    return hits.groupBy("column_name", F.coalesce("v", F.lit("MISSING")).alias("token")).agg(
        F.count(F.lit(1)).alias("rows")
    )


_TYPED = [
    ("txn_ts", "timestamp", parse_epoch_seconds),
    ("amount", "amount", parse_decimal),
    ("login_frequency", "login_frequency", parse_decimal),
    ("session_duration", "session_duration", parse_decimal),
    ("risk_score", "risk_score", parse_double),
]


def cast_failure_profile(raw: DataFrame) -> DataFrame:
    """Per typed bronze column: non-NULL raw texts and how many failed to parse."""
    aggs = []
    for name, src, parse in _TYPED:
        present = F.col(src).isNotNull()
        aggs.append(F.count_if(present).alias(f"{name}_n"))
        aggs.append(F.count_if(present & parse(F.col(src)).isNull()).alias(f"{name}_f"))
    counts = raw.agg(*aggs)
    per_col = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_n").alias("non_null_text"), F.col(f"{name}_f").alias("failed"))
            for name, _, _ in _TYPED
        ]
    )
    out = counts.select(F.inline(per_col))
    share = F.when(F.col("non_null_text") > 0, F.col("failed") / F.col("non_null_text"))
    return out.select("column_name", "non_null_text", "failed", share.alias("failed_share"))


def duplicate_key_conflicts(bronze: DataFrame) -> DataFrame:
    """Transaction keys repeated within a batch, with distinct and NULL amounts."""
    return (
        bronze.groupBy(BATCH_COLUMN, *TXN_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("amount").alias("distinct_amounts"),
            F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        )
        .where(F.col("rows") >= 2)
    )


def case_collision_addresses(raw: DataFrame) -> DataFrame:
    """Normalised addresses with two or more raw spellings across both address fields."""
    both = F.array(F.col("sending_address"), F.col("receiving_address"))
    texts = raw.select(F.explode(both).alias("text")).where(F.col("text").isNotNull())
    return (
        texts.groupBy(clean_lower("text").alias("address"))
        .agg(F.countDistinct("text").alias("spellings"), F.count(F.lit(1)).alias("fields"))
        .where(F.col("spellings") >= 2)
    )


def region_value_profile(bronze: DataFrame) -> DataFrame:
    """Per cleaned region: the distinct bronze texts mapping to it (NULL as one) and rows."""
    return bronze.groupBy(clean_region("region").alias("region")).agg(
        (F.countDistinct("region") + F.max(F.col("region").isNull().cast("int"))).cast("long").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
    )


def dedup_first_seen(raw_lines: DataFrame) -> DataFrame:
    """Bronze rows, one per key within each batch: the first in file order."""
    bronze = bronze_from_raw(raw_lines, keep=("file_id", "line_no"))
    first = keep_first(bronze, [BATCH_COLUMN, *TXN_KEY], [F.col("file_id"), F.col("line_no")])
    return first.select(*TXN_COLUMNS)


def coerce_timestamp(rows: DataFrame) -> DataFrame:
    """Each landing line's timestamp field coerced to a UTC timestamp."""
    return rows.select("file_id", "line_no", coerce_ts(F.col("timestamp")).alias("coerced_ts"))


# ---------------------------------------------------------------- jobs


def stage_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_row_counts(build.bronze(spark, folder))


def quarantine_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table partitioned by batch and return it."""
    use_utc(spark)
    path = work_dir(spark, "quarantine") + "/silver/quarantine"
    write_batches(quarantine_rejects(build.bronze(spark, folder)), path)
    return read_table(spark, path)


def null_token_census_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_token_census(build.landing_files(spark, folder), build.landing_rows(spark, folder))


def cast_failure_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return cast_failure_profile(build.raw(spark, folder))


def duplicate_key_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_key_conflicts(build.bronze(spark, folder))


def case_collision_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_collision_addresses(build.raw(spark, folder))


def region_value_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_value_profile(build.bronze(spark, folder))


def dedup_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_first_seen(build.raw_with_lines(spark, folder))


def coerce_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_timestamp(build.landing_rows(spark, folder))


def latest_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze loaded from every upload, then only its newest batch read; repeated rows stay repeated."""
    warehouse = jobs.warehouse_for(spark, "latest_batch")
    jobs.load_layers(spark, build.landing_files(spark, folder), build.landing_rows(spark, folder), warehouse, ["bronze"])
    return read_latest_batch(spark, warehouse.bronze)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEDUP_RANK = """row_number() OVER (
    PARTITION BY batch_ts, txn_ts, sender, receiver
    ORDER BY amount DESC NULLS LAST, txn_type ASC NULLS FIRST, region ASC NULLS FIRST,
             ip_prefix ASC NULLS FIRST, login_frequency ASC NULLS FIRST,
             session_duration ASC NULLS FIRST, purchase_pattern ASC NULLS FIRST,
             age_group ASC NULLS FIRST, risk_score ASC NULLS FIRST, risk_category ASC NULLS FIRST)"""

STAGE_ROW_COUNTS_SQL = with_layers(
    """, c AS (
  SELECT b.batch_ts, b.n AS raw, coalesce(d.n, 0) AS dedup, coalesce(s.n, 0) AS silver
  FROM (SELECT batch_ts, count(*) AS n FROM raw GROUP BY 1) b
  LEFT JOIN (SELECT batch_ts, count(*) AS n FROM deduplicated GROUP BY 1) d USING (batch_ts)
  LEFT JOIN (SELECT batch_ts, count(*) AS n FROM silver GROUP BY 1) s USING (batch_ts)
)
SELECT batch_ts, 'raw' AS stage, raw AS rows, 0::BIGINT AS removed FROM c
UNION ALL SELECT batch_ts, 'bronze', raw, 0 FROM c
UNION ALL SELECT batch_ts, 'deduplicated', dedup, raw - dedup FROM c
UNION ALL SELECT batch_ts, 'silver', silver, dedup - silver FROM c"""
)

QUARANTINE_REJECTS_SQL = with_layers(
    f""", ranked AS (SELECT *, {_DEDUP_RANK} AS rn FROM bronze)
SELECT * EXCLUDE (rn, reason), reason FROM (
  SELECT *, CASE WHEN rn > 1 THEN 'duplicate'
    WHEN txn_ts IS NULL OR sender IS NULL OR receiver IS NULL OR amount IS NULL THEN 'missing_required'
    WHEN amount < 0 THEN 'negative_amount' END AS reason
  FROM ranked) WHERE reason IS NOT NULL"""
)

_CELLS = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS v FROM csv_lines" for c in LANDING_COLUMNS
)

NULL_TOKEN_CENSUS_SQL = with_layers(
    f""", csv_lines AS (SELECT * FROM lines WHERE file_id IN (SELECT file_id FROM csv_uploads)),
cells AS (
  {_CELLS}
)
SELECT column_name, coalesce(v, 'MISSING') AS token, count(*) AS rows FROM cells
WHERE v IS NULL OR v IN ({TOKENS}) GROUP BY ALL"""
)

CAST_FAILURE_PROFILE_SQL = with_layers(
    """, j AS (SELECT r.*, b.txn_ts, b.amount AS b_amount, b.login_frequency AS b_lf,
               b.session_duration AS b_sd, b.risk_score AS b_rs
         FROM raw_lines r JOIN bronze_lines b USING (file_id, line_no)),
p AS (
  SELECT 'txn_ts' AS column_name, count(*) FILTER (WHERE "timestamp" IS NOT NULL) AS n,
         count(*) FILTER (WHERE "timestamp" IS NOT NULL AND txn_ts IS NULL) AS f FROM j
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NOT NULL), count(*) FILTER (WHERE amount IS NOT NULL AND b_amount IS NULL) FROM j
  UNION ALL SELECT 'login_frequency', count(*) FILTER (WHERE login_frequency IS NOT NULL), count(*) FILTER (WHERE login_frequency IS NOT NULL AND b_lf IS NULL) FROM j
  UNION ALL SELECT 'session_duration', count(*) FILTER (WHERE session_duration IS NOT NULL), count(*) FILTER (WHERE session_duration IS NOT NULL AND b_sd IS NULL) FROM j
  UNION ALL SELECT 'risk_score', count(*) FILTER (WHERE risk_score IS NOT NULL), count(*) FILTER (WHERE risk_score IS NOT NULL AND b_rs IS NULL) FROM j
)
SELECT column_name, n AS non_null_text, f AS failed, CASE WHEN n > 0 THEN f / n END AS failed_share FROM p"""
)

DUPLICATE_KEY_CONFLICTS_SQL = with_layers(
    """SELECT batch_ts, txn_ts, sender, receiver, count(*) AS rows, count(DISTINCT amount) AS distinct_amounts,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM bronze GROUP BY ALL HAVING count(*) >= 2"""
)

CASE_COLLISION_ADDRESSES_SQL = with_layers(
    f""", t AS (SELECT sending_address AS text FROM raw UNION ALL SELECT receiving_address FROM raw)
SELECT lower(trim(text, {WS})) AS address, count(DISTINCT text) AS spellings, count(*) AS fields
FROM t WHERE text IS NOT NULL GROUP BY 1 HAVING count(DISTINCT text) >= 2"""
)

REGION_VALUE_PROFILE_SQL = with_layers(
    f"""SELECT CASE WHEN trim(region, {WS}) IN ('0', '') THEN NULL ELSE lower(trim(region, {WS})) END AS cleaned,
       count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS spellings, count(*) AS rows
FROM bronze GROUP BY 1"""
)

DEDUP_FIRST_SEEN_SQL = with_layers(
    """SELECT * EXCLUDE (file_id, line_no) FROM bronze_lines
QUALIFY row_number() OVER (PARTITION BY batch_ts, txn_ts, sender, receiver ORDER BY file_id, line_no) = 1"""
)

LATEST_BATCH_SQL = with_layers("SELECT * FROM bronze WHERE batch_ts = (SELECT max(batch_ts) FROM bronze)")


def quarantine_summary(bronze: DataFrame) -> DataFrame:
    """Rejected bronze rows per batch and reason: the daily reject report."""
    return quarantine_rejects(bronze).groupBy(BATCH_COLUMN, "reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_summary(build.bronze(spark, folder))


QUARANTINE_SUMMARY_SQL = with_layers(
    f""", ranked AS (SELECT *, {_DEDUP_RANK} AS rn FROM bronze),
r AS (SELECT batch_ts, CASE WHEN rn > 1 THEN 'duplicate'
    WHEN txn_ts IS NULL OR sender IS NULL OR receiver IS NULL OR amount IS NULL THEN 'missing_required'
    WHEN amount < 0 THEN 'negative_amount' END AS reason FROM ranked)
SELECT batch_ts, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL"""
)


def quarantine_trend(bronze: DataFrame) -> DataFrame:
    """Rejected bronze rows per UTC calendar month of the batch and reason."""
    month = F.trunc(F.to_date(BATCH_COLUMN), "month").alias("month")
    return quarantine_rejects(bronze).groupBy(month, "reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_trend(build.bronze(spark, folder))


QUARANTINE_TREND_SQL = with_layers(
    f""", ranked AS (SELECT *, {_DEDUP_RANK} AS rn FROM bronze),
r AS (SELECT CAST(date_trunc('month', timezone('UTC', batch_ts)) AS DATE) AS month,
    CASE WHEN rn > 1 THEN 'duplicate'
    WHEN txn_ts IS NULL OR sender IS NULL OR receiver IS NULL OR amount IS NULL THEN 'missing_required'
    WHEN amount < 0 THEN 'negative_amount' END AS reason FROM ranked)
SELECT month, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL"""
)
