"""Column names, types and fixed vocabularies of the transaction layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical landing CSV columns, in the order of a well-formed header.
LANDING_COLUMNS = [
    "timestamp",
    "sending_address",
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "ip_prefix",
    "login_frequency",
    "session_duration",
    "purchase_pattern",
    "age_group",
    "risk_score",
    "anomaly",
]

# Field texts read as NULL at ingest, matched exactly (untrimmed, case-sensitive):
# the tokens the ingest was written for plus the default NA spellings of pandas.
NULL_TOKENS = [
    "",
    "none",
    "None",
    "NaN",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

BATCH_COLUMN = "batch_ts"

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LANDING_COLUMNS]
    + [T.StructField(BATCH_COLUMN, T.TimestampType(), True)]
)

MONEY = T.DecimalType(38, 9)

# Raw landing column -> bronze/silver column.
RENAME = {
    "timestamp": "txn_ts",
    "sending_address": "sender",
    "receiving_address": "receiver",
    "amount": "amount",
    "transaction_type": "txn_type",
    "location_region": "region",
    "ip_prefix": "ip_prefix",
    "login_frequency": "login_frequency",
    "session_duration": "session_duration",
    "purchase_pattern": "purchase_pattern",
    "age_group": "age_group",
    "risk_score": "risk_score",
    "anomaly": "risk_category",
}

TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_ts", T.TimestampType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("receiver", T.StringType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("txn_type", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("ip_prefix", T.StringType(), True),
        T.StructField("login_frequency", MONEY, True),
        T.StructField("session_duration", MONEY, True),
        T.StructField("purchase_pattern", T.StringType(), True),
        T.StructField("age_group", T.StringType(), True),
        T.StructField("risk_score", T.DoubleType(), True),
        T.StructField("risk_category", T.StringType(), True),
        T.StructField(BATCH_COLUMN, T.TimestampType(), True),
    ]
)
TXN_COLUMNS = [f.name for f in TXN_SCHEMA.fields]

# The transaction key; silver deduplicates on it within a batch.
TXN_KEY = ["txn_ts", "sender", "receiver"]
# Rows missing any of these never reach silver.
REQUIRED = ["txn_ts", "sender", "receiver", "amount"]
# Text columns that silver trims and lower-cases (region has its own rule).
SILVER_TEXT = [
    "sender",
    "receiver",
    "txn_type",
    "ip_prefix",
    "purchase_pattern",
    "age_group",
    "risk_category",
]
# Region texts that mean "no region" once trimmed.
REGION_SENTINELS = ["0", ""]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("total_rows", T.LongType(), False),
        T.StructField("error_rows", T.LongType(), False),
        T.StructField("error_pct", T.DoubleType(), False),
        T.StructField("compliance_pct", T.DoubleType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

BRONZE_TABLE = "bronze.transactions"
SILVER_TABLE = "silver.transactions"


# Declared schemas of the tabular landing export and the rule and history
# tables, so that reading them needs no schema inference.
LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_ts", T.TimestampType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)
LANDING_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LANDING_COLUMNS]
)
QUALITY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("error_condition", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("critical", T.BooleanType()),
        T.StructField("active", T.BooleanType()),
    ]
)
AUDIT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("error_rows", T.LongType()),
        T.StructField("error_pct", T.DoubleType()),
        T.StructField("compliance_pct", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
TABLE_SCHEMAS = {
    "landing_files": LANDING_FILES_SCHEMA,
    "landing_rows": LANDING_ROWS_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
    "audit_history": AUDIT_HISTORY_SCHEMA,
}
