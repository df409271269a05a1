"""Reference SQL (DuckDB dialect) for the raw, bronze and silver layers.

It states the layer semantics independently of the DataFrame code and is used
by the test-suite to check it. ``LAYERS_CTE`` defines ``raw``, ``bronze``,
``deduplicated`` and ``silver`` over views ``landing_files`` and ``landing_rows``;
queries append their own SELECT after it.
"""

from __future__ import annotations

from strata.functions.text import UNICODE_WHITESPACE
from strata.schemas import LANDING_COLUMNS, NULL_TOKENS


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS = _lit(UNICODE_WHITESPACE)
TOKENS = ", ".join(_lit(t) for t in NULL_TOKENS)
NUM_RE = _lit(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT_RE = _lit(r"^[+-]?[0-9]+$")


def _strip(x: str) -> str:
    return f"trim({x}, {WS})"


def _dec(x: str) -> str:
    t = _strip(x)
    return f"CASE WHEN regexp_full_match({t}, {NUM_RE}) THEN TRY_CAST({t} AS DECIMAL(38,9)) END"


def _dbl(x: str) -> str:
    t = _strip(x)
    v = f"CASE WHEN regexp_full_match({t}, {NUM_RE}) THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _ts(x: str) -> str:
    t = _strip(x)
    n = f"CASE WHEN regexp_full_match({t}, {INT_RE}) THEN TRY_CAST({t} AS BIGINT) END"
    return f"CASE WHEN {n} BETWEEN -62135596800 AND 253402300799 THEN to_timestamp({n}) END"


_raw_fields = ",\n    ".join(
    f"CASE WHEN list_contains(f.keys, '{c}') AND r.\"{c}\" NOT IN ({TOKENS}) THEN r.\"{c}\" END AS \"{c}\""
    for c in LANDING_COLUMNS
)

_LOWER = ["sender", "receiver", "txn_type", "ip_prefix", "purchase_pattern", "age_group", "risk_category"]

LAYERS_CTE = f"""
csv_uploads AS (
  SELECT file_id, modified_ts,
         list_transform(header, lambda h: replace(lower({_strip('h')}), ' ', '_')) AS keys
  FROM landing_files WHERE lower(path) LIKE '%.csv'
),
lines AS (
  SELECT * FROM landing_rows
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1
),
raw_lines AS (
  SELECT r.file_id, r.line_no,
    {_raw_fields},
    f.modified_ts AS batch_ts
  FROM lines r JOIN csv_uploads f USING (file_id)
),
raw AS (
  SELECT * EXCLUDE (file_id, line_no) FROM raw_lines
),
bronze_lines AS (
  SELECT file_id, line_no,
    {_ts('"timestamp"')} AS txn_ts,
    sending_address AS sender,
    receiving_address AS receiver,
    {_dec('amount')} AS amount,
    transaction_type AS txn_type,
    CASE WHEN {_strip('location_region')} IN ('0', '') THEN NULL ELSE location_region END AS region,
    ip_prefix,
    {_dec('login_frequency')} AS login_frequency,
    {_dec('session_duration')} AS session_duration,
    purchase_pattern,
    age_group,
    {_dbl('risk_score')} AS risk_score,
    anomaly AS risk_category,
    batch_ts
  FROM raw_lines
),
bronze AS (
  SELECT * EXCLUDE (file_id, line_no) FROM bronze_lines
),
deduplicated AS (
  SELECT * FROM bronze
  QUALIFY row_number() OVER (
    PARTITION BY batch_ts, txn_ts, sender, receiver
    ORDER BY amount DESC NULLS LAST, txn_type ASC NULLS FIRST, region ASC NULLS FIRST,
             ip_prefix ASC NULLS FIRST, login_frequency ASC NULLS FIRST,
             session_duration ASC NULLS FIRST, purchase_pattern ASC NULLS FIRST,
             age_group ASC NULLS FIRST, risk_score ASC NULLS FIRST, risk_category ASC NULLS FIRST
  ) = 1
),
silver AS (
  SELECT txn_ts,
    {", ".join(f"lower({_strip(c)}) AS {c}" if c in ("sender", "receiver", "txn_type", "ip_prefix") else c for c in ["sender", "receiver", "amount", "txn_type"])},
    CASE WHEN {_strip('region')} IN ('0', '') THEN NULL ELSE lower({_strip('region')}) END AS region,
    lower({_strip('ip_prefix')}) AS ip_prefix,
    login_frequency, session_duration,
    lower({_strip('purchase_pattern')}) AS purchase_pattern,
    lower({_strip('age_group')}) AS age_group,
    risk_score,
    lower({_strip('risk_category')}) AS risk_category,
    batch_ts
  FROM deduplicated
  WHERE txn_ts IS NOT NULL AND sender IS NOT NULL AND receiver IS NOT NULL
    AND amount IS NOT NULL AND amount >= 0
)
"""


def with_layers(select: str) -> str:
    """A complete query: the layer CTEs followed by ``select``."""
    return "WITH " + LAYERS_CTE.strip() + "\n" + select


BRONZE_SQL = with_layers("SELECT * FROM bronze")
SILVER_SQL = with_layers("SELECT * FROM silver")
RAW_SQL = with_layers("SELECT * FROM raw")
