"""Raw -> bronze -> silver, as pure DataFrame transforms.

Bronze types and renames every raw row and drops none. Silver, per batch,
keeps one row per transaction key, then drops rows missing a required value
or with a negative amount, then trims and lower-cases the text columns. The
order matters: deduplication runs before the validity filter and before
normalisation, so keys that differ only in case or padding both survive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numbers import parse_decimal, parse_double, parse_epoch_seconds
from strata.functions.text import clean_lower, clean_region, null_if_sentinel
from strata.operators.ranking import full_row_order, keep_first
from strata.schemas import BATCH_COLUMN, REQUIRED, SILVER_TEXT, TXN_COLUMNS, TXN_KEY

#: Larger batches are deduplicated and written in slices.
SLICE, SLICE_ROWS = "_slice", 1_000_000


def bronze_columns(parsed_time: bool = False) -> list:
    """The bronze projection of a raw row, one typed column per bronze column.

    ``parsed_time`` reuses a ``txn_ts`` column already parsed from ``timestamp``.
    """
    return [
        (F.col("txn_ts") if parsed_time else parse_epoch_seconds(F.col("timestamp"))).alias("txn_ts"),
        F.col("sending_address").alias("sender"),
        F.col("receiving_address").alias("receiver"),
        parse_decimal(F.col("amount")).alias("amount"),
        F.col("transaction_type").alias("txn_type"),
        null_if_sentinel(F.col("location_region")).alias("region"),
        F.col("ip_prefix").alias("ip_prefix"),
        parse_decimal(F.col("login_frequency")).alias("login_frequency"),
        parse_decimal(F.col("session_duration")).alias("session_duration"),
        F.col("purchase_pattern").alias("purchase_pattern"),
        F.col("age_group").alias("age_group"),
        parse_double(F.col("risk_score")).alias("risk_score"),
        F.col("anomaly").alias("risk_category"),
        F.col(BATCH_COLUMN),
    ]


def bronze_from_raw(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and rename raw rows; one bronze row per raw row.

    Times are integer epoch seconds (NULL otherwise), amounts and the two
    behaviour counts decimal(38,9), risk a finite double, and a region that is
    '0' or blank once trimmed becomes NULL. ``keep`` carries extra raw columns
    (such as ``file_id``) through unchanged.
    """
    parsed = "txn_ts" in raw.columns
    return raw.select(*[F.col(k) for k in keep], *bronze_columns(parsed))


def silver_order(df: DataFrame) -> list:
    """The survivor order of silver's deduplication.

    Largest amount first with NULLs last, then every remaining column ascending
    in schema order with NULLs first, so the survivor never depends on input
    order and a valid copy always beats an invalid one.
    """
    return full_row_order(
        df,
        [F.col("amount").desc_nulls_last()],
        exclude=[BATCH_COLUMN, SLICE, *TXN_KEY, "amount"],
    )


def gather_batches(bronze: DataFrame, rows: Mapping[int, int]) -> DataFrame:
    """``bronze`` moved once, so that deduplication and a write by batch both find their rows together.

    ``rows`` are the rows of each batch, by its time in microseconds. A large batch is
    cut into slices by transaction key; copies of a transaction share a slice.
    """
    large: dict[int, list[int]] = {}
    for batch, n in rows.items():
        if n > SLICE_ROWS:
            large.setdefault(1 << (n // SLICE_ROWS).bit_length(), []).append(batch)
    if not large:
        return bronze.repartition(BATCH_COLUMN)
    cut = F.lit(0).cast("long")
    for slices, batches in large.items():
        cut = F.when(F.unix_micros(BATCH_COLUMN).isin(batches), F.pmod(F.xxhash64(*TXN_KEY), F.lit(slices))).otherwise(cut)
    return bronze.withColumn(SLICE, cut).repartition(BATCH_COLUMN, SLICE)


def dedup_in_batch(bronze: DataFrame) -> DataFrame:
    """One row per (batch, txn_ts, sender, receiver), NULL keys equal, by ``silver_order``."""
    place = [c for c in (BATCH_COLUMN, SLICE) if c in bronze.columns]
    return keep_first(bronze, [*place, *TXN_KEY], silver_order(bronze)).drop(SLICE)


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows with every required column present and a non-negative amount.

    The predicate is kept as one expression (under ``coalesce``) so that Catalyst
    evaluates it after the deduplication window, on columns already computed.
    Split into conjuncts, the key checks would be pushed below the window and
    into the scan stage, where the whole timestamp parse runs a second time.
    """
    cond = F.col("amount") >= 0
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return df.where(F.coalesce(cond, F.lit(False)))


def normalize(df: DataFrame) -> DataFrame:
    """Trim and lower-case the text columns, added ones too; region loses its sentinels."""
    added = {f.name for f in df.schema if f.name not in TXN_COLUMNS and isinstance(f.dataType, T.StringType)}
    cols = []
    for c in df.columns:
        if c in SILVER_TEXT or c in added:
            cols.append(clean_lower(F.col(c)).alias(c))
        elif c == "region":
            cols.append(clean_region(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def normalize_strings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Trim Unicode whitespace and lower-case ``cols``, or every string column."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: clean_lower(F.col(c)) for c in cols})


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Deduplicate, then validate, then normalise bronze rows into silver rows."""
    return normalize(valid_rows(dedup_in_batch(bronze)))
