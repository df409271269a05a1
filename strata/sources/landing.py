"""The landing store: uploads of transaction CSV files.

Two forms of the same store are read here:

* **objects** - CSV files under a landing folder, at any depth, each with the
  file system's modified time (``strata.sources.objects``);
* **tables** - the store's tabular export, one row per upload
  (``file_id, path, modified_ts, header``) and one row per data line
  (``file_id, line_no``, unique, and the 13 fields as raw text), read by
  ``raw_from_tables``.

Both give the same raw rows: the 13 canonical text columns, bound to the
header by name, null tokens turned into NULL, plus ``batch_ts``, the upload's
modified time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import parse_epoch_seconds
from strata.functions.text import header_key, identifier, is_csv_path, null_if_token
from strata.schemas import BATCH_COLUMN, LANDING_COLUMNS, TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A parquet table ``name`` stored in ``folder``, with its declared schema when known."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def header_keys(header: Column) -> Column:
    """The binding keys of a header array (trimmed, lower-case, spaces as '_')."""
    return F.transform(header, lambda h: header_key(h))


def header_ok(header: Column) -> Column:
    """True when the header binds every canonical column exactly once, in any order."""
    keys = header_keys(header)
    canon = F.array_sort(F.array(*[F.lit(c) for c in LANDING_COLUMNS]))
    return F.array_sort(keys) == canon


def header_kind(header: Column) -> Column:
    """'canonical', 'renamed', 'reordered' or 'mismatch' for a header array.

    Names are compared after identifier normalisation: 'renamed' when the
    normalised header equals the canonical list in order, 'reordered' when it
    holds the same names in another order.
    """
    canon = F.array(*[F.lit(c) for c in LANDING_COLUMNS])
    norm = F.transform(header, lambda h: identifier(h))
    return (
        F.when(header == canon, F.lit("canonical"))
        .when(norm == canon, F.lit("renamed"))
        .when(F.array_sort(norm) == F.array_sort(canon), F.lit("reordered"))
        .otherwise(F.lit("mismatch"))
    )


def csv_uploads(files: DataFrame) -> DataFrame:
    """Uploads whose object name ends in '.csv' in any case; other objects are not data."""
    return files.where(is_csv_path("path"))


def latest_versions(files: DataFrame) -> DataFrame:
    """The store's current objects: per path, the upload with the largest
    ``modified_ts``, equal times going to the larger ``file_id``."""
    best = F.max(F.struct("modified_ts", "file_id")).alias("v")
    return (
        files.groupBy("path")
        .agg(best)
        .select("path", F.col("v.modified_ts").alias("modified_ts"), F.col("v.file_id").alias("file_id"))
    )


def raw_lines(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Raw rows of every CSV upload of the export, with ``file_id`` and ``line_no``.

    A field is bound only when the upload's header names its column (after
    trimming, lower-casing and spaces to '_'); an unbound or missing field is
    NULL, as are the null tokens. ``batch_ts`` is the upload's modified time.

    The upload side is one small row per upload. Spark broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
    plans a shuffle join; adaptive execution re-checks that at run time.
    """
    keys = header_keys(F.col("header"))
    uploads = csv_uploads(files).select(
        "file_id",
        F.col("modified_ts").alias(BATCH_COLUMN),
        *[F.array_contains(keys, F.lit(c)).alias(f"__has_{c}") for c in LANDING_COLUMNS],
    )
    lines = rows.select("file_id", "line_no", *LANDING_COLUMNS)
    joined = lines.join(uploads, "file_id")
    fields = [
        F.when(F.col(f"__has_{c}"), null_if_token(F.col(c))).alias(c) for c in LANDING_COLUMNS
    ]
    return joined.select("file_id", "line_no", *fields, F.col(BATCH_COLUMN))


def clustered_by_transaction(lines: DataFrame) -> DataFrame:
    """Raw lines with ``txn_ts``, the parsed time, gathered by batch, time, sender and receiver.

    Silver's deduplication works on this key, and Spark plans it without another
    exchange. The time in the key spreads a busy sender-receiver pair over many tasks.
    """
    keyed = lines.withColumn("txn_ts", parse_epoch_seconds(F.col("timestamp")))
    return keyed.repartition(BATCH_COLUMN, "txn_ts", "sending_address", "receiving_address")


def lie_together(rows: DataFrame) -> bool:
    """True if the lines of most uploads are in one place of the table, as they are when uploads are appended.

    Then each task of a scan meets few uploads. Only ``file_id`` is read.
    """
    met = rows.select("file_id", F.spark_partition_id().alias("task")).distinct()
    pairs, uploads, tasks = met.agg(F.count(F.lit(1)), F.count_distinct("file_id"), F.count_distinct("task")).first()
    return pairs <= 2 * (uploads + tasks)


def raw_from_tables(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Raw rows of every CSV upload of the tabular landing export."""
    return raw_lines(files, rows).select(*LANDING_COLUMNS, F.col(BATCH_COLUMN))
