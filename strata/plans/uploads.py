"""The landing store's upload catalogue: manifest, pending work, batches, drift and marks.

These read the upload table (one row per upload: file_id, path, modified_ts,
header) and, for line counts and marks, the line table. None of them reads
file contents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import identifier, is_csv_path
from strata.operators.marks import oldest_pending
from strata.plans import build, jobs
from strata.plans.layers_sql import WS, with_layers
from strata.sinks.tables import LAYER_SCHEMAS, Warehouse
from strata.sinks.versions import current
from strata.sources.landing import csv_uploads, header_kind, header_ok, latest_versions, raw_from_tables

DEFAULT_MARK = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_PATH_PART = "/2025/06/"


class MissingObjects(LookupError):
    """Raised when requested landing objects have no upload."""


def landing_manifest(files: DataFrame) -> DataFrame:
    """Current CSV objects: per path, the latest upload's modified time."""
    return latest_versions(csv_uploads(files)).select("path", "modified_ts")


def file_modified_time(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Latest modified time of each requested path; raises naming any path with no upload.

    ``paths`` is a one-column DataFrame of path texts, matched exactly.
    """
    latest = files.groupBy("path").agg(F.max("modified_ts").alias("modified_ts"))
    requested = paths.select("path").distinct()
    missing = requested.join(latest, "path", "left_anti").orderBy("path").toLocalIterator()
    if named := ", ".join(r["path"] for r in missing):
        raise MissingObjects(f"no upload for landing object(s): {named}")
    return requested.join(latest, "path")


def pending_files(files: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """CSV uploads modified strictly after ``mark``; every CSV upload when it is None."""
    up = csv_uploads(files)
    if mark is not None:
        up = up.where(F.col("modified_ts") > F.lit(mark))
    return up.select("file_id", "path", "modified_ts")


def next_batch(files: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """The pending uploads sharing the smallest modified time: the next batch."""
    return oldest_pending(pending_files(files, mark), "modified_ts")


def line_counts(rows: DataFrame) -> DataFrame:
    """Data lines per upload."""
    return rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))


def upload_inventory(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every upload: CSV or not, its lines, whether it is the current version, header usable."""
    w = Window.partitionBy("path")
    version = F.struct("modified_ts", "file_id")
    return (
        files.join(line_counts(rows), "file_id", "left")
        .select(
            "file_id",
            "path",
            is_csv_path("path").alias("is_csv"),
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
            (F.max(version).over(w) == version).alias("is_latest"),
            header_ok(F.col("header")).alias("header_ok"),
        )
    )


def upload_batches(files: DataFrame, rows: DataFrame) -> DataFrame:
    """CSV uploads grouped by identical modified time: uploads, lines and empty uploads."""
    up = csv_uploads(files).select("file_id", "modified_ts").join(line_counts(rows), "file_id", "left")
    n = F.coalesce("line_count", F.lit(0))
    return up.groupBy(F.col("modified_ts").alias("batch_ts")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum(n).cast("long").alias("lines"),
        F.count_if(n == 0).alias("empty_uploads"),
    )


def overwritten_paths(files: DataFrame) -> DataFrame:
    """Paths uploaded more than once, any extension, with their first and last times."""
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("modified_ts").alias("first_modified_ts"),
            F.max("modified_ts").alias("last_modified_ts"),
        )
        .where(F.col("versions") >= 2)
    )


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Uploads whose header is not exactly the canonical list: renamed, reordered or mismatch."""
    kind = header_kind(F.col("header"))
    return files.select("file_id", "path", kind.alias("kind")).where(F.col("kind") != "canonical")


def normalize_column_names(files: DataFrame) -> DataFrame:
    """One row per header entry: file_id, 1-based position, original and normalised name."""
    entries = files.select("file_id", F.posexplode("header").alias("pos", "original"))
    return entries.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "original",
        identifier(F.col("original")).alias("normalized"),
    )


def high_water_mark(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The newest batch time of each layer, NULL for an empty one; told from the tables' versions, not their rows."""
    tables = {layer: current(spark, getattr(warehouse, layer)) for layer in LAYER_SCHEMAS}
    marks = [(layer, table.mark if table else None) for layer, table in tables.items()]
    return spark.createDataFrame(marks, "layer string, mark timestamp")


def freshness_gate(files: DataFrame, rows: DataFrame, cut: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Is raw (all uploads) newer than bronze (uploads at or before ``cut``)?"""
    source = raw_from_tables(files, rows).agg(F.max("batch_ts").alias("source_mark"))
    target = raw_from_tables(files.where(F.col("modified_ts") <= F.lit(cut)), rows).agg(
        F.max("batch_ts").alias("target_mark")
    )
    s, t = F.col("source_mark"), F.col("target_mark")
    has_new = F.when(s.isNull(), F.lit(False)).when(t.isNull(), F.lit(True)).otherwise(s > t)
    return source.crossJoin(target).select("source_mark", "target_mark", has_new.alias("has_new_data"))


# ---------------------------------------------------------------- jobs


def _files(spark, folder):
    return build.landing_files(spark, folder)


def _rows(spark, folder):
    return build.landing_rows(spark, folder)


def landing_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing_manifest(_files(spark, folder))


def file_modified_time_job(spark: SparkSession, folder: str, paths: Iterable[str] | None = None) -> DataFrame:
    """Default request: every distinct path containing '/2025/06/'."""
    files = _files(spark, folder)
    if paths is None:
        requested = files.where(F.col("path").contains(DEFAULT_PATH_PART)).select("path").distinct()
    else:
        requested = spark.createDataFrame([(p,) for p in paths], "path string")
    return file_modified_time(files, requested)


def pending_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return pending_files(_files(spark, folder))


def next_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return next_batch(_files(spark, folder))


def upload_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return upload_inventory(_files(spark, folder), _rows(spark, folder))


def upload_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return upload_batches(_files(spark, folder), _rows(spark, folder))


def overwritten_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return overwritten_paths(_files(spark, folder))


def schema_drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_drift_report(_files(spark, folder))


def normalize_column_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_column_names(_files(spark, folder))


def high_water_mark_job(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Marks of the layers loaded from the uploads modified at or before ``cut``."""
    warehouse = jobs.warehouse_for(spark, "high_water_mark")
    jobs.load_layers(spark, _files(spark, folder).where(F.col("modified_ts") <= F.lit(cut)), _rows(spark, folder), warehouse)
    return high_water_mark(spark, warehouse)


def freshness_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    return freshness_gate(_files(spark, folder), _rows(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CSV = "lower(path) LIKE '%.csv'"
_MARK = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

LANDING_MANIFEST_SQL = f"""SELECT path, modified_ts FROM landing_files WHERE {_CSV}
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_ts DESC, file_id DESC) = 1"""

FILE_MODIFIED_TIME_SQL = """SELECT path, max(modified_ts) AS modified_ts FROM landing_files
WHERE path LIKE '%/2025/06/%' GROUP BY path"""

PENDING_FILES_SQL = f"SELECT file_id, path, modified_ts FROM landing_files WHERE {_CSV} AND modified_ts > {_MARK}"

NEXT_BATCH_SQL = f"""WITH p AS ({PENDING_FILES_SQL})
SELECT * FROM p WHERE modified_ts = (SELECT min(modified_ts) FROM p)"""

_LINES = "(SELECT file_id, count(DISTINCT line_no) AS n FROM landing_rows GROUP BY file_id)"
_CANON = "['timestamp', 'sending_address', 'receiving_address', 'amount', 'transaction_type', 'location_region', 'ip_prefix', 'login_frequency', 'session_duration', 'purchase_pattern', 'age_group', 'risk_score', 'anomaly']"

UPLOAD_INVENTORY_SQL = f"""SELECT f.file_id, f.path, lower(f.path) LIKE '%.csv' AS is_csv, coalesce(l.n, 0) AS line_count,
       row_number() OVER (PARTITION BY f.path ORDER BY f.modified_ts DESC, f.file_id DESC) = 1 AS is_latest,
       list_sort(list_transform(f.header, lambda h: replace(lower(trim(h, {WS})), ' ', '_'))) = list_sort({_CANON}) AS header_ok
FROM landing_files f LEFT JOIN {_LINES} l USING (file_id)"""

UPLOAD_BATCHES_SQL = f"""SELECT f.modified_ts AS batch_ts, count(*) AS uploads, coalesce(sum(l.n), 0)::BIGINT AS lines,
       count(*) FILTER (WHERE coalesce(l.n, 0) = 0) AS empty_uploads
FROM landing_files f LEFT JOIN {_LINES} l USING (file_id) WHERE {_CSV.replace('path', 'f.path')} GROUP BY 1"""

OVERWRITTEN_PATHS_SQL = """SELECT path, count(*) AS versions, min(modified_ts) AS first_modified_ts, max(modified_ts) AS last_modified_ts
FROM landing_files GROUP BY path HAVING count(*) >= 2"""

_NORM = f"regexp_replace(replace(lower(trim(h, {WS})), ' ', '_'), '[^\\w\\s]', '', 'g')"

SCHEMA_DRIFT_REPORT_SQL = f"""SELECT file_id, path, CASE
  WHEN list_transform(header, lambda h: {_NORM}) = {_CANON} THEN 'renamed'
  WHEN list_sort(list_transform(header, lambda h: {_NORM})) = list_sort({_CANON}) THEN 'reordered'
  ELSE 'mismatch' END AS kind
FROM landing_files WHERE header <> {_CANON}"""

NORMALIZE_COLUMN_NAMES_SQL = f"""SELECT file_id, CAST(pos AS INTEGER) AS position, h AS original, {_NORM} AS normalized
FROM (SELECT file_id, unnest(header) AS h, unnest(range(1, len(header) + 1)) AS pos FROM landing_files)"""

FRESHNESS_GATE_SQL = with_layers(
    f"""SELECT s.m AS source_mark, t.m AS target_mark,
  CASE WHEN s.m IS NULL THEN false WHEN t.m IS NULL THEN true ELSE s.m > t.m END AS has_new_data
FROM (SELECT max(batch_ts) AS m FROM raw) s, (SELECT max(batch_ts) AS m FROM raw WHERE batch_ts <= {_MARK}) t"""
)

HIGH_WATER_MARK_SQL = with_layers(
    f"""SELECT 'raw' AS layer, (SELECT max(batch_ts) FROM raw WHERE batch_ts <= {_MARK}) AS mark
UNION ALL SELECT 'bronze', (SELECT max(batch_ts) FROM bronze WHERE batch_ts <= {_MARK})
UNION ALL SELECT 'silver', (SELECT max(batch_ts) FROM deduplicated
  WHERE batch_ts <= {_MARK} AND txn_ts IS NOT NULL AND sender IS NOT NULL AND receiver IS NOT NULL
    AND amount IS NOT NULL AND amount >= 0)"""
)
