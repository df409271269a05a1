"""Continuous ingest of a landing folder into raw, restartable from a checkpoint.

Spark's file stream passes over names that start with '_' or '.', so the stream
has a source of its own. It reports the modified times at which objects appeared;
each micro-batch then loads all objects of those times, read as in a batch run, and
replaces these batches in raw. So a replay after a failure changes nothing, and an
object that arrives late for its batch brings the whole batch again.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from strata.schemas import BATCH_COLUMN
from strata.session import use_utc
from strata.sinks import ledger
from strata.sinks.tables import Warehouse, read_layer, write_batches
from strata.sources.objects import entries, list_csv_objects, modified_ms, read_csv_uploads, store


class UploadTimes(InputPartition):
    def __init__(self, times: list[int]):
        self.times = times


class UploadTimesReader(DataSourceStreamReader):
    """Progress is the newest modified time and how many objects have it."""

    def __init__(self, landing_dir: str):
        self.landing_dir = landing_dir

    def _objects(self) -> Counter[int]:
        fs, top = store(self.landing_dir)
        return Counter(modified_ms(info) for info in entries(fs, [top]))

    def initialOffset(self) -> dict:
        return {"newest": -1, "objects": 0}

    def latestOffset(self) -> dict:
        newest, objects = max(self._objects().items(), default=(-1, 0))
        return {"newest": newest, "objects": objects}

    def partitions(self, start: dict, end: dict) -> list[UploadTimes]:
        first = start["newest"] + (start["newest"] != end["newest"] or start["objects"] == end["objects"])
        return [UploadTimes(sorted(t for t in self._objects() if first <= t <= end["newest"]))]

    def read(self, partition: UploadTimes) -> Iterator[tuple[int]]:
        return ((t,) for t in partition.times)


class LandingUploads(DataSource):
    """The stream source ``landing-uploads``: modified times in milliseconds of new objects under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "landing-uploads"

    def schema(self) -> str:
        return "modified_ms long"

    def streamReader(self, schema) -> UploadTimesReader:
        return UploadTimesReader(self.options["path"])


def upload_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stream of ``batch_ts``, the modified times of CSV objects as they appear under ``landing_dir``."""
    spark.dataSource.register(LandingUploads)
    times = spark.readStream.format("landing-uploads").load(landing_dir)
    return times.select(F.timestamp_millis("modified_ms").alias("batch_ts"))


def ingest_batches(spark: SparkSession, landing_dir: str, warehouse: Warehouse, batches: list[dt.datetime]) -> None:
    """Load all objects modified at the given times, in place of what raw has of these batches."""
    if not batches:
        return
    use_utc(spark)
    objects = list_csv_objects(spark, landing_dir).where(F.col("modified_ts").isin(batches))
    columns = [c for c in read_layer(spark, warehouse, "raw").columns if c != BATCH_COLUMN]
    write_batches(read_csv_uploads(spark, landing_dir, objects, columns), warehouse.raw, batches)
    ledger.record(spark, warehouse, "raw", batches)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` runs until caught up, then stops."""
    use_utc(spark)
    writer = upload_times(spark, landing_dir).writeStream.foreachBatch(
        lambda df, _epoch: ingest_batches(df.sparkSession, landing_dir, warehouse, ledger.times(df))
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
