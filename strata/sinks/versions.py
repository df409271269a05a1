"""Parquet tables with a stored schema, changed one version at a time.

A table is a folder. Every write puts its rows into a part, a folder of its own;
then a small file under ``versions`` names the schema and the parts that make up
the table from now on. Readers take the newest such file, so they never see half
a write, a write that fails changes nothing, and a reader that started earlier
finishes on the parts it knows. Parts of a table with a batch column say how many
rows of each batch they hold, which also gives its high-water mark without a scan.

One writer per table is assumed; a second one is noticed and fails.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BATCH_COLUMN

#: Parts with a folder for each batch, and parts without.
BY_BATCH, MIXED = "by-batch", "mixed"
TARGET_BYTES = 128 << 20
#: Addresses are random hexadecimal text, which this codec halves.
CODEC = "zstd"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
#: Folders that this process made: it removes no others.
_made: set[str] = set()


class SchemaMismatch(ValueError):
    """Raised when rows don't have the columns and types of the table they are written to."""


@dataclass(frozen=True)
class Part:
    """``batches``: rows by batch time in microseconds; ``replaced``: batches that newer parts hold."""

    folder: str
    batches: dict[int, int]
    replaced: tuple[int, ...] = ()

    def without(self, batches: Iterable[int]) -> Part:
        gone = set(batches) & self.batches.keys()
        left = {b: n for b, n in self.batches.items() if b not in gone}
        return replace(self, batches=left, replaced=(*self.replaced, *sorted(gone)))


@dataclass(frozen=True)
class Version:
    number: int
    schema: T.StructType
    parts: tuple[Part, ...] = ()

    @property
    def batches(self) -> dict[int, int]:
        """Rows of each batch of the table."""
        return dict(sum((Counter(part.batches) for part in self.parts), Counter()))

    @property
    def mark(self) -> dt.datetime | None:
        """The newest batch that has rows."""
        return as_time(max(self.batches)) if self.batches else None


def made_here(folder: str) -> None:
    """Note that this process made ``folder`` and may delete it again."""
    _made.add(folder)


def as_time(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def as_micros(time: dt.datetime) -> int:
    return (time.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def file_system(spark: SparkSession, path: str):
    """The store's file system and ``path`` in it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def versions(spark: SparkSession, path: str) -> list[str]:
    """The table's version files, oldest first."""
    fs, folder = file_system(spark, f"{path}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n.endswith(".json"))


def read_version(spark: SparkSession, path: str, name: str) -> Version:
    fs, place = file_system(spark, f"{path}/versions/{name}")
    stream = fs.open(place)
    try:
        stored = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    parts = [Part(p["folder"], {int(b): n for b, n in p["batches"].items()}, tuple(p["replaced"])) for p in stored["parts"]]
    return Version(int(name.split(".")[0]), T.StructType.fromJson(stored["schema"]), tuple(parts))


def current(spark: SparkSession, path: str) -> Version | None:
    """The table as it is now; None if there is no table at ``path``."""
    names = versions(spark, path)
    return read_version(spark, path, names[-1]) if names else None


def publish(spark: SparkSession, path: str, version: Version) -> Version:
    """Make ``version`` the table's newest, in one step."""
    parts = [{"folder": p.folder, "batches": p.batches, "replaced": p.replaced} for p in version.parts]
    text = json.dumps({"schema": version.schema.jsonValue(), "parts": parts})
    fs, place = file_system(spark, f"{path}/versions/{version.number:010d}.json")
    _, written = file_system(spark, f"{path}/versions/{uuid.uuid4().hex}.tmp")
    stream = fs.create(written, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(place) or not fs.rename(written, place):
        raise RuntimeError(f"another writer changed {path}")
    return version


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> Version:
    """An empty table with ``schema``; a table that exists stays as it is."""
    return current(spark, path) or publish(spark, path, Version(1, schema))


def widen_table(spark: SparkSession, path: str, columns: Sequence[T.StructField]) -> Version:
    """Add ``columns`` at the end; rows written before have NULL there. Those it has are left alone."""
    table = current(spark, path)
    new = [c for c in columns if c.name not in table.schema.names]
    if not new:
        return table
    return publish(spark, path, Version(table.number + 1, T.StructType([*table.schema, *new]), table.parts))


def fitted(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """``df`` with its columns in the table's order; raises if names or types differ."""
    has, wants = ({f.name: f.dataType.simpleString() for f in s} for s in (df.schema, schema))
    if has != wants or len(df.columns) != len(has):
        wrong = sorted({f"{n} {t}" for n, t in has.items() ^ wants.items()})
        raise SchemaMismatch(f"rows don't fit the table {path}: {', '.join(wrong) or 'a column comes twice'}")
    return df.select(*schema.names)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[Part]) -> DataFrame:
    """The current rows of ``parts``."""
    found = []
    by_batch = [p for p in parts if p.folder.startswith(BY_BATCH)]
    if by_batch:
        # Each part is a partition of this read, and so is each batch in it.
        typed = T.StructType([*schema, T.StructField("write", T.StringType())])
        rows = spark.read.schema(typed).option("basePath", f"{path}/{BY_BATCH}").parquet(*[f"{path}/{p.folder}" for p in by_batch])
        for p in by_batch:
            if p.replaced:
                rows = rows.where((F.col("write") != p.folder.split("=")[1]) | ~in_batches(p.replaced))
        found.append(rows.select(*schema.names))
    mixed = [p for p in parts if not p.folder.startswith(BY_BATCH)]
    if whole := [f"{path}/{p.folder}" for p in mixed if not p.replaced]:
        found.append(spark.read.schema(schema).parquet(*whole))
    found += [spark.read.schema(schema).parquet(f"{path}/{p.folder}").where(~in_batches(p.replaced)) for p in mixed if p.replaced]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def in_batches(batches: Iterable[int]) -> F.Column:
    """Whether a row is of one of ``batches``, times in microseconds. As text, since thousands of literals take long to pass on one by one."""
    times = ", ".join(map(str, batches))
    return F.expr(f"unix_micros({BATCH_COLUMN}) IN ({times})") if times else F.lit(False)


def read_table(spark: SparkSession, path: str, since: dt.datetime | None = None) -> DataFrame:
    """The table's rows, with its own schema; from the batch ``since`` on, if given, of which only those parts are read."""
    table = current(spark, path)
    if table is None:
        raise FileNotFoundError(f"no table at {path}")
    if since is None:
        return read_parts(spark, path, table.schema, table.parts)
    parts = [p for p in table.parts if max(p.batches, default=-1) >= as_micros(since)]
    return read_parts(spark, path, table.schema, parts).where(F.col(BATCH_COLUMN) >= F.lit(since))


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table's newest batch; no other batch is read, not even to find it."""
    table = current(spark, path)
    return read_table(spark, path, table.mark) if table and table.batches else spark.createDataFrame([], table.schema)


@dataclass(frozen=True)
class Staged:
    """A written part that readers don't see yet."""

    path: str
    schema: T.StructType
    part: Part
    spark: SparkSession

    def rows(self) -> DataFrame:
        return read_parts(self.spark, self.path, self.schema, [self.part])

    def only(self, batches: Iterable[dt.datetime]) -> Staged:
        """This part as if it held nothing but ``batches``."""
        return replace(self, part=self.part.without(self.part.batches.keys() - {as_micros(b) for b in batches}))

    def replace_all(self) -> Version:
        """Make this part the whole table."""
        table = current(self.spark, self.path)
        return publish(self.spark, self.path, Version(table.number + 1 if table else 1, self.schema, (self.part,)))

    def add(self, batches: Iterable[int] = ()) -> Version:
        """Add this part to the table in place of all ``batches`` and of those it holds."""
        table = current(self.spark, self.path) or Version(0, self.schema)
        gone = {*batches, *self.part.batches}
        kept = [p.without(gone) if gone else p for p in table.parts]
        parts = [p for p in (*kept, self.part) if p.batches or BATCH_COLUMN not in self.schema.names]
        return publish(self.spark, self.path, Version(table.number + 1, self.schema, tuple(parts)))


    def append(self) -> Version:
        """Add this part's rows to those that its batches have."""
        table = current(self.spark, self.path)
        if not self.part.batches:
            return table
        return publish(self.spark, self.path, Version(table.number + 1, self.schema, (*table.parts, self.part)))


def stage(df: DataFrame, path: str, by_batch: bool = True, files: int | None = None, gathered: bool = False) -> Staged:
    """Write ``df`` as a part of the table at ``path``, which needs not exist yet.

    ``by_batch``: a folder for each batch. Rows are first gathered by batch, large
    batches split over tasks, so the number of files grows with the data and not
    with tasks times batches. ``gathered`` says that they are already, as rows read
    from such a table are, and saves moving them again. Otherwise rows are sorted by batch into about ``files`` files.
    """
    spark = df.sparkSession
    table = current(spark, path)
    schema = table.schema if table else T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    df = fitted(df, schema, path)
    folder = f"{BY_BATCH}/write={uuid.uuid4().hex}" if by_batch else f"{MIXED}/{uuid.uuid4().hex}"
    if by_batch:
        together = df if gathered else df.hint("rebalance", F.col(BATCH_COLUMN))
        together.write.partitionBy(BATCH_COLUMN).parquet(f"{path}/{folder}", compression=CODEC)
    elif files:
        # The second key splits a large batch over files.
        spread = df.withColumn("_spread", F.xxhash64(*df.columns)).repartitionByRange(files, BATCH_COLUMN, "_spread")
        spread.sortWithinPartitions(BATCH_COLUMN).drop("_spread").write.parquet(f"{path}/{folder}", compression=CODEC)
    else:
        df.write.parquet(f"{path}/{folder}", compression=CODEC)
    made_here(f"{path}/{folder}")
    part = Part(folder, {})
    if BATCH_COLUMN in schema.names:
        counts = read_parts(spark, path, schema, [part]).groupBy(F.unix_micros(BATCH_COLUMN)).count().collect()
        part = Part(folder, dict(sorted(map(tuple, counts))))
    return Staged(path, schema, part, spark)


def data_files(spark: SparkSession, path: str, parts: Sequence[Part]) -> DataFrame:
    """``folder, batch, bytes`` of each file that readers of ``parts`` read.

    ``batch`` is the time in microseconds of the one batch a file holds; NULL in mixed parts.
    """
    if not parts:
        return spark.createDataFrame([], "folder string, batch long, bytes long")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{path}/{p.folder}" for p in parts])
    folder = F.regexp_extract("path", rf"/((?:{BY_BATCH}/write=|{MIXED}/)[0-9a-f]+)/", 1)
    batch = F.nullif(F.regexp_extract("path", f"/{BATCH_COLUMN}=([^/]+)/", 1), F.lit(""))
    files = listed.select(folder.alias("folder"), F.unix_micros(F.url_decode(batch).cast("timestamp")).alias("batch"), F.col("length").alias("bytes"))
    for p in parts:
        if p.folder.startswith(BY_BATCH) and p.replaced:
            files = files.where((F.col("folder") != p.folder) | ~F.col("batch").isin(list(p.replaced)))
    return files


def merge_small_files(spark: SparkSession, path: str, target: int = TARGET_BYTES) -> Version:
    """Merge files that are on average under half of ``target`` bytes, across batches too, and split those well above it.

    The rows stay the same, and well-sized files are left alone. Readers that
    started before finish on the old files, which stay until
    :func:`remove_old_parts`. With at most one small file there is nothing to do.
    """
    table = current(spark, path)
    units = data_files(spark, path, table.parts).groupBy("folder", "batch").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size"))
    units = [u for u in units.collect() if not target / 2 <= u["size"] / u["n"] <= 1.5 * target]  # at most one for each batch
    if sum(u["n"] for u in units) <= 1 and not any(u["size"] > target for u in units):
        return table
    old, kept = [], []
    for p in table.parts:
        chosen = [b for u in units if u["folder"] == p.folder for b in ([u["batch"]] if u["batch"] is not None else p.batches)]
        if chosen:
            old.append(p.without(p.batches.keys() - set(chosen)))
        if not chosen or p.batches.keys() - set(chosen):
            kept.append(p.without(chosen))
    files = max(1, round(sum(u["size"] for u in units) / target / 0.75))
    new = stage(read_parts(spark, path, table.schema, old), path, by_batch=False, files=files)
    if new.part.batches != Version(0, table.schema, tuple(old)).batches:
        raise RuntimeError(f"rows of {path} changed while its files were merged")
    return publish(spark, path, Version(table.number + 1, table.schema, (*kept, new.part)))


def remove_old_parts(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Delete parts that none of the newest ``keep`` versions names; returns them.

    Only parts that this process wrote are deleted. Readers of older versions must be done.
    """
    names = versions(spark, path)[-keep:]
    used = {f"{path}/{p.folder}" for name in names for p in read_version(spark, path, name).parts}
    gone = sorted(f for f in _made if f.startswith(f"{path}/") and not any(f"{f}/".startswith(f"{u}/") for u in used))
    for folder in gone:
        fs, place = file_system(spark, folder)
        fs.delete(place, True)
        _made.discard(folder)
    return gone
