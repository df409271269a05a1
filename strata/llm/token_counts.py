"""Token counts of the documents in flat token files that have no index.

Such a file is nothing but token ids, each document ended by a separator id. It
is read in blocks, in parallel; each block reports where its separators are, and
a prefix scan over the blocks' summaries tells where the document that runs into
a block began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import write_work_table

BLOCK_BYTES = 8 << 20


def separators(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """``path, block, ends``: the places of the separators in each block, counted in tokens of the file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for path, at, size in zip(b.column(0).to_pylist(), b.column(2).to_pylist(), b.column(3).to_pylist()):
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path)
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(size, at), f"<u{width}")
                found.append(np.flatnonzero(ids == separator) + at // width)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, pa.list_(pa.int64()))], ["path", "block", "ends"])

    return blocks.select("path", "block", "at", "size").mapInArrow(run, "path string, block long, ends array<long>")


def document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, document, start, n_tokens`` of each document in the token files under ``folder``.

    ``document`` is its number in the file, from 0; ``start`` the tokens before it;
    ``n_tokens`` leaves out the separator. Two separators in a row enclose an empty
    document; what follows the last separator, if anything, is a document too.
    Empty files have none. ``width``: bytes of an id (little-endian, unsigned). A
    size that isn't a multiple of it is an error.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(folder).select("path", "length").where("length > 0")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(F.raise_error(F.concat(F.lit("cut off inside a token: "), "path")))
    step = block_bytes // width * width
    starts = files.select("path", whole.alias("length")).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("at"))
    blocks = starts.select("path", (F.col("at") / step).cast("long").alias("block"), "at", F.least(F.lit(step), F.col("length") - F.col("at")).cast("long").alias("size"))
    found, _ = write_work_table(separators(blocks.repartition("path", "block"), separator, width), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = summary.select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("begin")
    )
    told = found.join(carried, ["path", "block"])
    ended = told.select("path", "documents", "begin", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("begin")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    ended = ended.select("path", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"), "end")
    total = summary.groupBy("path").agg(F.sum("n").cast("long").alias("document"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"))
    rest = total.join(files.select("path", (F.col("length") / width).cast("long").alias("end")), "path").where("end > start")
    return ended.unionByName(rest).select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
