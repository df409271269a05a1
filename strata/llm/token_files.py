"""Flat token files of a corpus, and the token count of each document told from them alone."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.token_counts import document_tokens
from strata.llm.tokens import encoder, vocabulary
from strata.session import work_dir, write_work_table

END_OF_TEXT = 50256
#: Keeps the scan's partitions alike in both jobs below, however many executors there are by then.
PARTITIONS = "spark.sql.files.minPartitionNum"


def write_token_files(docs: DataFrame, folder: str, ranks: bytes | None = None) -> DataFrame:
    """Write the texts' ids to ``folder``, each text ended by the end-of-text id; returns ``doc_id, file, document``.

    Each partition of ``docs`` becomes one file, ``part-<number>``, of 16-bit ids
    without an index. ``document`` is a row's place in its file, from 0. Null and
    empty texts are an end-of-text id alone; where a text spells out the end-of-text
    mark, that is ordinary text. ``docs`` must come from a plain scan, as it is read twice.
    """
    spark, ranks = docs.sparkSession, ranks or vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, marks=False)
        for b in batches:
            ids = [encode(text.as_py()).astype("<u2").tobytes() for text in b.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    before = spark.conf.get(PARTITIONS, None)
    spark.conf.set(PARTITIONS, before or "8")
    try:
        # The text writer puts the bytes as they are; its line separator is the end-of-text id.
        separator = END_OF_TEXT.to_bytes(2, "little").decode("latin-1")
        writer = docs.select("text").mapInArrow(run, "ids binary").select(F.col("ids").cast("string")).write
        writer.option("encoding", "ISO-8859-1").option("lineSep", separator).text(folder)
        row = F.monotonically_increasing_id()
        places = docs.select("doc_id", F.shiftright(row, 33).alias("file"), row.bitwiseAND((1 << 33) - 1).alias("document"))
        return write_work_table(places, "token-file-documents")[0]
    finally:
        if before is None:
            spark.conf.unset(PARTITIONS)


def matched(found: DataFrame, ids: DataFrame) -> DataFrame:
    """Both joined on ``file, document``; an error if either has a place that the other lacks."""
    both = found.withColumn("_found", F.lit(True)).join(ids.withColumn("_written", F.lit(True)), ["file", "document"], "full")
    wrong = F.raise_error(F.concat(F.lit("documents found and written differ in token file "), F.col("file").cast("string")))
    return both.where(F.when(F.col("_found") & F.col("_written"), True).otherwise(wrong.cast("boolean")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, path, document, start, n_tokens``: the corpus as token files, and the counts found in these.

    Fails if a file doesn't hold as many documents as rows were written to it.
    """
    files = work_dir(spark, "token-files")
    ids = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files)
    found = document_tokens(spark, files, END_OF_TEXT).withColumn("file", F.regexp_extract("path", r"part-(\d+)", 1).cast("long"))
    return matched(found, ids).select("doc_id", "path", "document", "start", "n_tokens")
