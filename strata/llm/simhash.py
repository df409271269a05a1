"""Near-duplicate documents by SimHash and ball hashing.

Each document gets a 64-bit fingerprint. To find all fingerprints within a few
bits of each other, every distinct fingerprint emits all variants within half
that distance; two fingerprints in range meet in at least one variant (in the
middle). The shuffle is on variants, so its groups are at most a ball of
variants in size, whatever the data; exact copies share one fingerprint and
take part once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.session import write_work_table

BITS = 64
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        h = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at : at + SHINGLES_AT_ONCE]]
        bits = np.unpackbits(np.array(h, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(spans), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def ball(radius: int) -> list[int]:
    """Masks of at most ``radius`` bits, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``src, dst`` fingerprints that join every pair within ``max_distance`` bits.

    Within one variant each member is tied to the smallest one it is close
    enough to. For an even distance any two members of a variant are in range,
    so a star per variant joins the same components as all pairs would; for an
    odd distance the pairs of a variant, at most a ball squared, are compared.
    """
    radius = math.ceil(max_distance / 2)
    masks = F.array(*[F.lit(m).cast("long") for m in ball(radius)])
    variants = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    if max_distance % 2:
        other = variants.select(F.col("fingerprint").alias("dst"), "variant")
        met = variants.withColumnRenamed("fingerprint", "src").join(other, "variant")
    else:
        least = F.min("fingerprint").over(Window.partitionBy("variant"))
        met = variants.select(F.col("fingerprint").alias("src"), least.alias("dst"))
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    return met.where((F.col("src") != F.col("dst")) & (apart <= max_distance)).select("src", "dst").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_distance`` bits apart. Null and empty texts have
    fingerprint zero and are linked like any other; texts of fewer words than a
    shingle are one shingle; repeated rows come back as often as they came in.
    Other columns of ``docs`` are ignored.
    """
    marked, _ = write_work_table(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    near = connected_components(distinct.select(F.col("fingerprint").alias("id")), links(distinct, max_distance))
    members = distinct.join(near, distinct["fingerprint"] == near["id"]).select("fingerprint", "first_id", "component")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of = members.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row left of each group: the one with the smallest id, or the first of equals.

    Ids may repeat or be null; a row without an id stays only where its whole group has none.
    """
    # Row numbers are stored, as a second reading of the same rows could number them otherwise.
    numbered, _ = write_work_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    found = near_duplicates(numbered.select(place.alias("doc_id"), "text"), shingle, max_distance)
    extra = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id._row")
    return numbered.join(extra, "_row", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", shown.alias("fingerprint"), "component_id")
