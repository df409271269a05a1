"""Shards of nearly equal bytes, by histogram sort.

Documents are ordered by a key. Candidate boundaries are probed: one pass over
the slim table of keys and sizes counts the exact bytes below every candidate,
the gaps around each wanted boundary are probed more finely in the next pass,
and when all boundaries are close enough the documents are exchanged once. The
counts also say how many rows precede each exchanged piece, so places inside a
shard need no task that sees a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import drop_work_table, write_work_table

#: Equal texts are neighbours: the upper half of the key is the text's, the lower half that of the stored row's number.
KEY = "shiftleft(cast(hash(text) AS bigint), 32) + (xxhash64(_row) & 4294967295)"
SIZE = "cast(octet_length(coalesce(text, '')) + 1 AS bigint)"
PROBES = 48
#: Rows are numbered within pieces of about so many bytes, or larger ones where that would make too many.
PIECE_BYTES, MOST_PIECES = 32 << 20, 1 << 14
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def counted(keys: DataFrame, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted ``bounds``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, total = np.array(bounds, np.int64), np.zeros((2, len(bounds) + 1), np.int64)
        for b in batches:
            slot = np.searchsorted(edges, b.column(0).to_numpy(), "right")
            np.add.at(total[0], slot, b.column(1).to_numpy())
            np.add.at(total[1], slot, 1)
        full = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[0, full]), pa.array(total[1, full])], ["slot", "bytes", "n"])

    sums = keys.mapInArrow(run, "slot long, bytes long, n long").groupBy("slot").agg(F.sum("bytes"), F.sum("n")).collect()
    histogram = np.zeros((2, len(bounds) + 1), np.int64)
    for slot, size, n in sums:
        histogram[:, slot] = size, n
    below = np.cumsum(histogram, axis=1)[:, :-1]
    return below[0], below[1]


def probes(low: int, high: int) -> list[int]:
    """Candidates inside ``(low, high)``, between groups of equal texts while there is room."""
    between = [low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1)]
    if high - low > PROBES << 33:
        between = [p >> 32 << 32 for p in between]
    return [p for p in between if low < p < high]


def boundaries(keys: DataFrame, wanted: list[tuple[int, int]]) -> list[int]:
    """For each wanted ``(bytes below, tolerance)`` a key boundary that meets it, or the nearest there is."""
    gaps = [(LOWEST, HIGHEST)] * len(wanted)
    best = [(bytes_below, LOWEST) for bytes_below, _ in wanted]  # distance, boundary
    while True:
        open_ones = [i for i, (_, tolerance) in enumerate(wanted) if best[i][0] > tolerance and gaps[i][1] - gaps[i][0] > 1]
        bounds = sorted({p for i in open_ones for p in probes(*gaps[i])})
        if not bounds:
            return sorted(b for _, b in best)
        below, _ = counted(keys, bounds)
        for i in open_ones:
            target = wanted[i][0]
            at = int(np.searchsorted(below, target, "right"))
            low, high = gaps[i]
            near = [j for j in (at - 1, at) if 0 <= j < len(bounds)]
            best[i] = min([best[i], *((abs(int(below[j]) - target), bounds[j]) for j in near)])
            gaps[i] = (max(low, bounds[at - 1]) if at else low, min(high, bounds[at]) if at < len(bounds) else high)


def piece_bounds(keys: DataFrame, edges: list[int], total: int) -> tuple[list[int], np.ndarray]:
    """Boundaries of the exchanged pieces, ``edges`` among them, and the rows below each.

    Keys are hashes, so even steps make even pieces, but for texts that stand in
    many rows or are very long; what is still too large is cut up again.
    """
    pieces = min(MOST_PIECES, total // PIECE_BYTES + 1)
    most = 2 * max(PIECE_BYTES, total // pieces)
    bounds = sorted({*edges, *(LOWEST + (i << 64) // pieces for i in range(1, pieces))})
    while bounds:
        size, rows = counted(keys, bounds)
        limits = [LOWEST, *bounds, HIGHEST]
        large = np.diff(size, prepend=0, append=total) > most
        several = np.append(np.diff(rows, prepend=0) > 1, True)
        inner = {p for i in np.flatnonzero(large & several) for p in probes(limits[i], limits[i + 1])}
        if not inner:
            return bounds, rows
        bounds = sorted({*bounds, *inner})
    return [], np.zeros(0, np.int64)


def sharded(docs: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``_size``, ``_shard`` (0 to ``shards`` - 1) and ``_slot``, the gapless place in the shard.

    A row's size is its text's UTF-8 bytes plus 1; null texts have none. Shard
    sizes differ from the mean by ``tolerance`` of it, or by less than one
    document. Equal texts stay in one shard unless a boundary must run between
    them. Ids may repeat or be null. Needs ``text``; other columns pass through.
    """
    # Row numbers are stored, as a second reading of the same rows could number them otherwise.
    stored, _ = write_work_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    keyed = stored.withColumns({"_key": F.expr(KEY), "_size": F.expr(SIZE)})
    keys, path = write_work_table(keyed.select("_key", "_size"), "shard-keys")
    total = keys.agg(F.sum("_size")).first()[0] or 0
    close = int(tolerance * total / shards)
    edges = boundaries(keys, [(total * i // shards, close) for i in range(1, shards)])
    bounds, rows = piece_bounds(keys, edges, total)
    drop_work_table(docs.sparkSession, path)

    limits, starts = np.array(bounds, np.int64), np.concatenate([[0], rows]).astype(np.int64)
    shard = np.searchsorted(np.array(edges, np.int64), np.concatenate([[LOWEST], limits]), "right").astype(np.int32)
    before = starts - starts[np.searchsorted(shard, shard)]  # rows of the shard in earlier pieces

    def held(key: pa.Array) -> pa.Array:
        piece = np.searchsorted(limits, key.to_numpy(), "right")
        return pa.StructArray.from_arrays([pa.array(piece), pa.array(shard[piece]), pa.array(before[piece])], ["piece", "shard", "before"])

    held = F.arrow_udf(held, "piece long, shard int, before long")
    order = Window.partitionBy("_held.piece").orderBy("_key", "_row")
    placed = keyed.withColumn("_held", held("_key")).withColumn("_place", F.row_number().over(order) - 1)
    return placed.select(*docs.columns, "_size", F.col("_held.shard").alias("_shard"), (F.col("_held.before") + F.col("_place")).alias("_slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, shards being of equal bytes."""
    placed = sharded(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
