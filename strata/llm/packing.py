"""Packing of documents into fixed-length training sequences.

Only the histogram of piece lengths decides how sequences are filled, so the
driver works on at most one count per length, whatever the corpus. The filling
patterns come from the configuration linear program: how many sequences, in
fractions, take each pattern so that all pieces have a place. Multiplicative
weights solve it. Lengths that the patterns cover too little rise in price, those
covered too much fall, and a knapsack program finds better patterns at these
prices, until the solution is close to the bound that the prices prove. It is then
rounded to whole sequences; what that leaves over is solved again while this
places much of it, and the rest is placed best-fit.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokens import encoder, vocabulary
from strata.session import write_work_table

CAPACITY = 2048
SEPARATOR = 0
#: The program is solved to this share above its bound, or for so many rounds of pricing.
GAP, ROUNDS = 0.001, 60
#: Updates of the patterns' shares in each round, and how sharply prices follow coverage in the first and last one.
UPDATES, SHARPNESS = 50, (1, 40)
#: Patterns join when worth this share of the best one, at this share of what would cover their length.
NEARLY_BEST, FIRST_SHARE = 0.85, 0.3
#: The rest is solved again while this places more than a tenth of it.
WORTHWHILE = 0.1
#: Pieces of one length that one task may number.
RANKED_AT_ONCE = 5_000
#: ``lengths`` of the pieces in a sequence, and how many sequences are filled so.
Pattern = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, capacity: int, ranks: bytes) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and a separator, cut where too long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for b in batches:
            rows, found = [], []
            for row, text in enumerate(b.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(SEPARATOR)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (at, to) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    found.append((piece, at, to - at, zlib.crc32(ids[at:to].tobytes())))
            numbers = np.array(found, np.int64).reshape(-1, 4)
            columns = [b.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers[:, 0].astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(numbers[:, i]) for i in (1, 2, 3)]], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_patterns(values: np.ndarray, capacity: int) -> tuple[list[list[int]], np.ndarray]:
    """For each length on offer the most valuable pattern that holds it, and their values.

    ``values[l - 1]`` is that of length ``l``, 0 if it is not on offer. One knapsack
    table serves all: a pattern is a first piece and the best filling of what it leaves.
    """
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        offers = values[:room] + best[room - 1 :: -1][:room]
        taken[room] = room - offers[::-1].argmax()  # the longest of equals; short ones fill gaps later
        best[room] = offers[taken[room] - 1]
    lengths = np.flatnonzero(values) + 1
    patterns, room = [[length] for length in lengths.tolist()], capacity - lengths
    going = np.arange(len(lengths))
    while len(going):
        piece = taken[room[going]]
        fits = (room[going] > 0) & (values[piece - 1] > 0)
        going, piece = going[fits], piece[fits]
        for i, length in zip(going.tolist(), piece.tolist()):
            patterns[i].append(length)
        room[going] -= piece
    return patterns, values[lengths - 1] + best[capacity - lengths]


def linear_program(counts: np.ndarray, capacity: int) -> tuple[list[tuple[int, ...]], np.ndarray, float]:
    """Patterns, the fractional number of sequences that take each, and a lower bound on all sequences."""
    lengths = np.flatnonzero(counts)
    n, size = counts[lengths].astype(float), lengths / capacity
    number = np.zeros(capacity + 1, np.int64)
    number[lengths] = np.arange(len(lengths))
    prices, bound, known, missing = size, 0.0, {}, 1.0
    shares, owner, held = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for sharpness in np.geomspace(*SHARPNESS, ROUNDS):
        values = np.zeros(capacity)
        values[lengths - 1] = prices
        patterns, worth = best_patterns(values, capacity)
        # No pattern is worth more than the best, so this many sequences are needed at least.
        bound = max(bound, float(prices @ n / worth.max()))
        new = {}
        for i in np.flatnonzero(worth >= (NEARLY_BEST * worth.max() if known else 0)).tolist():
            pattern = tuple(sorted(patterns[i], reverse=True))
            if pattern not in known:
                new[pattern] = n[i] / pattern.count(lengths[i]) * (FIRST_SHARE if len(shares) else 1)
                known[pattern] = len(known)
        owner = np.concatenate([owner, *[np.full(len(p), known[p]) for p in new]])
        held = np.concatenate([held, *[number[list(p)] for p in new]])
        shares = np.concatenate([shares, list(new.values())])
        for _ in range(UPDATES):
            covered = np.bincount(held, shares[owner], len(n)) / n
            prices = size * np.maximum(covered, 1e-9) ** -sharpness
            prices /= prices.max()
            worth = np.bincount(owner, prices[held], len(shares))
            shares = shares * (worth / (shares @ worth / shares.sum())) ** (1 / sharpness)
            shares /= np.average(np.bincount(held, shares[owner], len(n)) / n, weights=n * size)
        before, missing = missing, np.maximum(1 - np.bincount(held, shares[owner], len(n)) / n, 0) @ (n * size) / (n @ size)
        # With very many lengths full patterns abound; what they miss is solved with the rest.
        if shares.sum() <= (1 + GAP) * bound and (missing <= GAP or 0.1 < 0.97 * before < missing):
            break
    return list(known), shares, bound


def rounded(patterns: list[tuple[int, ...]], shares: np.ndarray, left: np.ndarray) -> list[Pattern]:
    """Whole numbers of sequences, the most frequent patterns first; takes their pieces out of ``left``."""
    chosen = []
    for i in np.argsort(-shares, kind="stable").tolist():
        lengths, each = np.unique(patterns[i], return_counts=True)
        times = min(round(float(shares[i])), int((left[lengths] // each).min()))
        if times:
            left[lengths] -= times * each
            chosen.append((patterns[i], times))
    return chosen


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns for all of ``counts``: longest first, each into the fullest sequences that have room."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            room = min((r for r, groups in by_room.items() if r >= length and groups), default=None)
            if room is None:
                each = capacity // length
                held, times = ((length,) * each, n // each) if n >= each else ((length,) * n, 1)
                by_room[capacity - len(held) * length].append((held, times))
                n -= len(held) * times
                continue
            held, times = by_room[room].pop()
            if times > n:
                by_room[room].append((held, times - n))
            by_room[room - length].append(((*held, length), min(times, n)))
            n -= min(times, n)
    return [group for groups in by_room.values() for group in groups]


def plan(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that place every piece of ``counts``, the number of pieces by length."""
    lengths, left, chosen = np.arange(capacity + 1), counts.astype(np.int64).copy(), []
    while before := int(left @ lengths):
        patterns, shares, _ = linear_program(left, capacity)
        chosen += rounded(patterns, shares, left)
        if before - left @ lengths <= WORTHWHILE * before:
            break
    # A few pieces may fit better without the program.
    plans = chosen + best_fit(left, capacity), best_fit(counts, capacity)
    return min(plans, key=lambda patterns: sum(times for _, times in patterns))


def places(patterns: list[Pattern]) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset``: where the pieces of a length go, in order of rank."""
    found, sequence, rank = [], 0, defaultdict(int)
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            found.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return np.array(sorted(found), np.int64).reshape(-1, 4)


def ranked(pieces: DataFrame, most: int) -> DataFrame:
    """``pieces`` with ``rank``, a gapless number from 0 among those of one length; ``most`` of any length."""
    salts = -(-most // RANKED_AT_ONCE) or 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    sizes = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    joined = salted.withColumn("own", own).join(sizes.select("length", "salt", before.alias("before")), ["length", "salt"])
    return joined.withColumn("rank", F.col("own") + F.col("before")).select(*pieces.columns, "rank")


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY, ranks: bytes | None = None) -> DataFrame:
    """Where each document's tokens go: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and one separator. Documents of more than
    ``capacity`` tokens are cut into pieces of that length, the first one taking
    the rest; all others stay whole. Null and empty texts are a separator alone.
    Repeated rows are packed each. Other columns of ``docs`` are ignored.
    """
    pieces, _ = write_work_table(token_pieces(docs, capacity, ranks or vocabulary()), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    table = places(plan(counts, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for b in batches:
            length, rank = (b.column(b.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            sequence = table[at, 2] + rank - table[at, 1]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(sequence), pa.array(table[at, 3])], names)

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked(pieces, int(counts.max())).mapInArrow(run, f"{schema}, sequence_id long, offset long")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed."""
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
