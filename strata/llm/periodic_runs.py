"""Stretches of a text in which a sequence of words repeats over and over.

The question behind all of it is how far two places of a text read alike. Only
suffixes at the places of a difference cover are sorted: from any two places a
few words lead to two places of the cover, and from there the range minimum of
common prefixes answers. For each period a grid of places is asked, spaced so
that every run long enough holds one of them, in harmonic numbers altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text_hashes import WHITE_SPACE, find_words, text_chunks

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The differences of these places give every number modulo MODULUS.
COVER, MODULUS = np.array([3, 6, 7, 12, 14]), 21
#: Grid places looked at together.
AT_ONCE = 1 << 20

_PLACE = np.full(MODULUS, -1)
_PLACE[COVER] = np.arange(len(COVER))
_ALIKE = (_PLACE[(np.arange(MODULUS)[:, None] + np.arange(MODULUS)) % MODULUS] >= 0)
#: Words from places i and j (modulo MODULUS) to the next two places of the cover.
_STEPS = np.argmax(_ALIKE[:, None] & _ALIKE[None, :], axis=2)


def ranked(keys: np.ndarray) -> np.ndarray:
    """Each value's rank among the distinct ones."""
    order = np.argsort(keys)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])[: len(keys)]
    return rank


class CommonPrefixes:
    """How many words are alike from two places of ``words`` on.

    No suffix may begin with another one, as where each text ends in a number of its own.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * MODULUS, -1)])
        self.minima: list[np.ndarray] | None = None

    def _sort(self) -> None:
        """Ranks of the suffixes at the cover's places and minima of neighbours' common prefixes."""
        blocks = len(self.words) // MODULUS - 1
        places = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        rank = np.zeros(len(places), np.int64)
        bits = int(self.words.max() + 1).bit_length()
        at_once = max(1, (63 - len(places).bit_length()) // bits)
        for to in range(MODULUS, 0, -at_once):  # the first word counts most
            key = np.zeros(len(places), np.int64)
            for k in range(max(0, to - at_once), to):
                key = (key << bits) + self.words[places + k] + 1
            rank = ranked(key * len(places) + rank)
        ranks, step = [rank], len(COVER)
        while rank.max(initial=0) + 1 < len(places) and step < len(places):
            after = np.concatenate([rank[step:] + 1, np.zeros(step, np.int64)])
            rank = ranked(rank * (len(places) + 1) + after)
            ranks.append(rank)
            step *= 2
        order = np.argsort(rank, kind="stable")
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(ranks))):
            step = len(COVER) << level
            inside = np.flatnonzero(np.maximum(a, b) < len(places))
            same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
            common[same] += MODULUS << level
            a[same] += step
            b[same] += step
        inside = np.flatnonzero(np.maximum(a, b) < len(places))
        common[inside] += self._first_words(places[a[inside]], places[b[inside]], np.full(len(inside), MODULUS))
        self.rank, self.minima = np.argsort(order), [common]  # past the last text some suffixes are equal
        while 2 << len(self.minima) <= 2 * len(common):
            half, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _first_words(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the first ``most`` words are alike."""
        alike, left = np.zeros(len(i), np.int64), np.flatnonzero(most > 0)
        while len(left):
            left = left[self.words[i[left] + alike[left]] == self.words[j[left] + alike[left]]]
            alike[left] += 1
            left = left[alike[left] < most[left]]
        return alike

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words alike from the different places ``i`` and ``j`` on."""
        steps = _STEPS[i % MODULUS, j % MODULUS]
        alike = self._first_words(i, j, steps)
        on = np.flatnonzero(alike == steps)
        if len(on):
            if self.minima is None:
                self._sort()
            a, b = ((x[on] + steps[on]) for x in (i, j))
            a, b = (self.rank[x // MODULUS * len(COVER) + _PLACE[x % MODULUS]] for x in (a, b))
            a, b = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((b - a).astype(float))[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                alike[on[at]] += np.minimum(self.minima[k][a[at]], self.minima[k][b[at] - (1 << k)])
        return alike


def runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, periods`` of all runs, in order of start, then period.

    ``words`` are numbers from 0; text ``t`` has those from ``first[t]`` to ``first[t + 1]``.
    """
    texts = len(first) - 1
    # Each text ends in a number of its own.
    ended = np.insert(words, first[1:], words.max(initial=-1) + 1 + np.arange(texts))
    ahead, back = CommonPrefixes(ended), CommonPrefixes(ended[::-1])
    sizes = np.diff(first)
    begins = first[:-1] + np.arange(texts)
    periods_of = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(texts), periods_of)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods_of) - periods_of, periods_of) + 1
    stride = (LEAST_PERIODS - 1) * period
    places = (sizes[text] - period - 1) // stride + 1
    total = np.concatenate([[0], np.cumsum(places)])
    found, at = [np.zeros((3, 0), np.int64)], 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(total, total[at] + AT_ONCE, "right")) - 1)
        pair = np.repeat(np.arange(at, to), places[at:to])
        i = begins[text[pair]] + (np.arange(total[at], total[to]) - total[pair]) * stride[pair]
        p = period[pair]
        same = ended[i] == ended[i + p]
        i, p = i[same], p[same]
        end = i + p + ahead.length(i, i + p)
        last = len(ended) - 1
        inner = np.flatnonzero(i > 0)
        start = i.copy()
        start[inner] -= back.length(last - i[inner] + 1, last - i[inner] - p[inner] + 1)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
        found.append(np.stack([start, end, p])[:, long])
        at = to
    start, end, p = np.concatenate(found, axis=1)
    order = np.lexsort([p, end, start])
    start, end, p = start[order], end[order], p[order]
    # The same stretch is found with multiples of its smallest period, too.
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, p = start[new], end[new], p[new]
    order = np.lexsort([p, start])
    start, end, p = start[order], end[order], p[order]
    before = np.searchsorted(begins, start, "right") - 1
    return start - before, end - before, p


def _lists(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text`` of every document.

    Words are separated by ASCII white space. A run is a stretch of at least six
    words and four of its smallest periods that no neighbouring word prolongs;
    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` in
    order of start, then period. ``text`` has the words outside of runs and those
    of each run's first period, unless another run drops them, with single spaces.
    Null and blank texts have no words and no runs. Rows with equal or null ids are
    rows like any other; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, to, data, offsets in text_chunks(b.column(1)):
                found = find_words(data, offsets)
                edges = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
                letters = pa.py_buffer(data[~WHITE_SPACE[data]])
                words = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype("<i8")), letters)
                start, end, period = runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), found.first)
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, start + period, 1)
                np.add.at(covered, end, -1)
                kept = np.cumsum(covered)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(kept)])[found.first]
                text = pc.binary_join(_lists(words.filter(pa.array(kept)), left), pa.scalar(" ", pa.large_string()))
                of = np.searchsorted(found.first, start, "right") - 1
                parts = [pa.array(x) for x in (start - found.first[of], end - start, period)]
                listed = _lists(pa.StructArray.from_arrays(parts, ["start", "length", "period"]), np.searchsorted(start, found.first))
                columns = [b.column(0).slice(at, to - at), pa.array(np.diff(found.first)), listed, text.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(run, shape)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one, and digests of all runs and of the text left.

    Of equally long runs the first counts, then the one of the smallest period.
    """
    place = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    written = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return repeated_runs(docs).withColumn("longest", place).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
