"""Removal of passages that stand in the corpus more than once.

A relative Lempel-Ziv parse with the whole corpus as reference. Each document is
cut into phrases at content-defined anchors, so a passage that is copied
elsewhere is cut at the same places there. The phrases are looked up in the
reference index, which the shuffle splits into blocks by anchor:

* a phrase that the index holds twice is a copied factor, and neighbouring
  phrases of that kind join into longer ones;
* a phrase that is new but whose anchor is known stands where a factor begins or
  ends. Only there are single windows of words compared, to find the exact word;
* anything else is new text, settled by its anchor alone.

Every window of ``WINDOW`` words has exactly one anchor, which depends on the
window's words only. Equal windows therefore always meet, and the result is
exact: a word goes if and only if a window over it starts anywhere else too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_hashes import find_words, slices, text_chunks
from strata.session import drop_work_table, write_work_table

WINDOW = 35
GRAM = 8
GRAM_SALT, PHRASE_SALT, WINDOW_SALT = 1, 2, 3
#: Each row's number in the stored documents. Ids may repeat or be missing.
ROW = "_row"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach, least = 1, values
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(least[: len(least) - rest], least[rest:])


def parse(hashes: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Phrases of some texts: text number, first window, number of windows, anchor, phrase hash.

    ``hashes`` are those of all words, ``first[i]:first[i+1]`` belong to text ``i``.
    """
    if len(hashes) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(hashes) - gram + 1)
    grams = slices(hashes, at, at + gram, GRAM_SALT)
    anchor = sliding_minimum(grams, window - gram + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + window <= first[text + 1])
    # A phrase ends where its anchor, the leftmost of equal ones, leaves the window.
    left_behind = np.concatenate([[True], grams[: len(anchor) - 1] == anchor[:-1]])[start]
    anchor, text = anchor[start], text[start]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(text) != 0) | (anchor[1:] != anchor[:-1]) | left_behind[1:]
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(start)) - 1
    last = last[: len(begin)]
    phrase = slices(hashes, start[begin], start[last] + window, PHRASE_SALT)
    text = text[begin]
    return text, start[begin] - first[text], last - begin + 1, anchor[begin].view(np.int64), phrase.view(np.int64)


def phrases(small: DataFrame, window: int, gram: int) -> DataFrame:
    """``_row, start, n, anchor, phrase`` of the stored documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, to, data, offsets in text_chunks(unpacked(b.column(1))):
                words = find_words(data, offsets)
                text, start, n, anchor, phrase = parse(words.hashes(), words.first, window, gram)
                columns = [b.column(0).take(pa.array(text + at)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(anchor), pa.array(phrase)], names)

    names = [ROW, "start", "n", "anchor", "phrase"]
    return small.select(ROW, "text").mapInArrow(run, f"{ROW} long, start int, n int, anchor long, phrase long")


def known_phrases(found: DataFrame) -> DataFrame:
    """Phrases whose anchor stands elsewhere too, as ``_row, start, n, copied, weight``.

    ``copied``: the whole phrase stands elsewhere. ``weight`` is set where single
    windows must be compared: 1 for a phrase found once, 2 for one occurrence of a
    copied phrase, which counts for all of them.
    """
    index = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("total"), (F.min("phrase") != F.max("phrase")).alias("mixed")
    )
    # As a table of its own the index leaves the join free to split a very common anchor over tasks.
    index, index_path = write_work_table(index.where("total > 1").select("anchor", "mixed"), "anchors")
    known, path = write_work_table(found.join(index, "anchor"), "known-phrases")
    drop_work_table(found.sparkSession, index_path)
    mixed = known.where("mixed")
    # The same holds for the counts of very common phrases.
    counts = mixed.groupBy("anchor", "phrase").agg(F.count(F.lit(1)).alias("copies"), F.min(ROW).alias("one"))
    counts, counts_path = write_work_table(counts, "phrase-counts")
    single = F.when(F.col("copies") == 1, 1).when(F.col(ROW) == F.col("one"), 2)
    told = mixed.join(counts, ["anchor", "phrase"]).select(
        ROW, "start", "n", (F.col("copies") > 1).alias("copied"), single.alias("weight")
    )
    plain = known.where("not mixed").select(ROW, "start", "n", F.lit(True).alias("copied"), F.lit(None).cast("int").alias("weight"))
    marks, _ = write_work_table(plain.unionByName(told), "marks")
    drop_work_table(found.sparkSession, counts_path)
    drop_work_table(found.sparkSession, path)
    return marks


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` stored with their row numbers and the texts compressed, as they are about to be shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for b in batches:
            column = b.schema.get_field_index("text")
            small = pa.array([None if t is None else squeeze(t.encode()) for t in b.column(column).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([small if i == column else c for i, c in enumerate(b.columns)], b.schema.names)

    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    schema = T.StructType([T.StructField(f.name, T.BinaryType() if f.name == "text" else f.dataType) for f in numbered.schema])
    return write_work_table(numbered.mapInArrow(run, schema), "packed-documents")[0]


def unpacked(column: pa.Array) -> pa.Array:
    grow = zstandard.ZstdDecompressor().decompress
    return pa.array([None if t is None else grow(t) for t in column.to_pylist()], pa.large_binary()).cast(pa.large_string())


def with_spans(small: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Stored documents with the list of their ``spans``."""
    lists = spans.groupBy(ROW).agg(F.collect_list(F.struct(*[c for c in spans.columns if c != ROW])).alias("_spans"))
    return small.join(lists, ROW, how)


def flat(spans: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row of each span and the spans' fields."""
    spans = spans.combine_chunks() if isinstance(spans, pa.ChunkedArray) else spans
    sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = spans.flatten()
    return np.repeat(np.arange(len(spans)), sizes), {f.name: values.field(f.name).to_numpy(zero_copy_only=False) for f in values.type}


def every(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each ``i``, in one array."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def windows(small: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """The single windows of phrases at factor boundaries: ``_row, start, weight, hash``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, span = flat(b.column(2))
            for at, to, data, offsets in text_chunks(unpacked(b.column(1))):
                words = find_words(data, offsets)
                here = (rows >= at) & (rows < to)
                row, start, n = rows[here], span["start"][here].astype(np.int64), span["n"][here].astype(np.int64)
                each, weight = every(start, n), np.repeat(span["weight"][here], n)
                row = np.repeat(row, n)
                place = each + words.first[row - at]
                hashes = slices(words.hashes(), place, place + window, WINDOW_SALT).view(np.int64)
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row)), pa.array(each.astype(np.int32)), pa.array(weight.astype(np.int32)), pa.array(hashes)], names)

    names = [ROW, "start", "weight", "hash"]
    joined = with_spans(small.select(ROW, "text"), edges.select(ROW, "start", "n", "weight"), "inner")
    return joined.mapInArrow(run, f"{ROW} long, start int, weight int, hash long")


def repeated_spans(small: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``_row, start, n``: windows ``start .. start + n - 1`` of the stored document stand elsewhere too."""
    marks = known_phrases(phrases(small, window, gram))
    single, _ = write_work_table(windows(small, marks.where("weight is not null"), window), "windows")
    twice = single.groupBy("hash").agg(F.sum("weight").alias("copies")).where("copies > 1").select("hash")
    at_edges = single.where("weight = 1").join(twice, "hash").select(ROW, "start", F.lit(1).alias("n"))
    return marks.where("copied").select(ROW, "start", "n").unionByName(at_edges)


def cut(column: pa.Array, spans: pa.ListArray, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words under any window of ``spans``, their word counts before, and words removed."""
    rows, span = flat(spans)
    texts, totals, removed = [], [], []
    for at, to, data, offsets in text_chunks(column):
        words = find_words(data, offsets)
        here = (rows >= at) & (rows < to)
        start = span["start"][here].astype(np.int64) + words.first[rows[here] - at]
        depth = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + span["n"][here] - 1 + window, -1)
        gone = np.cumsum(depth[:-1]) > 0
        edges = np.zeros(len(data) + 1, np.int64)
        edges[words.starts[gone]] += 1
        edges[words.ends[gone]] -= 1
        stay = np.cumsum(edges[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(stay)])[offsets]
        left = data[stay].tobytes()
        texts += [left[a:b].decode() for a, b in zip(kept[:-1], kept[1:])]
        totals.append(np.diff(words.first))
        removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
    none = [np.zeros(0, np.int64)]
    return pa.array(texts, pa.string()), np.concatenate(totals or none), np.concatenate(removed or none)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without passages of ``window`` or more words that stand anywhere else too.

    All copies of such a passage go, the first one included. White space around
    removed words stays, and so do texts without repeats. Two long columns are
    added, ``_n_words`` of the text as it was and ``_n_removed``. Null texts stay
    null and have no words; a text that stands in two rows, of whatever id, is a
    repeat of itself. ``docs`` needs ``doc_id`` and ``text``; other columns pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = b.schema.get_field_index("text")
            whole = unpacked(b.column(text))
            left, totals, removed = cut(whole, b.column(b.schema.names.index("_spans")), window)
            left = pa.compute.if_else(whole.is_valid(), left, None)
            columns = [left if name == "text" else b.column(i) for i, name in enumerate(b.schema.names) if name in own]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], names)

    own = docs.columns
    names = [*own, "_n_words", "_n_removed"]
    schema = T.StructType([*docs.schema, T.StructField("_n_words", T.LongType()), T.StructField("_n_removed", T.LongType())])
    small = packed(docs)
    return with_spans(small, repeated_spans(small, window), "left").mapInArrow(run, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` after :func:`remove_repeats`, less the documents of which no word is left."""
    return remove_repeats(docs).where("_n_removed < _n_words or _n_removed = 0").select(*docs.columns)


def kept_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and a digest of what is left of it."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    one_space = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"), F.sha2(one_space, 256).alias("kept_sha256")
    )
