"""Toxicity scores by a small convolutional text classifier, trained on every labelled row.

Words are looked up by hash, whole and by their first bytes, in an embedding
table; filters over one, two and three words slide over the text, each keeps its
strongest response anywhere in it, and a logistic layer weighs them. Thresholds
are set for each language, which is told from the text's own function words.

Labelled rows are dealt into parts. In each epoch every part is learnt from by a
task of its own, and what the tasks changed is averaged into the next model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_hashes import BYTE_VALUES, LOWERED, NO_WORD, find_words, slices, text_chunks

WORD_BUCKETS, PREFIX_BUCKETS, PREFIX_BYTES = 1 << 15, 1 << 13, 5
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE, DECAY = 12, 32, 0.05, 1e-4
#: Labelled rows that one task learns from in an epoch, about; more rows make more parts.
TRAINING_ROWS = 8_000
#: The model's numbers are summed over the parts in blocks of so many.
BLOCK = 1 << 13
#: A language with fewer toxic rows in calibration shares the common threshold.
LEAST_TOXIC = 15
FUNCTION_WORDS = {
    "en": "the and of to in is that it was for",
    "de": "der die und das ist nicht ein mit von den",
    "fr": "le les et des est une dans pour que du",
    "es": "el los y las es una por que del se",
}


@dataclass
class Coded:
    """Bucket numbers of the words of some texts; row 0 of each table is no word."""

    words: np.ndarray
    prefixes: np.ndarray
    first: np.ndarray
    languages: np.ndarray


def _function_word_table() -> tuple[np.ndarray, np.ndarray]:
    rows = [(word, i) for i, words in enumerate(FUNCTION_WORDS.values()) for word in words.split()]
    data = np.frombuffer(" ".join(w for w, _ in rows).encode(), np.uint8)
    found = find_words(data, np.array([0, len(data)]))
    order = np.argsort(found.hashes())
    return found.hashes()[order], np.array([i for _, i in rows])[order]


FUNCTION_HASHES, FUNCTION_LANGUAGES = _function_word_table()


def coded(data: np.ndarray, offsets: np.ndarray) -> Coded:
    data = LOWERED[data]
    words = find_words(data, offsets, NO_WORD)
    whole = words.hashes()
    start = slices(BYTE_VALUES[data], words.starts, np.minimum(words.ends, words.starts + PREFIX_BYTES), 1)
    at = np.minimum(np.searchsorted(FUNCTION_HASHES, whole), len(FUNCTION_HASHES) - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    known = FUNCTION_HASHES[at] == whole
    votes = np.zeros((len(offsets) - 1, len(FUNCTION_WORDS)), np.int64)
    np.add.at(votes, (text[known], FUNCTION_LANGUAGES[at[known]]), 1)
    bucket = lambda h, n: (h % np.uint64(n - 1) + np.uint64(1)).astype(np.int32)
    return Coded(bucket(whole, WORD_BUCKETS), bucket(start, PREFIX_BUCKETS), words.first, votes.argmax(axis=1))


class Classifier:
    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed).normal
        self.words = draw(0, 0.1, (WORD_BUCKETS, DIMENSIONS)).astype(np.float32)
        self.prefixes = draw(0, 0.1, (PREFIX_BUCKETS, DIMENSIONS)).astype(np.float32)
        self.words[0] = self.prefixes[0] = 0
        self.filters = [draw(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = draw(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.thresholds = np.zeros(len(FUNCTION_WORDS), np.float32)
        # Sums of squared gradients; a table has one for each row.
        self.seen_rows = [np.full(len(t), 1e-3, np.float32) for t in (self.words, self.prefixes)]
        self.seen = [np.full_like(p, 1e-3) for p in (*self.filters, self.weights, self.bias)]

    def _learnt(self) -> list[np.ndarray]:
        return [self.words, self.prefixes, *self.filters, self.weights, self.bias, *self.seen_rows, *self.seen]

    def state(self) -> np.ndarray:
        """All that training changes, as one row of numbers."""
        return np.concatenate([x.ravel() for x in self._learnt()])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for x in self._learnt():
            x[...] = state[at : at + x.size].reshape(x.shape)
            at += x.size

    def train(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: Sequence[int]) -> None:
        """One epoch of Adagrad on the log loss; a filter learns from the place of its strongest response."""
        dense, tables = [*self.filters, self.weights, self.bias], (self.words, self.prefixes)
        pad = np.zeros(max(WIDTHS) - 1, np.int32)
        order = np.random.default_rng(seed).permutation(len(texts))
        for at in range(0, len(order), BATCH):
            # The batch's texts lie end to end, with no words between them.
            chosen = order[at : at + BATCH]
            word, prefix = (np.concatenate([x for i in chosen for x in (texts[i][side], pad)]) for side in (0, 1))
            sizes = np.array([len(texts[i][0]) for i in chosen])
            starts = np.cumsum(sizes + len(pad)) - sizes - len(pad)
            x = self.words[word] + self.prefixes[prefix]
            n, found = len(x) - len(pad), []
            for f in self.filters:
                taps = x @ np.concatenate(f, axis=1)
                found.append(sum(taps[j : j + n, j * FILTERS : (j + 1) * FILTERS] for j in range(len(f))))
            found = np.concatenate(found, axis=1)
            places = np.array([a + found[a : a + size].argmax(axis=0) for a, size in zip(starts, sizes)])
            pooled = np.tanh(np.take_along_axis(found, places, axis=0))
            error = 1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0]))) - labels[chosen]
            back = (error[:, None] * self.weights * (1 - pooled**2)).reshape(-1, len(WIDTHS), FILTERS)
            steps = [np.zeros_like(f) for f in self.filters] + [error @ pooled, error.sum()]
            ids, pulls = ([], []), []
            for k, f in enumerate(self.filters):
                for j in range(len(f)):
                    spot = places[:, k * FILTERS : (k + 1) * FILTERS] + j
                    steps[k][j] = np.einsum("tfd,tf->df", x[spot], back[:, k])
                    pulls.append((f[j].T * back[:, k, :, None]).reshape(-1, DIMENSIONS))
                    ids[0].append(word[spot].ravel())
                    ids[1].append(prefix[spot].ravel())
            for p, g, s in zip(dense, steps, self.seen):
                g = g / BATCH + DECAY * p
                s += g * g
                p -= RATE * g / np.sqrt(s)
            pull = np.concatenate(pulls)
            for table, rows, s in zip(tables, ids, self.seen_rows):
                rows, where = np.unique(np.concatenate(rows), return_inverse=True)
                g = np.zeros((len(rows), DIMENSIONS), np.float32)
                np.add.at(g, where, pull)
                s[rows] += (g * g).mean(axis=1)
                table[rows] -= RATE * g / np.sqrt(s[rows])[:, None]
                table[0] = 0

    def responses(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """What each bucket adds to the filters at each of their places, so that scoring only looks up and adds."""
        return [(self.words @ f[j], self.prefixes @ f[j]) for f in self.filters for j in range(len(f))]

    def margins(self, texts: Coded, responses: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log odds of each text; one without words gets the bias alone."""
        full = np.flatnonzero(np.diff(texts.first))
        result = np.full(len(texts.first) - 1, self.bias[0])
        if not len(full):
            return result
        starts, total, table = texts.first[full], len(texts.words), iter(responses)
        ends = np.repeat(texts.first[full + 1], np.diff(texts.first)[full])
        pooled = []
        for width in WIDTHS:
            sums = np.zeros((total, FILTERS), np.float32)
            for j in range(width):
                word, prefix = next(table)
                part = word[texts.words[j:]] + prefix[texts.prefixes[j:]]
                if j:
                    part[np.arange(j, total) >= ends[: total - j]] = 0  # beyond the text's end
                sums[: total - j] += part
            pooled.append(np.maximum.reduceat(sums, starts))
        result[full] = np.tanh(np.concatenate(pooled, axis=1)) @ self.weights + self.bias[0]
        return result

    def calibrate(self, margins: np.ndarray, languages: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> None:
        """The threshold with the fewest errors, in all and for each language.

        ``clean`` and ``toxic`` count the texts of each language and margin.
        """

        def fewest(own: np.ndarray) -> float:
            m, where = np.unique(margins[own], return_inverse=True)
            good, bad = (np.bincount(where, n[own], len(m)) for n in (clean, toxic))
            errors = np.concatenate([[0], np.cumsum(bad)]) + good.sum() - np.concatenate([[0], np.cumsum(good)])
            edges = np.concatenate([[m[0] - 1], (m[1:] + m[:-1]) / 2, [m[-1] + 1]])
            best = np.flatnonzero(errors == errors.min())
            return float(edges[best[len(best) // 2]])

        if len(margins):
            self.thresholds[:] = fewest(np.ones(len(margins), bool))
        for i in range(len(self.thresholds)):
            own = languages == i
            if toxic[own].sum() >= LEAST_TOXIC:
                self.thresholds[i] = fewest(own)


def fold(doc_id: Column) -> Column:
    """0 to 4, by id; fold 0 is held out and never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5


def picked_ids(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic, use`` of every labelled id outside the held-out fold.

    ``use`` is 'train' or 'calibrate'. An id with several labels is toxic if one
    of them says so.
    """
    told = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    use = F.when(fold(F.col("doc_id")) == 1, "calibrate").when(fold(F.col("doc_id")) > 1, "train")
    return told.withColumn("use", use).where("use is not null")


def coded_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, codes, language`` of texts with words; a code holds both bucket numbers of a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, to, data, offsets in text_chunks(b.column(1)):
                texts = coded(data, offsets)
                codes = pa.ListArray.from_arrays(pa.array(texts.first, pa.int32()), pa.array(texts.words * PREFIX_BUCKETS + texts.prefixes, pa.int32()))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, to - at), codes, pa.array(texts.languages, pa.int32())], ["doc_id", "codes", "language"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, codes array<int>, language int").where("size(codes) > 0")


def labelled_texts(docs: DataFrame, picked: DataFrame, parts: int) -> DataFrame:
    """``part, doc_id, toxic, use, codes, language`` of the picked ids that have a text with words, dealt into ``parts``.

    Texts and labels meet in their part, so the texts move once.
    """
    texts = coded_rows(docs.where(fold(F.col("doc_id")) > 0)).select("doc_id", F.struct("codes", "language").alias("text"))
    both = texts.unionByName(picked, allowMissingColumns=True)
    both = both.withColumn("part", F.expr(f"pmod(xxhash64(doc_id), {parts})")).repartition("part")
    once = both.groupBy("part", "doc_id").agg(*[F.min(c).alias(c) for c in ("toxic", "use", "text")])
    return once.where("use is not null and text is not null").select("part", "doc_id", "toxic", "use", "text.*")


def _decoded(codes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, prefix buckets and the texts' bounds."""
    flat = codes.flatten().to_numpy()
    return flat // PREFIX_BUCKETS, flat % PREFIX_BUCKETS, np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy())])


def learn(model: Classifier, rows: DataFrame, epoch: int) -> None:
    """One epoch over all ``rows``: each part changes a copy of the model, which then takes the mean change.

    A number that only some parts changed, as that of a rare word, takes the mean over these.
    """
    before = model.state()

    def train(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own, part = Classifier(), key[0].as_py()
        own.restore(before)
        table = table.sort_by("doc_id")
        words, prefixes, first = _decoded(table["codes"].combine_chunks())
        own.train([(words[a:b], prefixes[a:b]) for a, b in zip(first, first[1:])], table["toxic"].to_numpy().astype(np.float32), (epoch, part))
        change = own.state() - before
        blocks = [change[at : at + BLOCK].tobytes() for at in range(0, len(change), BLOCK)]
        return pa.table({"part": pa.array([part] * len(blocks), pa.int64()), "block": pa.array(range(len(blocks)), pa.int32()), "change": pa.array(blocks, pa.binary())})

    def mean(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = count = 0
        for change in table.sort_by("part")["change"]:
            change = np.frombuffer(change.as_buffer(), np.float32)
            total, count = total + change.astype(float), count + (change != 0)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "change": pa.array([(total / np.maximum(count, 1)).astype(np.float32).tobytes()], pa.binary())})

    changes = rows.select("part", "doc_id", "codes", "toxic").groupBy("part").applyInArrow(train, "part long, block int, change binary")
    means = changes.groupBy("block").applyInArrow(mean, "block int, change binary").collect()  # as large as the model
    model.restore(before + np.frombuffer(b"".join(r["change"] for r in sorted(means, key=lambda r: r["block"])), np.float32))


def margin_counts(model: Classifier, rows: DataFrame) -> DataFrame:
    """``language, margin, clean, toxic``: numbers of texts by margin, in thousandths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = model.responses()
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                margins = model.margins(Coded(*_decoded(part.column(0)), part.column(1).to_numpy()), responses)
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(np.rint(margins * 1000).astype(np.int64)), part.column(2)], ["language", "margin", "toxic"])

    told = rows.select("codes", "language", F.col("toxic").cast("int").alias("toxic")).mapInArrow(run, "language int, margin long, toxic int")
    return told.groupBy("language", "margin").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") != 0).alias("toxic"))


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier of ``docs.text`` by ``labels.toxic``, from all labelled rows outside the held-out fold.

    Rows without a label or words teach nothing; rows that share an id teach
    once. Without any toxic or any clean row the classifier stays untrained.
    """
    picked = picked_ids(labels)
    parts = max(1, -(-picked.where("use = 'train'").count() // TRAINING_ROWS))
    rows = labelled_texts(docs, picked, parts).persist(StorageLevel.DISK_ONLY)
    model = Classifier()
    training = rows.where("use = 'train'")
    if training.select("toxic").distinct().count() > 1:
        for epoch in range(EPOCHS):
            learn(model, training, epoch)
    counts = margin_counts(model, rows.where("use = 'calibrate'")).toArrow()
    model.calibrate(counts["margin"].to_numpy() / 1000, *(counts[c].to_numpy() for c in ("language", "clean", "toxic")))
    rows.unpersist()
    return model


def scored(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, score`` of every whole text: 0 to 1, and 0.5 at its language's threshold.

    Null and empty texts have no evidence of toxicity and score as such; repeated
    rows are scored each. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = model.responses()
        for b in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in text_chunks(b.column(1)):
                texts = coded(data, offsets)
                margins = model.margins(texts, responses) - model.thresholds[texts.languages]
                margins = np.where(np.diff(texts.first) > 0, margins, -10.0)
                scores.append(1 / (1 + np.exp(-np.clip(margins.astype(float), -30, 30))))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score and whether it was held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    return scored(docs, model).select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
