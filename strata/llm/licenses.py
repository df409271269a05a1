"""License notices in documents, by exact set-similarity join with licence texts.

A block of text matches a template when it holds at least ``CONTAINMENT`` of the
template's distinct words. Blocks are all runs of as many words as the template has,
and a few more, across line breaks, as notices are often wrapped. Words are put in
order of their frequency in the whole corpus, rarest first. Three filters then spare
most blocks the exact count, and lose no match: a block must hold one of the
template's first few words (prefix), as many of its words as a match needs, repeats
included (length), and the rarest word it holds must leave enough after it in the
template (position). Named phrases are looked for besides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_texts import TEMPLATES
from strata.llm.text_hashes import LOWERED, NO_WORD, Words, find_words, text_chunks

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
CONTAINMENT = 0.9
#: Words put into a notice, such as names: at most one for so many of its own.
WORDS_PER_INSERTION = 5


@dataclass
class Template:
    """Distinct words by number, rarest in the corpus first, how many of them a match needs, and a block's length."""

    label: str
    words: list[int]
    needed: int
    block: int

    @property
    def prefix(self) -> list[int]:
        return self.words[: len(self.words) - self.needed + 1]


def plain_words(text: str) -> list[str]:
    data = LOWERED[np.frombuffer(text.encode(), np.uint8)]
    found = find_words(data, np.array([0, len(data)]), NO_WORD)
    return [data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)]


def vocabulary() -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words of all templates and phrases, their sorted hashes, and the word number of each hash."""
    words = sorted({w for text in [*PHRASES, *(t for _, t in TEMPLATES)] for w in plain_words(text)})
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    hashes = find_words(data, np.array([0, len(data)])).hashes()
    return words, np.sort(hashes), np.argsort(hashes)


VOCABULARY, HASHES, NUMBERS = vocabulary()


def numbered(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of some texts, with A-Z lowered, and each one's number in the vocabulary or -1."""
    words = find_words(LOWERED[data], offsets, NO_WORD)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(HASHES, hashes), len(HASHES) - 1)
    return words, np.where(HASHES[at] == hashes, NUMBERS[at], -1)


def frequencies(docs: DataFrame) -> list[int]:
    """How often each word of the vocabulary stands in the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(VOCABULARY), np.int64)
        for b in batches:
            for _, _, data, offsets in text_chunks(b.column(0)):
                _, number = numbered(data, offsets)
                total += np.bincount(number[number >= 0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"]: r["n"] for r in counts}
    return [found.get(i, 0) for i in range(len(VOCABULARY))]


def ordered_templates(frequency: list[int], containment: float = CONTAINMENT) -> list[Template]:
    number = {w: i for i, w in enumerate(VOCABULARY)}
    result = []
    for label, text in TEMPLATES:
        own = [number[w] for w in plain_words(text)]
        words = sorted(set(own), key=lambda i: (frequency[i], i))
        result.append(Template(label, words, math.ceil(containment * len(words)), len(own) + len(own) // WORDS_PER_INSERTION))
    return result


def phrase_places(number: np.ndarray, text: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """The label of each phrase and the words where it starts."""
    for phrase, label in PHRASES.items():
        parts = [VOCABULARY.index(w) for w in phrase.split()]
        n = max(0, len(number) - len(parts) + 1)
        hit = np.all([number[i : i + n] == w for i, w in enumerate(parts)], axis=0)
        start = np.flatnonzero(hit)
        yield label, start[text[start] == text[start + len(parts) - 1]]


def matches(words: Words, number: np.ndarray, text: np.ndarray, templates: list[Template]) -> Iterator[tuple[int, str, float]]:
    """``text number, label, containment`` of every text with a block that matches a template, by its best block."""
    known = np.flatnonzero(number >= 0)
    for template in templates:
        rare = known[np.isin(number[known], template.prefix)]
        if not len(rare):
            continue
        hits = known[np.isin(number[known], template.words)]
        # Blocks end at a template's word; only those with a word of the prefix count.
        begin = np.maximum(hits - template.block + 1, words.first[text[hits]])
        candidate = np.searchsorted(rare, hits, "right") > np.searchsorted(rare, begin)
        candidate &= np.arange(1, len(hits) + 1) - np.searchsorted(hits, begin) >= template.needed
        ends = np.flatnonzero(candidate)
        if not len(ends):
            continue
        # A word is in the block if it was last seen after the block began.
        last = lambda word: np.maximum.accumulate(np.where(number[hits] == word, hits, -1))[ends] >= begin[ends]
        held, rarest = np.zeros(len(ends), np.int64), np.full(len(ends), len(template.words))
        for i, word in enumerate(template.words):
            if i == len(template.prefix):
                enough = len(template.words) - rarest >= template.needed
                ends, held, rarest = ends[enough], held[enough], rarest[enough]
                if not len(ends):
                    break
            seen = last(word)
            held += seen
            rarest = np.where(seen, np.minimum(rarest, i), rarest)
        enough = held >= template.needed
        found, at = np.unique(text[hits[ends[enough]]], return_index=True)
        if len(found):
            for i, n in zip(found.tolist(), np.maximum.reduceat(held[enough], at).tolist()):
                yield i, template.label, n / len(template.words)


def notices(docs: DataFrame) -> DataFrame:
    """License findings of every document.

    ``doc_id, n_words``; ``n_base``, ``first_word`` and ``last_word``: how many
    phrases, and the first and last word where one starts, from 0; ``base_labels``
    and ``labels``: those of phrases, and of phrases and templates, distinct, sorted
    and comma-joined; ``score``: 1 with a phrase, else the best containment. Null and
    empty texts have no words and no labels; repeated rows are judged each. Other
    columns are ignored.
    """
    templates = ordered_templates(frequencies(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for _, _, data, offsets in text_chunks(b.column(1)):
                words, number = numbered(data, offsets)
                sizes = np.diff(words.first)
                text = np.repeat(np.arange(len(sizes)), sizes)
                starts, base, every, score = ([[] for _ in sizes], [set() for _ in sizes], [set() for _ in sizes], [0.0] * len(sizes))
                for label, places in phrase_places(number, text):
                    for i, place in zip(text[places].tolist(), places.tolist()):
                        starts[i].append(place - int(words.first[i]))
                        base[i].add(label)
                        every[i].add(label)
                        score[i] = 1.0
                for i, label, share in matches(words, number, text, templates):
                    every[i].add(label)
                    score[i] = max(score[i], share)
                for i, n in enumerate(sizes.tolist()):
                    ends = (min(starts[i]), max(starts[i])) if starts[i] else (None, None)
                    rows.append((n, len(starts[i]), *ends, ",".join(sorted(base[i])), ",".join(sorted(every[i])), score[i]))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [*[pa.int64()] * 4, *[pa.string()] * 2, pa.float64()]
    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License findings in all documents."""
    return notices(spark.read.parquet(f"{folder}/documents.parquet"))
