"""Runs of repeated words against a plain search of every period."""

import hashlib
import random

import numpy as np

from strata.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            to = at
            while to + q < len(words) and words[to] == words[to + q]:
                to += 1
            if to > at and to - at + q >= max(6, 4 * q):
                found.setdefault((at, to - at + q), q)
            at = to + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.choice([0, 1, 5, 6, rng.randint(1, 150)]))]
    if rng.random() < 0.5 and words:
        a = rng.randrange(len(words))
        p = 1 + (len(words) - a) // rng.randint(3, 9)
        words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
    return words


def test_all_runs_are_found():
    rng = random.Random(3)
    for _ in range(150):
        texts = [made_up_words(rng) for _ in range(rng.randint(0, 12))]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(int)
        found = list(zip(*periodic_runs.runs(np.array([w for t in texts for w in t], np.int64), first)))
        per_text = [[(s - a, e - s, q) for s, e, q in found if a <= s < b] for a, b in zip(first, first[1:])]
        assert per_text == [plain_runs(t) for t in texts]


def test_documents(spark, docs, texts, no_docs):
    got = {r["doc_id"]: r for r in periodic_runs.repeated_runs(docs).collect()}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {j for start, length, q in runs for j in range(start + q, start + length)}
        assert got[i]["n_words"] == len(words) and list(map(tuple, got[i]["runs"])) == runs
        assert got[i]["text"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert got[len(texts) - 1]["n_words"] == 20_000
    assert periodic_runs.run_report(no_docs).count() == 0


def test_report(spark):
    rows = [(1, "x " + "a b c " * 5 + "d d d d d d d\tend"), (1, "x y"), (None, None), (2, "a b a b a b a b  c d c d c d c d")]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = sorted(map(tuple, periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted(
        [
            (1, 2, 1, 15, 3, 5000, digest("1,15,3\n16,7,1\n"), digest("x a b c d end")),
            (1, 0, None, None, None, None, digest(""), digest("x y")),
            (None, 0, None, None, None, None, digest(""), digest("")),
            (2, 2, 0, 8, 2, 4000, digest("0,8,2\n8,8,2\n"), digest("a b c d")),
        ],
        key=str,
    )
