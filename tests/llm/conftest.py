"""Small made-up documents, odd ones among them."""

import random

import pytest

VOCABULARY = [f"w{i}" for i in range(400)] + ["Éa", "ß", "the", "The", "x1"]


def made_up(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "  ", "\n", ", "]) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Null, empty, blank and very long texts, repeats, shared passages and near copies."""
    rng = random.Random(5)
    passage, base = made_up(rng, 60), made_up(rng, 300)
    near = base.replace("w7 ", "w8 ", 1)
    odd = [None, "", " \n\t ", "one", "a b", "buy " * 90, base, base, near, "ab cd ef gh ij " * 12]
    own = [made_up(rng, rng.randint(1, 120)) for _ in range(40)]
    shared = [made_up(rng, 30) + passage + made_up(rng, 30) for _ in range(6)]
    return [*odd, *own, *shared, made_up(rng, 20_000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names are easily taken for an operator's own."""
    rows = [(i, t, f"s{i % 2}" if i % 5 else None, i, "x", 1.0, "k", [i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start long, anchor string, score double, key string, items array<int>").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
