"""SentencePiece ids and texts against the library that defines them."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from strata.llm import pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return pieces.pieces(pieces.model_file())


def test_random_texts(library, model):
    rng = random.Random(2)
    letters = "aabcdethein  \n\t▁ﬁé日本123<>s/\x00�😀"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(600)]
    texts += ["".join(rng.choice(model.text[300:]) for _ in range(rng.randint(1, 30))) for _ in range(600)]
    texts += [" ", "  ", "▁", "<s>", "</s> a", "a" * 5000, " " * 100]
    ids = [x for part in model.encode(pa.array(texts)) for x in part.to_pylist()]
    assert ids == library.encode(texts, add_eos=True)
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in ids]


def test_decoding_makes_no_tables_for_encoding(model):
    own = pieces.Pieces(pieces.model_file())
    assert own.decode(pa.array([[300, 301, 2]], pa.list_(pa.int32()))).to_pylist() == model.decode(pa.array([[300, 301, 2]], pa.list_(pa.int32()))).to_pylist()
    assert not {"matches", "histories"} & set(vars(own))


def test_bytes_that_form_no_character(library, model):
    rng = random.Random(4)
    ids = [[rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000), 259]) for _ in range(rng.randint(0, 8))] for _ in range(500)]
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in ids]


def test_documents(docs, texts, no_docs, library):
    found = {r["doc_id"]: r["ids"] for r in pieces.encoded(docs).collect()}
    assert found == {i: library.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    back = {r["doc_id"]: r["text"] for r in pieces.decoded(pieces.encoded(docs)).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert pieces.decoded(pieces.encoded(no_docs)).count() == 0


def test_report(spark, library, tmp_path):
    rows = [(1, "Hello  world"), (1, "Hello  world"), (None, None), (2, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_eos=True)
        expected.append((i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, pieces.document_pieces(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)
