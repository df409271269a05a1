"""Token files made from documents that spell out the end-of-text mark."""

import pytest

from strata.llm import token_files


def test_spelled_out_marks_do_not_split_documents(spark, tmp_path):
    # Made-up texts about the mark itself.
    texts = ["one", "The mark <|endoftext|> ends a text.", "one two three", None, "<|endoftext|>", "one two"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["n_tokens"] for r in token_files.document_token_counts(spark, str(tmp_path)).collect()}
    assert len(got) == 6 and (got[0], got[2], got[3], got[5]) == (1, 3, 0, 2) and got[1] > 6 and got[4] > 1


@pytest.mark.parametrize("found, written", [(2, 3), (3, 2)])
def test_other_numbers_of_documents_are_an_error(spark, found, written):
    places = lambda n: spark.range(n).selectExpr("0L as file", "id as document")
    with pytest.raises(Exception, match="differ in token file 0"):
        token_files.matched(places(found), places(written)).collect()
