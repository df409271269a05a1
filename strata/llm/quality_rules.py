"""Quality rules for documents, with line frequencies counted across documents.

A line that stands in many different documents of one host is page furniture,
not content. Lines above the limit are removed, and documents with too little
left are rejected, as are documents that fail simple rules of their own.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import write_work_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
#: A line is furniture when so many distinct documents of one host hold it, however many the host has.
HOST_DOCUMENTS = 20
#: Documents must keep this share of their words when furniture lines go.
MIN_LEFT_PCT = 30


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")


def line_keys(text: Column) -> Column:
    """Hashes of a text's lines, in order, without case, outer spaces or runs of spaces."""
    plain = F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "))
    return F.transform(F.split(plain, "\n"), lambda line: F.xxhash64(F.btrim(line)))


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_f`` of counts over the whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds more than once: the windows are sorted by hash with their places, so
    equal ones are neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    places = F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>"))
    triples = F.transform(places, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(3)]))
    some_again = F.size(F.array_distinct("_triples")) < F.size("_triples")
    placed = F.sort_array(F.arrays_zip(F.col("_triples").alias("h"), places.alias("i")))
    both = lambda a, b: F.when(a["h"] == b["h"], F.array(*[x["i"] + k for x in (a, b) for k in range(3)]))
    neighbours = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")), both)
    covered = F.coalesce(F.size(F.array_distinct(F.flatten(F.array_compact(neighbours)))), F.lit(0))
    return (
        docs.withColumns({"_words": words_of(text), "_lines": lines})
        .withColumn("_triples", triples)
        .withColumn("_sorted", F.when(some_again, placed))
        .withColumn(
            "_f",
            F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                covered.cast("long").alias("n_repeat_words"),
            ),
        )
        .drop("_words", "_lines", "_triples", "_sorted")
    )


def host_lines(docs: DataFrame) -> DataFrame:
    """``_host, _doc, line``: keys of the lines in each document, whose own key is a hash of its text."""
    texts = docs.where("text is not null").select(F.col("source").alias("_host"), F.xxhash64("text").alias("_doc"), "text")
    lines = texts.select("_host", "_doc", F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line"))
    return lines.where(F.col("line") != F.xxhash64(F.lit("")))


def furniture(docs: DataFrame, least: int = HOST_DOCUMENTS) -> DataFrame:
    """``_host, line``: keys of the lines that at least ``least`` distinct documents of a host hold.

    Exact copies of a document count once, or each widely copied document would
    turn into furniture.
    """
    held = host_lines(docs).groupBy("_host", "line").agg(F.count_distinct("_doc").alias("n"))
    return held.where(F.col("n") >= least).select("_host", "line")


def furniture_held(docs: DataFrame, least: int = HOST_DOCUMENTS) -> DataFrame:
    """``_host, _doc, _furniture``: the furniture lines of each document that has any, so no list outgrows its document."""
    found, _ = write_work_table(furniture(docs, least), "furniture")
    a, b = host_lines(docs).alias("a"), found.alias("b")
    held = a.join(b, F.col("a._host").eqNullSafe(F.col("b._host")) & (F.col("a.line") == F.col("b.line")))
    return held.groupBy("a._host", "a._doc").agg(F.collect_set("a.line").alias("_furniture"))


def judged(docs: DataFrame, least: int = HOST_DOCUMENTS) -> DataFrame:
    """``docs`` with furniture lines removed from ``text`` and a struct ``_f`` added.

    ``_f`` holds the counts of :func:`with_features` for the text as it was,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word
    windows), ``n_left`` words after removal, and ``kept``. Null and empty texts
    have no words and are not kept. A null source is a host of its own. Needs
    ``text`` and ``source``; other columns pass through, and so do repeated rows.
    """
    # Keys and word counts of the lines are taken before the join, so that it moves texts only where they are asked for.
    sizes = F.transform(F.split("text", "\n"), lambda line: F.size(words_of(line)))
    counted = with_features(docs).withColumns({"_key": F.xxhash64("text"), "_keys": line_keys(F.col("text")), "_sizes": sizes})
    same = F.col("source").eqNullSafe(F.col("_host")) & (F.col("_key") == F.col("_doc"))
    counted = counted.join(furniture_held(docs, least), same, "left")
    stays = lambda x: ~F.array_contains("_furniture", x["_keys"])
    lines = F.transform(F.filter(F.arrays_zip(F.split("text", "\n").alias("line"), "_keys"), stays), lambda x: x["line"])
    left = F.aggregate(F.filter(F.arrays_zip("_sizes", "_keys"), stays), F.lit(0), lambda n, x: n + x["_sizes"])
    cut = F.col("_furniture").isNotNull()
    counted = counted.withColumn("text", F.when(cut, F.array_join(lines, "\n")).otherwise(F.col("text")))
    left = F.when(cut, left).otherwise(F.col("_f.n_words"))
    failed = (F.col("_f.n_words") < MIN_WORDS) | (100 * F.col("_f.n_repeat_words") > MAX_REPEATED_PCT * F.col("_f.n_words"))
    counted = counted.withColumn("_f", F.col("_f").withField("n_left", left.cast("long")).withField("base_failed", failed))
    depleted = 100 * F.col("_f.n_left") < MIN_LEFT_PCT * F.col("_f.n_words")
    return counted.withColumn("_f", F.col("_f").withField("kept", ~F.col("_f.base_failed") & ~depleted)).select(*docs.columns, "_f")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their furniture lines."""
    # Beside a row number the verdict is a column to filter on; else the optimizer
    # would copy all its expressions into the filter, several times each.
    verdicts = judged(docs).withColumn("_row", F.monotonically_increasing_id())
    return verdicts.where("_f.kept and _row >= 0").select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict."""
    verdicts = judged(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_left"]
    return verdicts.select("doc_id", *[f"_f.{n}" for n in names])
