"""Removal of benchmark passages from training text.

Every window of 13 consecutive words of a benchmark item is looked for in the
documents. The windows, keyed by a hash of their first words, form a hash set
that is broadcast; documents are scanned once, position by position, and each
hit is verified word for word. A benchmark too large to broadcast is joined by
shuffle instead, with the same result. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import write_work_table

WINDOW = 13
#: Words hashed into a window's key; shorter windows are hashed whole.
KEY_WORDS = 3
#: More benchmark windows than this are joined by shuffle, not broadcast (about 0.3 KB each).
#: Whole windows are hashed then, or each common start would meet ever more of them.
MAX_BROADCAST_WINDOWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: The same over text whose letters are not lowered yet.
CASED_WORD, CASED_BREAK = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and anything beyond ASCII, with A-Z lowered; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, f"{BREAK}+"), lambda w: w != "")


def keys_at_each_word(words: str, width: int) -> Column:
    """Hashes of the ``width`` words from each position, in order."""
    last = F.size(words) - width
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``gram, items``: each distinct window with the items that hold it.

    Items of fewer words than a window, but not none, are one window.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    grams = words.select("item_id", "w", F.explode(starts).alias("at")).select("item_id", F.slice("w", F.col("at"), window).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def keyed(windows: DataFrame, key_words: int) -> DataFrame:
    """``windows`` with ``key``, a hash of their first ``key_words`` words or of all they have."""
    width = F.least(F.size("gram"), F.lit(key_words))
    by_width = [F.when(width == k, F.xxhash64(*[F.get("gram", F.lit(i)) for i in range(k)])) for k in range(1, key_words + 1)]
    return windows.select(F.coalesce(*by_width).alias("key"), "gram", "items")


def marked(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """``docs`` with a struct ``_hits`` added.

    ``n_words`` of the text, ``places`` of the words inside any occurrence of a
    benchmark window (from 0), and ``items``, the ids of those windows' items as
    sorted strings. Null and empty texts have no words and no hits; null item ids
    name no item; repeated rows are judged each. Other columns pass through.
    """
    windows, _ = write_work_table(benchmark_windows(benchmark, window), "benchmark-windows")
    n_windows, sizes = windows.agg(F.count(F.lit(1)), F.collect_set(F.size("gram"))).first()
    small = n_windows <= most_broadcast
    key_words = min(KEY_WORDS, window) if small else window
    known = keyed(windows, key_words).toDF("_key", "_gram", "_of")
    split = docs.withColumns({"_row": F.monotonically_increasing_id(), "_words": words_of(F.col("text"))})
    # Place -1 keeps one row of every document, whether or not it has hits.
    place = lambda at, key: F.struct(at.alias("_place"), key.alias("_key"))
    widths = sorted({min(n, key_words) for n in sizes})
    keys = [F.transform(keys_at_each_word("_words", k), lambda key, i: place(i, key)) for k in widths]
    itself = F.array(place(F.lit(-1), F.xxhash64("_row")))
    scanned = split.withColumn("_keys", F.concat(itself, *keys)).select("*", F.inline("_keys")).drop("_keys")
    first, n_words = F.col("_place") == -1, F.size("_words").cast("long")
    if small:
        placed = scanned.withColumn("_n", n_words).join(F.broadcast(known), "_key", "left")
        found = F.slice("_words", F.col("_place") + 1, F.size("_gram")) == F.col("_gram")
    else:
        # Only place -1 takes the document through the shuffle; the others take their window.
        whole = [F.when(first, value).alias(name) for name, value in [*((c, F.col(c)) for c in docs.columns), ("_n", n_words)]]
        here = F.when(~first, F.slice("_words", F.greatest(F.col("_place"), F.lit(0)) + 1, window)).alias("_here")
        placed = scanned.select("_row", "_place", "_key", *whole, here).join(known, "_key", "left")
        found = F.slice("_here", 1, F.size("_gram")) == F.col("_gram")
    hit = F.when(~first, F.sequence("_place", F.col("_place") + F.size("_gram") - 1))
    per_doc = placed.where(first | found).select("_row", *docs.columns, "_n", hit.alias("_at"), F.when(~first, F.col("_of")).alias("_items"))
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(name))))
    firsts = [F.first(c, ignorenulls=True).alias(c) for c in [*docs.columns, "_n"]]
    grouped = per_doc.groupBy("_row").agg(*firsts, union("_at").alias("_at"), union("_items").alias("_items"))
    return grouped.select(*docs.columns, F.struct(F.col("_n").alias("n_words"), F.col("_at").alias("places"), F.col("_items").alias("items")).alias("_hits"))


def is_contaminated() -> Column:
    """Hits cover a twentieth of the words or more."""
    n = F.size("_hits.places")
    return (n > 0) & (20 * n >= F.col("_hits.n_words"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # The text itself is not needed once it is scanned.
    found = marked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        F.col("_hits.n_words").alias("n_words"),
        F.size("_hits.places").cast("long").alias("n_hit"),
        F.size("_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_hits.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; from the others, single passages are cut.

    White space and punctuation after a removed word go with it.
    """
    found = marked(docs, benchmark).where(~is_contaminated())
    pieces = F.regexp_extract_all("text", F.lit(f"(?:^{CASED_BREAK}+)?{CASED_WORD}+{CASED_BREAK}*"), F.lit(0))
    left = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("_hits.places", i)), "")
    text = F.when(F.size("_hits.places") > 0, left).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)
