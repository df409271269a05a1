"""Operators on whole texts against brute force, on made-up documents."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from strata.llm import decontamination, license_texts, licenses, quality_rules, sharding, simhash, substring_dedup

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return PLAIN.findall((text or "").translate(LOWER))


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_repeated_passages_are_removed_exactly(docs, texts):
    k = substring_dedup.WINDOW
    words = [SPACED.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + k]) for w in words for i in range(len(w) - k + 1))
    got = by_id(substring_dedup.remove_repeats(docs))
    for i, w in enumerate(words):
        gone = {j for p in range(len(w) - k + 1) if seen[tuple(w[p : p + k])] > 1 for j in range(p, p + k)}
        assert (got[i]["_n_words"], got[i]["_n_removed"]) == (len(w), len(gone))
        assert SPACED.findall(got[i]["text"] or "") == [x for j, x in enumerate(w) if j not in gone]
        assert gone or got[i]["text"] == texts[i]


def test_rows_that_share_an_id_are_cut_apart(spark, texts):
    rows = [(None, texts[6]), (None, texts[-1]), (3, texts[6]), (3, texts[12])]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["_n_removed"] > 0 for r in got) == [False, False, True, True]


def test_thousands_of_rows_without_ids(spark):
    word = lambda i, j: f"v{i}x{j}"
    clean = [" ".join(word(i, j) for j in range(60)) for i in range(1000)]
    # Two made-up rows share each passage of 40 words.
    shared = [" ".join([word(i, 0), *(f"p{i // 2}y{j}" for j in range(40)), word(i, 1)]) for i in range(1000, 2000)]
    rows = [(None, text) for text in clean + shared]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {(r["_n_words"], r["_n_removed"]) for r in got} == {(60, 0), (42, 40)} and len(got) == 2000


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = (text or "").translate(LOWER).encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in got.items()} == dict(enumerate(zip(prints, group)))
    assert simhash.one_per_group(docs).count() == len(set(group))


def test_one_copy_stays_when_ids_repeat_or_are_null(spark):
    text = lambda k: " ".join(f"{k}{j}" for j in range(80))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (7, text("c")), (1, text("d"))]
    left = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = sorted([(1, text("a")), (None, text("b")), (7, text("c")), (1, text("d"))], key=str)
    assert sorted(map(tuple, left.collect()), key=str) == expected
    assert sorted(map(tuple, substring_dedup.without_repeats(left).collect()), key=str) == expected


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_ball_hashing_finds_every_link(spark, distance):
    prints = [0, 1, 3, 7, 1 << 63, (1 << 62) + 1, 0b111000, 0b110001]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = {(r["src"], r["dst"]) for r in simhash.links(spark.createDataFrame(signed, "fingerprint long"), distance).collect()}
    group = {p: p for (p,) in signed}
    near = {p: p for (p,) in signed}
    for _ in signed:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        for (a,), (b,) in combinations(signed, 2):
            if ((a ^ b) % 2**64).bit_count() <= distance:
                near[a] = near[b] = min(near[a], near[b])
    assert group == near


@pytest.mark.parametrize("most_broadcast", [decontamination.MAX_BROADCAST_WINDOWS, 0], ids=["broadcast", "shuffled"])
def test_benchmark_overlap(spark, docs, texts, most_broadcast):
    # Made-up benchmark items: long, short, empty, null, repeated, and one without an id.
    long_one = " ".join(plain_words(texts[20])[:30])
    items = [(1, long_one.upper()), (2, "w1 w2"), (3, ""), (4, None), (5, long_one), (5, long_one), (None, "one"), (6, texts[-1][900:1400])]
    grams = {}
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            grams.setdefault(tuple(w[i : i + 13]), set()).update({str(item)} if item is not None else set())
    got = by_id(decontamination.marked(docs, spark.createDataFrame(items, "item_id long, text string"), most_broadcast=most_broadcast))
    for i, text in enumerate(texts):
        w, hit, found = plain_words(text), set(), set()
        for n in {len(g) for g in grams}:
            for p in range(len(w) - n + 1):
                if tuple(w[p : p + n]) in grams:
                    hit |= set(range(p, p + n))
                    found |= grams[tuple(w[p : p + n])]
        assert (got[i]["_hits"]["n_words"], got[i]["_hits"]["places"], got[i]["_hits"]["items"]) == (len(w), sorted(hit), sorted(found))


def test_contaminated_documents_go_and_passages_are_cut(spark):
    passage = " ".join(f"b{i}" for i in range(15))
    clean = " ".join(f"c{i}" for i in range(400))
    docs = spark.createDataFrame([(0, passage + " tail"), (1, f"{clean}.\n{passage}; {clean}"), (2, clean)], "doc_id long, text string")
    left = by_id(decontamination.clean_documents(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")))
    assert sorted(left) == [1, 2] and left[2]["text"] == clean and left[1]["text"] == f"{clean}.\n{clean}"


def test_quality_counts(docs, texts):
    got = by_id(quality_rules.judged(docs))
    for i, text in enumerate(texts):
        w = SPACED.findall(text or "")
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        triples = Counter(zip(w, w[1:], w[2:]))
        again = {j + k for j in range(len(w) - 2) if triples[tuple(w[j : j + 3])] > 1 for k in range(3)}
        f = got[i]["_f"]
        assert (f["n_words"], f["word_chars"], f["n_dup_lines"], f["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert f["base_failed"] == (len(w) < 50 or 2 * len(again) > len(w))


def test_lines_on_most_pages_of_a_host_are_removed(spark):
    body = lambda i: " ".join(f"v{i}x{j}" for j in range(60))
    rows = [(i, f"Menu  Home About\n{body(i)}", "h") for i in range(30)] + [(99, "menu home about \n" * 40 + body(99), "h"), (100, f"Menu Home About\n{body(1)}", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = by_id(quality_rules.good_documents(docs))
    assert left[0]["text"] == body(0) and left[100]["text"] == rows[-1][1]
    assert 99 not in left and len(left) == 31


def test_furniture_limit_does_not_grow_with_the_host(spark):
    body = lambda i: " ".join(f"v{i}x{j}" for j in range(60))
    rows = [(i, f"{body(i)}\nRead more\n\nread  more" if i < 20 else f"{body(i)}\nrare" if i < 39 else body(i), None) for i in range(400)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    got = quality_rules.judged(docs).collect()
    assert len(got) == 401 and {r["_f"]["n_left"] for r in got if r["doc_id"] < 20} == {60}
    left = by_id(quality_rules.good_documents(docs))
    assert all(left[i]["text"] == (f"{body(i)}\n" if i < 20 else rows[i][1]) for i in range(400))


def shards_of(rows, shards):
    """Bytes of each shard; every row's size and place are checked on the way."""
    assert all(r["_size"] == len((r["text"] or "").encode()) + 1 for r in rows)
    held = [[r for r in rows if r["_shard"] == s] for s in range(shards)]
    assert sum(map(len, held)) == len(rows)
    assert all(sorted(r["_slot"] for r in h) == list(range(len(h))) for h in held)
    return [sum(r["_size"] for r in h) for h in held]


@pytest.mark.parametrize("piece_bytes", [sharding.PIECE_BYTES, 2000])
def test_shards_are_even_and_gapless(docs, texts, monkeypatch, piece_bytes):
    monkeypatch.setattr(sharding, "PIECE_BYTES", piece_bytes)
    rows = sharding.sharded(docs, shards=3).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = shards_of(rows, 3)
    assert max(sizes) - min(sizes) <= 2 * max(r["_size"] for r in rows)


def test_shards_of_many_copies(spark):
    rows = [(None, "the same text again")] * 4000 + [(i, f"text number {i:07}") for i in range(4000)]
    sizes = shards_of(sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect(), 8)
    assert max(sizes) - min(sizes) <= 2 * 20 + 0.002 * sum(sizes) / 8


def test_shard_report(spark, tmp_path):
    rows = [(1, "é"), (None, None), (2, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:4] for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert got == {1: (3, zlib.crc32("é".encode()), "bytes"), None: (1, 0, "bytes"), 2: (1, 0, "bytes")}


def test_license_phrases_and_templates(spark):
    rows = [
        (0, "Foo.\nReleased under the MIT License.\nmit license"),
        (1, "Licensed under CC BY-NC 4.0."),
        (2, "MIT\nLicense, Apache Licenses"),
        (3, None),
        (4, "word " * 300 + "permission is hereby granted, free of charge, to any person obtaining a copy of this software " + "word " * 300),
    ]
    got = {r["doc_id"]: tuple(r)[1:] for r in licenses.notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == (8, 2, 4, 6, "mit", "mit", 1.0)
    assert got[1] == (7, 0, None, None, "", "cc-by-nc", 1.0)
    assert got[2] == (4, 1, 0, 0, "mit", "mit", 1.0)
    assert got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][4:6] == ("", "mit")


def test_license_blocks_against_plain_search(spark):
    rng = random.Random(8)
    templates = [(label, plain_words(text)) for label, text in license_texts.TEMPLATES]

    def changed(words):
        kept = [w for w in words if rng.random() > rng.choice([0, 0.05, 0.1, 0.2])]
        for _ in range(rng.choice([0, 1, len(words) // 4])):
            kept.insert(rng.randint(0, len(kept)), "acme")
        return kept

    def filler(n):
        return [rng.choice(["the", "of", "license", "mit", "all", "rights", "and", "software", "x"]) for _ in range(n)]

    rows = []
    for i in range(150):
        words = filler(rng.randint(0, 30)) + changed(rng.choice(templates)[1]) + filler(rng.randint(0, 30))
        rows.append((i, "".join(w.upper() + rng.choice([" ", "\n# ", ", "]) for w in words)))
    got = {r["doc_id"]: r for r in licenses.notices(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()}
    for i, text in rows:
        words, found, best = plain_words(text), set(), 0.0
        for label, own in templates:
            block, distinct = len(own) + len(own) // 5, set(own)
            share = max((len(distinct & set(words[max(0, e - block) : e])) / len(distinct) for e in range(1, len(words) + 1)), default=0)
            if share >= 0.9:
                found.add(label)
                best = max(best, share)
        base = set(filter(None, got[i]["base_labels"].split(",")))
        assert got[i]["labels"] == ",".join(sorted(found | base))
        assert got[i]["score"] == (1.0 if base else pytest.approx(best))


def test_prose_is_no_license(spark):
    prose = [
        "All visitors have equal rights. Two seats near the door are reserved for staff.",
        "They released a report under which the mit campus must renew its license",
    ]
    got = licenses.notices(spark.createDataFrame(list(enumerate(prose)), "doc_id long, text string")).collect()
    assert [(r["labels"], r["score"]) for r in got] == [("", 0.0)] * 2


def test_wrapped_license_notices(spark):
    bsd = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 */"""
    mit = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files"""
    far = "redistribution and use in source and binary forms " + "word\n" * 64 + "with or without modification are permitted"
    rows = [(0, bsd), (1, "word " * 50 + mit), (2, far), (3, "all rights"), (4, "reserved")]
    got = {r["doc_id"]: r["labels"] for r in licenses.notices(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got == {0: "bsd", 1: "mit", 2: "", 3: "", 4: ""}


def test_empty_tables(spark, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.remove_repeats(no_docs),
        simhash.near_duplicates(no_docs),
        decontamination.marked(no_docs, nothing),
        quality_rules.judged(no_docs),
        sharding.sharded(no_docs),
        licenses.notices(no_docs),
    ):
        assert result.count() == 0


def test_no_benchmark_leaves_documents_alone(spark, docs, texts):
    left = by_id(decontamination.clean_documents(docs, spark.createDataFrame([], "item_id long, text string")))
    assert {i: r["text"] for i, r in left.items()} == dict(enumerate(texts))
