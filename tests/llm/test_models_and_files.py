"""Packing, token files, page texts and the toxicity classifier."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import html_text, packing, token_counts, toxicity


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_is_a_round_trip(docs, texts, no_docs, tokenizer):
    rows = packing.packed_sequences(docs, capacity=256).collect()
    filled = {}
    for r in rows:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in filled.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 256 for r in own[1:])
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    assert packing.packed_sequences(no_docs).count() == 0


def test_packing_plan_places_every_piece():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(rng.lognormal(4, 1, 50_000).astype(int) + 1, 512), minlength=513)
    plan = packing.plan(counts, 512)
    placed = sum(n * np.bincount(lengths, minlength=513) for lengths, n in plan)
    assert (placed == counts).all() and all(sum(lengths) <= 512 for lengths, _ in plan)
    assert sum(n for _, n in plan) <= 1.001 * (counts * np.arange(513)).sum() / 512 + 1


def test_few_lengths_are_packed_as_tightly_as_can_be():
    counts = np.zeros(2049, np.int64)
    counts[[1034, 530, 515, 490]] = 1000, 1000, 1000, 2000
    patterns, shares, bound = packing.linear_program(counts, 2048)
    assert 1499 < bound <= 1500 and abs(shares.sum() - 1500) < 1
    assert sum(n for _, n in packing.plan(counts, 2048)) == 1500
    assert sum(n for _, n in packing.best_fit(counts, 2048)) == 1750


@pytest.mark.parametrize("lengths", [1, 3, 10, 60])
def test_no_more_sequences_than_near_the_bound(lengths):
    rng = np.random.default_rng(lengths)
    counts = np.zeros(2049, np.int64)
    counts[rng.integers(200, 1500, lengths)] = rng.integers(100, 3000, lengths)
    plan = packing.plan(counts, 2048)
    assert (sum(n * np.bincount(held, minlength=2049) for held, n in plan) == counts).all()
    assert sum(n for _, n in plan) <= 1.01 * packing.linear_program(counts, 2048)[2] + lengths


@pytest.mark.parametrize("block_bytes", [4, 6, 1000])
def test_token_counts_over_block_boundaries(spark, tmp_path, block_bytes):
    files = {"a": [5, 6, 9, 9, 1, 9], "b/c": [1, 2, 3, 4, 5, 6, 7], "d": [9], "e": []}
    for name, ids in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_counts.document_tokens(spark, str(tmp_path), separator=9, block_bytes=block_bytes).collect()
    got = sorted((r["path"].rsplit("/", 1)[1], r["document"], r["start"], r["n_tokens"]) for r in rows)
    assert got == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("c", 0, 0, 7), ("d", 0, 0, 0)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="post-%d"><h1>Head &amp; tail</h1><p><b>First&nbsp;line<br>goes <i>o</i>n
<p>Second &lt;p&gt; block<script>var a = "</p>";</script><form><p>Your mail</form></div>
<aside>More</aside><div id="comments"><p>A long comment that is longer than the article itself, by far, and says nothing at all.</div><footer>&copy;</footer>"""


def test_main_text_of_pages(spark):
    # Made-up pages; the last but one has no markup to speak of.
    rows = [(i, f"https://a.example/{i}", PAGE % i) for i in range(4)] + [(4, None, None), (5, "x", ""), (6, "nowhere", "just < text"), (7, "u", "<p")]
    got = {r["page_id"]: r["text"] for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == "Head & tail\n\nFirst line goes on\n\nSecond <p> block" for i in range(4))
    assert got[4] == got[5] == "" and got[6] == "just < text" and len(got) == 8
    assert html_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_text_beside_the_body_container_stays():
    body = "<div class=body><p>" + "Long body. " * 50 + "</p></div>"
    page = f"<body><ul><li><a href=/>Home page</a></ul><article><h1>Title</h1><p>Lead</p>{body}<section>Last</section></article></body>"
    path = html_text.best_container(html_text.blocks(page))
    expected = ["Title", "Lead", ("Long body. " * 50).strip(), "Last"]
    assert path == ">body>article" and html_text.main_text(page, path).split("\n\n") == expected


def test_the_host_decides(spark):
    # Made-up pages: a notice that no name gives away, and one page with a poll of its own.
    words = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    article = lambda i: f"<div class='t{i}'><h1>{words(i, 3)}</h1><p>{words(i, 9)}</p><div class=story>{words(i, 40)}</div></div>"
    notice = "<div class='box7'><p>Get our letter every Friday, free of charge.</p></div>"
    pages = {i: f"<body><div id=top><a href=/>Start</a></div>{article(i)}{notice}</body>" for i in range(50)}
    pages[7] = pages[7].replace("</body>", "<div class=extra>Which of these five do you like best?</div></body>")
    pages[8] = f"<body><main><p>{words(8, 30)}</p></main>{notice}</body>"
    expected = {i: "\n\n".join([words(i, 3), words(i, 9), words(i, 40)]) for i in range(50)} | {8: words(8, 30)}
    rows = [(i, f"https://News.example:80/{i}", html) for i, html in pages.items()] + [(99, "nowhere", pages[7])]
    got = {r["page_id"]: r["text"] for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert {i: got[i] for i in range(50)} == expected
    assert "like best" in got[99] and "like best" in html_text.main_text(pages[7], None)


@pytest.mark.parametrize("wrapper, tag", [("content-sidebar-wrap", "div"), ("site has-sidebar", "main"), ("has-comments", "article")])
def test_wrappers_named_like_an_aside_stay(wrapper, tag):
    article = f"<{tag}><p>The article itself.</p></{tag}>"
    page = f'<div class="{wrapper}">{article}<div class="sidebar">Aside</div></div><div class=related><{tag}>More</{tag}></div>'
    assert html_text.main_text(page, None) == "The article itself."


def test_toxicity_on_held_out_rows(spark):
    # Made-up words stand in for insults.
    rng = random.Random(2)
    plain, bad = [f"w{i}" for i in range(300)], ["grumf", "blarg", "zonkhead", "snorp"]
    rows = []
    for i in range(900):
        toxic = int(i % 4 == 0)
        words = rng.choices(plain, k=rng.randint(5, 60)) + (rng.sample(bad, 2) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(1000, 1), (5000, None)], "doc_id long, toxic long")
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, toxicity.fit(docs, labels)).collect()}
    held = [(scores[i] >= 0.5) == bool(t) for i, _, t in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean(held) > 0.95 and len(scores) == 902 and max(scores[1000], scores[1001]) < 0.5
    assert toxicity.scored(docs, toxicity.fit(docs, labels.limit(0))).count() == 902


def test_toxicity_sample_comes_from_ids(spark, monkeypatch):
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(7, 0), (8, 1), (9, None), (None, 1)], "doc_id long, toxic long")
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 20)
    picked = toxicity.picked_ids(labels).collect()
    fold = {i: zlib.crc32(str(i).encode()) % 5 for i in range(200)}
    assert all((r["use"] == "calibrate") == (fold[r["doc_id"]] == 1) and fold[r["doc_id"]] for r in picked)
    assert {r["doc_id"] for r in picked if r["use"] == "calibrate"} == {i for i, f in fold.items() if f == 1}
    assert {r["doc_id"] for r in picked if r["use"] == "train"} == {i for i, f in fold.items() if f > 1} and len(picked) == sum(f > 0 for f in fold.values())
    assert all(r["toxic"] == (r["doc_id"] % 2 or r["doc_id"] == 8) for r in picked)
    # Repeated rows and rows without an id neither fail nor outvote others.
    docs = spark.createDataFrame([(i % 200, f"word{i % 2} w{i}") for i in range(600)] + [(None, "x")], "doc_id long, text string")
    assert toxicity.scored(docs, toxicity.fit(docs, labels)).count() == 601


def test_labelled_texts_move_once(spark):
    docs = spark.createDataFrame([(i % 90, f"word w{i % 90}") for i in range(100)] + [(None, "x"), (95, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50, 100)], "doc_id long, toxic long")
    rows = toxicity.labelled_texts(docs, toxicity.picked_ids(labels), 3)
    found = rows.collect()
    assert sorted(r["doc_id"] for r in found) == [i for i in range(50, 90) if zlib.crc32(str(i).encode()) % 5]
    assert all(r["toxic"] == r["doc_id"] % 2 and len(r["codes"]) == 2 for r in found)
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("REPARTITION_BY_COL") <= 1


def test_toxicity_learns_from_every_labelled_row(spark, monkeypatch):
    # Made-up words stand in for insults; each part of the rows knows only some of them.
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 300)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices([f"w{j}" for j in range(200)], k=20) + (["grumf", "blarg"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(1500)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, toxic long").drop("toxic"), spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic long")
    seen = []
    learn = toxicity.learn
    monkeypatch.setattr(toxicity, "learn", lambda model, training, epoch: (seen.append((training.count(), training.select("part").distinct().count())), learn(model, training, epoch)))
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, toxicity.fit(docs, labels)).collect()}
    fold = [zlib.crc32(str(i).encode()) % 5 for i in range(1500)]
    assert set(seen) == {(sum(f > 1 for f in fold), 3 + (sum(f > 1 for f in fold) > 900))}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, _, t in rows if fold[i] == 0]) > 0.95
