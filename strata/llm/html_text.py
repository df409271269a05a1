"""The main text of web pages, by the container that a host's pages agree on.

Containers are told by paths of tags and classes without numbers. Some hold the same
texts on many pages of a host: its furniture. Leaving that aside, each page scores
its containers by their running text and names the innermost one that holds all of
it. The pages of a host vote on these paths, and the text is then taken from the
winning one, whatever lies outside it; a page that doesn't have it, or next to
nothing in it, keeps its own choice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import write_work_table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CLASSES = re.compile(r"\bclass\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CONTAINERS = set("body main article section div td".split())
BLOCKS = CONTAINERS | set(
    "html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr th caption figure figcaption "
    "header footer nav aside form fieldset address details summary hr".split()
)
NO_CONTENT = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe".split())
#: Elements, and words in classes, ids and roles, that mark what isn't the article.
ASIDE_TAGS = set("head nav header footer aside form button select svg menu dialog".split()) | RAW
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form "
    "header menu nav navbar navigation newsletter notice notices popup promo promoted related replies respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Of these names, parts that may well be longer than the article.
TALK_NAMES = set("comment comments disqus replies respond".split())
#: A container is furniture if it is on so many pages of a host, and each of its texts on two of them on average.
FURNITURE_PAGES = 3
#: A page with less than this share of its running text in the winning container goes its own way.
NEARLY_EMPTY = 0.1
HOST = r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
Block = tuple[tuple[str, ...], str, int]


def label(tag: str, attributes: str) -> str:
    """A container's step in a path: its tag and classes, without their numbers."""
    found = CLASSES.search(attributes)
    classes = re.sub(r"\d+", "", found[1].strip("\"'")).split() if found else []
    return ".".join([tag, *sorted(set(classes))])


def aside_names(tag: str, attributes: str) -> set[str]:
    """The words in an element's names that speak against it."""
    if tag in ("html", "body", "main") or "=" not in attributes:
        return set()
    return ASIDE_NAMES & {w for value in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}


def running(text: str, linked: int) -> int:
    """Characters of running text, which lists of links have none of."""
    return max(0, len(text) - 2 * linked)


def blocks(html: str) -> list[Block]:
    """Text blocks in page order: the paths of the containers around each, its text, and characters in links.

    Elements named like an aside are left out, unless they are wrappers: those hold the
    page's first article or main element, or most of its running text. Comments
    are often longer than the article, so they must hold all of it.
    """
    result: list[Block] = []
    open_tags: list[tuple[str, bool, str, int]] = []  # tag, aside, path if a container, number if named like an aside
    named: list[set[str]] = [set()]  # the names of each such element, from 1
    inside: list[list[int]] = []  # for each block, the numbers of those around it
    wrappers: set[int] | None = None
    parts: list[str] = []
    linked = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            result.append((tuple(path for _, _, path, _ in open_tags if path), text, linked))
            inside.append([number for *_, number in open_tags if number])
        parts.clear()
        linked = 0

    def close(tag: str, beyond: set[str]) -> None:
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth][0] == tag:
                if tag in BLOCKS or any(number for *_, number in open_tags[depth:]):
                    finish()
                del open_tags[depth:]
                return
            if open_tags[depth][0] in beyond:
                return

    at = 0
    while at <= len(html):
        found = MARKUP.search(html, at)
        text = html[at : found.start()] if found else html[at:]
        if text and not any(aside for _, aside, _, _ in open_tags):
            text = unescape(text)
            parts.append(text)
            linked += len(text) * any(tag == "a" for tag, *_ in open_tags)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close(tag, CONTAINERS if tag not in CONTAINERS else set())
        elif tag in NO_CONTENT:
            if tag == "hr":
                finish()
            elif tag == "br":
                parts.append(" ")
        else:
            if tag in BLOCKS:
                close("p", CONTAINERS)
                if tag in ("li", "td", "tr"):
                    close(tag, {"ul", "ol", "table"})
                finish()
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            above = next((path for _, _, path, _ in reversed(open_tags) if path), "")
            path = f"{above}>{label(tag, found[3])}" if tag in CONTAINERS else ""
            names = aside_names(tag, found[3])
            if names:
                # Inline elements end no block, so one named like an aside is set apart here.
                finish()
                named.append(names)
            open_tags.append((tag, tag in ASIDE_TAGS, path, len(named) - 1 if names else 0))
            if wrappers is None and tag in ("article", "main") and not names & TALK_NAMES and not any(aside for _, aside, _, _ in open_tags):
                wrappers = {number for *_, number in open_tags}
    finish()
    held: dict[int, int] = defaultdict(int)
    for (_, text, linked), numbers in zip(result, inside):
        for number in (0, *numbers):
            held[number] += running(text, linked)
    kept = {n for n, size in held.items() if size == held[0] or 2 * size > held[0] and not named[n] & TALK_NAMES} | (wrappers or set())
    return [block for block, numbers in zip(result, inside) if kept.issuperset(numbers)]


def container_text(found: list[Block]) -> dict[str, int]:
    """Characters of running text in each container's path."""
    held: dict[str, int] = defaultdict(int)
    for paths, text, linked in found:
        for path in dict.fromkeys(paths):
            held[path] += running(text, linked)
    return held


def best_container(found: list[Block], furniture: Collection[str] = ()) -> str | None:
    """The path of the innermost container outside which there are only links and ``furniture``."""
    own = [block for block in found if not set(furniture) & set(block[0])] or found
    everything = sum(running(text, linked) for _, text, linked in own)
    return max((p for p, n in container_text(own).items() if n == everything), key=lambda p: (p.count(">"), p), default=None)


def side_texts(found: list[Block]) -> dict[str, int]:
    """A hash of the text in each container that holds less than half of the page's."""
    everything, held = sum(running(text, linked) for _, text, linked in found), container_text(found)
    texts: dict[str, list[str]] = defaultdict(list)
    for paths, text, _ in found:
        for path in dict.fromkeys(paths):
            if 2 * held[path] < everything:
                texts[path].append(text)
    return {path: xxhash.xxh64_intdigest("\n".join(t)) >> 1 for path, t in texts.items()}


def main_text(html: str | None, path: str | None, furniture: Collection[str] = ()) -> str:
    """The blocks under the containers at ``path``, joined by an empty line; ``path`` is the host's choice."""
    found = blocks(html or "")
    held = container_text(found).get(path, 0)
    if not held or held < NEARLY_EMPTY * sum(running(text, linked) for _, text, linked in found):
        path = best_container(found, furniture)
    return "\n\n".join(text for paths, text, _ in found if path is None or path in paths)


def host_furniture(pages: DataFrame) -> DataFrame:
    """``_host, _furniture``: the paths of containers that hold the same texts on many pages of a host."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(host, *side) for host, html in zip(*(c.to_pylist() for c in b.columns)) for side in side_texts(blocks(html or "")).items()]
            columns = zip(*rows) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["_host", "_path", "_text"])

    sides = pages.select("_host", "html").mapInArrow(run, "_host string, _path string, _text long")
    texts = sides.groupBy("_host", "_path", "_text").count()
    paths = texts.groupBy("_host", "_path").agg(F.sum("count").alias("pages"), F.count(F.lit(1)).alias("texts"))
    same = paths.where((F.col("pages") >= FURNITURE_PAGES) & (2 * F.col("texts") <= F.col("pages")))
    return same.groupBy("_host").agg(F.collect_list("_path").alias("_furniture"))


def host_paths(pages: DataFrame) -> DataFrame:
    """``_host, _path``: the container path that most pages of a host name, of equals the first by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            paths = [best_container(blocks(html or ""), furniture or ()) for html, furniture in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(paths, pa.string())], ["_host", "_path"])

    named = pages.select("_host", "html", "_furniture").mapInArrow(run, "_host string, _path string").where("_path is not null")
    votes = named.groupBy("_host", "_path").count()
    order = Window.partitionBy("_host").orderBy(F.desc("count"), "_path")
    return votes.withColumn("_n", F.row_number().over(order)).where("_n = 1").select("_host", "_path")


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page.

    Null and empty pages, and pages without an article, have an empty text. A page
    whose url is null or names no host decides for itself. Repeated rows are kept.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(*page) for page in zip(*(b.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    host = F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("_host"))
    named = hosted.where("_host is not null")
    furniture, _ = write_work_table(host_furniture(named), "host-furniture")
    agreed, _ = write_work_table(host_paths(named.join(furniture, "_host", "left")), "host-paths")
    kind = pages.schema["page_id"].dataType.simpleString()
    joined = hosted.join(agreed, "_host", "left").join(furniture, "_host", "left")
    told = joined.select("page_id", "url", "html", "_path", F.coalesce("_furniture", F.array().cast("array<string>")).alias("_furniture"))
    return told.mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extracted(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
