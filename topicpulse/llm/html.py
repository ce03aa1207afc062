"""Main texts of web pages: markup that names its purpose, and comparison with the page of the nearest URL.

A page's text is cut into blocks. Blocks inside menus, footers, forms, adverts, comments and the like go by
their elements' names, roles and classes; blocks inside a marked article stay. What the markup leaves open is settled by
differencing: pages of a host are paired along their URL paths, both pages' lines are aligned by their
longest common subsequence, and shared lines, which belong to the site, go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.places import batches_of, numbered, runs
from topicpulse.session import new_run_dir

BREAK = "\n\n"  # between blocks
PAGES = 64  # cut at a time
TABLE_BITS = 1 << 30  # of a comparison of two pages
BLOCKS = "array<struct<text: string, kind: string>>"
WHITE = re.compile(r"\s+")
BROKEN_TAG = re.compile("<[a-zA-Z/!?]")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
SILENT = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "nav", "footer", "aside",
          "form", "button", "select", "textarea", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu", "menubar"}
# Words in classes and ids of elements that are not the article, and words that make them a mere state of it ("with-sidebar").
PURPOSES = {"ad", "ads", "advert", "adverts", "advertisement", "advertisements", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
            "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
            "pagination", "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
            "toolbar", "widget"}
STATES = {"closed", "has", "no", "open", "with", "without"}
HEADERS = {"header", "masthead"}  # of a page, unless they stand in an article
ARTICLE, OPEN, GONE = "article", "open", ""
# Open elements that the start of another one ends, as well as paragraphs.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def purpose(tag: str, attributes: list[tuple[str, str | None]], around: str) -> str:
    """What becomes of an element's text, by its markup and that of the element around it."""
    named = {k: v or "" for k, v in attributes}
    role = named.get("role", "").lower()
    names = [set(re.split("[^a-z]+", name)) for name in f"{named.get('class', '')} {named.get('id', '')}".lower().split()]
    words = set().union(*(name for name in names if not name & STATES), {tag})
    if around == GONE or tag in SILENT or role in ROLES or "hidden" in named or named.get("aria-hidden") == "true":
        return GONE
    if tag not in ("html", "body") and (words & PURPOSES or (around != ARTICLE and words & HEADERS)):
        return GONE
    return ARTICLE if tag in ("article", "main") or role in ("article", "main") else around


class Blocks(HTMLParser):
    """The blocks of a page as (text, ``ARTICLE`` or ``OPEN``), in order. Elements left open end where HTML ends them."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.open: list[tuple[str, str]] = [("", OPEN)]
        self.text: list[str] = []
        self.kind = OPEN
        self.feed(page)
        if BROKEN_TAG.match(self.rawdata):  # the page ends within a tag
            self.rawdata = ""
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = WHITE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append((text, self.kind))
        self.text = []

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            ended, at = {"p", *ENDS.get(tag, ())}, len(self.open)
            while self.open[at - 1][0] in INLINE or self.open[at - 1][0] in ended:
                at -= 1
                if self.open[at][0] in ended:
                    del self.open[at:]
        if tag in VOID:
            self.text.append(" ")
        else:
            self.open.append((tag, purpose(tag, attributes, self.open[-1][1])))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] != GONE:
            self.kind = self.open[-1][1]
            self.text.append(data)


def shared_lines(a: list, b: list) -> tuple[list[int], list[int]]:
    """The positions of a longest common subsequence in both lists.

    Rows of the usual table are single integers with a bit for each line of ``b``, zero where the length grows.
    A table of more than ``TABLE_BITS`` is halved: the lengths of both halves tell where to cut ``b``.
    """
    if len(a) * len(b) > TABLE_BITS and len(a) > 1:
        half = len(a) // 2
        left, right = lengths(a[:half], b), lengths(a[half:][::-1], b[::-1])
        cut = max(range(len(b) + 1), key=lambda j: left[j] + right[len(b) - j])
        (i, j), (k, m) = shared_lines(a[:half], b[:cut]), shared_lines(a[half:], b[cut:])
        return i + [half + x for x in k], j + [cut + x for x in m]
    table, i, j, found = growth(a, b), len(a), len(b), []
    while i and j:
        if table[i] >> (j - 1) & 1:
            j -= 1
        elif not table[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return [i for i, _ in reversed(found)], [j for _, j in reversed(found)]


def growth(a: list, b: list, last: bool = False) -> list[int]:
    """Per line of ``a`` so far, the places in ``b`` at which the common subsequence does not grow, as bits."""
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    table = [row]
    for line in a:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
        if last:
            table = []
        table.append(row)
    return table


def lengths(a: list, b: list) -> list[int]:
    """The length of the longest common subsequence of ``a`` and every beginning of ``b``."""
    bits = f"{growth(a, b, last=True)[-1]:0{len(b)}b}"[::-1]
    return [0, *accumulate(bit == "0" for bit in bits[:len(b)])]


def cut_blocks(pages: DataFrame) -> DataFrame:
    """(page_id, url, version, blocks): the blocks of each page that its markup does not rule out."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("version", F.unhex(F.sha2(F.to_json(F.struct("page_id", "url", F.sha2("html", 256))), 256)))
    kind = pa.list_(pa.struct([("text", pa.string()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES):
                part = batch.slice(at, PAGES)
                found = [[{"text": t, "kind": k} for t, k in Blocks(page.as_py()).blocks] for page in part.column("html")]
                yield pa.RecordBatch.from_arrays([*map(part.column, ("page_id", "url", "version")), pa.array(found, kind)],
                                                 ["page_id", "url", "version", "blocks"])

    return pages.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, version binary, blocks {BLOCKS}")


def marked() -> Column:
    return F.exists("blocks", lambda b: b["kind"] == ARTICLE)


def site_lines(blocks: DataFrame) -> DataFrame:
    """(version, shared): for pages without a marked article, the blocks that the page of the nearest URL has too.

    The pages of a host are paired in order of their paths; the last of an odd number joins the pair before.
    Only digests of lines move.
    """
    path = F.concat(F.coalesce(F.try_parse_url("url", F.lit("PATH")), F.lit("")), F.lit("?"), F.coalesce(F.try_parse_url("url", F.lit("QUERY")), F.lit("")))
    lines = blocks.select(F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), path.alias("path"), "version", marked().alias("marked"),
                          F.transform("blocks", lambda b: F.unhex(F.md5(b["text"]))).alias("lines")).where("host is not null").dropDuplicates(["version"])
    placed = numbered(lines, ["host"], [F.col("path").asc(), F.col("version").asc()])
    pair = F.greatest(F.least(F.floor(F.col("place") / 2), F.floor(F.col("size") / 2) - 1), F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, pages in runs(batches, 2):
                pages = [page[3:] for page in pages]  # two or three, or one alone on its host
                for i, (version, has_article, own) in enumerate(pages):
                    if len(pages) > 1 and not has_article:
                        yield version, shared_lines(own, pages[i - 1 if i else 1][2])[0]

        yield from batches_of(rows(), pa.schema([("version", pa.binary()), ("shared", pa.list_(pa.int32()))]))

    return placed.select("host", pair.alias("pair"), "place", "version", "marked", "lines").repartition("host", "pair")         .sortWithinPartitions("host", "pair", "place").mapInArrow(run, "version binary, shared array<int>").where(F.size("shared") > 0)


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): each page's article, its blocks joined by an empty line.

    A page without html, or with nothing but a site's own lines, has an empty text. Rows come back one for
    one. Equal rows are one page when pairs are formed; pages without a host are compared with none. Pages of any length are cut whole;
    columns other than page_id, url and html are ignored.
    """
    blocks = cut_blocks(pages)
    folder = new_run_dir(pages.sparkSession, "site_lines")
    site_lines(blocks).write.parquet(folder)  # a table of known size: while it is small, texts needn't move to be joined
    lines = pages.sparkSession.read.schema("version binary, shared array<int>").parquet(folder).select(F.col("version").alias("other"), "shared")
    own = F.when(marked(), F.filter("blocks", lambda b: b["kind"] == ARTICLE)) \
        .when(F.col("shared").isNotNull(), F.filter("blocks", lambda b, i: ~F.array_contains("shared", i))).otherwise(F.col("blocks"))
    return blocks.join(lines, F.col("version") == F.col("other"), "left") \
        .select("page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), BREAK).alias("text"))
