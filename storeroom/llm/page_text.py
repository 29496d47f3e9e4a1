"""Main text of web pages by a site style tree.

The whole DOMs of a host's pages are merged, menus and adverts included: elements with the
same path of tags and class names are one node. A node's importance is the entropy of what
its pages put there, in wording and in inline layout, from 0 (the same on all) to 1 (new on
each). A node of low importance is left out of each page with its whole branch. What the
tree can't tell, such as reader comments, or menus of a host with few pages, is left out by
its tag or name. Copies of a page count once, so an article stored under many URLs isn't
taken for a host's own wording.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.tables import map_batches, read_corpus, stored, text_runs

LEAST_IMPORTANCE = 0.7  # of a branch outside articles; sixty menus dealt over 4,500 pages have 0.49
LEAST_INSIDE = 0.05  # of a part of an article; only what is the same on nearly all pages has less
LEAST_PAGES = 10  # different pages of a host with a node before its importance counts
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form head header hr html"
    " li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Blocks whose start ends an open paragraph; table cells and rows end the one before them.
SIBLINGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
LISTS = {"ul", "ol", "menu", "dl", "table"}
VOID = {"hr"}
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
ASIDE_TAGS = {"head", "nav", "menu", "footer", "aside", "form", "dialog"}
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disclaimer discussion footer gdpr login menu modal nav navbar navigation newsletter notice pagination paywall popup"
    " promo promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say where a block is or that it is one. Together with an aside's name they make another, such as "site-footer".
PLACE_NAMES = set(
    "area block body bottom box column container content global inner item items left list main outer page primary right secondary section"
    " site text top wrap wrapper".split()
)
NAMES = re.compile(r"[a-z]+")
BODY = {"article", "main"}
NEVER_DULL = HEADINGS | BODY | set(SIBLINGS) | {"html", "body"}


def names_aside(name: str) -> bool:
    """Whether a class, id or role names a block that is no article text.

    A compound does if its last words name an aside and all others a place, or the other way round: "comments-area" and
    "site-footer" do, but "related-work" and "content-sidebar-wrap", which holds both, don't.
    """
    words = NAMES.findall(name)
    asides = [word in ASIDE_NAMES for word in words]
    places = all(aside or word in PLACE_NAMES for word, aside in zip(words, asides, strict=True))
    return any(asides) and places and (asides[0] or asides[-1])


class PageReader(HTMLParser):
    """Reads a page into blocks: (path, inline layout, text) in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.whole: list[tuple[str, str, str]] = []  # all blocks with text, for the style tree
        self.blocks: list[tuple[str, str, str]] = []  # those that may be main text
        self.spare: list[tuple[str, str, str]] = []  # blocks of articles inside a block with an aside's name
        self.open: list[tuple[str, str, str]] = []  # tag, path, and use: text, named (as an aside), spare or none
        self.silent: str | None = None
        self.text: list[str] = []
        self.layout: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        _, path, use = self.open[-1] if self.open else ("", "", "text")
        if text:
            block = (path, " ".join(self.layout), text)
            self.whole.append(block)
            if use in ("text", "spare"):
                (self.blocks if use == "text" else self.spare).append(block)
        self.text, self.layout = [], []

    def handle_starttag(self, tag, attrs):
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
        elif tag not in BLOCKS:
            self.layout.append(tag)
            if tag == "br":
                self.text.append(" ")
        else:
            self.flush()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
            ends = SIBLINGS.get(tag, set())
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    del self.open[i:]
                elif self.open[i][0] in LISTS:
                    break
            if tag in VOID:
                return
            names = NAMES.findall(" ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower())
            # A heading's id is made from its words.
            tokens = {
                token
                for name, value in attrs
                if name in ("class", "role") or (name == "id" and tag not in HEADINGS)
                for token in (value or "").lower().split()
            }
            _, path, use = self.open[-1] if self.open else ("", "", "text")
            inside = any(t in BODY for t, _, _ in self.open)
            named = tag not in ("html", "body") and (any(map(names_aside, tokens)) or (not inside and tokens & {"header", "masthead"}))
            if tag in ASIDE_TAGS or (tag == "header" and not inside):
                # A form may span the whole page, with the article in it.
                use = "named" if tag == "form" and not inside and use in ("text", "named") else "none"
            elif named:
                use = "named" if use in ("text", "named") and not inside else "none"
            elif use == "named" and tag in BODY:
                use = "text" if tag == "main" else "spare"
            self.open.append((tag, f"{path}/{'.'.join([tag, *names])}", use))

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent:
                self.silent = None
        elif tag in BLOCKS:
            self.flush()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)


def read_page(html: str) -> PageReader:
    """The reader after the whole page."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader


def main_blocks(reader: PageReader) -> list[tuple[str, str, str]]:
    """The page's blocks that may be main text; those of an article or main element only, if it has one.

    An article inside a block that is named as an aside counts if there is no other.
    """
    inside = [block for block in reader.blocks if "/article" in block[0] or "/main" in block[0]]
    return inside or reader.spare or reader.blocks


def host_of(url):
    """The host of a URL column, lower-case; empty for a null or odd URL."""
    return F.lower(F.coalesce(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


@lru_cache(maxsize=100_000)
def branches(path: str) -> list[str]:
    """The nodes from the page's root down to ``path`` that repetition can show to be no article text.

    Headings, table cells and lists of articles repeat too, so they are judged only with what holds them. Only nodes with
    a telling tag or a name of their own, such as a kicker's class, can be the host's wording.
    """
    found = []
    whole = ""
    for part in path.split("/")[1:]:
        whole += f"/{part}"
        tag, _, name = part.partition(".")
        if tag in ASIDE_TAGS or tag == "header" or (name and tag not in NEVER_DULL):
            found.append(whole)
    return found


def style_nodes(reader: PageReader) -> list[dict]:
    """What the page puts into each node of its host's style tree, as hashes of the inline layout and the wording."""
    parts = defaultdict(list)
    for path, layout, text in reader.whole:
        for branch in branches(path):
            parts[branch].append((layout, text))
    return [
        {"path": path, "layout": hash_text("\n".join(layout for layout, _ in some)), "content": hash_text("\n".join(text for _, text in some))}
        for path, some in sorted(parts.items())
    ]


def dull_nodes(pages: DataFrame) -> DataFrame:
    """(host, paths): nodes of low importance in each host's style tree."""
    node = pa.struct([("path", pa.string()), ("layout", pa.int64()), ("content", pa.int64())])

    def nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, found = [], []
        for start, stop in text_runs(batch.column(1)):
            for html in batch.column(1)[start:stop].to_pylist():
                reader = read_page(html or "")
                texts.append(hash_text("\n".join(text for _, _, text in main_blocks(reader))))
                found.append(style_nodes(reader))
        columns = [batch.column(0), pa.array(texts, pa.int64()), pa.array(found, pa.list_(node))]
        return pa.record_batch(columns, names=["host", "page", "nodes"])

    found = map_batches(pages.select("host", "html"), nodes, "host string, page long, nodes array<struct<path: string, layout: long, content: long>>")
    # Of copies of a page, one counts.
    each = found.groupBy("host", "page").agg(F.min("nodes").alias("nodes")).select("host", F.explode("nodes").alias("node"))
    values = each.select("host", "node.path", F.posexplode(F.array("node.layout", "node.content")).alias("kind", "value"))
    counts = values.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    kinds = counts.groupBy("host", "path", "kind").agg(total.alias("n"), entropy.alias("entropy")).where(F.col("n") >= LEAST_PAGES)
    least = F.when(F.col("path").rlike("/(article|main)\\b"), LEAST_INSIDE).otherwise(LEAST_IMPORTANCE)
    dull = kinds.groupBy("host", "path").agg(F.max("entropy").alias("importance")).where(F.col("importance") < least)
    return dull.groupBy("host").agg(F.collect_list("path").alias("paths"))


def hash_text(text: str) -> int:
    """A stable 63-bit hash."""
    return xxhash.xxh3_64_intdigest(text) >> 1


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``, which has page_id, url and html.

    ``text`` has the main text's blocks, one a line, with character references decoded and white space inside a
    block as single spaces; empty if there is none, also for null html. Repeated rows stay repeated.
    """
    pages = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    dull = stored(dull_nodes(pages), "dull-nodes")
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for start, stop in text_runs(batch.column(2)):
            some = batch.slice(start, stop - start)
            for html, paths in zip(some.column(2).to_pylist(), some.column(3).to_pylist(), strict=True):
                dull = set(paths or ())
                blocks = main_blocks(read_page(html or ""))
                texts.append("\n".join(text for path, _, text in blocks if dull.isdisjoint(branches(path))))
        return pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.join(dull, "host", "left").select("page_id", "url", "html", "paths")
    return map_batches(rows, extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all stored web pages."""
    return extract_text(read_corpus(spark, root, "pages"))
