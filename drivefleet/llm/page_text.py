"""The main text of web pages: the article, without menus, notices, adverts and other furniture of the site.

Markup names most furniture, and on many pages the article. The rest is settled by the site itself: the words that its pages
hold outside their articles are laid end to end, block after block, and every start among them becomes a suffix. Suffixes of
one host meet in order of their first words. Where those of distinct pages agree for ``SPAN`` words, the words are part of
the site and are cut from pages without a marked article; runs that no other page has stay.

Text that markup calls an article stays whole, also where another page repeats it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm.arrow_text import slices
from drivefleet.llm.tables import stored
from drivefleet.sources.tables import read_table

SPAN = 8
BLOCK_END = "\n"
SPACE = re.compile(r"[\x20\x09-\x0D]+")
NAME_PARTS = re.compile(r"[^a-z0-9]+")
# Elements whose text is never shown as prose.
SILENT = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu"}
HOLDERS = {"article", "main", "header", "div", "section", "ul", "ol", "table", "blockquote", "figure", "details", "p", "li"}
BLOCKS = {"h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr", "tr", "td", "th", "dl", "dt", "dd", "figcaption", "summary", "address", "body", "html"}
# Words in an element's class, id or role that mark it as furniture.
MARKS = set(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice comment comments sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs share sharing social related newsletter subscribe popup modal complementary contentinfo search".split()
)


class PageReader(HTMLParser):
    """Blocks of a page as (kind, text), kind being ``article``, ``main``, ``plain`` or ``furniture``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.words: list[str] = []
        self.blocks: list[tuple[str, str]] = []

    def kind(self) -> str:
        return self.open[-1][1] if self.open else "plain"

    def end_block(self) -> None:
        if self.kind() != "silent":
            if text := SPACE.sub(" ", "".join(self.words)).strip(" "):
                self.blocks.append((self.kind(), text))
            self.words = []

    def kind_of(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        """What is inside an element that starts here; furniture has no article in it, but an article can have furniture."""
        outer = self.kind()
        if tag in SILENT or outer == "silent":
            return "silent"
        named = " ".join(value.lower() for name, value in attributes if value and name in ("class", "id", "role"))
        marked = named and not MARKS.isdisjoint(NAME_PARTS.split(named))
        if tag in ("article", "main") and outer in ("plain", "main"):
            return tag
        if outer == "furniture" or tag in FURNITURE or marked or tag == "header" and outer != "article":
            return "furniture"
        return outer

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        elif tag in SILENT:
            self.open.append((tag, "silent"))
        elif tag in FURNITURE or tag in HOLDERS or tag in BLOCKS:
            self.end_block()
            # A paragraph ends where another block starts, and a list item where the next one does.
            while self.open and (self.open[-1][0] == "p" or tag == "li" == self.open[-1][0]):
                self.open.pop()
            if tag not in BLOCKS:
                self.open.append((tag, self.kind_of(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in SILENT and (tag in BLOCKS or tag in HOLDERS or tag in FURNITURE):
            self.end_block()
        if any(name == tag for name, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.kind() != "silent":
            self.words.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The blocks of a page in order, each with its white space turned into single spaces."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, words, open_words = [], [], []
        for html in batch.column(1).to_pylist():
            blocks = page_blocks(html or "")
            kinds = {kind for kind, _ in blocks}
            own = next((kind for kind in ("article", "main") if kind in kinds), None)
            texts.append("\n".join(text for kind, text in blocks if kind == own) if own else None)
            outside = [(kind == "plain", [*text.split(" "), BLOCK_END]) for kind, text in blocks if kind != own]
            words.append([word for _, block in outside for word in block])
            open_words.append([plain for plain, block in outside for _ in block])
        columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(open_words, pa.list_(pa.bool_()))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "text", "words", "plain"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The plain words of each page outside repeated runs.

    A run may end a few words into a block, where pages happen to go on alike. So a block loses only runs of ``SPAN`` words
    and more, or all of its words.
    """
    for batch in batches:
        texts = []
        for words, plain, places in zip(*(column.to_pylist() for column in batch.columns[1:])):
            covered = np.zeros(len(words), bool)
            for place in places or ():
                covered[place : place + SPAN] = True
            blocks, start = [], 0
            for end in (i for i, word in enumerate(words) if word == BLOCK_END):
                if plain[end] and not covered[start:end].all():
                    runs = [(known, list(run)) for known, run in groupby(range(start, end), covered.__getitem__)]
                    blocks.append(" ".join(words[i] for known, run in runs if not known or len(run) < SPAN for i in run))
                start = end + 1
            texts.append("\n".join(blocks))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def _suffixes(read: DataFrame) -> DataFrame:
    """(host, page, row, place, suffix): every start among the words of a page, cut after ``SPAN`` words; a shorter page has one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SPAN, F.lit(0)))

    def suffix(place: Column) -> Column:
        return F.struct(place.alias("place"), F.array_join(F.slice("words", place + 1, SPAN), " ").alias("suffix"))

    return read.where(F.size("words") > 0).select("host", "page", "row", F.inline(F.transform(starts, suffix)))


def main_text(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page, url, text) for every row of ``pages``: blocks joined by line ends, with character references decoded.

    A page's text is that of its article elements, else of its main element, else what no other page of its host has. Null
    and empty pages have an empty text. Pages without a host are taken as one site. Repeated rows are one page to the site
    and come back as often as they were given.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))
    about = F.struct(F.col(page).alias("page"), F.col(url).alias("url"), host.alias("host"))
    kind = pages.select(about.alias("row")).schema["row"].dataType.simpleString()
    read = pages.select(about.alias("row"), html).mapInArrow(_read, f"row {kind}, text string, words array<string>, plain array<boolean>")
    named = read.select("row.*", F.monotonically_increasing_id().alias("row"), "text", "words", "plain")
    read = stored(named, "page-blocks")
    unmarked = read.where("text IS NULL")
    alike = _suffixes(read).groupBy("host", "suffix").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    repeated = alike.where(F.col("first") != F.col("last")).select("host", "suffix")
    places = _suffixes(unmarked).join(repeated, ["host", "suffix"]).groupBy("row").agg(F.collect_list("place").alias("places"))
    cut = unmarked.join(places, "row", "left").select("row", "words", "plain", "places").mapInArrow(_cut, "row long, text string")
    texts = unmarked.drop("text").join(cut, "row").select("page", "url", "text")
    marked = read.where("text IS NOT NULL").select("page", "url", "text")
    return marked.union(texts).toDF(page, url, "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
