"""Main text of web pages by removing what a site's template repeats.

Every page is parsed into blocks of text.  Each box of a page (a division, section, menu,
...) has a hash of its whole subtree, and Spark counts on how many different pages of
a host each box occurs.  Boxes on a large share of the host's pages are its template and go
with all they hold.  Elements whose tag or class names them as menus, adverts, comments and the like
go on any page, also on hosts with too few pages to compare.

Nothing in an article is ever taken for a template, nor is a box around it: different
articles may well share a passage, and the same text may stand under several headlines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored

#: A box on at least this share of a host's different pages, and on so many, is part of its template.
TEMPLATE_SHARE = 0.3
TEMPLATE_PAGES = 10

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REMOVED = frozenset(
    "head script style noscript template nav header footer aside form button select textarea "
    "iframe object svg canvas dialog menu".split())
BOXES = frozenset("div section nav aside header footer form ul ol table menu details".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class or id that name what isn't part of the text.
REMOVED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs header footer cookie cookies consent notice notices alert "
    "comment comments disqus respond share sharing social related recommended newsletter subscribe "
    "subscription signup login popup modal widget pagination pager skip".split())
REMOVED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
#: Tags that a new block ends when they are still open.
_ENDED_BY_BLOCK = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
_SIBLINGS = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dd", ("dl",)), "dd": ("dt", ("dl",)),
             "tr": ("tr", ("table",)), "td": ("td", ("tr", "table")), "option": ("option", ("select",))}
_NAME = re.compile("[a-z]+")
#: First words of names that tell what a page has, such as has-sidebar, not what an element is.
_STATES = frozenset("has have hide is no show with without".split())
#: Classes and ids of elements that hold an article's text where no article tag does.
_ARTICLE_TEXT = re.compile(r"(?<![a-z])(?:article|entry|post|story)[-_]*(?:body|content|text)(?![a-z])")


def _named_as_furniture(names: str, in_article: bool) -> bool:
    """Whether a class or id names what isn't part of the text; in an article, only whole names count."""
    for name in names.lower().split():
        words = _NAME.findall(name)
        if in_article and name in REMOVED_NAMES or not in_article and words and (
                words[0] not in _STATES and not REMOVED_NAMES.isdisjoint(words)):
            return True
    return False


class _Element:
    __slots__ = ("tag", "gone", "removed", "article", "spare", "own_text", "digest", "box")

    def __init__(self, tag: str, gone: bool, removed: bool, article: bool, spare: bool, own_text: bool, box: int):
        # Gone: removed by its tag or role, for good. Spare: in an article within a removed element.
        self.tag, self.gone, self.removed, self.article, self.spare = tag, gone, removed, article, spare
        self.own_text, self.box = own_text, box
        self.digest = xxhash.xxh64(tag)


class PageParser(HTMLParser):
    """Collects blocks of text with the boxes around them, and every box's subtree hash.

    Blocks of an article's text have no boxes, so that no template takes them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, False, False, False, -1)]
        self.blocks: list[tuple[str, bool, bool, tuple[int, ...]]] = []
        self.boxes: list[int] = []
        self.text: list[str] = []

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                around = () if self.open[-1].own_text else tuple(e.box for e in self.open if e.box >= 0)
                self.blocks.append((text, self.open[-1].article, self.open[-1].spare, around))

    def _close(self, place: int) -> None:
        """End the open elements from a place on, the innermost first."""
        while len(self.open) > place:
            if self.open[-1].tag not in INLINE:
                self._end_block()
            element = self.open.pop()
            value = element.digest.intdigest()
            self.open[-1].digest.update(value.to_bytes(8, "little"))
            if element.box >= 0:
                self.boxes[element.box] = value - (1 << 63)

    def _last_open(self, tags: tuple[str, ...] | frozenset[str], up_to: tuple[str, ...]) -> int:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                return i
            if self.open[i].tag in up_to:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            if place := self._last_open(_ENDED_BY_BLOCK, ("article", "div", "section", "td", "li", "button")):
                self._close(place)
            if tag in _SIBLINGS:
                other, parents = _SIBLINGS[tag]
                if place := self._last_open((tag, other), parents):
                    self._close(place)
            self._end_block()
        above = self.open[-1]
        gone = above.gone or tag in REMOVED or any(
            k == "hidden" or k == "role" and v in REMOVED_ROLES for k, v in attrs)
        named = tag not in ("html", "body", "main") and any(
            _named_as_furniture(v, above.article) for k, v in attrs if k in ("class", "id") and v)
        # An article in an element named as furniture may be the page's only one, so it is set aside.
        spare = above.spare or tag == "article" and above.removed and not gone and not above.article
        removed = gone or named or above.removed and not (spare and not above.spare)
        article = above.article or tag == "article" and not removed
        own_text = above.own_text or article or any(
            k == "itemprop" and v == "articleBody" or k in ("class", "id") and v and _ARTICLE_TEXT.search(v.lower())
            for k, v in attrs)
        box = -1
        if tag in BOXES and not own_text:
            box = len(self.boxes)
            self.boxes.append(0)
        self.open.append(_Element(tag, gone, removed, article, spare, own_text, box))

    def handle_endtag(self, tag: str) -> None:
        if place := self._last_open((tag,), () if tag in ("article", "body", "html") else ("article",)):
            self._close(place)

    def handle_data(self, data: str) -> None:
        self.open[-1].digest.update(data.encode("utf-8", "surrogatepass"))
        if not self.open[-1].removed:
            self.text.append(data)

    def finish(self) -> None:
        self.close()
        self._close(1)
        self._end_block()


def parse_page(html: str) -> tuple[list[tuple[str, list[int]]], list[int], int]:
    """The page's blocks with the hashes of the boxes around them, all its boxes, and its text's hash.

    Where the page has an article, only its blocks count; articles in elements named as
    furniture count where there is no other.
    """
    parser = PageParser()
    parser.feed(html)
    parser.finish()
    articles = [b for b in parser.blocks if b[1]]
    blocks = [b for b in articles if not b[2]] or articles or parser.blocks
    kept = [(text, [parser.boxes[i] for i in around]) for text, _, _, around in blocks]
    whole = xxhash.xxh64_intdigest("\n".join(t for t, _ in kept).encode("utf-8", "surrogatepass"))
    return kept, sorted(set(parser.boxes)), whole - (1 << 63)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.list_(pa.struct([("text", pa.string()), ("boxes", pa.list_(pa.int64()))]))
    for whole in batches:
        for start in range(0, whole.num_rows, 200):
            batch = whole.slice(start, 200)
            pages = [parse_page(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("url"),
                pa.array([[{"text": t.encode("utf-8", "replace").decode(), "boxes": b} for t, b in blocks]
                          for blocks, _, _ in pages], block),
                pa.array([boxes for _, boxes, _ in pages], pa.list_(pa.int64())),
                pa.array([body for _, _, body in pages], pa.int64())],
                ["id", "url", "blocks", "boxes", "body"])


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page row: its id, url and text, the main text's blocks joined by line ends.

    White space within a block becomes one space, character references are decoded.  Null and
    empty pages have the empty text.  Pages without a url share one host.  Repeated pages
    count once towards a template, so copies of a page keep their text.  Other columns are
    ignored.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    parsed = stored(rows.mapInArrow(_parsed, (
        f"id {id_type}, url string, blocks array<struct<text:string,boxes:array<bigint>>>, "
        "boxes array<bigint>, body bigint")), "parsed-pages")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^:/]*://([^/?#]*)", 1))
    parsed = parsed.withColumn("host", host)

    sizes = parsed.select("host", "body").distinct().groupBy("host").agg(
        F.count("*").alias("pages")).filter(F.col("pages") >= TEMPLATE_PAGES)
    template = parsed.select("host", "body", F.explode("boxes").alias("box")).distinct().groupBy(
        "host", "box").count().filter(F.col("count") >= TEMPLATE_PAGES).join(sizes, "host").filter(
        F.col("count") >= TEMPLATE_SHARE * F.col("pages")).select("host", "box")
    # Only pages whose remaining text lies in boxes need to be looked up.
    boxed = F.exists("blocks", lambda b: F.size(b["boxes"]) > 0)
    around = parsed.filter(boxed).select("host", "body", F.explode(F.array_distinct(
        F.flatten(F.transform("blocks", lambda b: b["boxes"])))).alias("box")).distinct()
    gone = around.join(template, ["host", "box"]).groupBy("host", "body").agg(
        F.collect_set("box").alias("gone"))
    cut = parsed.filter(boxed).join(gone, ["host", "body"], "left").withColumn("blocks", F.when(
        F.col("gone").isNull(), F.col("blocks")).otherwise(F.filter(
            "blocks", lambda b: ~F.arrays_overlap(b["boxes"], "gone")))).select("id", "url", "blocks")
    whole = parsed.filter(~boxed).select("id", "url", "blocks").union(cut)
    return whole.select(F.col("id").alias(page_id), F.col("url").alias(url),
                        F.array_join(F.transform("blocks", lambda b: b["text"]), "\n").alias("text"))
