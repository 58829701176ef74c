"""Main text of web pages, by removing the template of their site.

The subtrees of a page's elements are hashed and counted per host.  A subtree
that recurs on enough different pages of a host is part of its template and is
deleted; copies of a page count once.  An element marked as the article
protects what is around and inside it.  Where a page marks exactly one, the
subtrees beside it are hashed by their shape, that is the tags and names in
them, so a sidebar is found whatever its wording; otherwise the page's own text
may have the same shape on every page, and subtrees count by their whole source.
What is never article text goes too: scripts, styles, menus, forms, and
elements whose class, id or role names them as adverts, notices, comments and
the like.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

# A template is on at least so many different pages of a host, and on this share of them: on a large
# host, a table or quotation can be on a few pages and still be their text.
RECURRING_PAGES = 3
RECURRING_SHARE = 0.01
_WHOLE_PAGE = 0  # counted among the subtrees, so that its count is that of the host's pages

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<close_>/?)(?P<tag_>[a-z][^\s/>]*+)[^>]*+>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("address aside center details dialog div dl footer form header menu nav ol section table ul".split())
_NEVER_TEXT = frozenset("head nav aside form button select menu dialog object audio video canvas".split())
_OUTSIDE_ARTICLE = frozenset("header footer".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus menu modal nav navbar"
    " navigation newsletter notice notices popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)


def _names(attributes: str | None) -> str:
    """The values of class, id and role."""
    return " ".join("".join(values) for values in _NAMED.findall(attributes)).lower() if attributes else ""


class Page:
    """The text pieces of a page and the stretches of its source that elements span."""

    def __init__(self, source: str):
        self.source = source
        self.pieces: list[tuple[int, str]] = []
        self.articles: list[tuple[int, int]] = []
        self.removed: list[tuple[int, int]] = []
        self.containers: list[tuple[int, int]] = []
        self.opened: list[tuple[int, str]] = []
        open_elements: list[tuple[str, int, str]] = []
        position, inside = 0, 0
        for token in _TOKEN.finditer(source):
            if token.start() > position:
                self.pieces.append((position, html.unescape(source[position : token.start()])))
            position = token.end()
            tag = (token["tag"] or token["tag_"] or "").lower()
            if tag not in _INLINE and (tag or token["raw"]):
                self.pieces.append((token.start(), " "))
            if not tag or tag in _VOID:
                continue
            if not (token["close"] or token["close_"]):
                names = _names(token["attributes"])
                self.opened.append((token.start(), f"{tag} {names}"))
                main = tag in ("article", "main")
                named = names != "" and tag not in ("html", "body", "main") and not _NAMES.isdisjoint(re.split(r"[^a-z]+", names))
                extra = named or tag in _NEVER_TEXT or not inside and tag in _OUTSIDE_ARTICLE
                kind = "removed" if extra else "article" if main else "container" if tag in _CONTAINERS else ""
                if kind or tag in ("html", "body"):
                    open_elements.append((tag, token.start(), kind))
                    inside += main and not extra
            elif any(tag == name for name, _, _ in open_elements):
                while open_elements:
                    name, start, kind = open_elements.pop()
                    self._end(start, token.end(), kind)
                    inside -= kind == "article"
                    if name == tag:
                        break
        if position < len(source):
            self.pieces.append((position, html.unescape(source[position:])))
        for _, start, kind in open_elements:
            self._end(start, len(source), kind)

    def _end(self, start: int, end: int, kind: str) -> None:
        {"removed": self.removed, "article": self.articles, "container": self.containers}.get(kind, []).append((start, end))
        if kind == "removed":
            self.containers.append((start, end))

    def subtrees(self) -> dict[tuple[int, int], int]:
        """Hashes of the elements that can be part of a template: those neither around nor inside an article."""
        free = [(a, b) for a, b in self.containers if not any(a < end and start < b for start, end in self.articles)]
        look = self._shape if len(_joined(self.articles)) == 1 else lambda start, end: self.source[start:end]
        return {(a, b): xxhash.xxh64_intdigest(look(a, b).encode("utf-8")) for a, b in free}

    def _shape(self, start: int, end: int) -> str:
        """The different tags and names of a stretch in order, so that a longer menu is still the same one."""
        opened = self.opened[bisect_left(self.opened, (start, "")) : bisect_left(self.opened, (end, ""))]
        return ">".join(dict.fromkeys(element for _, element in opened))

    def text(self, recurring: set[int]) -> str:
        """The text without the ``recurring`` subtrees."""
        gone = _joined(self.removed + [span for span, found in self.subtrees().items() if found in recurring] if recurring else self.removed)
        return " ".join("".join(text if not _inside(gone, at) else " " if text == " " else "" for at, text in self.pieces).split())


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _inside(spans: list[tuple[int, int]], position: int) -> bool:
    i = bisect_right(spans, (position, 1 << 62)) - 1
    return i >= 0 and spans[i][0] <= position < spans[i][1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def template_subtrees(pages: DataFrame, recurring_pages: int = RECURRING_PAGES, recurring_share: float = RECURRING_SHARE) -> DataFrame:
    """Per page the hashes of its subtrees that recur on its host: ``page_id`` and ``recurring``.

    Pages with equal html are one.  Left out are pages of a host with fewer than
    ``recurring_pages`` different ones, and those whose url names no host.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for i, source in enumerate(batch.column(1)):
                subtrees = {_WHOLE_PAGE, *Page(source.as_py() or "").subtrees().values()}
                keys += [i] * len(subtrees)
                found += map(_signed, subtrees)
            rows = pa.array(keys, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(2).take(rows), batch.column(3).take(rows), pa.array(found, pa.int64())], names=["page_id", "host", "content", "subtree"])

    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1))
    hosted = pages.where(host != "").select("page_id", "html", F.xxhash64(host).alias("host"), F.xxhash64("html").alias("content"))
    rows = written(hosted.mapInArrow(find, f"page_id {kind}, host long, content long, subtree long"), "subtrees")
    counts = rows.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= recurring_pages)
    counts = written(counts, "subtree-counts")
    hosts = counts.where(F.col("subtree") == _WHOLE_PAGE).select("host", F.col("pages").alias("host_pages"))
    often = counts.join(hosts, "host").where(F.col("pages") >= recurring_share * F.col("host_pages")).select("host", "subtree")
    return rows.join(often, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("recurring"))


def extract_main_text(pages: DataFrame, recurring_pages: int = RECURRING_PAGES, recurring_share: float = RECURRING_SHARE) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by one.  A null or empty page has an empty text; a
    page without an id, or whose url is null or malformed, is treated like the
    only one of its host, which has no template.  Repeated rows are returned each.
    """
    templates = template_subtrees(pages, recurring_pages, recurring_share)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, recurring in zip(batch.column(2), batch.column(3)):
                known = {value.as_py() % (1 << 64) for value in recurring} if recurring.is_valid else set()
                texts.append(Page(source.as_py() or "").text(known))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    joined = pages.select("page_id", "url", "html").join(templates, "page_id", "left").select("page_id", "url", "html", "recurring")
    kinds = {field.name: field.dataType.simpleString() for field in joined.schema}
    return joined.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
