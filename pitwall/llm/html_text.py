"""Main text of web pages by removing each site's template.

A site repeats its menus, banners and footers on many pages.  Every element
outside an article is hashed with all it contains, Spark counts on how many
different pages of a host each hash occurs, and elements that recur are removed.
Copies of a page under several URLs count once, so its text is no template.  Parts
that HTML itself or common class names mark as navigation, adverts, forms or
comments are removed on every page, also where they never repeat.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import small
from pitwall.llm.tables import stored

# An element belongs to the template when it occurs on this many different pages of a host and on this share of them.
LEAST_PAGES = 10
LEAST_SHARE = 0.05

# Elements whose content is raw text and never text of the page, dropped unparsed up to their end tag or the page's end.
_RAW = "script|style|textarea|iframe|title"
# Other elements without text of the page; one that is never closed hides nothing.
_UNSEEN = {"noscript", "template", "svg", "object", "select"}
# Elements nested deeper than this count as part of the one around them, unless they are set apart from it.
_DEEPEST = 100

# Elements that hold no main text.
_APART = set("nav header footer aside form dialog menu button head".split())
# Elements that start and end a block of text; all others are inline.
_BLOCK = _APART | set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = set("br hr img input link meta source wbr area base col embed track".split())
_ARTICLE = {"article", "main"}
# Class names, ids and roles that mark parts beside the main text, alone or joined ("cookie-notice").
_MARKS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar comment comments disqus footer share sharing social "
    "related newsletter subscribe popup modal contentinfo complementary search".split()
)
_MARKED_NAMES = set(
    "ad-container ad-slot ad-unit ad-wrapper site-footer page-footer main-nav site-nav main-navigation site-navigation main-menu "
    "cookie-bar comments-area comment-list related-posts related-articles share-buttons social-links search-form".split()
)
# Readers' comments, which pages often mark up as articles of their own.
_REPLIES = {"comment", "comments", "disqus"}
# Elements that are main text inside an article, whatever their names.
_PROSE = set("h1 h2 h3 h4 h5 h6 p".split())

_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    # A whole svg without another inside: there, an empty title or style may close itself.
    rf"|<svg(?=[\s/>]){_ATTRIBUTES}(?<!/)>[^<]*+(?:<(?!/?svg\b)[^<]*+)*+</svg\s*>"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


@lru_cache(maxsize=10_000)
def _is_mark(name: str) -> bool:
    """Whether a whole class name, id or role marks a part beside the main text."""
    words = _WORD.findall(name)
    return name in _MARKED_NAMES or bool(words) and _MARKS.issuperset(words)


@dataclass
class Element:
    """An element with its text blocks and inner elements in page order."""

    tag: str
    apart: bool = False
    # Set apart by its names only, which does not count around an article.
    marked: bool = False
    holds_article: bool = False
    inner: list[str | Element] = field(default_factory=list)

    def blocks(self, template: set[int]) -> Iterator[str]:
        """Text blocks outside parts that are set apart or belong to the template."""
        if self.apart or not self.holds_article and (
            self.marked or self.tag not in _ARTICLE and template and self.code() in template
        ):
            return
        for x in self.inner:
            if isinstance(x, str):
                yield x
            else:
                # A repeated passage of an article is no template.
                yield from x.blocks(set() if self.tag in _ARTICLE else template)

    def text(self) -> str:
        return "\n".join(x if isinstance(x, str) else x.text() for x in self.inner)

    def code(self) -> int:
        """A 64-bit hash of the tag and all text inside."""
        return _code(f"{self.tag}\n{self.text()}")

    def codes(self) -> Iterator[int]:
        """Hashes of this element and those inside that could be template: with text, neither in nor around articles."""
        if self.tag not in _ARTICLE:
            if self.tag not in ("html", "head", "body") and not self.holds_article and self.text():
                yield self.code()
            for x in self.inner:
                if isinstance(x, Element):
                    yield from x.codes()


def _code(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def _unseen_ends(tokens: list[re.Match]) -> dict[int, int]:
    """The place of the end tag for the place of every start tag of an unseen element that is closed."""
    started: dict[str, list[int]] = {tag: [] for tag in _UNSEEN}
    ends = {}
    for i, token in enumerate(tokens):
        places = started.get(token[3].lower()) if token[3] else None
        if places is None:
            continue
        if not token[2]:
            if not (token[3].lower() == "svg" and token[4].endswith("/")):
                places.append(i)
        elif places:
            ends[places.pop()] = i
    return ends


def parse(page: str | None) -> Element:
    """The block elements of a page, tolerant of missing and crossed end tags.

    Character references are decoded and white space in a block is one space.
    """
    root = Element("html")
    path, parts, last = [("html", root)], [], 0
    page = page or ""

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path[-1][1].inner.append(text)
        parts.clear()

    tokens = list(_TOKEN.finditer(page))
    ends, seen_from = None, 0
    for i, token in enumerate(tokens):
        if i < seen_from:
            continue
        if token.start() > last:
            parts.append(page[last: token.start()])
        last = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in _UNSEEN and not token[2]:
            ends = _unseen_ends(tokens) if ends is None else ends
            if i in ends:
                seen_from, last = ends[i] + 1, tokens[ends[i]].end()
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in _BLOCK:
            continue
        end_block()
        if token[2]:
            at = next((i for i in range(len(path) - 1, 0, -1) if path[i][0] == tag), 0)
            if at:
                del path[at:]
        elif tag not in _EMPTY:
            if path[-1][0] == "p":  # a paragraph ends where the next block starts
                path.pop()
            in_article = any(x in _ARTICLE for x, _ in path)
            own = tag in _APART and not (tag == "header" and in_article)
            marks = []
            if token[4] and tag not in ("html", "body", *_ARTICLE) and not (in_article and tag in _PROSE):
                marks = [name for x in _NAMED.findall(token[4]) for name in "".join(x).lower().split() if _is_mark(name)]
            replies = root.holds_article and any(not _REPLIES.isdisjoint(_WORD.findall(name)) for name in marks)
            element = Element(tag, own or replies, bool(marks))
            if tag in _ARTICLE:
                for _, outer in path:
                    outer.holds_article = True
            around = path[-1][1]
            if len(path) < _DEEPEST or not around.apart and (element.apart or element.marked and not around.marked):
                around.inner.append(element)
            else:
                element = around
            path.append((tag, element))
    parts.append(page[last:])
    end_block()
    return root


def host_of(url: str) -> Column:
    """The lower-case host of a URL column, empty where there is none."""
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): hashes of the elements that recur over a host's different pages.

    Pages are different when their texts outside the parts set apart are.
    Every page names a bounded number of elements and an element needs a share
    of the pages, so a host's list stays short however many pages it has.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            contents, codes = [], []
            for page in batch.column("html"):
                root = parse(page.as_py())
                contents.append(_code("\n".join(root.blocks(set()))))
                codes.append(sorted({0, *root.codes()}))
            yield pa.record_batch([batch.column("host"), pa.array(contents, pa.int64()), pa.array(codes, pa.list_(pa.int64()))],
                                  ["host", "content", "codes"])

    # Code 0 stands for the page itself.
    seen = pages.select(host_of("url").alias("host"), "html").mapInArrow(hashed, "host string, content long, codes array<long>")
    counts = seen.select("host", "content", F.explode("codes").alias("code")).distinct().groupBy("host", "code").count()
    counts = stored(counts.where((F.col("count") >= LEAST_PAGES)))
    total = counts.where("code = 0").select("host", F.col("count").alias("pages"))
    often = counts.where("code <> 0").join(total, "host").where(F.col("count") >= LEAST_SHARE * F.col("pages"))
    return often.groupBy("host").agg(F.collect_set("code").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page.

    Null or empty pages, and pages without main text, have the empty text.  Text
    blocks stand in page order, one per line.  Repeated rows each get a row.
    """
    templates = stored(site_templates(pages)).withColumnRenamed("host", "_host")
    rows = pages.select("page_id", "url", "html").join(templates, host_of("url") == F.col("_host"), "left").drop("_host")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = [
                "\n".join(parse(page.as_py()).blocks(set(template.as_py() or ())))
                for page, template in zip(batch.column("html"), batch.column("template"), strict=True)
            ]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extracted, f"page_id {kind}, url string, text string")
