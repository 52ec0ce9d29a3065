"""Main text of web pages, with each site's template removed.

What a site repeats around its articles (menus, notices, adverts, footers) shows up as element subtrees
that recur on many of its pages. Their hashes are counted per host; a subtree on a large share of a host's
pages, or on a fixed number of them, is template and is cut from all of them. Elements that name their role (``nav``, ``footer``,
``aside``...) are cut as well, since a page may be the only one of its site. A form, or an element with such a name
among its classes, can also be a wrapper around the whole page: it stays if it holds the article, and, unless a class
is nothing but that name, also if it holds most of the text.

An element marked as the article is a hint only: boxes inside it can be template, and text outside it stays
unless it is mostly links. Plain paragraphs and headings of an article are never template, as stock phrases
recur too, and a box in it counts once for all copies of what surrounds it, as a story may be on many pages.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import BROADCAST_ROWS, if_small
from quarry.session import ensure_checkpoint_dir

INVISIBLE = frozenset("script style noscript template head title iframe svg object select button".split())
BOILERPLATE = frozenset("nav header footer aside menu dialog".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|modal|nav(?:bar|igation)?|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
WHOLE_NAME = re.compile(BOILERPLATE_NAMES.pattern.replace(r"[\s_-]", r"\s"), re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that a new one of the same group ends, when their end tags are left out.
CLOSED_BY = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "option": frozenset(["option"])}
#: What can be template inside an article, too.
CONTAINERS = frozenset("article aside details div dl fieldset figure footer header ol section table ul".split())
BREAKS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Element:
    """An open element: whether its text is dropped or a link, whether it is, or holds, the article, and its boxes there.

    ``suspect`` tells how sure it is that an element is no part of the article if it doesn't hold it: 2 whatever its
    size, 1 only if it is small.
    """

    __slots__ = ("tag", "dropped", "trusted", "linked", "holds_article", "holds_mark", "suspect", "boxes", "parts", "start")

    def __init__(self, tag: str, dropped: bool, trusted: bool, linked: bool, start: int):
        self.tag, self.dropped, self.trusted, self.linked, self.start = tag, dropped, trusted, linked, start
        self.holds_article = trusted
        self.holds_mark, self.suspect = False, 0
        self.boxes: list[int] = []
        self.parts = xxhash.xxh64(tag)


class Page(HTMLParser):
    """A page's text blocks in order, and the hash and block range of every element that may be template."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = [""]
        self.in_article: list[bool] = [False]
        self.link_chars: list[int] = [0]
        self.subtrees: list[tuple[int, int, int]] = []
        self.parents: dict[int, int] = {}  # of the subtrees in the article, by their place in the list
        self.suspects: list[tuple[int, int, int]] = []
        self.open = [Element("", False, False, False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.end_last()
        self.note_parent(self.open[0])

    def new_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append("")
            self.in_article.append(False)
            self.link_chars.append(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        while self.open[-1].tag in CLOSED_BY.get(tag, ()):
            self.end_last()
        if tag in BREAKS_PARAGRAPH and self.open_tags["p"]:
            self.end("p")
        above, given = self.open[-1], dict(attrs)
        named = f"{given.get('class') or ''} {given.get('id') or ''}"
        main = tag in ("article", "main") or given.get("role") == "main"
        boilerplate = tag in INVISIBLE or (tag in BOILERPLATE and not (tag == "header" and above.trusted)) or given.get("role") in BOILERPLATE_ROLES or "hidden" in given
        suspect = 1 if tag == "form" or given.get("role") == "form" else 0
        if not main and named.strip() and BOILERPLATE_NAMES.search(named):
            suspect = 2 if WHOLE_NAME.search(named) else 1
        boilerplate = boilerplate or suspect > 0 and tag in INLINE
        if tag not in INLINE:
            self.new_block()
        self.open.append(Element(tag, above.dropped or boilerplate and tag not in ("html", "body"), above.trusted or main, above.linked or tag == "a", len(self.blocks) - 1))
        self.open[-1].holds_mark, self.open[-1].suspect = main, suspect
        self.open[-1].parts.update(named)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.end(tag)

    def end(self, tag: str) -> None:
        """Ends the innermost open ``tag`` with all that is open inside it; a stray end tag is ignored."""
        if self.open_tags[tag]:
            while self.end_last() != tag:
                pass

    def note_parent(self, element: Element) -> int:
        """The element's hash, noted for the boxes right inside it."""
        digest = int.from_bytes(element.parts.digest(), "big", signed=True)
        self.parents.update(dict.fromkeys(element.boxes, digest))
        return digest

    def end_last(self) -> str:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        above = self.open[-1]
        if element.tag not in INLINE:
            self.new_block()
        digest = self.note_parent(element)
        above.parts.update(element.parts.digest())
        above.holds_article |= element.holds_article
        above.holds_mark |= element.holds_mark
        if element.suspect and not element.holds_mark and element.tag not in ("html", "body"):
            self.suspects.append((element.suspect, element.start, len(self.blocks) - 1))
        if element.tag in CONTAINERS or not element.holds_article and element.tag not in INLINE:
            if element.holds_article:
                above.boxes.append(len(self.subtrees))
            self.subtrees.append((digest, element.start, len(self.blocks) - 1))
        return element.tag

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        element.parts.update(data.encode("utf-8", "replace"))
        if not element.dropped:
            self.blocks[-1] += data
            self.in_article[-1] = self.in_article[-1] or element.trusted
            self.link_chars[-1] += element.linked and len(data)

    def covered(self, ranges: list[tuple[int, int]]) -> set[int]:
        """The blocks in any of the ranges."""
        changes = [0] * (len(self.blocks) + 1)
        for start, end in ranges:
            changes[start] += 1
            changes[end] -= 1
        return {i for i, n in enumerate(accumulate(changes)) if n}

    def repeatable(self) -> dict[int, int | None]:
        """Hashes of the subtrees that may be template, as they hold at most half of the page's text.

        Those in the article come with their parent's hash.
        """
        ends = [0, *accumulate(map(len, self.blocks))]
        return {digest: self.parents.get(i) for i, (digest, start, end) in enumerate(self.subtrees) if 2 * (ends[end] - ends[start]) <= ends[-1]}

    def text(self, template: frozenset[int]) -> str:
        """The blocks without subtrees in ``template``; if an article is marked, also without lists of links elsewhere."""
        surely = [(start, end) for digest, start, end in self.subtrees if digest in template]
        surely += [(start, end) for suspect, start, end in self.suspects if suspect == 2]
        cut = self.covered(surely)
        ends = [0, *accumulate(0 if i in cut else len(b) for i, b in enumerate(self.blocks))]
        cut |= self.covered([(start, end) for suspect, start, end in self.suspects if suspect == 1 and 2 * (ends[end] - ends[start]) <= ends[-1]])
        marked = any(self.in_article)
        links = {i for i, b in enumerate(self.blocks) if marked and not self.in_article[i] and 2 * self.link_chars[i] > len(b.strip())}
        blocks = (b for i, b in enumerate(self.blocks) if i not in cut and i not in links)
        return " ".join(" ".join(words) for b in blocks if (words := b.split()))


def subtree_hashes(html: Column) -> Column:
    """The subtrees of a page that may be template, each with its parent if it is in the article."""

    @F.pandas_udf("map<long, long>")
    def hashes(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: Page(h or "").repeatable())

    # Called nondeterministic so that the optimiser doesn't parse every page again to filter out empty maps.
    return hashes.asNondeterministic()(html)


def text_without(html: Column, template: Column) -> Column:
    """A page's main text, less the subtrees in ``template``."""

    @F.pandas_udf("string")
    def text(pages: pd.Series, templates: pd.Series) -> pd.Series:
        pairs = zip(pages, templates, strict=True)
        return pd.Series([Page(h or "").text(frozenset(() if t is None else t)) for h, t in pairs], dtype="str")

    return text(html, template)


def site_templates(subtrees: DataFrame, sizes: DataFrame, least_share: float, least_pages: int, enough_pages: int) -> DataFrame:
    """``host, subtree`` for each of a host's subtrees that is template.

    That takes ``enough_pages`` of a host's pages, however many it has, or ``least_share`` of them if these are at
    least ``least_pages``. In articles different parents are counted instead of pages.
    """
    placed = subtrees.groupBy("host", "subtree", "parent").agg(F.count(F.lit(1)).alias("pages"))
    counted = placed.groupBy("host", "subtree").agg(F.sum(F.when(F.col("parent").isNull(), F.col("pages")).otherwise(1)).alias("pages"))
    often = counted.where(F.col("pages") >= least_pages).join(if_small(sizes), "host")
    return often.where((F.col("pages") >= enough_pages) | (F.col("pages") >= least_share * F.col("all_pages"))).select("host", "subtree")


def main_text(pages: DataFrame, least_share: float = 0.2, least_pages: int = 5, enough_pages: int = 50) -> DataFrame:
    """``page_id, url, text, n_chars`` per row of ``pages`` (``page_id``, ``url``, ``html``).

    A block's white space becomes single spaces and blocks are joined by one. Null or empty html gives an
    empty text; a page whose url has no host is read without a site template.

    All templates are sent to every executor if they are at most ``BROADCAST_ROWS`` subtrees. Otherwise each page is
    joined with those it holds itself, so that no row grows with its host, for which pages are parsed once more.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), F.xxhash64("html").alias("page"))
    known = hosted.where("host is not null")
    subtrees = known.select("host", "page", subtree_hashes(F.col("html")).alias("found")).select("host", "page", F.explode("found").alias("subtree", "parent"))
    sizes = known.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    often = site_templates(subtrees, sizes, least_share, least_pages, enough_pages).checkpoint()
    if often.count() <= BROADCAST_ROWS:
        paired = hosted.join(F.broadcast(often.groupBy("host").agg(F.collect_list("subtree").alias("template"))), "host", "left")
    else:
        held = subtrees.join(often, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("template"))
        paired = hosted.join(held, ["host", "page"], "left")
    return paired.select("page_id", "url", text_without(F.col("html"), F.col("template")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
