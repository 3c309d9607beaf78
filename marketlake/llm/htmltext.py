"""The main text of web pages.

Every text block of a page passes points for its length and commas to the
elements around it, fewer the more of it is links.  The element with most points
is the main container; where no element is marked as the article, whatever else
around it holds paragraphs and few links is kept with it.  Menus, headers (an article's own too), notices, adverts and the like
never take part, nor do forms, unless one wraps most of the page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.words import pieces

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr".split())
OUTSIDE = set(
    "aside audio button canvas datalist dialog embed fieldset footer head header iframe input menu nav noscript "
    "object optgroup option progress script search select style svg template textarea title video".split()
)
WHOLE = {"html", "body", "main", "article"}
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids that mark parts around an article.
PARTS = set(
    "ad ads adsense advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment commentlist comments consent "
    "cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification "
    "outbrain pager pagination popup promo promoted promotion recommended related reply respond share sharing sidebar signup "
    "social sponsor sponsored subscribe taboola toolbar widget widgets".split()
)
# Of these, parts that hold prose of their own, often more than the article.
PROSE_PARTS = set("comment commentlist comments consent cookie cookies disqus gdpr modal newsletter popup reply respond signup subscribe".split())
# Stands for a form among the names of parts.
FORM = "<form>"
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"}, "option": {"option"},
}
SCOPES = set("ul ol dl table html body article section div td th".split())
# Characters outside links from which text in any element is a paragraph rather than a label.
PROSE = 80
LIKE_TEXT = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())


class Element:
    __slots__ = ("tag", "parent", "outside", "link", "score", "marks", "whole")

    def __init__(self, tag: str, parent: Element | None, outside: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.outside, self.score = tag, parent, outside, 0.0
        self.whole = tag in ("article", "main") or parent is not None and parent.whole
        # Names, its own and those around it, that hint at a part around an article.
        self.marks = marks | parent.marks if marks and parent else parent.marks if parent else marks
        self.link = tag == "a" or parent is not None and parent.link


def is_outside(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in OUTSIDE or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if tag in WHOLE and attributes.get("role") != "dialog":
        return tag == "article" and bool(PARTS & {"comment", "comments"} & names(attributes))
    return attributes.get("role") in ROLES or tag in INLINE and bool(PARTS & names(attributes))


def name_words(name: str) -> set[str]:
    return {w.lower() for w in NAME_WORD.findall(name)}


def full_names(attributes: dict[str, str | None]) -> list[str]:
    both = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    # "has-sidebar" and "no-ads" describe a page, not a part of it.
    return [name for name in both.split() if not re.match(r"(has|no|with|without)[-_]", name)]


def names(attributes: dict[str, str | None]) -> set[str]:
    return {w for name in full_names(attributes) for w in name_words(name)}


class Page(HTMLParser):
    """Collects text blocks with the element that holds each of them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, False)
        self.elements = [self.at]
        self.blocks: list[tuple[str, Element, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_parts()

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                holder = self.at
                while holder.tag in INLINE and holder.parent:
                    holder = holder.parent
                self.blocks.append((text, holder, self.linked))
            self.parts, self.linked = [], 0

    def drop_parts(self) -> None:
        """Drop the blocks of elements named like parts around an article.

        A name says nothing where it wraps the main element or the only article, or else most of the prose there or on the page.
        """
        whole = [e for e in self.elements if e.tag in ("article", "main") and not e.outside]
        whole = [e for e in whole if e.tag == "main"] or whole * (len(whole) == 1)
        prose, total = {}, 0
        for text, holder, linked in whole and [b for b in self.blocks if b[1].whole] or self.blocks:
            if not any(PROSE_PARTS & name_words(m) for m in holder.marks):
                total += len(text) - linked
                for mark in holder.marks:
                    prose[mark] = prose.get(mark, 0) + len(text) - linked
        wraps = {m for m, size in prose.items() if 2 * size > total}.union(*(e.marks for e in whole))

        def is_part(mark: str) -> bool:
            # Of "x-widget-menu" only "menu" counts where "x-widget" wraps the text.
            rest = mark[max((len(w) for w in wraps if mark.startswith(w)), default=0) :]
            return rest.endswith(FORM) or bool(PARTS & name_words(rest))

        parts = {m for m in {m for _, holder, _ in self.blocks for m in holder.marks} if is_part(m)}
        self.blocks = [b for b in self.blocks if not parts & b[1].marks]

    def leave(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element among ``tags``, unless one of ``within`` comes first."""
        found = self.at
        while found.parent and found.tag not in tags:
            if found.tag in within:
                return
            found = found.parent
        if found.parent:
            if not tags <= INLINE:
                self.end_block()
            self.at = found.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            self.leave({"p"}, SCOPES)
            if tag in CLOSES:
                self.leave(CLOSES[tag], SCOPES - CLOSES[tag])
        if tag in VOID:
            return
        attributes = dict(attrs)
        marks = frozenset() if tag in WHOLE or tag in INLINE else frozenset(n for n in full_names(attributes) if PARTS & name_words(n))
        if tag == "form":
            marks |= {f"{len(self.elements)}{FORM}"}
        self.at = Element(tag, self.at, self.at.outside or is_outside(tag, attributes), marks)
        self.elements.append(self.at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.leave({tag}, {"article", "body"} - {tag} if tag not in WHOLE else set())

    def handle_data(self, data: str) -> None:
        if not self.at.outside:
            self.parts.append(data)
            if self.at.link:
                self.linked += len(data)


def main_text(html: str) -> str:
    """The page's article: white space inside a block is one space, blocks are joined by line feeds."""
    page = Page(html)
    for text, holder, linked in page.blocks:
        points = (1 + len(text) / 100 + text.count(",")) * (1 - min(1, linked / len(text)))
        share, element = 1.0, holder if holder.tag not in LIKE_TEXT else holder.parent
        for level in range(5):
            if not element or not element.parent:
                break
            element.score += points * share
            share, element = 1 / (2 + level), element.parent
    best = max(page.elements, key=lambda e: e.score)
    if not best.parent:
        return "\n".join(text for text, _, _ in page.blocks)
    whole = best
    while whole and whole.tag not in ("article", "main"):
        whole = whole.parent
    best = whole or best
    links, sizes, prose = {}, {}, set()
    for text, holder, linked in page.blocks:
        links[holder], sizes[holder] = links.get(holder, 0) + linked, sizes.get(holder, 0) + len(text)
        if len(text) - linked >= PROSE or holder.tag in LIKE_TEXT and 2 * linked < len(text):
            prose.add(holder)
    for element in reversed(page.elements):
        if element in sizes and element.parent:
            above = element.parent
            links[above], sizes[above] = links.get(above, 0) + links[element], sizes.get(above, 0) + sizes[element]
            if element in prose:
                prose.add(above)
    around, above = set(), best.parent
    while above:
        around.add(above)
        above = above.parent
    kept = {best}
    for e in sizes:
        if e not in around and e.parent in around and links[e] < sizes[e] / 2:
            # Sections of one article may be wrapped several times, each on its own.
            beside = e.parent is best.parent and e.score >= max(best.score / 5, 5)
            if beside and e.tag == best.tag or not whole and (beside or e in prose or e.tag in LIKE_TEXT):
                kept.add(e)
    for element in page.elements:  # parents come before their children
        if element.parent in kept:
            kept.add(element)
    return "\n".join(text for text, holder, _ in page.blocks if holder in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Takes ``page_id, url, html``, other columns are ignored; returns ``page_id, url,
    text`` with one row per page.  Null or empty html, and pages without an article,
    give an empty text.  Broken markup is read as far as it goes.
    """

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "html"):
                texts = [main_text(html) if html else "" for html in piece.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return rows.mapInArrow(run, "page_id bigint, url string, text string")
