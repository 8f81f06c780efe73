"""The main text of web pages, by composite text density.

Of every block element of a page the density is the number of characters for each tag, lowered
where links make up much of them. Elements whose purpose is known from their tag, role
or class (menus, sidebars, forms, comments and the like) go first. The element whose parts
have the largest sum of densities holds the text; the least density on the path from it up to the body
is what other parts must reach to belong to it. A marked-up article is taken as a whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time"
    " td th tt u var wbr".split()
)
#: Elements that hold no text of the article.
OUTSIDE = frozenset(
    "area aside audio base button canvas datalist dialog embed fieldset footer form head iframe input link map menu meta nav noscript object option script"
    " search select style svg template textarea title video".split()
)
#: Words in a class, id or role that tell the same.
OUTSIDE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog"
    " disclaimer footer form menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion recommended"
    " related search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Names of the readers' part, which may itself be made of articles.
COMMENTS = frozenset("comment comments commentlist disqus discussion respond replies".split())
#: Names of articles that aren't the page's own.
FOREIGN = COMMENTS | frozenset("ad advert promoted related sponsored".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an open element of the same kind, as HTML lets authors leave out the end tags.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "thead": "tr", "tbody": "tr thead", "tfoot": "tr tbody"}
#: Elements whose content isn't markup.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in "script style textarea title iframe noembed noframes xmp".split()}
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""")
_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Element:
    """One block element, with its parts in page order: texts and elements."""

    __slots__ = ("tag", "names", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total", "core", "in_article", "in_text")

    def __init__(self, tag: str, names: frozenset[str], parent: Element | None):
        self.tag, self.names, self.parent, self.parts = tag, names, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.core = False  # holds the page's article
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        self.in_text = self.in_article or (parent is not None and (parent.in_text or parent.tag == "main"))


class Page:
    """The tree of block elements of a page; ``elements`` lists them parents first."""

    def __init__(self, html: str):
        self.here = Element("body", frozenset(), None)
        self.elements, self.open, self.link = [self.here], {}, None
        at, last = 0, html.rfind(">")
        while at < len(html):
            found = _MARKUP.search(html, at)
            start = found.start() if found else len(html)
            if start > at:
                self._text(unescape(html[at:start]))
            if start > last:  # what never ends isn't shown
                break
            tag = _TAG.match(html, start)
            if tag:
                at = tag.end()
                closing, name = tag[1], tag[2].lower()
                if closing:
                    self._end(name)
                    continue
                self._start(name, tag[3])
                if name in RAW:
                    end = RAW[name].search(html, at)
                    at = end.start() if end else len(html)
            elif html.startswith("<!--", start):
                at = html.find("-->", start + 2) + 3
                if at < 3:
                    break
            else:
                at = html.index(">", start) + 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):
            return
        if tag in INLINE:
            self.here.tags += 1
            if tag == "a":
                self.here.link_tags += 1
                self.link = self.here
            elif tag in ("br", "td", "th"):
                self.here.parts.append(" ")
            return
        for known in ("p", *SIBLINGS.get(tag, "").split()):
            if self.here.tag == known:
                self._leave()
        names = set()
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name in ("class", "id", "role"):
                for word in value.split():
                    parts = [part.lower() for part in _NAMES.findall(word)]
                    if parts and parts[0] not in ("no", "has", "with", "without"):
                        names.update(parts)
            elif name == "hidden" or (name == "aria-hidden" and value == "true"):
                names.add("dialog")
        element = Element(tag, frozenset(names), self.here)
        self.here.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.here = element
            self.open[tag] = self.open.get(tag, 0) + 1

    def _leave(self) -> None:
        self.open[self.here.tag] -= 1
        if self.link is self.here:
            self.link = None
        self.here = self.here.parent

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif self.open.get(tag):
            while self.here.tag != tag:
                self._leave()
            self._leave()

    def _text(self, data: str) -> None:
        self.here.parts.append(data)
        n = len(data) - data.count(" ")
        self.here.chars += n
        if self.link:
            self.here.link_chars += n


def _without_outside(elements: list[Element]) -> list[Element]:
    """Take the elements that hold no article text out of the tree; return those left."""
    for element in reversed(elements):  # parts before what holds them
        # an article within an article is a reader's comment
        own = element.tag == "main" or (element.tag == "article" and not element.names & FOREIGN and not element.in_article)
        element.core = element.core or own
        if element.core and element.parent and not element.names & COMMENTS:
            element.parent.core = True
    left, gone, headers = [], set(), set()
    for element in elements:
        comment = element.names & COMMENTS or (element.tag == "article" and element.in_article)
        outside = not element.core and (element.tag in OUTSIDE or element.names & OUTSIDE_NAMES)
        header = not element.core and (element.parent in headers or element.tag == "header" or "header" in element.names)
        if element.parent in gone or comment or outside or (header and not element.in_text):
            gone.add(element)
            continue
        left.append(element)
        if header and element.tag not in HEADINGS:  # of an article's header only the titles belong to its text
            headers.add(element)
            element.parts = [part for part in element.parts if isinstance(part, Element)]
            element.chars = element.link_chars = 0
    for element in left:
        element.parts = [part for part in element.parts if part not in gone]
    return left


def _weigh(elements: list[Element]) -> None:
    """Sum up characters and tags from the parts, then set the densities and their sums."""
    body = elements[0]
    for element in reversed(elements):
        around = element.parent
        if around:
            around.chars += element.chars
            around.tags += element.tags + 1
            around.link_chars += element.link_chars
            around.link_tags += element.link_tags
    share = body.link_chars / max(1, body.chars)
    for element in reversed(elements):
        chars, tags, links = element.chars, max(1, element.tags), max(1, element.link_chars)
        if chars:
            plain = max(1, chars - element.link_chars)
            base = math.log(chars / plain * links + share * chars + math.e)
            worth = chars / links * tags / max(1, element.link_tags)
            element.density = max(0.0, chars / tags * math.log(max(worth, 1.0)) / math.log(base)) if base > 1 else chars / tags
        element.total = element.total or element.density  # an element without parts counts for itself
        if element.parent:
            element.parent.total += element.density


def _blocks(root: Element, belongs: Callable[[Element], bool]) -> list[str]:
    """The texts of the blocks under ``root`` in page order, without parts that don't belong."""
    out: list[str] = []
    line: list[str] = []
    waiting: list = [root]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        out.append(" ".join("".join(line).split()))
        line.clear()
        if part and (part is root or belongs(part)):
            waiting += [None, *reversed(part.parts)]  # None ends the block
    return [text for text in out if text]


def main_text(html: str) -> str:
    """The text of the page's article: its blocks in order, with an empty line between them."""
    elements = _without_outside(Page(html).elements)
    _weigh(elements)
    best = max(elements, key=lambda e: e.total)
    path, root = {best}, best
    while root.parent and root.tag not in ("article", "main"):
        root = root.parent
        path.add(root)
    threshold = min((e.density for e in path if e.parent), default=0.0)

    def belongs(part: Element) -> bool:
        if part.link_tags > 2 and part.link_chars > 0.8 * part.chars:
            return False  # a menu
        around = part.parent
        if root.parent or part in path or around is best or around not in path:
            return True
        return (part.tag in HEADINGS and around is best.parent) or part.density >= threshold

    return "\n\n".join(_blocks(root, belongs))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Returns ``page_id``, ``url``, ``text`` and
    ``n_chars``, one row for each input row. A NULL or empty page, or one without an article, has an empty text.
    White space inside a block becomes one space; blocks are joined by an empty line.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
