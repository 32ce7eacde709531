"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and commas and passes them to its
ancestors, the nearer the more; a container's points are discounted by the
share of its text that is in links.  The container with the most points, or the
``article`` it belongs to, is kept whole.  Text beside it is kept too, however
short, unless it stands in a part that is mostly links.  Menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
are left out everywhere.  The header of an ``article`` is the article's own, with
its title, and stays.  Formulas are read as text of their paragraph.

A null or empty page, and one without any text outside such parts, gives an
empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.chunk_memo import text_lists

#: Comments, declarations and tags; an attribute value may hold ">" if quoted.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements whose content is no markup, or none to be read; the text around them goes on.
RAW = frozenset("script style noscript template iframe svg textarea title object video audio canvas annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr "
    # Formulas
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover "
    "munderover mmultiscripts mprescripts mtable mtr mtd".split()
)
LEFT_OUT = frozenset("head nav header footer aside form button select menu dialog fieldset".split())
#: Names of controls; an element named like one that holds prose is a section about it.
CONTROLS = frozenset(
    "breadcrumb breadcrumbs menu nav navbar navigation share sharing social toolbar search pagination pager login signup".split()
)
#: Names that mark parts other than the article.
OTHER_PARTS = CONTROLS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner comment comments commentlist disqus reply "
    "replies respond cookie cookies consent gdpr notice alert footer contentinfo header masthead newsletter subscribe popup modal "
    "dialog overlay related recommended sidebar complementary widget".split()
)
#: Words that only say where or how a part stands: "site-footer" is a footer, "has-sidebar" and "social-history" are no parts.
PLACES = frozenset(
    "site page main global primary secondary top bottom left right upper lower sticky fixed floating mobile desktop inner outer "
    "article post posts entry story blog user reader area bar block box button buttons container count form group icons "
    "item items label links list panel section slot text thread title unit wrap wrapper js wp".split()
)
#: The header of one of these is the article's own.
OWN_HEADER = frozenset("article post entry story page section content".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are never left out for their class.
FRAME = frozenset(("html", "body", "main", "article"))
#: An opening tag ends these open elements, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORDS = re.compile(r"[a-z]+")


class Part:
    """An element named like something other than the article, or the page (``around`` is None), and
    what it turns out to hold itself."""

    __slots__ = ("around", "control", "prose", "title", "main")

    def __init__(self, around: Part | None, control: bool):
        self.around, self.control = around, control
        self.prose = self.title = self.main = False

    def left_out(self) -> bool:
        """Whether this part, or one around it, doesn't hold the article's text.

        A title of its own makes a part the article only if no prose stands around it.
        """
        if self.around is None:
            return False
        held = self.main or self.prose and (self.control or self.title and not self.beside_prose())
        return not held or self.around.left_out()

    def beside_prose(self) -> bool:
        return self.around is not None and (self.around.prose or self.around.beside_prose())


class Element:
    __slots__ = ("tag", "parent", "left_out", "part", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, part: Part):
        self.tag, self.parent, self.left_out, self.part = tag, parent, left_out, part
        self.points, self.chars, self.link_chars = 0.0, 0, 0


def _is_prose(text: str, links: int) -> bool:
    return len(text) > 80 and links < len(text) / 4


def _part_names(value: str) -> set[str]:
    """The names of other parts among the tokens of a class, id or role."""
    found = set()
    for token in value.lower().split():
        words = set(_WORDS.findall(token))
        names = words & OTHER_PARTS
        if names and words - names <= PLACES and not ("header" in names and words & OWN_HEADER):
            found |= names
    return found


def _in_article(element: Element | None) -> bool:
    while element is not None and element.tag != "article":
        element = element.parent
    return element is not None


def _open(tag: str, attributes: str, parent: Element) -> Element:
    """A new element inside ``parent``."""
    left_out = parent.left_out or tag in LEFT_OUT and not (tag == "header" and _in_article(parent))
    part = parent.part
    if tag == "main":
        part.main = True
    if attributes and not left_out and tag not in FRAME:
        names = set()
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name in ("hidden", "aria-hidden"):
                left_out = left_out or value.lower() != "false"
            elif name in ("class", "id", "role") and tag not in HEADINGS:
                names |= _part_names(value)
        if names:
            part = Part(part, names <= CONTROLS)
    return Element(tag, parent, left_out, part)


def read_blocks(page: str) -> list[tuple[Element, str, int]]:
    """The text blocks of a page in order: innermost block element, text, characters in links."""
    current = Element("html", None, False, Part(None, False))
    blocks, pieces, links, link_from = [], [], 0, -1

    def end_block() -> None:
        nonlocal pieces, links
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text and not current.left_out:
            owner = current
            while owner.tag in INLINE:
                owner = owner.parent
            blocks.append((owner, text, min(links, len(text))))
            part = current.part
            part.prose = part.prose or _is_prose(text, links)
            part.title = part.title or owner.tag == "h1"
        pieces, links = [], 0

    def add(text: str) -> None:
        nonlocal links
        pieces.append(text)
        if link_from >= 0:
            links += len(text)

    at = 0
    while match := _MARKUP.search(page, at):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            end_block()
            link_from = -1
        elif tag == "a":
            link_from = -1 if closing else 0
        if closing:
            found = current
            while found is not None and found.tag != tag:
                found = found.parent
            if found is not None and found.parent is not None:
                current = found.parent
        elif tag == "br":
            pieces.append(" ")
        elif tag not in VOID:
            ended = _ENDS.get(tag, set() if tag in INLINE else {"p"})
            inner = current
            while inner.tag in INLINE or inner.tag in ended:
                if inner.tag in ended:
                    current = inner.parent
                inner = inner.parent
            if not attributes.endswith("/") or tag not in INLINE:
                current = _open(tag, attributes, current)
    add(page[at:])
    end_block()
    return [block for block in blocks if not block[0].part.left_out()]


def _score(element: Element) -> float:
    return element.points * (1 - element.link_chars / max(element.chars, 1))


def _is_menu(owner: Element, text: str, links: int, top: Element, around: set[int]) -> bool:
    """Whether a block stands outside ``top`` in a part that is mostly links; ``around``: the elements that hold ``top``.

    A linked heading or paragraph alone makes no menu of a part with other text.
    """
    element, menu = owner, False
    if (id(owner) in around or id(owner.parent) in around) and owner.tag not in HEADINGS:
        menu = 2 * links > len(text)
    while element is not None and id(element) not in around:
        if element is top:
            return False
        menu = menu or element is not owner and 2 * element.link_chars > element.chars
        element = element.parent
    return menu


def main_text(page: str) -> str:
    """The blocks of the article, joined by newlines."""
    blocks = read_blocks(page)
    if not blocks:
        return ""
    seen: dict[int, Element] = {}
    for owner, text, links in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        container, depth = owner.parent if owner.tag == "p" and owner.parent else owner, 1
        while container is not None:
            container.points += points / depth
            container.chars += len(text)
            container.link_chars += links
            seen[id(container)] = container
            container, depth = container.parent, depth + 1
    best = max(seen.values(), key=_score)
    above = best
    while above is not None and above.tag != "article":
        above = above.parent
    top, around = above or best, set()
    above = top.parent
    while above is not None:
        around.add(id(above))
        above = above.parent
    return "\n".join(text for owner, text, links in blocks if not _is_menu(owner, text, links, top, around))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of ``pages`` (page_id, url, html), one row per input row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_lists(batch.column(2)):
                found = pa.array([main_text(x) for x in texts], pa.string())
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(rows, "page_id bigint, url string, text string")
