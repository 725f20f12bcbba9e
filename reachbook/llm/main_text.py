"""Main text of web pages by tree scoring.

Boxes that are marked as something beside the article (menus, forms, adverts, reader
comments and so on) are left out, unless the page has its prose in one of them.
Every remaining paragraph earns points for its
length and commas and passes them to its ancestors, less with distance. A box's
points are discounted by the share of its text that stands in links. The best
box is the article's container; siblings that aren't mostly links are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown or never prose, and those that usually stand beside the article.
DROPPED = frozenset(
    "head script style noscript template iframe object svg math canvas audio video map "
    "button select textarea input".split()
)
ASIDE = frozenset("nav aside footer form menu dialog".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph, and those that end an open element of their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
ENDS_OWN = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",),
            "option": ("select",)}
#: Words in class, id or role that mark a box as something beside the article, unless they say what it has or lacks.
STATE = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|hide|show|is)-\S+", re.IGNORECASE)
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side-bar|widget\w*|"
    r"footer|masthead|site-header|page-header|topbar|comments?|commentlist|disqus|respond|replies|reply|cookies?\w*|"
    r"consent|gdpr|notice\w*|alert|popup|modal|overlay|newsletter|subscribe\w*|subscription|signup|sign-up|login|"
    r"share|sharing|social\w*|related\w*|recommend\w*|pagination|pager|toolbar|search\w*|skip-link|disclaimer|"
    r"complementary|contentinfo|navigation)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: A comment, a declaration, or a tag as (slash, name, attributes); a greater-than sign in a quoted value ends no tag.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>",
    re.DOTALL,
)
#: Elements whose content is not markup.
RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "xmp")
}
MARK = re.compile(
    r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?(?=[\s/]|$)", re.IGNORECASE
)
#: A page with fewer letters of prose outside marked boxes may have its article in one, if that has so many times more.
LEAST_PROSE, TIMES_MORE = 100, 4
#: Boxes with a greater share of their text in links are no part of an article.
MOST_LINKED = 0.25


class Box:
    __slots__ = ("beside", "children", "links", "parent", "points", "size", "tag")

    def __init__(self, tag: str, parent: Box | None, beside: bool = False):
        self.tag, self.parent, self.beside = tag, parent, beside
        self.children: list[Box | str] = []
        self.points, self.size, self.links = 0.0, 0, 0


class PageTree:
    """Builds the tree of boxes; text and elements inside dropped ones are skipped."""

    def __init__(self, html: str) -> None:
        self.root = Box("body", None)
        self.open = [self.root]
        #: Depths at which elements of each name are open.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.skipped: list[str] = []
        end, last = 0, html.rfind(">")
        while end <= last and (tag := TAG.search(html, end)):
            self._text(html[end : tag.start()])
            end, name = tag.end(), (tag[2] or "").lower()
            if name in RAW_END and not tag[1]:
                closed = RAW_END[name].search(html, end)
                if name == "xmp":
                    self._text(html[end : closed.start() if closed else len(html)])
                end = closed.end() if closed else len(html)
            elif name and tag[1]:
                self._end(name)
            elif name:
                self._start(name, tag[3])
        # What looks like a comment without an end hides the rest.
        self._text(html[end:].partition("<!--")[0])

    def _start(self, tag: str, attributes: str) -> None:
        if self.skipped and not (self.skipped == ["head"] and tag == "body"):
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in ("html", "body"):
            self.skipped.clear()
            return
        if tag in ENDS_PARAGRAPH:
            self._close("p", ("button", "td", "th"))
        elif tag in ENDS_OWN:
            self._close(tag, ENDS_OWN[tag])
        if tag in VOID:
            if tag in ("br", "hr"):
                self.open[-1].children.append("\n")
            return
        marks, hidden = "", False
        for name, value in MARK.findall(attributes) if attributes else ():
            if "h" in name.lower():
                hidden |= name.lower() == "hidden" or value.strip("\"'").lower() == "true"
            else:
                marks += " " + value.strip("\"'")
        if tag in DROPPED or hidden:
            self.skipped.append(tag)
            return
        inside = self.depths["article"] or self.depths["main"]
        beside = tag in ASIDE or (tag == "header" and not inside)
        if marks and not beside and tag not in ("article", "main"):
            beside = bool(BESIDE.search(STATE.sub("", marks)))
        box = Box(tag, self.open[-1], beside)
        self.open[-1].children.append(box)
        self.depths[tag].append(len(self.open))
        self.open.append(box)

    def _end(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            elif tag in ENDS_PARAGRAPH and self.depths[tag]:
                self.skipped.clear()
                self._close(tag)
            return
        self._close(tag)

    def _text(self, text: str) -> None:
        if text and not self.skipped:
            self.open[-1].children.append(unescape(text) if "&" in text else text)

    def _close(self, tag: str, limits: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` with all in it, unless one of ``limits`` is open inside it."""
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        if any(self.depths[limit] and self.depths[limit][-1] > depth for limit in limits):
            return
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()


def _in_order(root: Box) -> list[Box]:
    """All boxes, parents before children; a loop, since pages can be nested deeper than Python's stack."""
    boxes, queue = [], [root]
    while queue:
        box = queue.pop()
        boxes.append(box)
        queue.extend(c for c in box.children if isinstance(c, Box))
    return boxes


def _without_marked(root: Box) -> None:
    """Empty the boxes that stand beside the article, but not the one that holds the page's prose."""
    prose: dict[int, int] = defaultdict(int)
    owner, linked = {id(root): root}, {id(root): False}
    boxes = _in_order(root)
    for box in boxes:
        if box.parent:
            owner[id(box)] = box if box.beside else owner[id(box.parent)]
            linked[id(box)] = box.tag == "a" or linked[id(box.parent)]
        if not linked[id(box)]:
            prose[id(owner[id(box)])] += sum(len("".join(c.split())) for c in box.children if isinstance(c, str))
    marked = [b for b in boxes if b.beside]
    if marked and prose[id(root)] < LEAST_PROSE:
        box: Box | None = max(marked, key=lambda b: prose[id(b)])
        if prose[id(box)] > max(LEAST_PROSE, TIMES_MORE * prose[id(root)]):
            while box:
                box.beside, box = False, box.parent
    for box in marked:
        if box.beside:
            box.children = []


def _score(root: Box) -> list[Box]:
    boxes = _in_order(root)
    commas: dict[int, int] = {}
    for box in reversed(boxes):
        own = [c for c in box.children if isinstance(c, str)]
        inline = [c for c in box.children if isinstance(c, Box) and c.tag in INLINE]
        words = sum(len("".join(c.split())) for c in own)
        box.size = words + sum(c.size for c in box.children if isinstance(c, Box))
        box.links = box.size if box.tag == "a" else sum(c.links for c in box.children if isinstance(c, Box))
        marks = sum(c.count(",") + c.count("，") + c.count("、") for c in own)
        commas[id(box)] = marks + sum(commas[id(c)] for c in inline)
        prose = words + sum(c.size for c in inline)
        if prose and box.tag not in INLINE and box.parent:
            points = 1 + commas[id(box)] + min(prose / 100, 3.0)
            above, share = box.parent, 1.0
            for distance in range(1, 5):
                if not above:
                    break
                above.points += points * share
                above, share = above.parent, 0.5 / distance
    for box in boxes:
        box.points *= 1 - box.links / box.size if box.size else 0
    return boxes


def _article(root: Box) -> Box:
    """A box with all parts of the page that belong to the article."""
    _without_marked(root)
    boxes = [b for b in _score(root) if b.tag not in INLINE]
    best = max(boxes, key=lambda b: b.points)
    box = best
    while box.parent:  # an article's own element holds all of it, also parts that score low
        box = box.parent
        if box.tag in ("article", "main"):
            best = box
            break
    if not best.parent or best.tag in ("article", "main"):
        return best
    whole = Box("div", None)
    whole.children = [
        c for c in best.parent.children if c is best or isinstance(c, str) or c.links <= MOST_LINKED * c.size
    ]
    return whole


def _blocks(box: Box) -> Iterator[str]:
    """Text of a box cut at block elements, in page order."""
    queue: list[Box | str | None] = [box]
    run: list[str] = []
    while queue:
        item = queue.pop()
        if isinstance(item, str):
            run.append(item)
        elif item is None:
            yield "".join(run)
            run = []
        else:
            edge = [] if item.tag in INLINE else [None]
            queue.extend([*edge, *reversed(item.children), *edge])
    yield "".join(run)


def main_text(html: str | None) -> str:
    """The article of one page as plain text; empty for null, empty or textless pages.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by one space.
    """
    if not html:
        return ""
    texts = (" ".join(block.split()) for block in _blocks(_article(PageTree(html).root)))
    return " ".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns, text and n_chars (code points) of every row of ``pages``."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h if isinstance(h, str) else None) for h in batch], dtype=object)

    found = pages.select(*keep, extract(html).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
