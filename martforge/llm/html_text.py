"""Main text of web pages by scoring the element tree.

Every block of text earns points for its length and its commas and passes them on to the elements around it,
less the further up they are. An element's points count by the share of its text that is not inside links.
The best element is the article; siblings that score well, or long paragraphs with few links, belong to it, and so do
all other article elements that are neither in a doubtful part nor mostly links. Where
no article or main element marks its bounds, all text of the page belongs to it that is not mostly links.
Parts that are never article text (scripts, menus, adverts, comments and the like) are left out first. Class and id
names only hint at most such parts, so one that holds most of the article's text stays whatever its name; only readers'
comments always go.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is not article text.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg "
    "canvas audio video dialog menu datalist".split())
# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split())
# Words in class or id names of parts around an article.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
    r"site-header|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
# Those that always hold what readers wrote, however much it is.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.I)
# Names that tell how a part is laid out or what it allows, not what it is.
LAYOUT = re.compile(r"(?:^|[_-])(?:has|no|with|without)[_-]|[_-](?:open|closed|enabled|disabled|layout)$", re.I)
ARTICLES = ("article", "main")
ARTICLE_POINTS = 25
# Elements that may stand in a head, and those that may stand in a paragraph without ending it.
IN_HEAD = frozenset("title script style noscript template base link meta".split())
IN_PARAGRAPH = frozenset(
    "title script style noscript template button select textarea iframe object svg canvas audio video datalist".split())
# Elements whose end tag may be missing: what a new one ends, up to the list, table or section around it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
AROUND = frozenset("ul ol dl menu table section article main".split())
_SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "parent", "points", "chars", "linked", "children", "cut", "doubtful", "doubted", "within", "plain", "told")

    def __init__(self, tag: str, parent: Element | None, cut: bool = False, doubtful: bool = False):
        self.tag, self.parent = tag, parent
        self.points, self.chars, self.linked, self.children = 0.0, 0, 0, []
        self.cut = cut or parent is not None and parent.cut
        self.doubtful = doubtful  # left out unless it holds most of the text
        self.doubted = doubtful or parent is not None and parent.doubted
        self.within = tag in ARTICLES or parent is not None and parent.within
        self.plain = self.told = 0  # characters outside links: all, and those in articles
        if parent:
            parent.children.append(self)

    def score(self) -> float:
        bonus = ARTICLE_POINTS if self.tag in ARTICLES else 0
        return (self.points + bonus) * (1 - self.linked / self.chars) if self.chars else 0.0

    def holds(self, other: Element | None) -> bool:
        while other and other is not self:
            other = other.parent
        return other is self


def mostly_links(holder: Element, text: str, linked: int) -> bool:
    """Whether a text block, or the part whose paragraph or list item it is, has half its text or more in links."""
    if holder.tag not in PARAGRAPHS:
        return 2 * linked >= len(text)
    while holder.tag in PARAGRAPHS and holder.parent:
        holder = holder.parent
    return 2 * holder.linked >= holder.chars


def names_part(kind: re.Pattern, names: str) -> bool:
    """Whether a class, id or role names a part of a kind, not just its layout."""
    return bool(kind.search(names)) and any(kind.search(n) and not LAYOUT.search(n) for n in names.split())


class PageTree(HTMLParser):
    """Block elements of a page and the text blocks in them, in page order.

    Elements within a line are in the tree only where they, or one around them, may be left out.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]  # parents before their children
        self.read: list[tuple[Element, list[tuple[Element, str, bool]]]] = []
        self.blocks: list[tuple[Element, str, int]] = []  # with the characters in links
        self.text: list[tuple[Element, str, bool]] = []  # where it is, the text, whether it is in a link
        self.links = 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def block(self) -> Element:
        """The innermost open element that is not within a line."""
        node = self.at
        while node.tag in INLINE:
            node = node.parent
        return node

    def end_block(self) -> None:
        if self.text:
            self.read.append((self.block(), self.text))
            self.text = []

    def open(self, tag: str, cut: bool, doubtful: bool) -> None:
        self.at = Element(tag, self.at, cut, doubtful)
        self.elements.append(self.at)

    def finish(self) -> None:
        """Leave out what is not article text and give points for the rest."""
        self.close()
        self.end_block()
        for _, pieces in self.read:
            for at, data, linked in pieces:
                at.plain += 0 if linked else len(data.strip())
        for e in reversed(self.elements):
            e.told = e.plain if e.tag in ARTICLES else e.told
            if e.parent:
                e.parent.plain += e.plain
                e.parent.told += e.told
        # articles that are all in doubtful parts and have little of the page's text are teasers
        articles = 5 * self.root.told >= self.root.plain or any(e.tag in ARTICLES and e.plain and not e.doubted for e in self.elements)
        whole = self.root.told if articles else self.root.plain
        for e in self.elements[1:]:
            held = e.told if articles and not e.within else e.plain
            e.cut = e.cut or e.parent.cut or e.doubtful and 2 * held <= whole
        for holder, pieces in self.read:
            text = _SPACE.sub(" ", "".join(data for at, data, _ in pieces if not at.cut)).strip()
            if text:
                linked = min(len(text), sum(len(data) for at, data, linked in pieces if linked and not at.cut))
                self.blocks.append((holder, text, linked))
                self.give_points(holder, text, linked)

    def give_points(self, holder: Element | None, text: str, linked: int) -> None:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        share = 1.0
        if holder.tag in PARAGRAPHS and holder.parent:
            holder.chars += len(text)
            holder.linked += linked
            holder = holder.parent
        while holder:
            holder.points += points * share
            holder.chars += len(text)
            holder.linked += linked
            holder, share = holder.parent, share / 2

    def end_open(self, tag: str) -> None:
        """End the elements without an end tag that a new one ends."""
        if (block := self.block()).tag == "p":
            self.at = block.parent
        node = self.at
        while tag in ENDS and node and node.tag not in AROUND:
            if node.tag in ENDS[tag]:
                self.at = node.parent
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in IN_HEAD:
            self.at = self.at.parent
        if tag == "br" and not self.at.cut:
            self.text.append((self.at, " ", False))
        if tag in VOID or tag in ("html", "body"):
            if tag not in INLINE:
                self.end_block()
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag not in INLINE:
            self.end_block()
            if tag not in IN_PARAGRAPH:
                self.end_open(tag)
        page_header = tag == "header" and not self.at.within
        cut = tag in DROPPED or page_header or hidden or tag != "main" and names_part(COMMENTS, names)
        doubtful = tag == "form" or tag not in ARTICLES and names_part(UNWANTED, names)
        if tag == "a" and not cut and not self.at.cut:
            self.links += 1
        if tag not in INLINE or cut or doubtful or self.at.tag in INLINE:
            self.open(tag, cut, doubtful)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" and not self.at.cut:
            self.links = max(0, self.links - 1)
        node = self.at
        while node and node.tag != tag:
            node = node.parent if tag not in INLINE or node.tag in INLINE else None
        if not node:
            return
        if tag not in INLINE:
            self.end_block()
        self.at = node.parent or node

    def handle_data(self, data: str) -> None:
        if not self.at.cut:
            self.text.append((self.at, data, self.links > 0))


def main_text(html: str | None) -> str:
    """The article's text blocks in page order, one a line; empty for null, empty or textless pages."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.finish()
    if not tree.blocks:
        return ""
    best, todo = tree.root, [tree.root]
    while todo:
        node = todo.pop()
        todo += node.children
        if node.tag not in PARAGRAPHS and node.score() > best.score():
            best = node
    node = best
    while node:  # an article element around the best part is the article itself
        best = node if node.tag in ARTICLES else best
        node = node.parent
    if best.tag not in ARTICLES:  # nothing marks the article's bounds
        return "\n".join(text for holder, text, linked in tree.blocks if best.holds(holder) or not mostly_links(holder, text, linked))
    kept = {best} | {e for e in tree.elements if e.tag in ARTICLES and not e.doubted and 2 * e.linked < e.chars}
    for other in best.parent.children if best.parent else ():
        density = other.linked / other.chars if other.chars else 1
        if other.score() >= max(10, best.score() / 5) or other.tag == "p" and other.chars > 80 and density < 0.25:
            kept.add(other)
    out = []
    for holder, text, _ in tree.blocks:
        while holder and holder not in kept:
            holder = holder.parent
        if holder:
            out.append(text)
    return "\n".join(out)


def main_text_of(html: Column) -> Column:
    """Main text of an html column, page by page in Arrow batches.

    Null, empty and textless pages give an empty text; long pages are read whole, and repeated rows give equal texts.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(html)
