"""Parse HTML into one line of text per block, annotated with markup metadata.

Pages are streamed through the standard library's parser. No DOM tree is built: each element
records the range of lines it spans and a reference to its parent.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
ROOT_TAGS = {"", "html", "body"}
CONTAINER_TAGS = {"html", "body", "main", "article", "section", "div", "center", "td"}
BOX_TAGS = {"div", "section", "center", "article", "main"}
ITEM_TAGS = {"li", "dt", "dd", "td", "th"}
BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
OTHER_BLOCK_TAGS = set(
    """ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption details summary
    address hgroup fieldset hr""".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | OTHER_BLOCK_TAGS
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "title script style noscript template svg iframe object audio video canvas button select "
    "textarea".split()
)
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = """
    nav navigation menu breadcrumb breadcrumbs pagination pager header masthead banner topbar
    toolbar footer contentinfo copyright sidebar aside complementary widget related share social
    notice cookie cookies consent alert popup modal dialog newsletter subscribe signup login search
    ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo
    comment comments disqus reply replies respond""".split()
# Matches a keyword with an optional position prefix or layout suffix, e.g. `topnav` or `adbox`.
BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?:top|main|site|side|left|right)?({'|'.join(BOILERPLATE_NAMES)})(?:bar|box|list|slot|unit|area)?"
)
# Position and layout words ignored when matching names such as `right-sidebar` or `comment-list`.
QUALIFIERS = set(
    """top bottom main site side left right bar box list slot unit area section container body
    links posts articles stories user reader""".split()
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Captions that introduce comments, ads or related content.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies)( \(\d+\))?:?|\d+ responses?"
    r"|leave a (comment|reply)|advertisements?|sponsored( content| links)?"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)

MAX_LINK_DENSITY = 0.7


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive).

    `declares` holds boilerplate labels, such as "nav" or "ad", derived from the tag, a fully
    matching name or a caption. `suspect` is a weaker signal: a boilerplate keyword occurs within
    the name of this element or an ancestor. Four fields refer to the element itself or an ancestor:

    - `part`: the nearest element with a boilerplate label, counting nested headers as one;
    - `article`: the outermost `article` within that part, falling back to `main`;
    - `group`: the nearest container spanning multiple lines;
    - `box`: the nearest element with a tag in `BOX_TAGS`.
    """

    tag: str = ""
    name: str = ""
    outer: "Element | None" = None
    first: int = 0
    end: int = 0
    declares: frozenset[str] = frozenset()
    depth: int = 0
    suspect: bool = False
    is_main: bool = False
    hidden: bool = False
    part: "Element | None" = None
    article: "Element | None" = None
    group: "Element | None" = None
    box: "Element | None" = None

    def settle(self) -> None:
        """Resolve the four ancestor references. Call after parsing, once `outer` is resolved."""
        parent = self.outer
        self.part = None if self.is_main else parent.part
        if self.declares and not (
            self.part and self.declares == self.part.declares == {"header"}
        ):
            self.part = self
        self.article = parent.article if self.declares <= {"header"} else None
        in_article = self.article and self.article.tag == "article"
        if (self.is_main or self.tag == "article") and not in_article:
            self.article = self
        is_group = self.tag in CONTAINER_TAGS and self.end - self.first > 1
        self.group = self if is_group else parent.group
        self.box = self if self.tag in BOX_TAGS else parent.box


@dataclass(slots=True)
class Line:
    """The text of one block, with the number of tags since the previous block.

    `link_chars` counts characters in links and inline boilerplate elements. `is_links` is set for
    non-prose lines whose link density exceeds `MAX_LINK_DENSITY`. For a list item or table cell,
    the enclosing list or row must also exceed that threshold.
    """

    number: int
    text: str
    link_chars: int
    n_tags: int
    element: Element
    is_links: bool = False

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADING_TAGS

    @property
    def is_headline(self) -> bool:
        return self.element.tag == "h1"

    @property
    def ratio(self) -> float:
        """The text-to-tag ratio, excluding link characters."""
        return max(len(self.text) - self.link_chars, 1) / max(self.n_tags, 1)


def _match_boilerplate_names(names: str) -> tuple[frozenset[str], bool]:
    """Return the labels of fully matching names and whether any name has a boilerplate keyword."""
    labels, has_keyword = set(), False
    for name in names.split():
        words = {word.lower() for word in NAME_WORD_PATTERN.findall(name)} - QUALIFIERS
        matches = list(map(BOILERPLATE_NAME_PATTERN.fullmatch, words))
        has_keyword |= any(matches)
        if all(matches):
            labels |= {match[1] for match in matches}
    return frozenset(labels), has_keyword


def _detect_boilerplate(
    tag: str, attributes: dict[str, str | None]
) -> tuple[frozenset[str], bool]:
    # Ignore heading ids, which are anchors generated from the heading text.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    labels, has_keyword = _match_boilerplate_names(
        " ".join(attributes.get(key) or "" for key in keys)
    )
    return labels | {tag} if tag in BOILERPLATE_TAGS else labels, has_keyword


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if (
        tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))


class LineReader(HTMLParser):
    """Converts parser events into lines, skipping scripts, styles and hidden elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self.captioned: list[Element] = []
        self.open = [Element()]
        self.open_tags = Counter()
        self.pending: list[str] = []
        self.n_tags = self.link_chars = 0
        self.in_link = self.article_has_prose = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            open_tag = self.open[-1].tag
            if open_tag == "p" or (open_tag == tag and tag in ITEM_TAGS):
                self._close(open_tag)
        self.n_tags += 1
        self.in_link |= tag == "a"
        if tag == "br":
            self.pending.append(" ")
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self.n_tags += 1
        self.in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self._end_line()
            self.in_link = False
        if self.open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.hidden:
            self.pending.append(data)
            if self.in_link or (element.declares and element.tag not in BLOCK_TAGS):
                self.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on an unknown `<![...`, which browsers treat as a comment.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self.open:
            element.end = len(self.lines)
        self.open[0].group = self.open[0].box = self.open[0]
        for element in self.elements:
            element.settle()
        link_excess = [
            line.link_chars - MAX_LINK_DENSITY * len(line.text) for line in self.lines
        ]
        prefix_sums = list(accumulate(link_excess, initial=0))
        for line, excess in zip(self.lines, link_excess):
            tag, parent = line.element.tag, line.element.outer
            if excess > 0 and tag not in PROSE_TAGS:
                line.is_links = (
                    tag not in ITEM_TAGS
                    or prefix_sums[parent.end] > prefix_sums[parent.first]
                )

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.open[-1]
        name = attributes.get("class") or (
            None if tag == "section" else attributes.get("id")
        )
        element = Element(
            tag, name or "", parent, first=len(self.lines), depth=len(self.open)
        )
        element.is_main = tag == "main" or attributes.get("role") == "main"
        is_hidden = False
        if not element.is_main and tag not in ROOT_TAGS:
            element.declares, has_keyword = _detect_boilerplate(tag, attributes)
            element.suspect, is_hidden = has_keyword or parent.suspect, _is_hidden(
                tag, attributes
            )
        # Skip plain inline elements: they don't affect the result and are often left unclosed.
        if not (
            tag in BLOCK_TAGS or element.declares or is_hidden or self.open_tags[tag]
        ):
            return
        element.hidden = is_hidden or (parent.hidden and not element.is_main)
        if tag not in BLOCK_TAGS and parent.tag not in BLOCK_TAGS:
            element.declares |= parent.declares
        if tag == "article":
            self.article_has_prose &= self.open_tags[tag] > 0
            if self.article_has_prose:
                element.declares |= {"reply"}
        self.elements.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while True:
            element = self.open.pop()
            element.end = len(self.lines)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            block = next(
                el for el in reversed(self.open) if el.tag in BLOCK_TAGS or not el.tag
            )
            self.lines.append(
                Line(len(self.lines), text, self.link_chars, self.n_tags, block)
            )
            self.article_has_prose |= block.tag == "p"
            self.n_tags = 0
            if (
                BOILERPLATE_CAPTION_PATTERN.fullmatch(text)
                and not self.link_chars
                and block.tag != "h1"
            ):
                self._declare_captioned_box(block)
            elif block.tag == "h1":
                self._acquit_open_boxes()
        self.pending, self.link_chars = [], 0

    def _declare_captioned_box(self, caption: Element) -> None:
        box = caption if caption.tag in CONTAINER_TAGS else caption.outer
        if box and box.tag in ("div", "section") and box.first == len(self.lines) - 1:
            box.declares |= {"captioned"}
            caption.declares |= {"captioned"}
            self.captioned.append(box)

    def _acquit_open_boxes(self) -> None:
        """A box that goes on to a headline is the article, and only opened with a stray caption."""
        while self.captioned:
            box = self.captioned.pop()
            if not box.end:
                box.declares -= {"captioned"}


def read_lines(html: str) -> list[Line]:
    """Return a page's lines in document order. Malformed HTML is parsed on a best-effort basis."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    return reader.lines
