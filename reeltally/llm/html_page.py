"""Parse an HTML page into text blocks in a tree of containers, each scored by how likely it is to be the article."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in extraction.
CONTAINERS = frozenset("article body center div form main section td".split())
BLOCKS = CONTAINERS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6
    header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_ELEMENTS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template
    textarea title video""".split()
)
# Keywords in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Limit nesting depth, as browsers do. Deeper text is kept and attached to the deepest element.
MAX_DEPTH = 256

# The fraction of a container's weight propagated to its parent, and the score multiplier per main-content signal.
_INHERITED_SHARE = 0.7
_SCORE_BOOST = 1.5

# Maps a start tag to the open tags it implicitly closes and the boundary tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCKS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_STATE_CLASS = re.compile(r"(?:has|with|no|is|tag|category)[-_]", re.IGNORECASE)
_PAGE_SPECIFIC_NAME = re.compile(
    r"\d{4}|(?:article|entry|id|item|node|page|post|story)[-_]?\d", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A DOM element spanning the page's text nodes from ``start`` (inclusive) to ``stop`` (exclusive).

    ``step`` is its path segment: the tag plus its classes, or else its id, excluding page-specific names and state
    classes. ``is_furniture`` flags boilerplate.
    """

    tag: str
    step: str
    parent: Element | None
    start: int = 0
    stop: int = 0
    words: frozenset[str] = frozenset()
    is_furniture: bool = False
    in_link: bool = False
    in_header: bool = False
    in_heading: bool = False
    has_title: bool = False
    links: int = 0
    prose_chars: int = 0
    weight: float = 0.0

    @property
    def path(self) -> str:
        return f"{self.parent.path}>{self.step}" if self.parent else self.step

    @property
    def score(self) -> float:
        has_content_hint = self.tag in ("article", "main") or not self.words.isdisjoint(
            CONTENT_WORDS
        )
        return self.weight * _SCORE_BOOST ** (
            has_content_hint + self.has_title + (self.tag == "article")
        )


class Page(HTMLParser):
    """A lenient HTML parser that accepts any text and handles unclosed or unmatched tags roughly as a browser would."""

    def __init__(self, html: str | None) -> None:
        super().__init__()
        self._elements = [Element("body", "body", None)]
        self._open = self._elements[:]
        self._block = 0
        self._pieces: list[tuple[int, Element, str]] = []
        # The standard parser rejects unknown marked sections, which browsers treat as comments.
        self.feed((html or "").replace("<![", "<!-["))
        self.close()
        self._close_from(0)
        self._mark_furniture()
        self._weigh()

    def containers(self) -> list[Element]:
        """Return the non-boilerplate containers in document order. The body is always included."""
        return [
            element
            for element in self._elements
            if element.tag in CONTAINERS and not element.is_furniture
        ]

    def blocks(self, container: Element) -> Iterator[str]:
        """Return the container's non-boilerplate text blocks, with whitespace normalized."""
        texts_by_block: dict[int, list[str]] = {}
        for block, element, text in self._pieces[container.start : container.stop]:
            if _is_content(element):
                texts_by_block.setdefault(block, []).append(text)
        return filter(
            None,
            (" ".join("".join(texts).split()) for texts in texts_by_block.values()),
        )

    def prose_outside(self, containers: Iterable[Element]) -> str:
        """Return the text outside these containers, excluding boilerplate, headings, links and whitespace."""
        nodes, offset = [], 0
        for container in sorted(containers, key=lambda container: container.start):
            nodes += self._pieces[offset : container.start]
            offset = max(offset, container.stop)
        nodes += self._pieces[offset:]
        texts = (
            text
            for _, element, text in nodes
            if _is_content(element) and not (element.in_heading or element.in_link)
        )
        return "".join("".join(texts).split())

    def remove(self, containers: Iterable[Element]) -> None:
        """Mark the text of these containers as boilerplate."""
        for container in containers:
            for _, element, _ in self._pieces[container.start : container.stop]:
                element.is_furniture = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._block += 1
            self._end({"p"}, BLOCKS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_ELEMENTS and tag not in ("html", "head", "body"):
            element = _new_element(tag, dict(attrs), self._open[-1], len(self._pieces))
            if len(self._open) < MAX_DEPTH + element.is_furniture:
                self._elements.append(element)
                self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCKS
        is_inline = (
            tag not in BLOCKS and tag not in BOILERPLATE_ELEMENTS and "-" not in tag
        )
        self._end({tag}, CONTAINERS if is_inline else ())

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        self._pieces.append((self._block, element, data))
        if not element.in_link:
            element.prose_chars += len(data.strip(" \t\r\n|·•/>»-"))

    def _end(self, tags: Container[str], boundary_tags: Container[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._close_from(depth)
                return
            if self._open[depth].tag in boundary_tags:
                return

    def _close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.stop = len(self._pieces)
        del self._open[depth:]

    def _mark_furniture(self) -> None:
        body, *descendants = self._elements
        for element in reversed(descendants):
            if not element.is_furniture:
                element.parent.links += element.links
                element.parent.prose_chars += element.prose_chars
                element.parent.has_title |= element.has_title
        for element in descendants:
            # A form or "sidebar-layout" containing the title and most of the prose is a page wrapper, not boilerplate.
            wraps_page = (
                element.has_title and 2 * element.prose_chars > body.prose_chars
            )
            has_boilerplate_hint = (
                element.tag == "form" or not element.words.isdisjoint(BOILERPLATE_WORDS)
            )
            is_menu = (
                element.links >= 3
                and not element.prose_chars
                and not element.has_title
                and element.tag != "p"
            )
            element.is_furniture |= (
                element.parent.is_furniture
                or is_menu
                or (has_boilerplate_hint and not wraps_page)
            )
            is_header = element.tag == "header" or (
                "header" in element.words and not wraps_page
            )
            # A header directly under the body is the site header, so even its headings are boilerplate.
            element.is_furniture |= is_header and element.parent is body
            element.in_header = element.parent.in_header or is_header

    def _weigh(self) -> None:
        for element in self._elements:
            element.has_title = element.tag == "h1" and not element.is_furniture
        for _, parent, text in self._pieces:
            if not (parent.is_furniture or parent.in_link or parent.in_header):
                parent.weight += len(text.strip())
        for element in reversed(self._elements[1:]):
            is_discounted = element.tag in CONTAINERS and (
                element.tag != "section" or element.has_title
            )
            element.parent.weight += element.weight * (
                _INHERITED_SHARE if is_discounted else 1
            )
            element.parent.has_title |= element.has_title


def _is_content(element: Element) -> bool:
    """Return whether the element can be article content. Within a header, only headings qualify."""
    return not element.is_furniture and (element.in_heading or not element.in_header)


def _new_element(
    tag: str, attributes: dict[str, str | None], parent: Element, start: int
) -> Element:
    element = Element(
        tag,
        tag,
        parent,
        start,
        is_furniture=tag in BOILERPLATE_ELEMENTS,
        has_title=tag in ("h1", "main"),
    )
    element.links = int(tag == "a" and "href" in attributes)
    element.in_link = parent.in_link or bool(element.links)
    element.in_heading = parent.in_heading or tag in _HEADINGS
    if attributes:
        classes = [
            name
            for name in (attributes.get("class") or "").split()
            if not _STATE_CLASS.match(name)
        ]
        stable_names = {
            name
            for name in classes or (attributes.get("id") or "").split()
            if not _PAGE_SPECIFIC_NAME.search(name)
        }
        element.step = ".".join([tag, *sorted(stable_names)])
        # Ignore heading ids, which are usually generated from the heading text.
        keys = (
            ("role", "itemprop") if element.in_heading else ("id", "role", "itemprop")
        )
        names = " ".join([*classes, *(attributes.get(key) or "" for key in keys)])
        element.words = frozenset(word.lower() for word in _NAME_WORD.findall(names))
        element.is_furniture |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    return element
