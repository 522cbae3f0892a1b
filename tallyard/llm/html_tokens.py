"""Tokenize an HTML page into a flat sequence of tags and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Token zones: whether a token is inside the article element declared by the page's markup, and
# whether it is inside the container with the most paragraph text.
INSIDE, OUTSIDE = "inside", "outside"
DENSE, SPARSE = "dense", "sparse"

# Block-level elements, which begin and end a line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Boilerplate: elements, roles and class name keywords that never contain article text.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header iframe menu nav noscript object script
    select style svg template textarea title video""".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    header masthead menu menubar modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply search share sidebar signup social sponsor sponsored subscribe
    widget""".split()
)
# Class names that describe an element's topic or surroundings, such as "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_WORD_CONTEXTS = {
    **dict.fromkeys(["h1", "h2", "h3", "h4", "h5", "h6"], "heading"),
    **dict.fromkeys(["p", "blockquote", "pre"], "paragraph"),
    **dict.fromkeys(["li", "dd", "dt", "td", "th"], "item"),
    "a": "link",
}
_HEADLINE_CHARS = 100
# These are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{1000,};?")


class Token(NamedTuple):
    """A tag (``text`` is None) or a text node. ``units`` is 1 for a tag, else the word count.

    ``declared`` is None on a page that declares no article.
    """

    kind: str
    declared: str | None
    density: str
    units: int
    text: str | None = None
    ends_block: bool = False


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, collapsing each boilerplate element to its tag and dropping its contents."""
    parser = _Parser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    _hide_boilerplate(parser.elements, parser.events)
    _mark_zones(parser.elements, parser.events)
    tokens = []
    for element, text in parser.events:
        if element.parent and element.parent.is_hidden:
            continue
        zones = element.declared, element.density
        if text is None:
            is_block = element.name in _BLOCK_TAGS
            name = element.name if is_block or element.name == "a" else "inline"
            kind = "<furniture>" if element.is_hidden else f"<{name}>"
            tokens.append(Token(kind, *zones, 1, None, is_block))
        elif not element.is_hidden:
            tokens.append(Token(element.context, *zones, len(text.split()), text))
    return tokens


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    # For an inline element, the nearest block-level ancestor.
    block: _Element | None = None
    context: str = "text"
    # Priority as an article candidate: 2 if declared as an article, 1 if declared as main content.
    claim: int = 0
    in_article: bool = False
    is_furniture: bool = False
    holds_article: bool = False
    is_hidden: bool = False
    holds_blocks: bool = False
    holds_headline: bool = False
    # Text length in characters, including and excluding boilerplate.
    gross_length: int = 0
    length: int = 0
    declared: str | None = None
    density: str = SPARSE


class _Parser(HTMLParser):
    """Collects (element, text) events, with None for a tag. Tolerates missing or extra end tags."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__()
        self.events: list[tuple[_Element, str | None]] = []
        self.elements = [_Element("", None)]
        self._open = self.elements[:]
        self._open_names: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and tag != "br" and self._open_names["p"]:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == tag:
            self.handle_endtag(tag)
        element = _build_element(
            tag, {name: value or "" for name, value in attrs}, self._open[-1]
        )
        self.elements.append(element)
        self.events.append((element, None))
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_names[tag]:
            if tag in ("p", "br"):
                self.handle_starttag("br", [])
            return
        while (closed := self._open.pop()).name != tag:
            self._open_names[closed.name] -= 1
        self._open_names[tag] -= 1
        self.events.append((closed, None))

    def handle_data(self, data: str) -> None:
        self.events.append((self._open[-1], data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do.

        The base class raises on unknown keywords.
        """
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard a truncated trailing tag or comment so that it is not emitted as text."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()


def _hide_boilerplate(elements: list[_Element], events: list[tuple]) -> None:
    """Hide boilerplate elements and descendants, unless they wrap the article as some forms do.

    If no article is declared, a wrapper is an element containing the headline and most of the text.
    """
    root, *descendants = elements
    for node, text in events:
        if text and node.name not in _Parser.CDATA_CONTENT_ELEMENTS:
            node.gross_length += len(text)
    for element in reversed(descendants):
        parent = element.parent
        parent.gross_length += element.gross_length
        parent.holds_article |= element.holds_article
        parent.holds_headline |= element.holds_headline or element.name == "h1"
    for element in descendants:
        element.is_hidden = element.parent.is_hidden
        if element.is_furniture and not element.holds_article:
            is_wrapper = (
                element.holds_headline and 2 * element.gross_length > root.gross_length
            )
            element.is_hidden |= not is_wrapper or element.name == "header"


def _mark_zones(elements: list[_Element], events: list[tuple]) -> None:
    """Set each element's zones relative to the longest declared article and densest container."""
    root, *descendants = elements
    visible = [element for element in descendants if not element.is_hidden]
    text_runs = [
        (node, len(text.strip()))
        for node, text in events
        if text and not node.is_hidden
    ]
    for node, length in text_runs:
        node.length += length
    for element in reversed(visible):
        parent = element.parent
        parent.length += element.length
        parent.holds_blocks |= element.holds_blocks or element.name in _BLOCK_TAGS

    candidates = [element for element in visible if element.claim and element.length]
    article = max(
        candidates, key=lambda element: (element.claim, element.length), default=None
    )
    densest = _find_densest_container(text_runs) or root
    root.declared, densest.density = article and OUTSIDE, DENSE
    for element in descendants:
        element.declared = INSIDE if element is article else element.parent.declared
        element.density = DENSE if element is densest else element.parent.density


def _find_densest_container(text_runs: list[tuple[_Element, int]]) -> _Element | None:
    """Return the container with the most non-link text in its own paragraphs, or its parent.

    The parent is returned if it adds the headline and less text than the container already has.
    """
    lengths: Counter[_Element] = Counter()
    for node, length in text_runs:
        if node.context != "link":
            block = node.block or node
            lengths[
                block if block.holds_blocks or not block.parent else block.parent
            ] += length
    densest = max(lengths, key=lengths.get, default=None)
    parent = densest and not densest.holds_headline and densest.parent
    if (
        parent
        and parent.holds_headline
        and parent.length < 2 * densest.length + _HEADLINE_CHARS
    ):
        return parent
    return densest


def _build_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    role = attributes.get("role")
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    is_main = "main" in (tag, role)
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        markers |= _find_boilerplate_words(
            " ".join(attributes.get(a, "") for a in ("class", "id", "role"))
        )
        if "hidden" in attributes or re.search(
            r"display\s*:\s*none", attributes.get("style", "")
        ):
            markers.add("hidden")
    if parent.in_article:
        # A header inside an article contains the headline, so it is not boilerplate.
        markers.discard("header")
    return _Element(
        tag,
        parent,
        block=None if tag in _BLOCK_TAGS else parent.block or parent,
        context=(
            "link"
            if parent.context == "link"
            else _WORD_CONTEXTS.get(tag, parent.context)
        ),
        claim=2 if is_article else int(is_main),
        in_article=parent.in_article or is_article,
        is_furniture=bool(markers),
        holds_article=is_main or (tag == "h1" and parent.in_article and not markers),
    )


@lru_cache(maxsize=4096)
def _find_boilerplate_words(names: str) -> frozenset[str]:
    normalized = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    word_sets = [set(re.findall("[a-z]+", name)) for name in normalized.split()]
    return _BOILERPLATE_NAMES & set().union(
        *(words for words in word_sets if not words & _MODIFIER_WORDS)
    )
