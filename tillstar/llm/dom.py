"""Parse possibly malformed HTML into a DOM tree of its visible content."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that can contain a whole article.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

# Elements that delimit a block of text.
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu".split(),
    "ol p pre summary table tbody tfoot th thead tr ul".split(),
)

# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist dialog iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that prevent the close).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, ())),
}

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Markup that makes the stdlib parser raise, but that browsers treat as a comment or a replacement character.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``children`` holds elements and text nodes in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)

    def child_elements(self) -> list[Element]:
        """Return the direct children, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]

    def subtree(self) -> list[Element]:
        """Return this element and its descendants in document order."""
        elements, stack = [], [self]
        while stack:
            elements.append(stack.pop())
            stack.extend(reversed(elements[-1].child_elements()))
        return elements

    def texts(self) -> Iterator[str]:
        """Yield the stripped, non-empty text nodes of this subtree in document order."""
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if not isinstance(node, str):
                stack.extend(reversed(node.children))
            elif node.strip():
                yield node.strip()

    def path(self) -> list[Element]:
        """Return this element and its ancestors, up to and including the body."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


def parse(html: str) -> Element:
    """Parse a page into its body, decoding character references and dropping scripts, controls and hidden elements.

    The body's only attribute is the page's ``title``, if present.
    """
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REF.sub(
            "\ufffd", _MARKED_SECTION.sub("<! [", html.removeprefix("\ufeff"))
        )
    )
    builder.close()
    return builder.body


class _TreeBuilder(HTMLParser):
    """Builds the DOM tree, indexing open element depths by tag to avoid scanning the stack on each end tag."""

    def __init__(self) -> None:
        super().__init__()
        self.body = Element("body", {}, None)
        self._open = [self.body]
        self._depths: defaultdict[str, list[int]] = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._close_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        element = Element(tag, dict(attrs), self._open[-1])
        if tag not in _IGNORED_TAGS and not (attrs and _is_hidden(element.attributes)):
            element.parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close_from(
            self._innermost(HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._depths[tag][-1]
        )

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)
        if self._open[-1].tag == "title":
            self.body.attributes.setdefault("title", " ".join(data.split()))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max([self._depths[tag][-1] for tag in tags], default=0)

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )
