"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An element's density is its
characters per tag, penalized by the share of link text. The main container is the one with the largest sum of child
densities. The minimum density on its path to the body is the page's threshold: differently styled subtrees must reach
it to be included in the article, and link lists inside the article are dropped if they fall below it.

Density cannot distinguish a long notice or reader comment from prose, so boilerplate identified by tag, attribute or
comment thread structure is removed first. If the headline is inside a container of prose, that container is searched
first, so that unlabelled comments are not selected over a short article. A candidate elsewhere in the body is selected
instead if its density sum is much higher.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, dropwhile, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.llm.dom import BLOCK_TAGS, CONTAINER_TAGS, HEADING_TAGS, Element, parse
from tillstar.llm.tasks import Columns, map_batches, sanitize_text

# Tags, and words in a class, id or role, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot adunit advert advertisement advertising advertorial adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply respond responses share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

# Prefixes of modifier classes such as "has-sidebar" or "tag-cookies", which do not identify the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Advert labels, and the comment count pattern used in thread headings.
_ADVERT_LABELS = frozenset(
    "ad advert advertisement anzeige publicidad publicité sponsored werbung".split()
)
_COMMENT_COUNT = re.compile(
    r"\d+ (comments?|replies|responses)|(comments|replies|responses) ?\(\d+\)",
    re.IGNORECASE,
)
_OVERLAY_STYLE = re.compile(r"position\s*:\s*fixed", re.IGNORECASE)

# To override a multi-paragraph article identified by markup, a candidate must exceed its density sum by this factor.
_DENSITY_DOMINANCE_RATIO = 2

_MAX_BYLINE_CHARS = 60
_MAX_PROMO_CHARS = 300
_MAX_MASTHEAD_CHARS = 500
_LANDMARK_TAGS = ("article", "main")
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_LIST_CONTAINER_TAGS = CONTAINER_TAGS.difference(["td"]).union(["ul", "ol"])
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``html`` without a shuffle, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Each block becomes one line, with whitespace collapsed to single spaces. Null pages and pages without an article
    produce empty text. Ties between subtrees are broken by document order. Page length and depth are not limited.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [extract_page_text(html) for html in batch["html"].to_pylist()]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return map_batches(
        input_df, extract_batch, "page_id long, url string, text string, n_chars long"
    )


def extract_page_text(html: str) -> str:
    """Extract the article text from a single page."""
    body = parse(html)
    _promote_headline(body)
    _remove_boilerplate(body)
    stats = measure(body)
    main_container = _find_main_container(body, stats)
    threshold = min(stats[element].density for element in main_container.path())
    parts = _with_headline(
        list(_iter_content_blocks(body, main_container, stats, threshold)), body, stats
    )
    lines = (
        " ".join(block.split())
        for part in parts
        for block in _blocks(part, stats, threshold)
    )
    return "\n".join(filter(None, lines))


@dataclass(slots=True)
class SubtreeStats:
    """Statistics for an element's subtree. ``densest`` is its container with the largest ``density_sum``.

    ``paragraphs`` only counts paragraphs longer than a byline.
    """

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    paragraphs: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    densest: Element | None = None

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars

    @property
    def has_prose(self) -> bool:
        """Whether the subtree has more text than a typical headline, summary and byline."""
        return self.paragraphs > 1 or self.plain_chars > _MAX_MASTHEAD_CHARS


StatsByElement = dict[Element, SubtreeStats]


def measure(body: Element) -> StatsByElement:
    """Compute counts and densities for every element. Direct text counts as one extra child in ``density_sum``."""
    stats = _compute_subtree_stats(body)
    link_ratio = stats[body].link_chars / max(stats[body].chars, 1)
    for element, node_stats in stats.items():
        if not node_stats.chars and element is not body:
            continue
        child_stats = [stats[child] for child in element.child_elements()]
        text_stats = SubtreeStats(
            chars=max(
                node_stats.plain_chars
                - sum(child.plain_chars for child in child_stats),
                0,
            )
        )
        node_stats.density = composite_density(node_stats, link_ratio)
        node_stats.density_sum = composite_density(text_stats, link_ratio) + sum(
            child.density for child in child_stats
        )
        candidates = [child.densest for child in child_stats if child.densest] + [
            element
        ] * (element.tag in CONTAINER_TAGS)
        node_stats.densest = max(
            candidates, key=lambda candidate: stats[candidate].density_sum, default=None
        )
    return stats


def composite_density(node_stats: SubtreeStats, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that tends to zero as links dominate. Zero divisors become 1."""
    if not node_stats.chars:
        return 0.0
    tags = node_stats.tags or 1
    inverse_link_ratio = (
        node_stats.chars
        / (node_stats.link_chars or 1)
        * tags
        / (node_stats.link_tags or 1)
    )
    link_penalty = (
        node_stats.chars / (node_stats.plain_chars or 1) * node_stats.link_chars
        + page_link_ratio * node_stats.chars
    )
    # Clamp the penalty, or the logarithm's base would be 1 on a page without links.
    return (
        node_stats.chars
        / tags
        * math.log(max(inverse_link_ratio, 1), math.log(max(link_penalty, 1) + math.e))
    )


def _compute_subtree_stats(body: Element) -> StatsByElement:
    """Count the characters and tags in each subtree, ordering children before their parents."""
    stats = {element: SubtreeStats() for element in reversed(body.subtree())}
    for element, node_stats in stats.items():
        node_stats.chars += sum(
            [len(child.strip()) for child in element.children if isinstance(child, str)]
        )
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            node_stats.link_chars, node_stats.paragraphs = node_stats.chars, 0
        node_stats.paragraphs += (
            element.tag == "p" and node_stats.plain_chars > _MAX_BYLINE_CHARS
        )
        if element.parent:
            parent_stats = stats[element.parent]
            parent_stats.chars += node_stats.chars
            parent_stats.link_chars += node_stats.link_chars
            parent_stats.tags += node_stats.tags + 1
            parent_stats.link_tags += node_stats.link_tags + is_link
            parent_stats.paragraphs += node_stats.paragraphs
    return stats


def _promote_headline(body: Element) -> None:
    """Promote headings matching most of the page title to ``h1``, unless an ``h1`` already matches.

    Many sites reserve ``h1`` for the site name.
    """
    title = body.attributes.get("title") or ""
    headings = {
        node: " ".join(" ".join(node.texts()).split())
        for node in body.subtree()
        if node.tag in HEADING_TAGS
    }
    title_matches = [
        heading
        for heading, text in headings.items()
        if 2 * len(text) > len(title) and text in title
    ]
    if all(heading.tag != "h1" for heading in title_matches):
        for heading in title_matches:
            heading.tag = "h1"


def _remove_boilerplate(body: Element) -> None:
    """Clear boilerplate elements in place, preserving page wrappers and the headline in an article's header."""
    stats = _compute_subtree_stats(body)
    h1_or_main_ancestors = set()
    for element in stats:
        if element in h1_or_main_ancestors or element.tag in ("h1", "main"):
            h1_or_main_ancestors.update([element, element.parent])
    headline_counts = Counter(node.parent for node in h1_or_main_ancestors if node)

    def is_page_wrapper(candidate: Element) -> bool:
        """Detect false positives: a form wrapping the whole page, or an article wrapper named after its boilerplate."""
        node_stats = stats[candidate]
        page_stats = stats[body]
        if candidate.tag in BOILERPLATE_TAGS - {"form"}:
            return False
        if candidate in h1_or_main_ancestors:
            return (
                2 * node_stats.plain_chars > page_stats.plain_chars
                or node_stats.plain_chars > _MAX_MASTHEAD_CHARS
            )
        return (
            candidate.tag == "form"
            and node_stats.chars == page_stats.chars
            and node_stats.link_tags > 2
        )

    def is_post_header(header: Element) -> bool:
        """Distinguish a post header from the site header, whose parent spans the page or holds little besides menus."""
        node_stats = stats[header]
        parent_stats = stats[header.parent]
        has_sibling_text = (
            parent_stats.paragraphs > node_stats.paragraphs
            or parent_stats.plain_chars - node_stats.plain_chars > _MAX_MASTHEAD_CHARS
        )
        return (
            header in h1_or_main_ancestors
            and parent_stats.chars < stats[body].chars
            and has_sibling_text
            and headline_counts[header.parent] == 1
        )

    stack = [(child, False) for child in body.child_elements()]
    while stack:
        element, in_article = stack.pop()
        markers = _get_boilerplate_markers(element)
        if (
            _is_comment_thread(element, stats)
            and stats[element].plain_chars < stats[body].plain_chars
        ):
            element.children = []
        elif not markers or is_page_wrapper(element):
            stack.extend(
                (child, in_article or element.tag in _LANDMARK_TAGS)
                for child in element.child_elements()
            )
        elif markers == {"header"} and (in_article or is_post_header(element)):
            element.children = [
                node for node in element.subtree() if node.tag in HEADING_TAGS
            ][:1]
            for headline in element.children:
                headline.parent = element
        else:
            element.children = []


def _is_comment_thread(element: Element, stats: StatsByElement) -> bool:
    """Return whether an element consists of multiple posts, each with a short linked or dated byline and a text block.

    A container that starts with a comment count heading is a thread regardless of its structure.
    """

    def get_non_empty_children(parent: Element) -> list[Element]:
        return [child for child in parent.child_elements() if stats[child].chars]

    def is_post(post: Element) -> bool:
        byline, *rest = get_non_empty_children(post) or [post]
        return (
            any(block.tag in ("p", "div") for block in rest)
            and byline.tag not in HEADING_TAGS
            and stats[byline].chars <= _MAX_BYLINE_CHARS
            and any(node.tag in ("a", "cite", "time") for node in byline.subtree())
        )

    if element.tag not in _LIST_CONTAINER_TAGS:
        return False
    children = get_non_empty_children(element)
    if (
        children
        and children[0].tag in _SUBHEADING_TAGS
        and _COMMENT_COUNT.fullmatch(" ".join(children[0].texts()))
    ):
        return True
    posts = [child for child in children if child.tag not in _SUBHEADING_TAGS]
    return len(posts) > 1 and all(map(is_post, posts))


def _get_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    # Skip headings, whose ids are usually generated from their text.
    if element.attributes and element.tag not in HEADING_TAGS:
        for name in " ".join(
            element.attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if words and words[0] not in _MODIFIER_WORDS:
                markers |= BOILERPLATE_WORDS.intersection(words)
        if _is_non_content(element):
            markers.add("aside")
    return markers


def _is_non_content(element: Element) -> bool:
    """Return whether a container is a fixed overlay, an ad slot, or marked as non-content by ARIA attributes."""
    attributes = element.attributes
    return element.tag in CONTAINER_TAGS and (
        bool(_OVERLAY_STYLE.search(attributes.get("style") or ""))
        or any(name.split("-")[:2] == ["data", "ad"] for name in attributes)
        or attributes.get("aria-hidden") == "true"
        or (attributes.get("aria-label") or "").lower() in BOILERPLATE_WORDS
    )


def _find_main_container(body: Element, stats: StatsByElement) -> Element:
    """The marked article, unless it is outweighed by a story, as a teaser or a mere headline with its lead is."""
    densest = stats[_find_semantic_scope(body, stats)].densest
    article = _find_enclosing_article(densest, stats)
    is_teaser = article.tag == "article" and stats[article].paragraphs <= 1
    override_threshold = stats[densest].density_sum * (
        1 if is_teaser else _DENSITY_DOMINANCE_RATIO
    )
    candidates, follows_article = [], False
    for node, node_stats in reversed(stats.items()):
        follows_article |= node is article
        if (
            node.tag in CONTAINER_TAGS
            and node_stats.density_sum > override_threshold
            and node_stats.has_prose
        ):
            candidates.append((node, follows_article))
    for node, follows_article in sorted(
        candidates, key=lambda candidate: -stats[candidate[0]].density_sum
    ):
        if (
            article not in node.path()
            and (follows_article or _has_heading(node, "h1"))
            and _is_article_candidate(node, stats)
        ):
            return _find_enclosing_article(node, stats)
    return article


def _is_article_candidate(container: Element, stats: StatsByElement) -> bool:
    """Return False for containers with a copyright notice, untitled posts and untitled lists of posts."""
    if _has_copyright_notice(container) or any(
        node.tag == "article" and not _has_heading(node, "h1", "h2")
        for node in container.path()
    ):
        return False
    children = container.child_elements()
    posts = (
        child
        for child in children
        if child.tag in _LIST_CONTAINER_TAGS
        and BLOCK_TAGS & {node.tag for node in child.child_elements()}
    )
    post_chars = sum(stats[post].plain_chars for post in posts)
    return 2 * post_chars < stats[container].plain_chars or any(
        child.tag == "h1" for child in children
    )


def _has_heading(element: Element, *tags: str) -> bool:
    return any(node.tag in tags for node in element.subtree())


def _has_copyright_notice(element: Element) -> bool:
    return any(text.startswith(("©", "Copyright ©")) for text in element.texts())


def _find_semantic_scope(body: Element, stats: StatsByElement) -> Element:
    """Return the headline's enclosing article, falling back to its nearest prose container, ``main``, then the body."""

    def is_site_name(headline: Element) -> bool:
        parent_stats = stats[headline.parent]
        return (
            headline.parent.tag != "article"
            and parent_stats.link_tags > 2
            and not parent_stats.paragraphs
            and not parent_stats.has_prose
        )

    text_elements = [
        element for element in reversed(stats) if stats[element].plain_chars
    ]
    headlines = sorted(
        (element for element in text_elements if element.tag == "h1"), key=is_site_name
    )
    headline_path = headlines[0].path()[:-1] if headlines else []
    articles = (element for element in headline_path if element.tag == "article")
    main_elements = [element for element in text_elements if element.tag == "main"]
    main_path = set(main_elements[0].path()) if main_elements else set()
    containers = (
        node
        for node in headline_path
        if node.tag in CONTAINER_TAGS
        and stats[node].has_prose
        and node not in main_path
    )
    return next(chain(articles, containers, main_elements), body)


def _find_enclosing_article(densest: Element, stats: StatsByElement) -> Element:
    """Return the article that contains or is wrapped by the densest container, falling back to the container itself."""
    for element in densest.path():
        if element.tag == "article":
            return element
    subtree = densest.subtree()
    own_text_chars = _count_own_text_chars(densest, stats)
    for tag in _LANDMARK_TAGS:
        landmarks = [
            node
            for node in subtree
            if node.tag == tag and stats[node].plain_chars > own_text_chars
        ]
        if landmarks:
            return max(landmarks, key=lambda node: stats[node].plain_chars)
    # A page wrapper's children can have a higher density sum than the paragraphs of a short article.
    if not own_text_chars and stats[densest].chars == stats[densest.path()[-1]].chars:
        paragraph_containers = [
            node.parent
            for node in subtree
            if node.tag == "p" and node.parent.tag in CONTAINER_TAGS
        ]
        if paragraph_containers and any(
            _is_mostly_links(node, stats[node]) for node in subtree
        ):
            return max(
                paragraph_containers, key=lambda container: stats[container].density_sum
            )
    return densest


def _count_own_text_chars(element: Element, stats: StatsByElement) -> int:
    """Count an element's characters, excluding links, child headings and child containers."""
    excluded = (
        child
        for child in element.child_elements()
        if child.tag in CONTAINER_TAGS or child.tag in HEADING_TAGS
    )
    return stats[element].plain_chars - sum(
        stats[child].plain_chars for child in excluded
    )


def _iter_content_blocks(
    body: Element, main_container: Element, stats: StatsByElement, threshold: float
) -> Iterator[Element]:
    """Yield the main container and the subtrees that continue its content, in document order."""
    main_path = set(main_container.path())
    under_headline = _find_paragraphs_under_headline(main_container, stats)
    stack = [body]
    while stack:
        element = stack.pop()
        if element is main_container or element in under_headline:
            if stats[element].plain_chars:
                yield element
        elif element in main_path:
            stack.extend(reversed(element.child_elements()))
        elif stats[element].densest and not _is_mostly_links(element, stats[element]):
            if _is_continuation(element, main_container, stats, threshold):
                yield element
            else:
                stack.extend(reversed(element.child_elements()))


def _find_paragraphs_under_headline(
    main_container: Element, stats: StatsByElement
) -> set[Element]:
    """Return sibling paragraphs after the headline, either bare or wrapped in containers without attributes.

    Applies only when the main container is not a landmark (``article`` or ``main``).
    """

    def is_prose(element: Element) -> bool:
        if element.tag not in CONTAINER_TAGS:
            return element.tag in BLOCK_TAGS and not _is_mostly_links(
                element, stats[element]
            )
        return not element.attributes and {
            child.tag for child in element.child_elements()
        } == {"p"}

    siblings = (
        main_container.parent.child_elements()
        if main_container.parent and main_container.tag not in _LANDMARK_TAGS
        else []
    )
    return set(
        filter(is_prose, dropwhile(lambda sibling: sibling.tag != "h1", siblings))
    )


def _is_continuation(
    element: Element, main_container: Element, stats: StatsByElement, threshold: float
) -> bool:
    """Return whether a subtree continues the main container's content.

    It does if it has the same style or, when the main container is not a landmark, enough dense text blocks.
    """
    css_class = main_container.attributes.get("class")
    node_stats = stats[element]
    if (
        element.tag == main_container.tag
        and element.attributes.get("class") == css_class
        and (css_class or main_container.tag == "section")
    ):
        return True
    # A long lead paragraph can be denser than its sibling ``article`` element.
    if (
        element.tag == "article"
        and element.parent is main_container.parent
        and main_container.tag not in _LANDMARK_TAGS
    ):
        return stats[main_container].paragraphs == 1
    return (
        main_container.tag not in _LANDMARK_TAGS
        and node_stats.densest is element
        and node_stats.density >= threshold
        and 2 * _count_own_text_chars(element, stats) > node_stats.plain_chars
        and sum(
            child.tag in BLOCK_TAGS and child.tag not in HEADING_TAGS
            for child in element.child_elements()
        )
        > 1
        and node_stats.has_prose
        and 2 * node_stats.density_sum >= stats[main_container].density_sum
        and not _has_copyright_notice(element)
    )


def _with_headline(
    parts: list[Element], body: Element, stats: StatsByElement
) -> list[Element]:
    """Prepend the nearest preceding headline if the first part has none.

    The headline is often just outside the main container, either alone or wrapped with the first paragraph.
    """
    if not parts or any(node.tag == "h1" for node in parts[0].subtree()):
        return parts
    elements = body.subtree()
    preceding = elements[: elements.index(parts[0])]
    ancestors = set(parts[0].path())
    headlines = [
        node
        for node in preceding
        if node.tag == "h1" and stats[node].plain_chars and node not in ancestors
    ]
    if not headlines:
        return parts
    headline_path = takewhile(lambda node: node not in ancestors, headlines[-1].path())
    return [
        next(
            (
                node
                for node in headline_path
                if stats[node].paragraphs or node.tag == "article"
            ),
            headlines[-1],
        ),
        *parts,
    ]


def _blocks(part: Element, stats: StatsByElement, threshold: float) -> Iterator[str]:
    fragments: list[str] = []
    stack: list[Element | str | None] = [None, *reversed(part.children)]
    while stack:
        node = stack.pop()
        if node is None:
            yield "".join(fragments)
            fragments = []
        elif isinstance(node, str):
            fragments.append(node)
        elif node.tag not in BLOCK_TAGS:
            stack.extend(reversed(node.children))
        elif _is_mostly_links(node, stats[node]) and stats[node].density < threshold:
            stack.append(None)
        elif _is_inline_promo(node, stats) and not any(
            descendant.tag == "h1" for descendant in node.subtree()
        ):
            stack.append(None)
        else:
            stack.extend([None, *reversed(node.children), None])


def _is_inline_promo(element: Element, stats: StatsByElement) -> bool:
    """Return whether a small container among the article's paragraphs has an ad label, sponsored link, form or input."""
    node_stats = stats[element]
    parent_stats = stats[element.parent]
    if (
        element.tag not in _LIST_CONTAINER_TAGS
        or not 0 < node_stats.chars <= _MAX_PROMO_CHARS
        or node_stats.paragraphs == parent_stats.paragraphs
    ):
        return False
    return next(element.texts()).lower().rstrip(":") in _ADVERT_LABELS or any(
        node.tag == "form"
        or (node.tag == "input" and node.attributes.get("type") != "checkbox")
        or "sponsored" in (node.attributes.get("rel") or "")
        for node in element.subtree()
    )


def _is_mostly_links(element: Element, node_stats: SubtreeStats) -> bool:
    """Return whether an element is a link list.

    Prose can be heavily linked, so a paragraph only qualifies if it has multiple links with just separators between them.
    """
    if element.tag == "p":
        return (
            node_stats.link_tags > 1 and node_stats.plain_chars < node_stats.link_tags
        )
    return (
        element.tag in _LIST_CONTAINER_TAGS
        and node_stats.link_chars > node_stats.plain_chars
    )
