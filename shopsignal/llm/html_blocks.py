"""Split an HTML page into text blocks with features derived from their position in the DOM."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noframes".split()
)
HIDDEN_TAGS = frozenset(
    "template svg canvas object audio video select button datalist".split()
)
SIBLING_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
PROSE_TAGS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())
GROUPING_TAGS = (
    frozenset("ul ol dl li dt dd table thead tbody tr figure figcaption".split())
    | PROSE_TAGS
)

# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
    "topbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0+(?=[0-9])")


class Block(NamedTuple):
    """A block of visible text and its DOM features.

    ``container`` is the index of the enclosing layout element, and ``hops`` is the DOM distance to
    it from the previous block's container. ``in_furniture`` marks blocks inside boilerplate.
    """

    text: str
    link_share: float
    is_prose: bool
    is_title: bool
    in_furniture: bool
    in_article: bool
    in_densest: bool
    container: int
    hops: int


@dataclass(slots=True)
class _Element:
    name: str
    number: int
    parent: "_Element | None" = None
    holder: "_Element | None" = None
    container: "_Element | None" = None
    depth: int = 0
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_article: bool = False
    is_densest: bool = False
    has_landmark: bool = False
    characters: int = 0


def extract_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order. Runs in linear time, even on malformed HTML."""
    elements, text_runs = _parse(html)
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.has_landmark |= element.has_landmark or element.name in (
            "h1",
            "main",
        )
    for element in elements[1:]:
        # A form or a "with-sidebar" wrapper around the whole article is not boilerplate.
        wraps_page = (
            element.has_landmark and 2 * element.characters > elements[0].characters
        )
        is_boilerplate = element.is_furniture and not (
            wraps_page and element.name != "header"
        )
        element.is_furniture = is_boilerplate or element.parent.is_furniture
        element.is_article |= element.parent.is_article

    non_link_chars = Counter()
    for text, link_density, block_element, _ in text_runs:
        if not block_element.is_furniture:
            non_link_chars[block_element.container.number] += len(text) * (
                1 - link_density
            )
    for container_index, _ in non_link_chars.most_common(1):
        elements[container_index].is_densest = True

    return [
        Block(
            text,
            link_density,
            block_element.name in PROSE_TAGS,
            block_element.name == "h1",
            block_element.is_furniture and not _is_article_heading(block_element),
            block_element.is_article,
            block_element.container.is_densest,
            block_element.container.number,
            hops,
        )
        for text, link_density, block_element, hops in text_runs
    ]


def _is_article_heading(element: _Element) -> bool:
    """Return whether the element is the ``h1`` in an article's own header."""
    ancestor = element.container.parent
    return (
        element.name == "h1"
        and bool(ancestor)
        and ancestor.is_article
        and not ancestor.is_furniture
    )


def _parse(html: str) -> tuple[list[_Element], list[tuple[str, float, _Element, int]]]:
    """Parse HTML into elements (parents before children) and text runs.

    Each text run is a ``(text, link density, enclosing block element, hops)`` tuple.
    """
    root = _Element("", 0)
    root.holder = root.container = root
    elements, text_runs, fragments = [root], [], []
    current, open_tag_counts = root, Counter()
    link_chars = prev_depth = min_depth = 0

    def flush_text_run() -> None:
        nonlocal link_chars, prev_depth, min_depth
        if fragments and (text := " ".join((raw_text := "".join(fragments)).split())):
            depth = current.container.depth
            hops = prev_depth + depth - 2 * min(min_depth, depth)
            text_runs.append(
                (text, link_chars / len(raw_text.strip()), current.holder, hops)
            )
            current.holder.characters += len(text)
            prev_depth = min_depth = depth
        fragments.clear()
        link_chars = 0

    def close_tag(name: str) -> None:
        nonlocal current, min_depth
        while open_tag_counts[name]:
            if current.holder is current:
                flush_text_run()
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            min_depth = min(min_depth, current.container.depth)
            if closed.name == name:
                break

    for text, is_end_tag, name, attributes in _tokenize(html):
        if text and not current.is_unseen:
            fragments.append(_decode(text))
            link_chars += len(fragments[-1].strip()) * current.is_link
        if not name:
            continue
        is_hidden, is_boilerplate, is_article = _classify_element(name, attributes)
        is_block = is_boilerplate or not (
            name in INLINE_TAGS or name in HIDDEN_TAGS or current.is_unseen
        )
        if is_block:
            flush_text_run()
        if is_end_tag:
            close_tag(name)
        elif name not in VOID_TAGS and not (is_hidden and attributes.endswith("/")):
            if is_block and name not in INLINE_TAGS:
                close_tag("p")
            if name in SIBLING_CLOSED_TAGS and name in (
                current.name,
                current.holder.name,
            ):
                close_tag(name)
            parent, current = current, _Element(name, len(elements), current)
            current.holder = current if is_block else parent.holder
            current.container = (
                current if is_block and name not in GROUPING_TAGS else parent.container
            )
            current.depth = parent.container.depth + 1
            current.is_unseen = is_hidden or parent.is_unseen
            current.is_link = parent.is_link or (
                name == "a" and "href" in attributes.lower()
            )
            current.is_furniture, current.is_article = is_boilerplate, is_article
            elements.append(current)
            open_tag_counts[name] += 1
    flush_text_run()
    return elements, text_runs


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding text, is end tag, name, attributes)`` for each tag.

    The name is empty for comments and raw text elements.
    """
    position = 0
    while tag_match := MARKUP_PATTERN.search(html, position):
        text = html[position : tag_match.start()]
        position = tag_match.end()
        slash, name, attributes = tag_match.groups("")
        name = name.lower()
        if name in RAW_TEXT_TAGS:
            if not slash and not attributes.endswith("/"):
                end_match = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(
                    html, position
                )
                position = end_match.end() if end_match else len(html)
            name = ""
        yield text, bool(slash), name, attributes
    yield html[position:], False, "", ""


@lru_cache(maxsize=1024)
def _classify_element(name: str, attributes: str) -> tuple[bool, bool, bool]:
    """Return ``(is_hidden, is_boilerplate, is_article)`` from the tag name and attributes alone."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)}
    style = attrs.get("style", "").lower().replace(" ", "")
    if name in ("html", "body"):
        return False, False, False
    return (
        name in HIDDEN_TAGS or "hidden" in attrs or "display:none" in style,
        name in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_KEYWORDS),
        name in ("article", "main") or not words.isdisjoint(ARTICLE_KEYWORDS),
    )


def _decode(text: str) -> str:
    """Decode HTML character references, first truncating numeric ones that are too long to parse."""
    return unescape(
        OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )
