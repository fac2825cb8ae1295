"""Tokenization of HTML pages into tags and text runs, each with a compact feature tuple."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = _name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp"
    " small source span strike strong sub sup time tt u var wbr button input label select svg"
)
_PROSE_TAGS = _name_set(
    "p br hr h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption"
    " table caption thead tbody tfoot tr th td"
)
_LAYOUT_TAGS = _name_set(
    "html head body div section article main nav header footer aside form"
)
_LANDMARK_TAGS = _name_set("article main nav header footer aside")
_CELL_TAGS = _name_set("td th")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_UNRENDERED_TAGS = _name_set("script style title textarea noscript template iframe")
_BOILERPLATE_TAGS = _name_set(
    "nav header footer aside form menu dialog button select svg"
)
_CLOSED_BY_SIBLING = _name_set("p li dt dd td th tr option a")

# Keywords in class, id and role attributes that usually indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies share sidebar social sponsor"
    " sponsored subscribe widget"
)
_ARTICLE_KEYWORDS = _name_set("article articlebody content entry main post story")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_MIN_ARTICLE_SHARE = 0.2


class Feature(NamedTuple):
    """The key used to look up a token's weight. There are a few hundred distinct values.

    ``zone`` is "furniture" for boilerplate; "article" or "outside" when markup identifies the
    article; "core" or "margin" when the article is inferred from the headline and word counts; and
    "unmarked" otherwise. For text, ``kind`` is "words", or "links" if the block has only link text.
    For tags it is "inline", "prose", "layout", or "nested" inside boilerplate. ``name`` is the
    element's tag name.
    """

    zone: str
    kind: str
    name: str


class Token(NamedTuple):
    """A tag (empty ``text``) or a run of decoded text with its word count in ``words``."""

    feature: Feature
    block: int
    text: str = ""
    words: int = 0


@dataclass(eq=False)
class _Element:
    name: str
    parent: _Element | None = None
    hints: frozenset[str] = frozenset()
    is_furniture: bool = False
    in_link: bool = False
    block_name: str = "body"
    holds_title: bool = False
    words: int = 0
    zone: str = "unmarked"


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML and skipping scripts, styles and comments."""
    tokenizer = _PageTokenizer()
    tokenizer.read(page)
    _assign_zones(tokenizer.elements)
    tokens = []
    for element, block, text, n_words in tokenizer.items:
        name = element.name
        if text:
            kind = "words" if block in tokenizer.prose_blocks else "links"
            name = element.block_name
        elif element.parent.zone == "furniture":
            kind = "nested"
        else:
            kind = (
                "inline"
                if name in _INLINE_TAGS
                else "prose" if name in _PROSE_TAGS else "layout"
            )
        is_known_tag = (
            name in _INLINE_TAGS or name in _PROSE_TAGS or name in _LAYOUT_TAGS
        )
        feature = Feature(element.zone, kind, name if is_known_tag else "other")
        tokens.append(Token(feature, block, text, n_words))
    return tokens


def strip_landmarks(page: str) -> str:
    """Replace landmark tags with ``div`` and strip attributes from layout and prose tags."""

    def simplify_tag(match: re.Match) -> str:
        closing, name, _ = match.groups("")
        name = name.lower()
        if name in _LANDMARK_TAGS:
            return f"<{closing}div>"
        return (
            f"<{closing}{name}>"
            if name in _LAYOUT_TAGS or name in _PROSE_TAGS
            else match[0]
        )

    return _MARKUP.sub(simplify_tag, page)


def block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Map block ids to whitespace-normalized text, excluding boilerplate and empty blocks."""
    text_tokens = (
        token for token in tokens if token.text and token.feature.zone != "furniture"
    )
    return {
        block: text
        for block, runs in groupby(text_tokens, attrgetter("block"))
        if (text := " ".join("".join(run.text for run in runs).split()))
    }


class _PageTokenizer:
    """Tracks open elements and records each tag and text run with its element and block id."""

    def __init__(self):
        self._current = _Element("")
        self._open: Counter[str] = Counter()
        self._block = 0
        self.elements = [self._current]
        self.items: list[tuple[_Element, int, str, int]] = []
        self.prose_blocks: set[int] = set()

    def read(self, page: str) -> None:
        position = 0
        while match := _MARKUP.search(page, position):
            self._text(page[position : match.start()])
            closing, name, attributes = match.groups("")
            name, position = name.lower(), match.end()
            if closing:
                self._close(name)
            elif name in _UNRENDERED_TAGS and not attributes.endswith("/"):
                end_tag_pattern = re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
                position = end_tag_pattern.search(page, position).end()
            elif name and name not in _UNRENDERED_TAGS:
                self._start(name, attributes)
        self._text(page[position:])

    def _text(self, raw: str) -> None:
        text = html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        if text:
            n_words = len(text.split())
            self.items.append((self._current, self._block, text, n_words))
            if n_words and not self._current.in_link:
                self._current.words += n_words
                self.prose_blocks.add(self._block)

    def _start(self, name: str, attributes: str) -> None:
        is_block = name not in _INLINE_TAGS and name != "br"
        if is_block and self._current.block_name == "p":
            self._close("p")
        if name in _CLOSED_BY_SIBLING and name in (
            self._current.name,
            self._current.block_name,
        ):
            self._close(name)
        parent = self._current
        hints, is_hidden = _parse_attribute_hints(attributes)
        is_boilerplate = (
            is_hidden
            or name in _BOILERPLATE_TAGS
            or not hints.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        element = _Element(
            name,
            parent,
            hints,
            is_furniture=is_boilerplate and name not in ("html", "body"),
            in_link=parent.in_link or (name == "a" and "href" in attributes.lower()),
            block_name=name if is_block else parent.block_name,
            holds_title=name in ("h1", "main"),
        )
        self.elements.append(element)
        self._tag(element)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._current = element
            self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, and any unclosed descendants."""
        if not self._open[name]:
            self._block += name in _PROSE_TAGS
            return
        while True:
            element, self._current = self._current, self._current.parent
            self._open[element.name] -= 1
            self._tag(element)
            if element.name == name:
                return

    def _tag(self, element: _Element) -> None:
        self._block += element.name not in _INLINE_TAGS
        self.items.append((element, self._block, "", 0))


def _parse_attribute_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in a tag's class, id, role and itemprop, and whether it is hidden."""
    if not attributes:
        return frozenset(), False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hint_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return frozenset(map(str.lower, _NAME_PART.findall(hint_text))), is_hidden


def _assign_zones(elements: list[_Element]) -> None:
    """Set each element's zone. ``elements`` must be in document order, parents before children."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        is_page_wrapper = element.holds_title and 2 * element.words > root.words
        if element.parent.zone == "furniture" or (
            element.is_furniture and not is_page_wrapper
        ):
            element.zone = "furniture"

    if articles := _find_marked_articles(root, descendants):
        root.zone = "outside"
        for element in descendants:
            if element.zone != "furniture":
                element.zone = "article" if element in articles else element.parent.zone
            elif not element.is_furniture and _continues_article(element):
                element.zone = "article"
    elif root.holds_title:
        _assign_zones_by_structure(root, descendants)


def _assign_zones_by_structure(root: _Element, descendants: list[_Element]) -> None:
    """Infer the "core" and "margin" zones from the page structure.

    The core is the headline plus the container with the most words, excluding nested containers.
    The margin is everything outside their lowest common ancestor.
    """
    containers = {root: root}
    word_counts = {root: root.words}
    for element in descendants:
        is_text_tag = element.name in _INLINE_TAGS or (
            element.name in _PROSE_TAGS and element.name not in _CELL_TAGS
        )
        if is_text_tag and element.zone != "furniture":
            containers[element] = containers[element.parent]
        else:
            containers[element], word_counts[element] = element, element.words
            word_counts[containers[element.parent]] -= element.words
    core = ancestor = max(
        (e for e in word_counts if e.zone != "furniture"), key=word_counts.get
    )
    while not ancestor.holds_title:
        ancestor = ancestor.parent

    for element in (root, *descendants):
        if element.zone == "furniture":
            continue
        if element is not ancestor and (
            element is root or element.parent.zone == "margin"
        ):
            element.zone = "margin"
        elif containers[element] is core or element.block_name == "h1":
            element.zone = "core"


def _continues_article(element: _Element) -> bool:
    """Return whether the element is, or is inside, the headline in an article's own header."""
    parent = element.parent
    return parent.zone == "article" or (
        element.name == "h1" and parent.parent.zone == "article"
    )


def _find_marked_articles(root: _Element, descendants: list[_Element]) -> set[_Element]:
    """Find the article elements using the most reliable markup signal that covers enough text."""
    candidates = [element for element in descendants if element.zone != "furniture"]
    boilerplate_roots = (
        e for e in descendants if e.zone == "furniture" and e.parent.zone != "furniture"
    )
    word_threshold = _MIN_ARTICLE_SHARE * (
        root.words - sum(e.words for e in boilerplate_roots)
    )
    for name in ("article", "main"):
        tag_matches = [
            e for e in candidates if e.name == name and e.words > word_threshold
        ]
        if tag_matches:
            return {max(tag_matches, key=attrgetter("holds_title", "words"))}
    keyword_matches = {
        e for e in candidates if not e.hints.isdisjoint(_ARTICLE_KEYWORDS)
    }
    return (
        keyword_matches
        if any(e.words > word_threshold for e in keyword_matches)
        else set()
    )
