"""HTML tokenizer that splits a page into tag and text tokens, each with the features used to score it.

Parsing is a single linear-time pass that tolerates unclosed, misnested and truncated tags.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

TAG, WORD = "tag", "word"
# Zones. If the markup identifies the article element, a token is INSIDE or OUTSIDE it. Otherwise the token is
# UNMARKED, or BESIDE if it falls outside the element containing the headline and body text.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
BESIDE = "beside"
# Roles. FURNITURE is boilerplate: anything the markup identifies as not being part of an article.
PLAIN = "plain"
LINK = "link"
FURNITURE = "furniture"

# Block tags end a line of text, void tags have no end tag, and item tags are closed by the next tag of the same name.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ITEM_TAGS = frozenset("dd dt li option td th tr".split())
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{99,};?")


class Token(NamedTuple):
    """A tag or a text node. `count` is 1 for a tag and the word count for a text node."""

    # Ordered from general to specific: kind, zone, role, element name, class.
    features: tuple[str, ...]
    count: int
    text: str


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    label: str = ""
    hints: frozenset[str] = frozenset()
    is_main: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    words: int = 0
    plain_words: int = 0
    zone: str = UNMARKED
    role: str = PLAIN


# Parser event: (element, text, word count). For a tag, the text is None and the count is 1.
_Event = tuple[_Element, str | None, int]


def _create_element(name: str, raw_attrs: str, parent: _Element) -> _Element:
    element = _Element(
        name, parent, parent.label, _BOILERPLATE_TAGS & {name}, name == "main"
    )
    element.holds_headline = name == "h1"
    if attrs := {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }:
        if labels := " ".join(
            attrs[key] for key in ("class", "id", "role") if key in attrs
        ).split():
            element.label = labels[0][:40]
            # Classes such as "tag-social" and "has-comments" are article metadata and do not indicate boilerplate.
            hint_text = " ".join(
                label
                for label in labels
                if not label.startswith(("category-", "has-", "no-", "tag-", "with-"))
            )
            element.hints |= _BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z]+", hint_text)
            )
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            element.hints |= {"hidden"}
        element.is_main |= attrs.get("role") == "main"
    element.holds_main = element.is_main
    return element


def _parse(page: str) -> tuple[list[_Element], list[_Event]]:
    """Parse a page into its elements (parents before children) and its tag and text events in document order."""
    elements = [_Element("html")]
    stack = elements[:]
    open_tag_counts = Counter()
    events = []
    position = 0

    def close_tag(name: str) -> None:
        while open_tag_counts[name]:
            closed = stack.pop()
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                events.append((closed, None, 1))
                return

    def add_text(text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
        word_count = len(text.split())
        stack[-1].words += word_count
        events.append((stack[-1], text, word_count))

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, name, raw_attrs = match.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            close_tag(name)
            continue
        if name in BLOCK_TAGS and name != "br":
            close_tag("p")
        if name in _ITEM_TAGS and stack[-1].name == name:
            close_tag(name)
        elements.append(_create_element(name, raw_attrs, stack[-1]))
        events.append((elements[-1], None, 1))
        if name not in _VOID_TAGS and not (name == "svg" and raw_attrs.endswith("/")):
            stack.append(elements[-1])
            open_tag_counts[name] += 1
    add_text(page[position:])
    return elements, events


def _assign_roles(elements: list[_Element]) -> None:
    """Assign element roles, ignoring boilerplate hints on article wrappers and on the article's own header."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.holds_main |= element.holds_main
        element.parent.holds_headline |= element.holds_headline
    in_article, in_main = set(), set()
    for element in descendants:
        parent, hints = element.parent, element.hints
        if element.name == "article" or parent in in_article:
            in_article.add(element)
        if element.is_main or parent in in_main:
            in_main.add(element)
        if hints and (
            parent in in_article or (parent in in_main and element.holds_headline)
        ):
            hints -= {"header"}
        wraps_article = element.holds_main or (
            element.holds_headline and 2 * element.words > root.words
        )
        is_boilerplate = (
            hints and not wraps_article and element.name not in ("html", "body")
        )
        is_comment = element.name == "article" and parent in in_article
        if is_boilerplate or is_comment or parent.role == FURNITURE:
            element.role = FURNITURE
        elif element.name == "a" or parent.role == LINK:
            element.role = LINK


def _count_plain_words(elements: list[_Element], events: list[_Event]) -> None:
    for element, text, count in events:
        if text and element.role == PLAIN and element.name != "h1":
            element.plain_words += count
    for element in reversed(elements[1:]):
        element.parent.plain_words += element.plain_words


def _is_substantial(element: _Element, root: _Element) -> bool:
    return 3 * element.plain_words > root.plain_words


def _find_main_element(elements: list[_Element]) -> _Element | None:
    """Return the best article or main element, if any, skipping teasers that have no headline and little text."""
    candidates = [
        element
        for element in elements
        if (element.name == "article" or element.is_main)
        and element.role != FURNITURE
        and (element.holds_headline or _is_substantial(element, elements[0]))
    ]
    return max(
        candidates,
        key=lambda element: (
            element.holds_headline,
            element.name == "article",
            element.plain_words,
        ),
        default=None,
    )


def _find_headline_container(elements: list[_Element]) -> _Element:
    """Return the innermost element containing the headline and over a third of the plain text, or else the root."""
    containers = [
        element
        for element in elements
        if element.holds_headline and _is_substantial(element, elements[0])
    ]
    headline_count = sum(
        element.name == "h1" and element.role != FURNITURE for element in elements
    )
    return containers[-1] if containers and headline_count == 1 else elements[0]


def _build_tokens(
    elements: list[_Element],
    events: list[_Event],
    content_root: _Element,
    zones: tuple[str, str],
) -> list[Token]:
    """Build the tokens, assigning `zones[0]` to those inside `content_root` and `zones[1]` to the rest."""
    for element in elements:
        element.zone = (
            zones[0]
            if element is content_root
            else element.parent.zone if element.parent else zones[1]
        )
    return [
        Token(
            (
                TAG if text is None else WORD,
                element.zone,
                element.role,
                element.name,
                element.label,
            ),
            count,
            text or "",
        )
        for element, text, count in events
    ]


def iter_token_views(page: str) -> Iterator[list[Token]]:
    """Yield a page's tokens and, if its markup identifies the article, the same tokens with that marker masked.

    Character references are decoded. Comments, scripts, styles and the title are skipped.
    """
    elements, events = _parse(page)
    _assign_roles(elements)
    _count_plain_words(elements, events)
    if main_element := _find_main_element(elements):
        yield _build_tokens(elements, events, main_element, (INSIDE, OUTSIDE))
    yield _build_tokens(
        elements, events, _find_headline_container(elements), (UNMARKED, BESIDE)
    )
