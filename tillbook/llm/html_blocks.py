"""Parse an HTML page into text blocks and an element tree. Accepts any input, including malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tag categories: void (no content), block-level (starts a new block) and boilerplate (never contains article text).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)

# Open elements that a start tag implicitly closes, innermost first. Block tags also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)

# Every alternative also terminates at end of input, so none can fail after a long scan.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names like "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_MAIN_ROLE = re.compile(r"""\srole\s*=\s*["']?main(?![\w-])""", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `hints` holds its class, id and role tokens; scoring populates the numeric fields."""

    tag: str
    parent: Element | None
    hints: frozenset[str] = frozenset()
    in_article: bool = False
    points: float = 0.0
    own_points: float = 0.0
    chars: int = 0
    link_chars: int = 0


class Block(NamedTuple):
    """A run of text between block-level tags, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """A parser stack entry: an open tag, the block element that owns its text, and flags classifying that text."""

    tag: str
    element: Element
    furniture: bool = False
    form: bool = False
    link: bool = False


class Page:
    """A parsed page: `elements` (parents first) and `blocks` (in order, excluding boilerplate and hidden text)."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if tag and closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not (current.furniture or current.form):
            text = unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if current.link else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._stack[-1].element, text, min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_end_tag in (
                () if tag == "br" else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            ):
                if self._stack[-1].element.tag == implied_end_tag:
                    self._close(implied_end_tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        _, element, in_boilerplate, in_form, in_link = self._stack[-1]
        # Some sites wrap the whole page in a form, or in a block named after its sidebar.
        is_main = tag == "main" or _MAIN_ROLE.search(attributes) is not None
        in_boilerplate = in_boilerplate and not is_main
        in_form = (in_form or tag == "form") and not (is_main or tag == "article")
        hints = frozenset()
        if not in_boilerplate:
            hints, is_hidden = (
                _parse_attributes(attributes) if attributes else (hints, False)
            )
            in_boilerplate = is_hidden or (
                not is_main and _is_boilerplate(tag, hints, element.in_article)
            )
        if tag in _BLOCK_TAGS:
            element = Element(
                tag, element, hints, element.in_article or tag == "article"
            )
            self.elements.append(element)
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(_OpenElement(tag, element, in_boilerplate, in_form, in_link))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1


def _parse_attributes(text: str) -> tuple[frozenset[str], bool]:
    """Return the tokens in an element's class, id and role, and whether the element is hidden."""
    attributes = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }
    hint_text = _MODIFIER_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    hints = frozenset(
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", hint_text)
    )
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        hints,
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or has_hidden_style,
    )


def _is_boilerplate(tag: str, hints: frozenset[str], in_article: bool) -> bool:
    if tag in ("html", "body"):
        return False
    if not hints.isdisjoint(_BOILERPLATE_KEYWORDS):
        return True
    # Keep a header inside an article, since it contains the title.
    return (
        not in_article
        if tag == "header" or "header" in hints
        else tag in _BOILERPLATE_TAGS
    )
