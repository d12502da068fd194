"""Extract the main text of web pages by scoring the element tree.

Each paragraph gets points for its length and comma count, which propagate to its ancestors with a
lower weight at each level. An element's score is its points discounted by its link density. The
top-scoring element is kept, along with any siblings that score well or look like body text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column

from tillbook.llm.html_blocks import Block, Element, Page
from tillbook.llm.tasks import apply_text_udf
from tillbook.llm.words import to_strings

# Tags that contain a single paragraph or body text, as opposed to a section of the page layout.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADINGS | frozenset("caption dd dt figcaption li p pre".split())
_BODY_TEXT_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table ul".split()
)

# Tag names and class, id or role keywords that indicate an article.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_ARTICLE_BONUS = 25

# Fraction of a paragraph's points propagated to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Blocks shorter than this have their points scaled down proportionally.
_SHORT_CHARS = 25

_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_SIBLING_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7


def main_text(html: Column | str) -> Column:
    """Extract each page's article text, dropping menus, sidebars, notices, ads, forms, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. Null, empty and textless pages return an empty string. Malformed markup is closed
    roughly as a browser would close it, and runtime is linear in the page length regardless of nesting
    depth. Ties go to the first element in document order.
    """
    return apply_text_udf(
        lambda pages: pa.array(map(extract, to_strings(pages)), pa.string()),
        "string",
        html,
    )


def extract(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    if not page.blocks:
        return ""
    _add_up(page)
    best = _expand_to_article(
        max((element for element in page.elements if element.points), key=_score)
    )

    selected = {best}
    for element in page.elements:
        if element.parent in selected or (
            element.parent is best.parent and _is_content_sibling(best, element)
        ):
            selected.add(element)
    blocks = [
        block
        for block in page.blocks
        if block.element in selected and not _is_menu_entry(block)
    ]
    # Drop trailing headings after the article, since they introduce excluded content.
    while (
        blocks
        and blocks[-1].element.tag in _HEADINGS
        and blocks[-1].element.parent is best.parent
    ):
        blocks.pop()
    return "\n".join(block.text for block in blocks)


def _add_up(page: Page) -> None:
    for block in page.blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
        points = _score_block(block)
        ancestor = (
            block.element.parent
            if block.element.tag in _PARAGRAPH_TAGS
            else block.element
        )
        ancestor.own_points += points
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.points += weight * points
            if (ancestor := ancestor.parent) is None:
                break
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _score_block(block: Block) -> float:
    comma_count = sum(map(block.text.count, ",，、،"))
    return min(len(block.text) / _SHORT_CHARS, 1) * (1 + comma_count) + min(
        len(block.text) // 100, 3
    )


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _score(element: Element) -> float:
    has_article_hint = element.tag in _ARTICLE_KEYWORDS or not element.hints.isdisjoint(
        _ARTICLE_KEYWORDS
    )
    return (element.points + _ARTICLE_BONUS * has_article_hint) * (
        1 - _link_density(element)
    )


def _expand_to_article(best: Element) -> Element:
    """Walk up from a list, quote or section to its enclosing article, and through wrappers that add no text."""
    while best.parent is not None and best.tag != "article":
        if not (
            best.in_article
            or best.tag in _BODY_TEXT_TAGS
            or best.parent.chars == best.chars
        ):
            break
        best = best.parent
    return best


def _is_content_sibling(best: Element, sibling: Element) -> bool:
    """Check whether a sibling of the best element is also part of the main text."""
    if best.tag == "article" and sibling.tag != "article":
        return sibling.tag == "h1"
    same_tag_and_hints = bool(best.hints) and (sibling.tag, sibling.hints) == (
        best.tag,
        best.hints,
    )
    if (
        same_tag_and_hints
        or sibling.tag in _BODY_TEXT_TAGS
        or sibling.tag == best.tag == "section"
    ):
        return _link_density(sibling) < _SIBLING_LINK_DENSITY
    # If `best` contains its paragraphs directly, treat a sibling that wraps each one as comments or teasers.
    if best.own_points > best.points / 2 and sibling.own_points < sibling.points / 2:
        return False
    return _score(sibling) >= max(
        _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * _score(best)
    )


def _is_menu_entry(block: Block) -> bool:
    """Check whether a block and its container are both mostly links. A lone linked title or paragraph is kept."""
    container = (
        block.element.parent if block.element.tag in _PARAGRAPH_TAGS else block.element
    )
    return (
        min(block.link_chars / len(block.text), _link_density(container))
        > _MENU_LINK_DENSITY
    )
