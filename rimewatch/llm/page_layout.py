"""Hash a page's subtrees and extract its main text given the site template.

Ads, comments and rotating menus vary between pages, so frequency counts cannot detect them. They
are identified by their markup or link density instead.
"""

import re
from collections.abc import Callable, Container
from itertools import takewhile
from typing import NamedTuple

import xxhash

from rimewatch.llm.html_tree import Element, parse

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# After one of these words, the rest of a class name describes a layout or topic, e.g. "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RELEVANT_ATTRIBUTES = re.compile(r"class|id|role|style|hidden", re.IGNORECASE)
_MAX_LINK_DENSITY = 0.7
# An element with a smaller share of the page's prose is a teaser or byline, not the article.
_MIN_PROSE_RATIO = 0.25


class _SubtreeStats(NamedTuple):
    """A subtree's total, link and title character counts, and whether it has a main element."""

    chars: int
    link_chars: int
    title_chars: int
    has_main: bool


def _compute_subtree_stats(root: Element) -> dict[Element, _SubtreeStats]:
    stats = {}
    for element in reversed(list(root.descendants())):
        chars = 0
        link_chars = 0
        title_chars = 0
        has_main = _is_main(element)
        for child in element.children:
            if type(child) is str:
                chars += len(child.strip())
            elif not child.dropped:
                child_stats = stats[child]
                chars = chars + child_stats.chars
                link_chars = link_chars + child_stats.link_chars
                title_chars = title_chars + child_stats.title_chars
                has_main = has_main or child_stats.has_main
        link_chars = chars if element.tag == "a" else link_chars
        stats[element] = _SubtreeStats(
            chars, link_chars, chars if element.tag == "h1" else title_chars, has_main
        )
    return stats


def _is_article(element: Element) -> bool:
    return element.tag == "article"


def _is_main(element: Element) -> bool:
    has_main_role = (
        "main" in element.raw_attributes and element.attributes().get("role") == "main"
    )
    return has_main_role or element.tag == "main"


def _get_boilerplate_markers(element: Element) -> set[str]:
    """Return the boilerplate markers in an element's tag, role, visibility, id and classes."""
    markers = {element.tag} & _BOILERPLATE_TAGS
    if _RELEVANT_ATTRIBUTES.search(element.raw_attributes):
        attributes = element.attributes()
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            markers.add("hidden")
        # Ignore heading ids, which are link anchors derived from the heading text.
        element_id = "" if element.tag in _HEADING_TAGS else attributes.get("id", "")
        for name in [element_id, *attributes.get("class", "").split()]:
            words = map(str.lower, _NAME_WORD.findall(name))
            leading_words = takewhile(lambda word: word not in _MODIFIER_WORDS, words)
            markers |= _BOILERPLATE_WORDS.intersection(leading_words)
    return markers


class Page:
    """A parsed page whose blocks are hashed by tags and text, ignoring attributes."""

    def __init__(self, markup: str) -> None:
        self._root = parse(markup)[0]
        elements = list(self._root.descendants())
        self._in_article = set()
        for element in elements:
            if _is_article(element) or element in self._in_article:
                self._in_article.add(element)
                self._in_article.update(
                    c for c in element.children if type(c) is not str
                )

        self._digests = {}
        for element in reversed(elements):
            child_bytes = b"".join(
                (
                    child.encode().translate(None, b" \t\n\v\f\r")
                    if type(child) is str
                    else self._digests.get(child, b"")
                )
                for child in element.children
            )
            if child_bytes:
                content = b"%b>%b" % (element.tag.encode(), child_bytes)
                self._digests[element] = xxhash.xxh64_digest(
                    content, element in self._in_article
                )

    def _blocks(self) -> dict[Element, int]:
        digests = self._digests.items()
        return {
            e: int.from_bytes(digest, signed=True)
            for e, digest in digests
            if e.is_block
        }

    def subtrees(self) -> list[tuple[int, bool]]:
        """Return the distinct ``(digest, in_article)`` pairs of blocks that contain text."""
        return sorted(
            {(digest, e in self._in_article) for e, digest in self._blocks().items()}
        )

    def main_text(self, template: Container[int] = ()) -> str:
        """Drop the ``template`` subtrees, then other boilerplate, and join the remaining blocks."""
        original_stats = _compute_subtree_stats(self._root)
        for element, digest in self._blocks().items() if template else ():
            element.dropped = digest in template
        self._drop_furniture(original_stats)
        return " ".join(block for part in self._main_parts() for block in part.blocks())

    def _drop_furniture(self, stats: dict[Element, _SubtreeStats]) -> None:
        # Exempt code blocks, since syntax highlighting uses class names such as "comment".
        in_code = _find_with_descendants(
            self._root, lambda element: element.tag in ("pre", "code")
        )
        in_main = (
            _find_with_descendants(self._root, _is_main)
            if stats[self._root].has_main
            else ()
        )
        for element in self._root.descendants():
            markers = _get_boilerplate_markers(element)
            element_stats = stats[element]
            # An element with a title and most of the page's text is a wrapper, whatever its name.
            is_wrapper = (
                element_stats.title_chars
                and 2 * element_stats.chars > stats[self._root].chars
            )
            if (
                not markers
                or element in in_code
                or element_stats.has_main
                or is_wrapper
                and markers != {"header"}
            ):
                continue
            if markers == {"header"} and (
                element in self._in_article or element in in_main
            ):
                element.children = _find_outermost(
                    element, lambda node: node.tag in _HEADING_TAGS
                )
            else:
                element.dropped = True

    def _main_parts(self) -> list[Element]:
        """Return the article elements, or else the likeliest container minus link-heavy blocks."""
        stats = _compute_subtree_stats(self._root)
        main_elements = [
            main for main in _find_outermost(self._root, _is_main) if stats[main].chars
        ]
        container = max(main_elements, key=stats.get, default=self._root)

        def count_prose_chars(element: Element) -> int:
            return stats[element].chars - stats[element].link_chars

        articles = _find_outermost(container, _is_article)
        min_prose_chars = _MIN_PROSE_RATIO * count_prose_chars(container)
        titled_articles = [
            article for article in articles if stats[article].title_chars
        ]
        if (
            titled_articles
            or articles
            and sum(map(count_prose_chars, articles)) >= min_prose_chars
        ):
            return titled_articles or articles

        # Find the innermost element with a title and enough other prose; relies on document order.
        for element in list(container.descendants()) if container is self._root else ():
            title_chars = stats[element].title_chars
            if (
                title_chars
                and count_prose_chars(element) - title_chars > min_prose_chars
            ):
                container = element
        for element in container.descendants():
            chars, link_chars, title_chars, _ = stats[element]
            if element.is_block and element is not container and not title_chars:
                element.dropped = (
                    link_chars > _MAX_LINK_DENSITY * chars
                    and count_prose_chars(element) <= min_prose_chars
                )
        return [container]


def _find_with_descendants(
    root: Element, predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements matching ``predicate`` and all their descendants."""
    return {
        node
        for ancestor in _find_outermost(root, predicate)
        for node in ancestor.descendants()
    }


def _find_outermost(
    root: Element, predicate: Callable[[Element], bool]
) -> list[Element]:
    """Return the matching elements that have no matching ancestor, in document order."""
    matches, stack = [], [root]
    while stack:
        element = stack.pop()
        if type(element) is not str and not element.dropped:
            if predicate(element):
                matches.append(element)
            else:
                stack.extend(reversed(element.children))
    return matches
