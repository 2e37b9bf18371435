"""Parse HTML into an element tree in linear time and without recursion, even if it is malformed."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strong sub sup tt u".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
}

_TAG_BODY_PATTERN = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea)(?=[\s/>]){_TAG_BODY_PATTERN}(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+){_TAG_BODY_PATTERN}|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


def unescape(text: str) -> str:
    """Decode character references."""
    return html.unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text


def collapse_whitespace(text: str) -> str:
    """Collapse runs of ASCII whitespace into single spaces and trim both ends."""
    return b" ".join(text.encode().split()).decode()


class Element:
    """An HTML element whose children are elements and decoded text nodes."""

    __slots__ = ("tag", "raw_attributes", "is_block", "children", "dropped")

    def __init__(self, tag: str, raw_attributes: str) -> None:
        self.tag = tag
        self.raw_attributes = raw_attributes
        self.children = []
        self.is_block = tag in _BLOCK_TAGS
        self.dropped = tag in _NON_TEXT_TAGS

    def attributes(self) -> dict[str, str]:
        """Return decoded values keyed by lowercase name, keeping the first of any duplicates."""
        matches = _ATTRIBUTE.findall(self.raw_attributes)
        return {
            name.lower(): unescape(a or b or c) for name, a, b, c in reversed(matches)
        }

    def descendants(self) -> Iterator["Element"]:
        """Yield this element and its descendants in document order, skipping dropped subtrees."""
        stack = [self]
        while stack:
            element = stack.pop()
            if type(element) is not str and not element.dropped:
                yield element
                if not element.dropped:
                    stack.extend(reversed(element.children))

    def blocks(self) -> list[str]:
        """Return the text of each block that is not dropped, with whitespace collapsed."""
        blocks, parts, stack = [], [], [None, self]
        while stack:
            node = stack.pop()
            if type(node) is str:
                parts.append(node)
            elif node is None:
                if parts:
                    blocks.append(collapse_whitespace("".join(parts)))
                    parts = []
            else:
                children = () if node.dropped else node.children[::-1]
                stack.extend((None, *children, None) if node.is_block else children)
        return [block for block in blocks if block]


def parse(markup: str) -> list[Element]:
    """Return all elements in document order, starting with a root representing html, head and body."""
    root = Element("", "")
    elements, stack = [root], [root]
    # Stack positions of the open elements for each tag, and of the open block elements.
    depths = defaultdict(lambda: [0])
    block_depths = [0]

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            depths[element.tag].pop()
            if element.is_block:
                block_depths.pop()

    position = 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            stack[-1].children.append(unescape(markup[position : match.start()]))
        position = match.end()
        raw_tag, raw_attributes, raw_text, closing_slash, tag, attributes = (
            match.groups()
        )
        tag = (tag or raw_tag or "html").lower()
        if tag in _DOCUMENT_TAGS:
            continue
        if tag == "br":
            stack[-1].children.append(" ")
        elif closing_slash:
            depth = depths[tag][-1]
            if depth > (block_depths[-1] if tag in _FORMATTING_TAGS else 0):
                close_to_depth(depth)
            elif tag in _BLOCK_TAGS:
                stack[-1].children.append(" ")
        else:
            element = Element(tag, raw_attributes if raw_tag else attributes)
            if element.is_block and depths["p"][-1] and not stack[-1].dropped:
                close_to_depth(depths["p"][-1])
            if tag in _IMPLIED_END_TAGS:
                open_depth, scope_depth = (
                    max([depths[t][-1] for t in tags])
                    for tags in _IMPLIED_END_TAGS[tag]
                )
                if open_depth > scope_depth:
                    close_to_depth(open_depth)
            elements.append(element)
            stack[-1].children.append(element)
            if raw_tag:
                element.children.append(unescape(raw_text) if tag == "title" else "")
            elif tag not in _VOID_TAGS and not _is_self_closing(attributes):
                depths[tag].append(len(stack))
                if element.is_block:
                    block_depths.append(len(stack))
                stack.append(element)
    stack[-1].children.append(unescape(markup[position:]))
    return elements


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))
