"""A lenient HTML parser that builds a tree of block elements and their text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Deeper elements become siblings, as they do in browsers. Their text is still extracted.
MAX_DEPTH = 256

# Tag names from the HTML standard, grouped by how the parser handles them.
_BLOCK_TAGS = frozenset("""
    address article aside audio blockquote button canvas caption center dd details dialog dir div dl
    dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu
    nav object ol p pre search section select summary table tbody td template tfoot th thead tr ul
    video
    """.split())
_BREAK_TAGS = frozenset(["body", "br", "hr"])
_SKIPPED_TAGS = (
    "iframe noembed noframes noscript script style svg textarea title".split()
)
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | ({"|".join(_SKIPPED_TAGS)})(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``node`` is a hash of its path from the root, stable across the site."""

    tag: str
    names: tuple[str, ...]
    node: int
    parent: Element | None
    children: list[Element] = field(default_factory=list)
    own_chars: int = 0
    link_chars: int = 0


@dataclass(slots=True)
class Page:
    """A parsed page: its elements (parents first) and (element, text) blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def parse_page(html: str, site: str) -> Page:
    """Parse a page. Unclosed elements end with their parent; unmatched end tags close nothing."""
    root = Element("body", (), xxh3_64_intdigest(site.encode()), None)
    page, stack = Page([root], []), [root]
    text_buffer: list[str] = []
    in_link = False

    def flush_block() -> None:
        text = " ".join("".join(text_buffer).split())
        text_buffer.clear()
        if text:
            stack[-1].own_chars += len(text)
            page.blocks.append((stack[-1], text))

    parts = iter([None, None, None, None, *_MARKUP.split(html)])
    for _, closing, tag, attributes, text in zip(parts, parts, parts, parts, parts):
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            if text_buffer:
                flush_block()
            if closing:
                in_link = False
                _close_element(stack, tag)
            else:
                page.elements.append(_open_element(stack, tag, attributes))
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            flush_block()
        if text:
            text_buffer.append(unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)))
            if in_link:
                stack[-1].link_chars += len(text_buffer[-1].strip())
    flush_block()
    return page


def _open_element(stack: list[Element], tag: str, attributes: str) -> Element:
    while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()) or len(stack) > MAX_DEPTH:
        stack.pop()
    parent = stack[-1]
    names = _extract_selector_names(attributes) if attributes else ()
    node = xxh3_64_intdigest(" ".join((tag, *names)).encode(), parent.node)
    element = Element(tag, names, node, parent)
    parent.children.append(element)
    stack.append(element)
    return element


def _close_element(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return


@lru_cache(maxsize=1024)
def _extract_selector_names(attributes: str) -> tuple[str, ...]:
    """Return classes, id and role without digits (which vary by page), plus "hidden" if hidden."""
    names: set[str] = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(value_groups)
        if name in ("class", "id", "role"):
            names.update(re.sub(r"\d+", "", value).split())
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            names.add("hidden")
    return tuple(sorted(names))
