"""Split an HTML page into leaf blocks: the runs of visible text between block-level tags.

Malformed markup is handled much as in a browser, and parsing takes linear time for any input.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from html import unescape
from typing import NamedTuple

from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|iframe|noscript|noframes)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Standard HTML elements, grouped by layout and closing behavior.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre address figure figcaption caption "
    "summary legend".split()
)
_BLOCK_TAGS = _TEXT_TAGS | frozenset(
    "html body main article section nav aside header footer hgroup div center menu form fieldset "
    "details dialog table thead tbody tfoot tr td th hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "template svg canvas select datalist object audio video".split()
)
_CLOSED_BY_OPENING = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")


class Block(NamedTuple):
    """A leaf block and its position in the DOM tree."""

    text: str
    path: int  # Bitmask of the known tokens on the path from the root
    near: int  # Like `path`, but starting at the nearest container that is not a plain div
    link_share: float
    container: int  # ID of the nearest enclosing container
    parent: int  # Like `container`, but text directly inside a container gets the next one up
    closed: int  # Number of block-level elements closed since the previous block
    opened: int


class _Element(NamedTuple):
    tag: str
    path: int
    near: int
    in_link: bool
    hidden: bool
    block: int  # Stack index of the nearest block-level element, which may be this one
    depth: int
    container: int
    parent: int


def path_tokens(html: str) -> set[str]:
    """Return a page's possible DOM path tokens: tags and words from attributes such as `class`."""
    tokens = set()
    for _, closing, tag, attributes in _MARKUP.findall(html):
        if tag and not closing:
            tag = tag.lower()
            tokens.update([f"<{tag}>", *_name_words(_parse_attributes(attributes))])
            if tag in _BLOCK_TAGS:
                tokens.add(f"leaf <{tag}>")
    return tokens


def leaf_blocks(html: str, token_bits: Mapping[str, int]) -> list[Block]:
    """Return leaf blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser(token_bits)
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self, token_bits: Mapping[str, int]):
        self.blocks: list[Block] = []
        self._bits = token_bits
        self._stack = [_Element("", 0, 0, False, False, 0, 0, 0, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._path, self._link_chars = -1, 0
        self._last_depth = self._least_depth = 0

    def add_text(self, raw: str) -> None:
        element = self._stack[-1]
        if element.hidden:
            return
        text = (
            unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
        )
        self._pieces.append(text)
        if text and not text.isspace():
            self._path &= element.path
            self._link_chars += len(text) * element.in_link

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while self._stack[self._stack[-1].block].tag in _CLOSED_BY_OPENING.get(
                tag, ("p",)
            ):
                self._pop_to(self._stack[-1].block)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS or (tag in _INVISIBLE_TAGS and attributes.endswith("/")):
            return
        _, path, near, in_link, hidden, block, depth, container, parent = self._stack[
            -1
        ]
        mask = self._bits.get(f"<{tag}>", 0)
        # Skip page-level classes such as "has-sidebar", which don't describe individual blocks.
        if attributes and tag not in ("html", "body"):
            attrs = _parse_attributes(attributes)
            for word in _name_words(attrs):
                mask |= self._bits.get(word, 0)
            hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style", ""))
            )
        if is_block:
            block = len(self._stack)
            depth = depth + 1
            parent = container
            if tag not in _TEXT_TAGS:
                container = element_id
                near = near if mask == self._bits.get("<div>") else 0
        in_link = in_link or tag == "a"
        hidden = hidden or tag in _INVISIBLE_TAGS
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _Element(
                tag,
                path | mask,
                near | mask,
                in_link,
                hidden,
                block,
                depth,
                container,
                parent,
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
        if indices := self._places.get(tag):
            # A misnested inline end tag doesn't close the blocks opened inside that element.
            if (
                indices[-1] >= self._stack[-1].block
                or tag in _BLOCK_TAGS
                or tag in _INVISIBLE_TAGS
            ):
                self._pop_to(indices[-1])

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[self._stack[-1].block]
            self.blocks.append(
                Block(
                    text,
                    self._path | self._bits.get(f"leaf <{element.tag}>", 0),
                    element.near,
                    min(1.0, self._link_chars / len(text)),
                    element.container,
                    element.parent,
                    self._last_depth - self._least_depth,
                    element.depth - self._least_depth,
                )
            )
            self._last_depth = self._least_depth = element.depth
        self._pieces, self._path, self._link_chars = [], -1, 0

    def _pop_to(self, size: int) -> None:
        while len(self._stack) > size:
            self._places[self._stack.pop().tag].pop()
        self._least_depth = min(self._least_depth, self._stack[-1].depth)


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}


def _name_words(attrs: Mapping[str, str]) -> Iterator[str]:
    for name in _NAMING_ATTRIBUTES:
        if name in attrs:
            yield from map(str.lower, _NAME_WORD.findall(attrs[name]))
