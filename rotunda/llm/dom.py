"""Parse web pages into flattened trees of block elements, with visible text blocks as leaves.

The parser is as lenient as a browser and runs in a single pass without recursion, so it handles
malformed, very long and deeply nested pages.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np

# HTML block elements, grouped by node kind. All other elements are treated as inline.
NODE_KINDS = {
    "page": "",
    "text": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr",
    "cell": "td th",
    "inset": "blockquote pre figure figcaption details summary",
    "box": "div section center hr",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset legend",
}

# Common keywords in class, id and role attributes, grouped by the page section they indicate.
HINT_KEYWORDS = {
    "article": "article content post entry story body text prose blog",
    "main": "main primary",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination toc share social tags",
    "header": "header masthead topbar banner branding logo",
    "footer": "footer foot copyright legal colophon contentinfo imprint",
    "sidebar": "sidebar side aside widget rail complementary related recommended popular trending",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog disclaimer",
    "form": "form search login signup subscribe newsletter",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "comments": "comment comments reply replies respond responses discussion feedback",
}
BOILERPLATE_HINTS = tuple(HINT_KEYWORDS)[2:]

# Raw text elements (not parsed as markup), elements that render no body text, and void elements.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_HIDDEN_TAGS = frozenset(
    "template svg select datalist button object canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("input button select textarea label".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

_PAGE, _TEXT = 0, 1
_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAMED_ANCHOR_PATTERN = re.compile(r"\s+(?:name|id)\s*=[^=]*", re.I)
_HINT_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(frozen=True)
class Nodes:
    """The nodes of a batch of pages in document order, so a subtree is the slice ``node:end[node]``.

    ``hints`` is a bitmask with one bit per entry of ``HINT_KEYWORDS``. Counts are per node rather
    than per subtree, and a page's root is its own parent. Only leaves have ``text``.
    """

    text: list[str]
    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    inline_tags: np.ndarray
    controls: np.ndarray

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])


def parse_pages(pages: list[str | None]) -> Nodes:
    """Parse one or more pages, omitting elements with no visible text."""
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html or "")
    node_fields = np.array([list(vars(node).values()) for node in builder.nodes])
    return Nodes(builder.texts, *node_fields.T.copy())


@dataclass
class _Node:
    parent: int
    end: int
    kind: int
    hints: int = 0
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0


class _OpenElement(NamedTuple):
    """An open element, its nearest block (itself or an ancestor), and the state its text inherits."""

    tag: str
    block: int
    block_tag: str
    hints: int = 0
    is_unshown: bool = False


class _TreeBuilder:
    def __init__(self):
        self.nodes: list[_Node] = []
        self.texts: list[str] = []

    def add_page(self, html: str) -> None:
        self._open: list[_OpenElement] = []
        self._open_by_tag: dict[str, list[_OpenElement]] = defaultdict(list)
        self._push(_OpenElement("", self._add(len(self.nodes), _PAGE), ""))
        self._in_link, pos = False, 0
        self._start_text()
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            (closing_slash, tag, attributes), pos = markup.groups(""), markup.end()
            tag = tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._text(html[pos:])
        self._end_text()
        while self._open:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_text()
            tags_to_close = (
                ()
                if self._open_by_tag["button"]
                else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._open[-1].block_tag in tags_to_close:
                self._close(self._open[-1].block_tag)
        else:
            self._inline_tags += 1
        if tag == "a":
            self._close("a")
            self._in_link = not _NAMED_ANCHOR_PATTERN.fullmatch(attributes)
        parent = self._open[-1]
        self.nodes[parent.block].controls += tag in _CONTROL_TAGS
        if tag in _VOID_TAGS or tag in _HIDDEN_TAGS and attributes.endswith("/"):
            self._pieces.append(" " if tag == "br" else "")
            return
        hints, has_hidden_attribute = (
            _parse_attributes(attributes) if attributes else (0, False)
        )
        is_hidden = parent.is_unshown or has_hidden_attribute or tag in _HIDDEN_TAGS
        if tag in _KIND_BY_TAG:
            block = self._add(parent.block, _KIND_BY_TAG[tag], hints)
            self._push(_OpenElement(tag, block, tag, 0, is_hidden))
        else:
            self._push(
                parent._replace(
                    tag=tag, hints=hints | parent.hints, is_unshown=is_hidden
                )
            )

    def _close(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_text()
        self._in_link &= tag != "a"
        if not self._open_by_tag[tag]:
            return
        # The end tag of an ordinary inline element never closes a block.
        is_in_current_block = self._open_by_tag[tag][-1].block == self._open[-1].block
        if is_in_current_block or tag in _KIND_BY_TAG or tag in _HIDDEN_TAGS:
            while self._pop() != tag:
                pass

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_by_tag[element.tag].append(element)

    def _pop(self) -> str:
        tag, block = self._open[-1][:2]
        if tag in _KIND_BY_TAG:
            self._end_text()
        self._open.pop()
        self._open_by_tag[tag].pop()
        self._in_link &= tag != "a"
        self.nodes[block].end = len(self.nodes)
        if tag in _KIND_BY_TAG and block == len(self.nodes) - 1:
            self.texts.pop()
            empty_node = self.nodes.pop()
            self.nodes[empty_node.parent].controls += empty_node.controls
        return tag

    def _start_text(self) -> None:
        # A text block inherits a hint from inline elements only if the hint covers the whole block.
        self._pieces, self._hints, self._link_chars, self._inline_tags = [], -1, 0, 0

    def _text(self, text: str) -> None:
        if not self._open[-1].is_unshown:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            if not text.isspace():
                self._link_chars += len(text) * self._in_link
                self._hints &= self._open[-1].hints

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            counts = min(self._link_chars, len(text)), self._inline_tags
            self._add(self._open[-1].block, _TEXT, self._hints, *counts, text=text)
        self._start_text()

    def _add(self, parent: int, kind: int, *fields: int, text: str = "") -> int:
        self.nodes.append(_Node(parent, len(self.nodes) + 1, kind, *fields))
        self.texts.append(text)
        return len(self.nodes) - 1


def _decode_entities(text: str) -> str:
    """Decode character references, first truncating numbers too long for Python to parse."""
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    hints, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            for part in _NAME_PART_PATTERN.findall(value):
                hints |= _HINT_BIT_BY_WORD.get(part.lower(), 0)
        is_hidden |= (
            name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return hints, is_hidden
