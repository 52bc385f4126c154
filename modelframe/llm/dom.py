"""A lenient HTML parser that builds a tree of blocks with text runs as its leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"

# HTML elements, grouped by layout and parsing rules.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTROL_TAGS = frozenset("button label select svg audio video canvas object".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = (
    "script style title textarea noscript template iframe noframes".split()
)
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _UNRENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Page:
    """Nodes in document order, stored as parallel lists. Node 0 is the root.

    ``names`` holds the tokens of each element's class, id and role. ``leaves`` holds
    ``(node, block id, text)`` tuples; inline elements can split a block into several leaves.
    """

    tags: list[str] = field(default_factory=lambda: ["#root"])
    names: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    leaves: list[tuple[int, int, str]] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(self, tag: str, names: tuple[str, ...], parent: int) -> int:
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        return len(self.tags) - 1

    def text_of(self, leaf_mask: Iterable[bool]) -> str:
        """Join selected leaves in order, collapsing whitespace and block boundaries to a space."""
        parts, current_block = [], None
        for (_, block, text), is_selected in zip(self.leaves, leaf_mask, strict=True):
            if is_selected:
                parts.append(text if block == current_block else f" {text}")
                current_block = block
        return " ".join("".join(parts).split())


def parse(html: str) -> Page:
    """Parse HTML in one pass, tolerating malformed input such as missing or unmatched end tags."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in _END_TAG_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(html, position).end()
    builder.text(html[position:])
    builder.end_leaf()
    return builder.page


class _PageBuilder:
    """Tracks the stack of open elements. Plain inline elements are flattened into their block."""

    def __init__(self):
        self.page = Page()
        self._open = [("#root", 0)]
        self._places = defaultdict(list)
        self._open_blocks = [0]
        self._pending = []
        self._link_chars = 0
        self._block = 0

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._pending.append(text)
        if self._places["a"]:
            self._link_chars += len(text.strip())

    def end_leaf(self) -> None:
        text = "".join(self._pending)
        if text and not text.isspace():
            self.page.leaves.append(
                (self.page.add(TEXT, (), self._open[-1][1]), self._block, text)
            )
            self.page.link_chars.append(self._link_chars)
        self._pending, self._link_chars = [" "] if text[-1:].isspace() else [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[self._open_blocks[-1]][0] in (
                "p",
                *_CLOSED_BY.get(tag, ()),
            ):
                self._close_from(self._open_blocks[-1])
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "a":
            self.close("a")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head")
            or tag in _CONTROL_TAGS
            and attributes[-1:] == "/"
        ):
            return
        names = _get_element_names(attributes) if attributes else ()
        node = self._open[-1][1]
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(len(self._open))
            node = self.page.add(tag, names, node)
        elif names or tag in _CONTROL_TAGS:
            self.end_leaf()
            node = self.page.add(
                tag if tag in _CONTROL_TAGS else "#inline", names, node
            )
        self._places[tag].append(len(self._open))
        self._open.append((tag, node))

    def close(self, tag: str) -> None:
        stack_indices = self._places[tag]
        if tag in _BLOCK_TAGS:
            self._end_block()
        if stack_indices and (
            tag in _BLOCK_TAGS
            or tag in _CONTROL_TAGS
            or stack_indices[-1] > self._open_blocks[-1]
        ):
            self._close_from(stack_indices[-1])

    def _end_block(self) -> None:
        if self._pending:
            self.end_leaf()
        self._block += 1

    def _close_from(self, stack_idx: int) -> None:
        if self._pending and self._open[stack_idx - 1][1] != self._open[-1][1]:
            self.end_leaf()
        while len(self._open) > stack_idx:
            self._places[self._open.pop()[0]].pop()
        while self._open_blocks[-1] >= stack_idx:
            self._open_blocks.pop()


def _get_element_names(attributes: str) -> tuple[str, ...]:
    return (
        _parse_element_names_cached if len(attributes) < 200 else _parse_element_names
    )(attributes)


def _parse_element_names(attributes: str) -> tuple[str, ...]:
    """Return the class, id, role and itemprop tokens, plus ``#hidden`` for a hidden element."""
    tokens = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            tokens += map(str.lower, _NAME_WORD.findall(value))
        elif (
            name == "hidden"
            or (name == "aria-hidden" and "true" in value)
            or (name == "style" and _INVISIBLE.search(value))
        ):
            tokens.append("#hidden")
    return tuple(dict.fromkeys(tokens))


_parse_element_names_cached = lru_cache(maxsize=1 << 14)(_parse_element_names)
