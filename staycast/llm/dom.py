"""Parse HTML pages into trees with block elements as internal nodes and the text runs between them as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum, IntFlag
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import numpy as np

from staycast.llm import arrays

Role = IntEnum(
    "Role",
    "TEXT PAGE BOX TITLE HEADING PARAGRAPH QUOTE LIST ITEM CAPTION INSET",
    start=0,
)


class Hint(IntFlag):
    """Content hints inferred from an element's tag and attribute tokens. ``FURNITURE`` marks boilerplate."""

    FURNITURE = 1
    HEADER = 2
    ARTICLE = 4
    CONTENT = 8
    INTRUSION = 16
    """The element is not prose, even in the middle of a sentence: an advert, a control or hidden content."""
    AMBIGUOUS = 32
    """The element's id contains a boilerplate keyword, but may just be a heading slug."""


_TAGS_BY_ROLE = {
    Role.BOX: (
        "address article aside center details dialog div fieldset figure footer form header hgroup main menu nav"
        " section"
    ),
    Role.TITLE: "h1",
    Role.HEADING: "h2 h3 h4 h5 h6 legend summary",
    Role.PARAGRAPH: "p",
    Role.QUOTE: "blockquote pre",
    Role.LIST: "dl ol table tr ul",
    Role.ITEM: "dd dt li td th",
    Role.CAPTION: "caption figcaption",
}
_ROLES = {
    tag: int(role) for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_NON_CONTENT_TAGS = frozenset(
    "audio canvas foreignobject iframe noscript object script select style svg template textarea title video".split()
)
# Start tags that implicitly close a non-content element whose end tag is missing.
_BREAKOUT_TAGS = {
    **dict.fromkeys(("svg", "select"), frozenset(_ROLES)),
    **dict.fromkeys(
        ("audio", "canvas", "object", "video"),
        frozenset(("article", "main", "section", "h1", "h2")),
    ),
}
_CONTROL_TAGS = frozenset(("a", "button", "label"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Keyword patterns for each hint, matched against tokens in tag names, classes, ids and ARIA roles.
_HINT_PATTERNS = {
    Hint.FURNITURE: (
        r"ads?|ad(vert|sense|slot|box|unit)\w*|alert\w*|aside|banner|breadcrumbs?|comments?(list)?|complementary"
        r"|consent|contentinfo|cookie\w*|copyright|dialog|disclaimer|discussion|foot|\w*footer|form|gdpr|hidden"
        r"|legal|login|\w*menu\w*|modal|\w*nav|navbar|navigation|newsletter|notice|notification|overlay|pager"
        r"|pagination|paywall|popup|promo\w*|rail|recommend\w*|related|repl(y|ies)|respon(d|ses)|search"
        r"|shar(e|ing)|side|sidebar|signup|skip|social|sponsor\w*|subscri\w+|tags|toolbar|topbar|trending|widgets?"
    ),
    Hint.HEADER: r"byline|head|header|masthead|meta",
    Hint.ARTICLE: r"article|entry|post|story",
    Hint.CONTENT: r"body|content|main|prose|text",
    Hint.INTRUSION: r"ads?|ad(vert|sense|slot|box|unit)\w*|button|hidden|newsletter|promo\w*|sponsor\w*|subscri\w+",
}
# Position and container keywords. An id made up only of these and hint keywords identifies a layout element.
_LAYOUT_WORDS = (
    r"area|bar|block|bottom|box|col(umn)?|container|global|inner|left|links|list|mobile|outer|page|panel|primary"
    r"|right|secondary|section|site|slot|thread|top|user|wrap(per)?"
)
_HINT_ATTRIBUTES = frozenset(("class", "role", "itemprop", "aria-label"))
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(frozen=True)
class Forest:
    """The nodes of several pages in document order. The subtree of node ``i`` is the range ``[i, ends[i])``.

    A root is its own parent. ``texts`` is empty for elements; ``control_chars`` counts characters in links, buttons
    and inline boilerplate; ``tags`` counts an element's own tag or a text node's inline tags.

    Inline boilerplate, buttons and labels are extracted from the surrounding text and appended as ``INSET`` nodes,
    so they can be classified separately. ``splices`` maps each such text node to its (owner node, fragment) pairs
    in their original order.
    """

    parents: np.ndarray
    depths: np.ndarray
    roles: np.ndarray
    hints: np.ndarray
    control_chars: np.ndarray
    tags: np.ndarray
    ends: np.ndarray
    texts: list[str]
    splices: dict[int, list[tuple[int, str]]]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse pages leniently: unmatched end tags are ignored, and unclosed elements close with their parent."""
        parser = _BlockParser()
        for html in pages:
            parser.read_page(html)
        columns = np.array(parser.nodes, np.int64).reshape(-1, 6).T
        return cls(
            *columns, np.array(parser.ends, np.int64), parser.texts, parser.splices
        )

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def page_offsets(self) -> np.ndarray:
        return np.append(np.flatnonzero(self.depths == 0), len(self))

    def blocks(self, keep_mask: np.ndarray) -> dict[int, str]:
        """Return the selected texts by node index, with selected insets restored to their original positions."""
        blocks = {
            node: self.texts[node]
            for node in np.flatnonzero(keep_mask & (self.roles == Role.TEXT)).tolist()
        }
        for text_node in self.splices.keys() & blocks.keys():
            for inset in {node for node, _ in self.splices[text_node]} - {text_node}:
                blocks.pop(inset, None)
            blocks[text_node] = normalize_whitespace(
                fragment if keep_mask[node] else ""
                for node, fragment in self.splices[text_node]
            )
        return blocks

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor-or-self, or its root if there is none."""
        ancestors = np.where(flags, np.arange(len(self)), self.parents)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors


def normalize_whitespace(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())


@dataclass
class _InlineSpan:
    """An inline element covering the text fragments in ``[start, end)``. ``end`` is None until it is closed."""

    tag: str
    hints: int
    start: int
    end: int | None = None
    depth: int = 1


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes: list[tuple[int, int, int, int, int, int]] = []
        self.ends: list[int] = []
        self.texts: list[str] = []
        self.splices: dict[int, list[tuple[int, str]]] = {}

    def reset(self) -> None:
        super().reset()
        self._open: list[tuple[str, int]] = []
        self._open_counts: Counter[str] = Counter()
        self._unseen: list[str] = []
        self._control: str | None = None
        self._pieces: list[str] = []
        self._insets: list[_InlineSpan] = []
        self._control_chars = self._inline_tags = 0

    def read_page(self, html: str) -> None:
        self.reset()
        self._open_block("", Role.PAGE, 0)
        # Oversized character references can exceed Python's integer parsing limit, and are invalid anyway.
        self.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        self._end_text()
        while self._open:
            self._close_block()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![`` up to the next ``>`` as a comment, as browsers do. The base class raises on most such input."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self._unseen and tag in _BREAKOUT_TAGS.get(self._unseen[-1], ()):
            self._unseen.pop()
        if tag in _NON_CONTENT_TAGS or self._unseen and tag in _ROLES:
            self._unseen.append(tag)
        elif self._unseen or tag in ("html", "head", "body"):
            pass
        elif tag in _ROLES or "-" in tag and not self._is_within_text():
            self._end_text()
            while (
                innermost_tag := self._open[-1][0]
            ) == "p" or innermost_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_block()
            self._open_block(
                tag, _ROLES.get(tag, Role.BOX), _get_element_hints(tag, attrs)
            )
        elif tag == "hr":
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
        else:
            self._inline_tags += 1
            if tag not in _VOID_TAGS:
                self._open_inline(tag, _get_element_hints(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
            return
        if self._unseen and not self._open_counts[tag] and tag != self._control:
            return
        self._unseen.clear()
        if (inset := self._open_inset()) and tag == inset.tag:
            inset.depth -= 1
            inset.end = None if inset.depth else len(self._pieces)
        if tag == self._control:
            self._control = None
        elif self._open_counts[tag]:
            self._end_text()
            self._control = None
            while self._close_block() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._control:
                self._control_chars += len(data)

    def _is_within_text(self) -> bool:
        """Return whether a custom element at the current position is inline rather than block-level."""
        is_container = _ROLES.get(self._open[-1][0], Role.BOX) in (Role.BOX, Role.LIST)
        return not is_container or bool(
            self._pieces and "".join(self._pieces[-2:]).strip()
        )

    def _open_inset(self) -> _InlineSpan | None:
        return (
            self._insets[-1] if self._insets and self._insets[-1].end is None else None
        )

    def _open_inline(self, tag: str, hints: int) -> None:
        if tag in ("button", "label"):
            hints |= (Hint.FURNITURE | Hint.INTRUSION).value
        is_boilerplate = hints & Hint.FURNITURE.value
        if not self._control and (tag in _CONTROL_TAGS or is_boilerplate):
            self._control = tag
        if inset := self._open_inset():
            inset.depth += tag == inset.tag
        elif is_boilerplate:
            self._insets.append(_InlineSpan(tag, hints, len(self._pieces)))

    def _add(
        self, role: int, hints: int, control_chars: int, tag_count: int, text: str
    ) -> None:
        parent = self._open[-1][1] if self._open else len(self.nodes)
        self.nodes.append(
            (parent, len(self._open), role, hints, control_chars, tag_count)
        )
        self.ends.append(len(self.nodes))
        self.texts.append(text)

    def _open_block(self, tag: str, role: int, hints: int) -> None:
        self._add(role, hints, 0, 1, "")
        self._open.append((tag, len(self.nodes) - 1))
        self._open_counts[tag] += 1

    def _close_block(self) -> str:
        tag, node = self._open.pop()
        self._open_counts[tag] -= 1
        self.ends[node] = len(self.nodes)
        return tag

    def _end_text(self) -> None:
        if self._insets:
            self._add_with_insets()
        elif self._pieces and (text := normalize_whitespace(self._pieces)):
            self._add(
                Role.TEXT,
                0,
                min(self._control_chars, len(text)),
                self._inline_tags,
                text,
            )
        if self._pieces:
            self._pieces, self._control_chars, self._inline_tags = [], 0, 0

    def _add_with_insets(self) -> None:
        fragments, text_node, insets, self._insets = (
            self._pieces,
            len(self.nodes),
            self._insets,
            [],
        )
        owners = [text_node] * len(fragments)
        inset_ranges = [
            range(len(fragments))[inset.start : inset.end] for inset in insets
        ]
        inset_indices = {i for inset_range in inset_ranges for i in inset_range}
        if surrounding_text := normalize_whitespace(
            fragment for i, fragment in enumerate(fragments) if i not in inset_indices
        ):
            control_chars = max(
                self._control_chars - sum(len(fragments[i]) for i in inset_indices), 0
            )
            self._add(
                Role.TEXT,
                0,
                min(control_chars, len(surrounding_text)),
                self._inline_tags,
                surrounding_text,
            )
        for inset, inset_range in zip(insets, inset_ranges):
            if text := normalize_whitespace(fragments[inset.start : inset.end]):
                self._open_block(inset.tag, Role.INSET, inset.hints)
                owners[inset.start : inset.end] = [len(self.nodes)] * len(inset_range)
                self._add(Role.TEXT, 0, len(text), 0, text)
                self._close_block()
        if surrounding_text:
            self.splices[text_node] = list(zip(owners, fragments))


def _get_element_hints(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    hints = _get_name_hints(tag)
    for name, value in attributes:
        if name in _HINT_ATTRIBUTES:
            hints |= _get_name_hints(value or "")
        elif name == "id":
            hints |= _get_id_hints(
                value or "", _ROLES.get(tag) in (Role.TITLE, Role.HEADING)
            )
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hints |= (Hint.FURNITURE | Hint.INTRUSION).value
    return hints


@lru_cache(maxsize=4096)
def _get_id_hints(name: str, of_heading: bool) -> int:
    """Return hints for an id. Ids are often heading slugs, so only layout ids are treated like class names."""
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    hints = _get_name_hints(name)
    if not of_heading and all(
        _get_name_hints(word) or re.fullmatch(_LAYOUT_WORDS, word) for word in words
    ):
        return hints
    return Hint.AMBIGUOUS.value if hints & Hint.FURNITURE else 0


@lru_cache(maxsize=4096)
def _get_name_hints(name: str) -> int:
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    return sum(
        hint
        for hint, pattern in _HINT_PATTERNS.items()
        if any(re.fullmatch(pattern, word) for word in words)
    )
