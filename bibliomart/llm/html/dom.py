"""Parse possibly malformed HTML into a tree of block elements whose leaves are runs of visible text."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import batched
from typing import NamedTuple

import numpy as np


class Role(IntEnum):
    (
        TEXT,
        PAGE,
        CONTAINER,
        ARTICLE,
        MAIN,
        FURNITURE,
        FORM,
        PARAGRAPH,
        TITLE,
        HEADING,
        LIST,
        TABLE,
        QUOTE,
    ) = range(13)


# Block-level elements by role. Custom elements (names with a hyphen) are also treated as blocks.
BLOCK_TAGS = {
    Role.CONTAINER: "body div section center details summary figure figcaption address hgroup hr",
    Role.ARTICLE: "article",
    Role.MAIN: "main",
    Role.FURNITURE: "nav aside header footer menu dialog",
    Role.FORM: "form fieldset legend",
    Role.PARAGRAPH: "p",
    Role.TITLE: "h1",
    Role.HEADING: "h2 h3 h4 h5 h6",
    Role.LIST: "ul ol li dl dt dd",
    Role.TABLE: "table caption thead tbody tfoot tr td th",
    Role.QUOTE: "blockquote pre",
}

# Tokens in an element's id, class or role that indicate main text or boilerplate.
CONTENT_TOKENS = "article content entry main post story text body prose"
BOILERPLATE_TOKENS = (
    "ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination skip header masthead topbar footer contentinfo copyright sidebar side aside"
    " complementary widget related recommended share social tags byline meta cookie cookies consent notice alert"
    " popup modal newsletter subscribe signup login search comment comments reply replies respond discussion"
)

_TAG_ROLES = {tag: role for role, tags in BLOCK_TAGS.items() for tag in tags.split()}
_CONTENT = frozenset(CONTENT_TOKENS.split())
_FURNITURE = frozenset(BOILERPLATE_TOKENS.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("input button select label".split())
_NON_TEXT_TAGS = frozenset(
    "template svg select button object canvas audio video datalist".split()
)
_ROOT_TAGS = ("html", "body")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("p", *_HEADING_TAGS), (_HEADING_TAGS, ())),
}

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_BARE_ANCHOR = re.compile(r"(\s+(name|id)\s*=\s*\S+)+\s*", re.IGNORECASE)
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python raises when parsing an integer with thousands of digits, and a valid code point has at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Forest:
    """The nodes of a batch of pages in document order. The subtree of node ``n`` is the range ``[n, end[n])``.

    Each page has a root, which is its own parent. ``text`` is empty for elements. ``hint`` is 1 if the attributes
    indicate main text and -1 if they indicate boilerplate. The counts exclude descendants.
    """

    text: list[str]
    end: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    role: np.ndarray
    hint: np.ndarray
    link_chars: np.ndarray
    furniture_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.role == Role.PAGE) - 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML pages into a ``Forest``.

    Scripts, styles, comments, controls and hidden elements produce no text. A line break ends a text run.
    """
    builder = _TreeBuilder()
    for page in pages:
        builder.add_page(page)
    return Forest(
        builder.texts,
        np.array(builder.ends, np.int64),
        *np.array(builder.nodes, np.int64).reshape(-1, 8).T,
    )


class _OpenElement(NamedTuple):
    """An open element, its containing block node and the flags inherited by its text."""

    tag: str
    node: int
    depth: int
    silent: bool = False
    linked: bool = False
    furniture: bool = False


class _TreeBuilder:
    def __init__(self):
        self.texts, self.ends, self.nodes = [], [], []
        self._stack: list[_OpenElement] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._start_run()

    def add_page(self, page: str) -> None:
        self._push(
            _OpenElement("", self._add_node("", len(self.nodes), 0, Role.PAGE), 0)
        )
        for _, slash, tag, attributes, text in batched(
            [None] * 4 + _MARKUP.split(page.lstrip("\ufeff")), 5
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not (parent := self._stack[-1]).silent:
                self._run.append(
                    unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self._link_chars += parent.linked and len(text.strip())
                self._furniture_chars += parent.furniture and len(text.strip())
        self._close_from(0)

    def _start_tag(self, tag: str, attributes: str) -> None:
        role = _TAG_ROLES.get(tag, Role.CONTAINER if "-" in tag else None)
        # Ignore html and body attributes: their classes are site-wide, and some sites hide them until a script runs.
        hint, is_hidden = (
            _read_attributes(attributes)
            if attributes and tag not in _ROOT_TAGS
            else (0, False)
        )
        if tag in _TAG_ROLES:
            self._end_implied_by(tag)
        parent = self._stack[-1]
        skip_text = parent.silent or is_hidden or tag in _NON_TEXT_TAGS
        if role is None or skip_text:
            self._tags, self._controls = self._tags + 1, self._controls + (
                tag in _CONTROL_TAGS
            )
            in_link = parent.linked or (
                tag == "a" and not _BARE_ANCHOR.fullmatch(attributes)
            )
            element = _OpenElement(
                tag,
                parent.node,
                parent.depth,
                skip_text,
                in_link,
                parent.furniture or hint < 0,
            )
            if tag == "br" and not skip_text:
                self._end_run()
        else:
            self._end_run()
            node = self._add_node("", parent.node, parent.depth + 1, role, hint, tags=1)
            element = _OpenElement(
                tag, node, parent.depth + 1, False, parent.linked, parent.furniture
            )
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._push(element)

    def _end_implied_by(self, tag: str) -> None:
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and (stack_idx := self._latest(tags_to_close)) > self._latest(
            scope_tags
        ):
            self._close_from(stack_idx)
        if self._places["p"]:
            self._close_from(self._places["p"][-1])

    def _end_tag(self, tag: str) -> None:
        """Close the matching element, if any. A formatting-only end tag does not close blocks opened inside it."""
        if tag not in _ROOT_TAGS and (
            stack_idx := self._latest(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        ):
            element = self._stack[stack_idx]
            if (
                element.node == self._stack[-1].node
                or element[1:] != self._stack[stack_idx - 1][1:]
            ):
                self._close_from(stack_idx)

    def _latest(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [0] + [indices[-1] for tag in tags if (indices := self._places[tag])]
        )

    def _push(self, element: _OpenElement) -> None:
        self._places[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _close_from(self, stack_idx: int) -> None:
        stack = self._stack
        while len(stack) > stack_idx:
            if len(stack) == 1 or stack[-1].node != stack[-2].node:
                self._end_run()
                self.ends[stack[-1].node] = len(self.nodes)
            self._places[stack.pop().tag].pop()

    def _end_run(self) -> None:
        if (text := " ".join("".join(self._run).split())) or self._controls:
            counts = (
                self._link_chars,
                self._furniture_chars,
                self._tags,
                self._controls,
            )
            self._add_node(
                text,
                self._stack[-1].node,
                self._stack[-1].depth + 1,
                Role.TEXT,
                0,
                *counts,
            )
        self._start_run()

    def _start_run(self) -> None:
        (
            self._run,
            self._link_chars,
            self._furniture_chars,
            self._tags,
            self._controls,
        ) = ([], 0, 0, 0, 0)

    def _add_node(
        self,
        text,
        parent,
        depth,
        role,
        hint=0,
        link_chars=0,
        boilerplate_chars=0,
        tags=0,
        controls=0,
    ) -> int:
        self.texts.append(text)
        self.nodes.append(
            (
                parent,
                depth,
                int(role),
                hint,
                link_chars,
                boilerplate_chars,
                tags,
                controls,
            )
        )
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1


def _read_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint (1 for main text, -1 for boilerplate, otherwise 0) and whether it is hidden."""
    tokens, is_hidden = set(), False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("id", "class", "role", "itemprop"):
            tokens.update(map(str.lower, _TOKEN.findall(value)))
        is_hidden = (
            is_hidden
            or name == "hidden"
            or (name == "style" and bool(_HIDDEN_STYLE.search(value)))
        )
    return -1 if tokens & _FURNITURE else int(bool(tokens & _CONTENT)), is_hidden
