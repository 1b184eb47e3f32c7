"""Parse HTML into a tree of block elements and inline boilerplate candidates, with visible text as leaf nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import pairwise

from riskloom.llm.page_names import is_inline_boilerplate_candidate

# HTML tag categories: block elements (start a new line), void elements, non-content elements and form controls.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())

# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class PageTree(HTMLParser):
    """A page's nodes in document order, stored as parallel lists. Node 0 is the root; text nodes have an empty tag.

    ``names`` holds each element's class and role. ``link_chars`` and ``controls`` exclude descendants. Each line is
    one text node, unless an inline boilerplate candidate splits it into several with the same value in ``lines``.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents = [-1]
        self.depths = [0]
        self.tags = ["html"]
        self.names = [""]
        self.ids = [""]
        self.texts = [""]
        self.link_chars = [0]
        self.controls = [0]
        self.lines = [0]
        self._gaps = [0]
        self._open = [0]
        self._open_blocks = ["html"]
        self._open_tags = Counter()
        self._nested = Counter()
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        self._line = 0
        self._gap = 0
        self._silent_tag = None
        self._silent_inner = Counter()
        # HTMLParser raises on unknown marked sections and on character references with thousands of digits.
        self.feed(
            _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).replace(
                "<![", "<!-["
            )
        )
        self.close()
        self._end_line()

    def text_of(self, nodes: Iterable[int]) -> str:
        """Concatenate the given text nodes in order, restoring the line breaks and spaces between them."""
        parts = []
        for prev_node, node in pairwise([0, *nodes]):
            needs_space = self._gaps[node] > self._gaps[prev_node]
            parts += [
                "\n" if self.lines[node] > self.lines[prev_node] else " " * needs_space,
                self.texts[node],
            ]
        return "".join(parts[1:])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent_tag:
            self._silent_inner[tag] += 1
            return
        if tag in CONTROL_TAGS:
            self.controls[self._open[-1]] += 1
        if tag in NON_CONTENT_TAGS:
            self._silent_tag, self._silent_inner = tag, Counter()
        elif tag in BLOCK_TAGS:
            self._end_line()
            if tag not in VOID_TAGS:
                while self._open_blocks[-1] == "p" or self._open_blocks[
                    -1
                ] in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close_innermost()
                self._open_element(tag, *_get_names_and_id(tag, attrs))
                self._open_blocks.append(tag)
        elif tag not in VOID_TAGS:
            self._start_inline(tag, attrs)

    def _start_inline(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names_and_id = _get_names_and_id(tag, attrs)
        if any(names_and_id) and is_inline_boilerplate_candidate(
            tag, " ".join(names_and_id)
        ):
            self._end_text()
            self._open_element(tag, *names_and_id)
        elif tag == self.tags[self._open[-1]]:
            self._nested[self._open[-1]] += 1
        if tag == "a":
            self._link_depth = (
                len(self._open) if any(name == "href" for name, _ in attrs) else 0
            )

    def handle_endtag(self, tag: str) -> None:
        if self._silent_tag:
            if self._silent_inner[tag]:
                self._silent_inner[tag] -= 1
                return
            if tag != self._silent_tag and not self._open_tags[tag]:
                return
            self._silent_tag = None
        if tag in BLOCK_TAGS:
            self._end_line()
            if self._open_tags[tag]:
                while self._close_innermost() != tag:
                    pass
        elif tag == self.tags[self._open[-1]]:
            self._nested[self._open[-1]] -= 1
            if self._nested[self._open[-1]] < 0:
                self._end_text()
                self._close_innermost()
        if tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._silent_tag:
            self._pieces.append(data)
            if self._link_depth:
                self._linked += len(data)

    def _end_line(self) -> None:
        self._end_text()
        self._line += 1

    def _end_text(self) -> None:
        if raw_text := "".join(self._pieces):
            self._gap += raw_text[0].isspace()
            if text := " ".join(raw_text.split()):
                self._add_node("", "", "", text, min(self._linked, len(text)))
            self._gap += raw_text[-1].isspace()
            self._pieces, self._linked = [], 0

    def _open_element(self, tag: str, names: str, element_id: str) -> None:
        self._open.append(self._add_node(tag, names, element_id))
        self._open_tags[tag] += 1

    def _add_node(
        self, tag: str, names: str, element_id: str, text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(self._open[-1])
        self.depths.append(len(self._open))
        self.tags.append(tag)
        self.names.append(names)
        self.ids.append(element_id)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.controls.append(0)
        self.lines.append(self._line)
        self._gaps.append(self._gap)
        return len(self.tags) - 1

    def _close_innermost(self) -> str:
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        if tag in BLOCK_TAGS:
            self._open_blocks.pop()
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag


def _get_names_and_id(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, str]:
    """Return an element's space-separated names and its id. A custom element's tag counts as one of its names."""
    if not attrs:
        return tag * ("-" in tag), ""
    values = {name: value or "" for name, value in attrs}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = [
        *map(values.get, ("class", "role", "itemprop")),
        "hidden" * is_hidden,
        tag * ("-" in tag),
    ]
    return " ".join(filter(None, names)), values.get("id", "")
