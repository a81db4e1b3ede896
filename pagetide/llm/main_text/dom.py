"""Parses possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"
# HTML comments that mark the start and end of main text in training pages.
MAIN_STARTS = "<!--main-text-->"
MAIN_ENDS = "<!--/main-text-->"

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I)
    for tag in "iframe noframes noscript script style textarea title".split()
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that implicitly close an element whose end tag was omitted.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
    **dict.fromkeys(_HEADINGS, _HEADINGS | {"p"}),
}

# Every alternative succeeds once its prefix matches, so malformed markup cannot cause backtracking.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{40,};?")


@dataclass
class Dom:
    """DOM nodes in document order, with the root at index 0.

    `ends` holds the exclusive end index of each node's subtree.
    """

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    attributes: list[dict[str, str]] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    annotated: list[int] = field(default_factory=list)

    def add(
        self,
        parent: int,
        tag: str,
        attributes: dict,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_chars.append(min(link_chars, len(text)))
        return len(self.parents) - 1


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(source)}


def _is_hidden(source: str) -> bool:
    lowered = source.lower()
    if "hidden" not in lowered and "none" not in lowered:
        return False
    attributes = _parse_attributes(source)
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _TreeBuilder:
    """Builds a `Dom` using a stack of open elements. Hidden and non-text subtrees get no nodes."""

    def __init__(self) -> None:
        self.dom = Dom()
        self._open: list[tuple[str, int | None]] = [
            ("body", self.dom.add(0, "body", {}))
        ]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_chars = 0
        self._link_level = 0
        self.is_annotating = self._is_annotated = False

    def text(self, source: str) -> None:
        if self._open[-1][1] is not None:
            if "&" in source:
                source = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", source))
            self._runs.append(source)
            self._is_annotated |= self.is_annotating
            if self._link_level:
                self._link_chars += len(source.strip())

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                parent = next(
                    node for _, node in reversed(self._open) if node is not None
                )
                block = self.dom.add(parent, TEXT, {}, text, self._link_chars)
                if self._is_annotated:
                    self.dom.annotated.append(block)
            self._runs, self._link_chars, self._is_annotated = [], 0, False

    def _close(self) -> str:
        tag, node = self._open[-1]
        if node is not None:
            self._end_block()
            self.dom.ends[node] = len(self.dom.tags)
        if self._link_level == len(self._open):
            self._link_level = 0
        self._open_tags[tag] -= 1
        return self._open.pop()[0]

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag == "br":
                self.text(" ")
            elif tag == "hr":
                self._end_block()
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._close()
        parent, node = self._open[-1][1], None
        if (
            parent is None
            or tag in _NON_TEXT_TAGS
            or attributes
            and _is_hidden(attributes)
        ):
            if attributes.endswith("/"):
                return
        elif tag in BLOCK_TAGS:
            self._end_block()
            node = self.dom.add(
                parent, tag, _parse_attributes(attributes) if attributes else {}
            )
        else:
            if tag == "a" and "href" in attributes.lower():
                self._link_level = len(self._open)
            return
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_level = 0
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass

    def finish(self) -> Dom:
        while self._open:
            self._close()
        return self.dom


def parse_html(page: str) -> Dom:
    """Parse a page into a `Dom` in linear time, without recursion.

    Scripts, styles, controls and hidden elements are skipped. Within each text block, character
    references are decoded, and whitespace and line breaks are collapsed to single spaces.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            builder.text(page[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            if markup[0] in (MAIN_STARTS, MAIN_ENDS):
                builder.is_annotating = markup[0] == MAIN_STARTS
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_ENDS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(page, pos).end()
    builder.text(page[pos:])
    return builder.finish()
