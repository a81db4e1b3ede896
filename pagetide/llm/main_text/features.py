"""Computes features for each DOM node from its subtree, attributes, ancestors and siblings."""

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from pagetide.llm.main_text.dom import TEXT, Dom

# Tags and attribute keywords by the role they usually indicate. The model learns their reliability.
CUES = {
    "article": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "header": "banner brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "advert": "ad ads adsense advert advertisement advertising promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "comments": "comment comments discussion disqus feedback replies reply responses reviews",
    "form": "form login newsletter search share sharing signup social subscribe",
}
_CUE_BITS = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_KINDS = [
    TEXT,
    "h1",
    "article",
    "main",
    "p",
    "h2 h3 h4 h5 h6",
    "li dd dt",
    "td th",
    "blockquote pre figure",
    "div section",
    "nav aside footer",
]
_KIND_OF_TAG = {
    tag: kind for kind, tags in enumerate(_TAG_KINDS) for tag in tags.split()
}
_LONG_BLOCK_CHARS = 120


def _cue_bits(tag: str, attributes: dict[str, str]) -> int:
    bits = 0 if tag == "body" else _CUE_BITS.get(tag, 0)
    if attributes:
        names = " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
        for word in _NAME_WORD.findall(names):
            bits |= _CUE_BITS.get(word.lower(), 0)
    return bits


class _Forest:
    """The concatenated nodes of several pages, with aggregations over their trees."""

    def __init__(self, doms: Sequence[Dom]) -> None:
        sizes = np.array([len(dom.tags) for dom in doms])
        self.roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.numbers = np.arange(len(self.roots))
        self.parents = self.roots + np.concatenate([dom.parents for dom in doms])
        self.ends = self.roots + np.concatenate([dom.ends for dom in doms])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the nodes that start before each node on the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def beside(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its siblings."""
        non_root_values = np.where(self.numbers == self.roots, 0, values)
        return np.bincount(self.parents, non_root_values, len(non_root_values))[
            self.parents
        ]

    def closest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        nearest = np.where(mask, self.numbers, self.parents)
        while (nearest != nearest[nearest]).any():
            nearest = nearest[nearest]
        return nearest


class _NodeStats(_Forest):
    """Per-node statistics for building features. Prose is non-link text; sizes are subtree totals."""

    def __init__(self, doms: Sequence[Dom]) -> None:
        super().__init__(doms)
        tags, attributes, texts, link_chars = (
            list(chain.from_iterable(getattr(dom, name) for dom in doms))
            for name in ("tags", "attributes", "texts", "link_chars")
        )
        kinds = np.array([_KIND_OF_TAG.get(tag, -1) for tag in tags])
        self.is_a = {name: kinds == kind for kind, name in enumerate(_TAG_KINDS)}
        self.cues = np.fromiter(map(_cue_bits, tags, attributes), int)
        self.named_content, self.named_clutter = self.cues == 1, self.cues > 1
        text_lengths = np.fromiter(map(len, texts), int)
        self.own_prose = text_lengths - np.array(link_chars)

        self.chars, self.prose = self.below(text_lengths), self.below(self.own_prose)
        self.marks = self.below(
            np.array([text.count(".") + text.count(",") for text in texts])
        )
        self.blocks, self.titles = self.below(self.is_a[TEXT]), self.below(
            self.is_a["h1"]
        )
        self.landmarks = self.below(self.is_a["article"] | self.is_a["main"])
        self.depth = self.above(np.ones(len(tags)))

        # Cues on an element that contains the title or main landmark do not apply to its descendants.
        has_title_or_main = (self.titles > 0) | (self.below(self.is_a["main"]) > 0)
        self.in_clutter = self.above(self.named_clutter & ~has_title_or_main) > 0
        self.plain_prose = self.below(self.own_prose * ~self.in_clutter)

        # Each node's outermost wrapper, whose siblings count as the node's, and the wrapper's parent.
        self.wrapper = self.closest(self.blocks < self.blocks[self.parents])
        self.group = self.parents[self.wrapper]
        # The point where a node's path from the root diverges from the title's.
        self.branch = self.closest((self.titles == 0) & (self.titles[self.parents] > 0))
        self.clutter = self.closest(self.named_clutter)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _subtree_features(nodes: _NodeStats) -> Iterator[np.ndarray]:
    yield from (nodes.prose, nodes.blocks, nodes.chars / (nodes.ends - nodes.numbers))
    yield from (nodes.marks / (nodes.chars + 20), nodes.landmarks)
    yield from (
        nodes.below(nodes.named_content),
        _ratio(nodes.plain_prose, nodes.prose),
    )


def _attribute_features(nodes: _NodeStats) -> Iterator[np.ndarray]:
    yield from (nodes.named_content, nodes.named_clutter, nodes.in_clutter)
    yield from (nodes.above(nodes.cues & 1), nodes.is_a[TEXT], nodes.is_a["article"])
    yield from (nodes.cues[nodes.clutter] >> bit & 1 for bit in range(len(CUES)))


def _ancestor_features(nodes: _NodeStats) -> Iterator[np.ndarray]:
    depth = nodes.depth
    group = nodes.group
    branch = nodes.branch
    boilerplate = nodes.clutter
    content = nodes.closest(nodes.named_content)
    article = nodes.closest(nodes.is_a["article"])
    title_ancestor = nodes.closest(nodes.titles > 0)
    outer_group = nodes.group[group]
    yield from (
        depth,
        depth - depth[title_ancestor],
        depth[content] - depth[boilerplate],
    )
    yield from (
        nodes.above(is_kind) for name, is_kind in nodes.is_a.items() if name != TEXT
    )

    page_prose_ratio = _ratio(nodes.prose, nodes.prose[nodes.roots])
    link_density = 1 - _ratio(nodes.prose, nodes.chars)
    chars_per_block = _ratio(nodes.chars, nodes.blocks)
    yield from (
        nodes.titles[article],
        page_prose_ratio[article],
        nodes.landmarks[boilerplate],
    )
    for node in (nodes.numbers, group, outer_group, boilerplate, content, branch):
        yield from (
            page_prose_ratio[node],
            link_density[node],
            chars_per_block[node],
            nodes.titles[node],
        )

    plain_prose_ratio = _ratio(nodes.plain_prose, nodes.plain_prose[nodes.roots])
    long_block_ratio = _ratio(
        nodes.below(nodes.own_prose > _LONG_BLOCK_CHARS), nodes.blocks
    )
    for node in (group, title_ancestor, branch):
        yield from (plain_prose_ratio[node], long_block_ratio[node])


def _sibling_features(nodes: _NodeStats) -> Iterator[np.ndarray]:
    for mask in (
        nodes.depth > 0,
        nodes.is_a["p"],
        nodes.is_a["h1"],
        nodes.named_clutter,
    ):
        yield nodes.beside(mask)[nodes.wrapper]
    yield _ratio(nodes.chars, nodes.chars[nodes.group])
    # Comments and teasers appear as siblings that each contain multiple text blocks.
    multi_block_siblings = nodes.beside(nodes.blocks > 1)[nodes.wrapper]
    yield from (
        multi_block_siblings[nodes.group],
        multi_block_siblings[nodes.closest(nodes.blocks > 1)],
    )


def _position_features(nodes: _NodeStats) -> Iterator[np.ndarray]:
    yield from (nodes.depth - nodes.depth[nodes.branch], nodes.before(nodes.is_a["h1"]))
    yield _ratio(nodes.before(nodes.own_prose), nodes.prose[nodes.roots])
    is_titled_article = nodes.is_a["article"] & (nodes.titles > 0)
    article_prose = nodes.below(
        nodes.own_prose * is_titled_article[nodes.closest(nodes.is_a["article"])]
    )
    for subtree_totals in (
        nodes.titles,
        nodes.landmarks,
        nodes.below(nodes.named_content),
        article_prose,
    ):
        yield subtree_totals[nodes.roots]


def node_features(doms: Sequence[Dom]) -> np.ndarray:
    """Return a feature matrix with one row per node, in input order."""
    nodes = _NodeStats(doms)
    columns = [
        *_subtree_features(nodes),
        *_attribute_features(nodes),
        *_ancestor_features(nodes),
        *_sibling_features(nodes),
        *_position_features(nodes),
    ]
    return np.array(columns, np.float32).T.copy()
