"""Generates annotated pages in varied layouts to train an extractor without manual labeling.

The text is filler, since the features use only its lengths, links and punctuation. Layouts vary as
they do in a real crawl: which sections a page has, how they nest, and whether each section's role
is indicated by a semantic tag, by a class name or not at all.
"""

import random

from pagetide.llm.main_text.dom import MAIN_ENDS, MAIN_STARTS
from pagetide.llm.main_text.features import CUES

_SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}
_WRAPPERS = [
    *[
        "div",
        "div",
        'div class="container"',
        'div id="page"',
        'div id="content"',
        "section",
    ],
    *[
        'div class="has-sidebar"',
        'div class="layout with-ads nav-open"',
        'form id="page"',
    ],
]


def _element(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._semantic = self._pick(0, 0, 0.6, 1, 1)
        self._named = self._pick(0, 0, 0.6, 1, 1, 1)
        self._boxes = self._pick(*[["div", "div", "div", "section"]] * 7, ["td"])
        self._paragraph_words = self._pick(4, 12, 30, 30, 60, 60, 120)
        self._punctuation = self._pick(0, 0.1, 0.1, 0.2, 0.3)

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _maybe(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < probability
        )

    def _several(self, min_count: int, most: int, builder) -> str:
        return "".join(builder() for _ in range(self._random.randint(min_count, most)))

    def _words(self, median_words: float) -> str:
        count = max(round(median_words * self._random.lognormvariate(0, 0.7)), 1)
        weights = [1 - self._punctuation] * 3 + [self._punctuation] * 3
        filler = ["a", "word", "something", "this,", "that.", "sentence."]
        return " ".join(self._random.choices(filler, weights, k=count))

    def _link(self, median_words: float = 1.5) -> str:
        return f'<a href="/">{self._words(median_words)}</a> '

    def _links(self, median_words: float = 1.5) -> str:
        if self._pick(True, True, False):
            return _element(
                "ul",
                self._several(1, 8, lambda: _element("li", self._link(median_words))),
            )
        return self._several(
            2, 7, lambda: self._link(median_words) + self._pick("", "| ")
        )

    def _line(self, median_words: float, link_probability: float = 0.3) -> str:
        text = (
            f"{self._words(median_words)} {self._maybe(link_probability, self._link)}"
        )
        return self._pick(
            text, _element("p", text), _element("p", text), _element("div", text)
        )

    def _heading(self) -> str:
        return _element(self._pick("h2", "h3", "h4"), self._words(3))

    def _part(self, role: str, inner_html: str, always_named: bool = False) -> str:
        """Wrap a section, indicating its role with a semantic tag, a class or id, or neither."""
        tag, attribute = self._pick(*self._boxes), ""
        if role in _SEMANTIC_TAGS and self._random.random() < self._semantic:
            tag = self._pick(*_SEMANTIC_TAGS[role])
            attribute = self._pick(
                "", "", "", ' class="post"', ' class="post tag-social has-comments"'
            )
        elif always_named or self._random.random() < self._named:
            suffix = self._pick(
                "", "", "", "-box", "-area", "-content", "-text", " main"
            )
            attribute = f' {self._pick("class", "id")}="{self._pick(*CUES[role].split())}{suffix}"'
        return _element(
            tag + attribute,
            self._pick(inner_html, inner_html, _element("div", inner_html)),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = _element(
            self._pick("div", "div", "p", "h1"), self._pick(self._link(), "A site")
        )
        return self._part(
            "header", site_name + self._maybe(0.5, lambda: self._line(7, 0), self._menu)
        )

    def _footer(self) -> str:
        legal_text = self._several(1, 2, lambda: self._line(self._pick(10, 10, 30)))
        return self._part("footer", self._maybe(0.4, self._links) + legal_text)

    def _advert(self, always_named: bool = False) -> str:
        role = self._pick("advert", "notice")
        text = self._line(self._pick(3, 10, 10, 40))
        return self._part(role, text, always_named)

    def _form(self) -> str:
        return self._part(
            "form", f"{self._line(8)}<input><button>Go</button>", always_named=True
        )

    def _sidebar(self, always_named: bool = False) -> str:
        def build_teaser() -> str:
            inner_html = _element("h3", self._link(5)) + self._line(20)
            return _element(self._pick("div", "div", "article"), inner_html)

        widgets = self._pick(
            self._links(4), self._line(35), self._several(1, 4, build_teaser)
        )
        return self._part(
            "sidebar", self._maybe(0.6, self._heading) + widgets, always_named
        )

    def _comments(self) -> str:
        div_tag = 'div class="comment"' if self._named else "div"
        start_tag = self._pick("div", "li", "article", div_tag)
        body_tag = self._pick("p", "div", 'div class="text"')
        median_words = self._pick(10, 30, 80)
        author_tag = self._pick("div", "span", None)

        def build_comment() -> str:
            author = _element(author_tag, self._line(2, 0.3)) if author_tag else ""
            reply = self._maybe(0.3, self._link)
            return _element(
                start_tag,
                author + _element(body_tag, self._words(median_words)) + reply,
            )

        inner_html = self._maybe(0.6, self._heading) + self._several(
            1, 7, build_comment
        )
        return self._part(
            "comments", inner_html + self._maybe(0.3, self._form), not author_tag
        )

    def _body(self) -> str:
        tag = self._pick("p", "p", "p", "p", "p", "div")

        def build_paragraph() -> str:
            link = self._maybe(0.15, lambda: self._link(3))
            return _element(tag, f"{self._words(self._paragraph_words)} {link}")

        def build_cell() -> str:
            return _element("td", self._words(2))

        def build_extra_block() -> str:
            boilerplate = self._pick(
                self._advert(True), self._sidebar(True), self._form()
            )
            return self._pick(
                self._heading(),
                _element(tag, self._words(1)),
                _element(
                    "ul", self._several(2, 5, lambda: _element("li", self._words(7)))
                ),
                _element(
                    "table",
                    _element("tr", build_cell() * self._pick(2, 3)) * self._pick(2, 3),
                ),
                _element(self._pick("blockquote", "pre", "figure"), self._line(20, 0)),
                _element(
                    "section", self._heading() + self._several(1, 3, build_paragraph)
                ),
                MAIN_ENDS + boilerplate + MAIN_STARTS,
            )

        extra_probability = self._pick(0, 0.2, 0.5)
        max_paragraphs = self._pick(1, 3, 6, 6, 12, 25)
        return self._several(
            1,
            max_paragraphs,
            lambda: build_paragraph()
            + self._maybe(extra_probability, build_extra_block),
        )

    def _article(self) -> str:
        title = self._maybe(
            0.88, lambda: _element(self._pick(*["h1"] * 7, "h2"), self._words(7))
        )
        title, body = (MAIN_STARTS + part + MAIN_ENDS for part in (title, self._body()))
        footer = self._maybe(0.1, self._menu, self._form, self._comments)
        return self._pick(
            *[self._part("article", title + body + footer)] * 4,
            self._part("article", title + self._part("article", body) + footer),
            self._part("article", self._part("header", title) + body + footer),
            _element("div", title + self._part("article", body + footer)),
            title + body,
        )

    def page(self) -> str:
        section_probability = self._pick(0.1, 0.3, 0.5, 0.5, 0.8)
        leading = [self._header, self._menu, self._advert]
        trailing = [self._sidebar, self._comments, self._advert, self._form]
        self._random.shuffle(leading)
        self._random.shuffle(trailing)
        split_idx = self._random.randrange(len(trailing))
        content = self._maybe(0.96, self._article) + self._maybe(
            section_probability, *trailing[:split_idx]
        )
        content = (
            self._maybe(
                section_probability / 3, self._sidebar, self._menu, self._advert
            )
            + content
        )
        content = self._pick(
            content, content, _element("div", content), _element("main", content)
        )
        page = self._maybe(section_probability + 0.3, *leading) + content
        page += self._maybe(section_probability, *trailing[split_idx:]) + self._maybe(
            section_probability + 0.4, self._footer
        )
        return self._pick(page, page, _element(self._pick(*_WRAPPERS), page))


def generate_synthetic_page(seed: int) -> str:
    """Generate the HTML of one annotated page. The output is deterministic for a given seed."""
    return _PageGenerator(seed).page()
