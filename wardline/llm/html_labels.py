"""Generate training labels for the block labeller without manual annotation.

Pages with an ``article`` element are labelled from their markup. A model trained only on those
would just learn to detect that markup, so their text is also used to build synthetic pages with
menus, sidebars, notices, forms and comments. These use semantic tags, class names or bare
containers. With bare containers, a block can only be classified by its words, links and neighbours.
"""

import random
from collections.abc import Callable, Sequence
from html import escape
from itertools import compress
from typing import NamedTuple

from wardline.llm.html_blocks import CONTENT_WORDS, BOILERPLATE_WORDS, ROLE_BITS, Block

_BOILERPLATE_MASK = sum(
    ROLE_BITS[role] for role in ("nav", "aside", "footer", "form", "furniture")
)
_PASSAGE_WEIGHTS = {"p": 22, "short": 5, "h2": 2, "ul": 1, "tr": 1, "other": 2}
_SEMANTIC_STYLES = ("tags", "classes")
# Combinations of markup styles that a single page can use for its sections.
_MARKUP_STYLES = (
    ("tags",),
    ("classes",),
    ("bare",),
    _SEMANTIC_STYLES,
    (*_SEMANTIC_STYLES, "bare"),
)


class Fragment(NamedTuple):
    """An HTML fragment with one label per block (True for main text)."""

    html: str
    labels: list[bool]


def labels_from_markup(html: str, blocks: Sequence[Block]) -> list[bool]:
    """Label each block as main text if it is inside the ``article`` and is not boilerplate.

    Sites also use that tag for teasers, comments and link lists. A page therefore gets no labels
    unless it has exactly one article, whose main text includes the title and has no block with
    a link density above 50%.
    """

    def is_main(roles: int) -> bool:
        in_header = roles & ROLE_BITS["header"] and not roles & ROLE_BITS["title"]
        return (
            bool(roles & ROLE_BITS["article"])
            and not roles & _BOILERPLATE_MASK
            and not in_header
        )

    labels = [is_main(block.roles) for block in blocks]
    main_blocks = list(compress(blocks, labels))
    is_unambiguous = (
        html.lower().count("<article") == 1
        and any(block.roles & ROLE_BITS["title"] for block in main_blocks)
        and all(block.link_share <= 0.5 for block in main_blocks)
    )
    return labels if is_unambiguous else []


class LayoutGenerator:
    """Generates a random, labelled synthetic page from a sequence of words."""

    def __init__(self, words: Sequence[str], seed: int):
        self.words = words
        self.random = random.Random(seed)
        self.styles = self.random.choice(_MARKUP_STYLES)
        self.paragraph_tag = self.random.choice(["p", "p", "p", "div"])

    def page(self) -> Fragment:
        has_article = "bare" in self.styles or self._chance(0.92)
        middle = [
            *self._some(0.15, self._menu, self._advert),
            *self._some(0.06, self._teasers),
            *(self._article() if has_article else []),
            *self._some(0.35, self._comments, self._sidebar),
            *self._some(0.15, self._teasers),
        ]
        if self._chance(0.3):
            middle = [self._marked("main", CONTENT_WORDS, middle)]
        density = self.random.choice([0, 0.5, 1, 1, 1])
        top = self._some(0.7 * density, self._header, self._menu)
        top += self._some(
            0.25 * density, self._notice, self._advert, self._sidebar, self._form
        )
        bottom = self._some(
            0.2 * density, self._advert, self._sidebar, self._form, self._notice
        )
        bottom += self._some(0.9 * density, self._footer)
        for fragments in (top, bottom):
            if self._chance(0.3):
                self.random.shuffle(fragments)
        # Some sites wrap the entire page in a form, or in a container with a sidebar class name.
        if has_article and self._chance(0.06):
            tag, attributes = self.random.choice(
                [("form", ""), ("div", " class=sidebar-layout")]
            )
            return _wrap_in_tag(tag, top + middle + bottom, attributes)
        return _wrap_in_tag(
            self.random.choice(["body", "body", "div", "span"]), top + middle + bottom
        )

    def _article(self) -> list[Fragment]:
        body = [
            self._passage()
            for _ in range(self.random.choice([1, 1, 2, 3, 4, 6, 9, 14, 24]))
        ]
        if self._chance(0.15):
            body = [
                _wrap_in_tag("div", [passage]) if self._chance(0.7) else passage
                for passage in body
            ]
        # Boilerplate embedded in an article can only be distinguished from main text by its markup.
        boilerplate_prob = 0.12 * ("bare" not in self.styles)
        boilerplate = self._some(
            boilerplate_prob, self._advert, self._sidebar, self._form, self._notice
        )
        for fragment in boilerplate:
            body.insert(self.random.randint(0, len(body)), fragment)
        if self._chance(0.25):
            body = [self._marked("section", CONTENT_WORDS, body)]
        title_tag = self.random.choice(["h1", "h1", "h1", "h2"])
        title = [self._block(title_tag, 1, 12, True)] * self._chance(0.85)
        if "tags" in self.styles and title_tag == "h1" and self._chance(0.2):
            title = [_wrap_in_tag("header", title + self._some(0.5, self._short_line))]
        body += self._some(0.08, self._menu)
        body += self._some(boilerplate_prob, self._footer, self._comments)
        if self._chance(0.1):
            return title + body
        if self._chance(0.1):
            return [
                *title,
                self._marked("article", CONTENT_WORDS, body, may_be_bare=True),
            ]
        return [self._marked("article", CONTENT_WORDS, title + body, may_be_bare=True)]

    def _passage(self) -> Fragment:
        (kind,) = self.random.choices(
            list(_PASSAGE_WEIGHTS), list(_PASSAGE_WEIGHTS.values())
        )
        if kind in ("ul", "tr"):
            tag = {"ul": "li", "tr": "td"}[kind]
            return _wrap_in_tag(
                kind, [self._block(tag, 1, 16, True) for _ in self._few(2, 4)]
            )
        if kind == "other":
            return self._block(
                self.random.choice(["blockquote", "pre", "div"]), 4, 70, True
            )
        if kind != "p":
            return self._block("h2" if kind == "h2" else self.paragraph_tag, 1, 9, True)
        link = f" <a>{self._text(1, 4)}</a> {self._text(1, 9)}" * self._chance(0.2)
        text = f"{self._text(8, 70)}{link}{'.' * self._chance(0.8)}"
        return _wrap_in_tag(self.paragraph_tag, [Fragment(text, [True])])

    def _header(self) -> Fragment:
        site_name = self._block(
            self.random.choice(["h1", "div", "p"]), 1, 4, link=self._chance(0.6)
        )
        children = [site_name, *self._some(0.4, self._short_line, self._menu)]
        return self._marked("header", ["header", "masthead"], children)

    def _menu(self) -> Fragment:
        return self._marked(
            "nav", BOILERPLATE_WORDS, [self._links(3)], may_be_bare=True
        )

    def _sidebar(self) -> Fragment:
        children = [self._block("h3", 1, 3)] * self._chance(0.7) + [
            self._links(9)
        ] * self._chance(0.8)
        children += [self._block("p", 5, 45) for _ in self._few(not children, 1)]
        return self._marked("aside", BOILERPLATE_WORDS, children)

    def _advert(self) -> Fragment:
        block = self._block(
            self.random.choice(["span", "p"]), 1, 18, link=self._chance(0.4)
        )
        return self._marked(None, BOILERPLATE_WORDS, [block])

    def _notice(self) -> Fragment:
        block = self._block(self.random.choice(["span", "p"]), 6, 35)
        return self._marked(None, BOILERPLATE_WORDS, [block])

    def _form(self) -> Fragment:
        return _wrap_in_tag("form", [self._block("p", 1, 14) for _ in self._few(1, 2)])

    def _comments(self) -> Fragment:
        tag = self.random.choice(["div", "li", "article"])
        has_byline = self._chance(0.75)
        comments = [
            _wrap_in_tag(
                tag, [self._short_line()] * has_byline + [self._block("p", 3, 65)]
            )
            for _ in self._few(1, 5)
        ]
        heading = [self._block("h3", 1, 3)] * self._chance(0.7)
        return self._marked(
            None, BOILERPLATE_WORDS, heading + comments, may_be_bare=tag == "article"
        )

    def _teasers(self) -> Fragment:
        tag = self.random.choice(["div", "article"])
        teasers = [
            _wrap_in_tag(
                tag, [self._block("h3", 2, 9, link=True), self._block("p", 8, 30)]
            )
            for _ in self._few(2, 4)
        ]
        return self._marked("aside", BOILERPLATE_WORDS, teasers, may_be_bare=True)

    def _footer(self) -> Fragment:
        block = self._block(self.random.choice(["span", "p"]), 2, 30)
        return self._marked(
            "footer", BOILERPLATE_WORDS, [*self._some(0.3, self._menu), block]
        )

    def _links(self, max_words: int) -> Fragment:
        if self._chance(0.25):
            links = " | ".join(
                f"<a>{self._text(1, max_words)}</a>" for _ in self._few(2, 6)
            )
            return Fragment(f"<div>{links}</div>", [False])
        return _wrap_in_tag(
            "ul", [self._block("li", 1, max_words, link=True) for _ in self._few(1, 6)]
        )

    def _short_line(self) -> Fragment:
        return self._block(
            self.random.choice(["div", "p", "span"]), 1, 6, link=self._chance(0.3)
        )

    def _marked(
        self,
        tag: str | None,
        class_names: Sequence[str],
        children: list[Fragment],
        may_be_bare: bool = False,
    ) -> Fragment:
        style = (
            "bare"
            if may_be_bare and self._chance(0.2)
            else self.random.choice(self.styles)
        )
        while self._chance(0.25):
            children = [_wrap_in_tag("div", children)]
        if style == "bare":
            return _wrap_in_tag(
                self.random.choice(["div", "div", "div", "td"]), children
            )
        class_attr = f' class="{self.random.choice(class_names)}"'
        if style == "tags" and tag:
            return _wrap_in_tag(tag, children, class_attr * self._chance(0.3))
        return _wrap_in_tag("div", children, class_attr)

    def _block(
        self,
        tag: str,
        min_words: int,
        max_words: int,
        is_main: bool = False,
        link: bool = False,
    ) -> Fragment:
        text = self._text(min_words, max_words) + "." * self._chance(
            0.2 if link or tag[0] == "h" else 0.6
        )
        return Fragment(
            f"<{tag}>{f'<a>{text}</a>' if link else text}</{tag}>", [is_main]
        )

    def _text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        length = self.random.randint(min_words, max_words)
        return escape(
            " ".join(self.words[(start + i) % len(self.words)] for i in range(length))
        )

    def _some(
        self, probability: float, *factories: Callable[[], Fragment]
    ) -> list[Fragment]:
        return [factory() for factory in factories if self._chance(probability)]

    def _few(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability


def _wrap_in_tag(tag: str, children: list[Fragment], attributes: str = "") -> Fragment:
    inner_html = "".join(child.html for child in children)
    labels = [label for child in children for label in child.labels]
    return Fragment(f"<{tag}{attributes}>{inner_html}</{tag}>", labels)
