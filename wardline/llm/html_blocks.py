"""Split an HTML page into leaf blocks and build features from each block's tag path and words.

A block is the text between two block-level tags. Like a browser, the parser tolerates malformed
markup such as unclosed paragraphs and unmatched end tags. It runs in time linear in the page size,
regardless of nesting depth.
"""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level elements, grouped by the role they add to a tag path.
_BLOCK_ROLES = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "aside": "aside",
    "header": "header",
    "footer": "footer",
    "form": "form fieldset legend dialog",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dt dd",
    "cell": "td th caption",
    "quote": "blockquote pre figcaption",
    "box": "div section ul ol dl table thead tbody tfoot tr figure address center details summary "
    "hgroup hr html body",
}
# Keywords in class, id or role attributes that indicate main content or boilerplate.
CONTENT_WORDS = "article content entry main post story text".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer "
    "gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond search share side sidebar signup social "
    "sponsor sponsored subscribe teaser toolbar topbar widget"
).split()
# Void elements, and elements whose content is never extracted as text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script style title textarea noscript template iframe svg select".split()
)
_IGNORED_TAGS = {"button", "audio", "video", "canvas", "object"}
# Start tags that implicitly close an open element of the same kind.
_IMPLIED_END_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "a": {"a"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

_OTHER_ROLES = ("content", "furniture", "link", "later_article")
ROLE_BITS = {role: 1 << i for i, role in enumerate([*_BLOCK_ROLES, *_OTHER_ROLES])}
_HIDDEN_BIT = 1 << len(ROLE_BITS)
_ROLE_BY_TAG = {
    tag: ROLE_BITS[role] for role, tags in _BLOCK_ROLES.items() for tag in tags.split()
}
_ROLE_BY_WORD = dict.fromkeys(CONTENT_WORDS, ROLE_BITS["content"]) | {
    "header": ROLE_BITS["header"]
}
_ROLE_BY_WORD |= dict.fromkeys(BOILERPLATE_WORDS, ROLE_BITS["furniture"])

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python refuses to parse integers with thousands of digits, which aren't valid code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,}")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" describe an element's context or topic, not its own role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_WORD_BUCKETS = 32
_N_NUMERIC_FEATURES = 8
N_FEATURES = len(ROLE_BITS) + _N_NUMERIC_FEATURES + _WORD_BUCKETS


class Block(NamedTuple):
    """A leaf's text, tag-path role bitmask, link density and tree distance from the prior leaf."""

    text: str
    roles: int
    link_share: float
    levels_up: int
    levels_down: int


def leaf_blocks(html: str) -> list[Block]:
    """Return a page's non-blank blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    while tag_match := _MARKUP.search(html, position):
        if tag_match.start() > position:
            parser.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        closing_slash, tag, attributes = tag_match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _RAW_END:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_END[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def vectorize_blocks(blocks: list[Block]) -> np.ndarray:
    """Build one vector per block: tag-path roles, numeric features and a hashed bag of words."""
    vectors = np.zeros((len(blocks), N_FEATURES), np.float32)
    role_features, numeric_features, word_features = np.split(
        vectors, [len(ROLE_BITS), len(ROLE_BITS) + _N_NUMERIC_FEATURES], axis=1
    )
    role_features[:] = (
        np.array([block.roles for block in blocks], int)[:, None]
        >> np.arange(len(ROLE_BITS))
        & 1
    )
    for i, block in enumerate(blocks):
        words = block.text.encode().lower().split()
        buckets = (
            np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % _WORD_BUCKETS
        )
        word_features[i] = np.bincount(buckets, minlength=_WORD_BUCKETS) / len(words)
        numeric_features[i] = (
            min(len(block.text), 60) / 60,
            min(len(block.text), 400) / 400,
            block.link_share,
            block.text[-1] in ".!?",
            block.levels_up > 1,
            min(block.levels_up, 4) / 4,
            block.levels_down > 1,
            min(block.levels_down, 4) / 4,
        )
    return vectors


class _PageParser:
    """Tracks the stack of open elements, their inherited roles and the blocks parsed so far."""

    def __init__(self):
        self.blocks = []
        self.parts = []
        self.link_chars = 0
        self.is_at_line_start = False
        self.path = [("", 0, 0)]
        self.n_open = Counter()
        self.has_article = False
        self.roles = self.depth = self.depth_before = self.lowest_since = (
            self.levels_shared
        ) = 0

    def add_text(self, raw_text: str) -> None:
        _, roles, depth = self.path[-1]
        if roles & _HIDDEN_BIT or not (self.parts or raw_text.strip()):
            return
        if not self.parts:
            self.roles, self.depth, self.levels_shared = roles, depth, self.lowest_since
        self.roles &= roles
        self.is_at_line_start &= raw_text.isspace()
        self.parts.append(
            unescape(_OVERLONG_CHAR_REFERENCE.sub("&#0", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if roles & ROLE_BITS["link"]:
            self.link_chars += len(self.parts[-1])

    def end_block(self) -> None:
        if not self.parts:
            return
        joined = "".join(self.parts)
        if text := " ".join(joined.split()):
            up = self.depth_before - self.levels_shared
            down = self.depth - self.levels_shared
            self.blocks.append(
                Block(text, self.roles, self.link_chars / len(joined), up, down)
            )
            self.depth_before = self.lowest_since = self.depth
        self.parts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        role = _ROLE_BY_TAG.get(tag, 0)
        if role:
            self.end_block()
            self._leave("p")
        elif tag == "br":
            self._break_line()
        while self.path[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave(self.path[-1][0])
        if tag in _VOID_TAGS:
            return
        _, roles, depth = self.path[-1]
        if tag == "main":
            roles &= ~(ROLE_BITS["furniture"] | ROLE_BITS["form"])
        elif tag == "article":
            roles |= ROLE_BITS["later_article"] * self.has_article
            self.has_article = True
        elif tag == "a":
            roles |= ROLE_BITS["link"]
        elif tag in _IGNORED_TAGS:
            roles |= _HIDDEN_BIT
        if attributes and tag not in ("html", "body"):
            roles |= _parse_attribute_roles(attributes)
        self.path.append((tag, roles | role, depth + bool(role)))
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _ROLE_BY_TAG:
            self.end_block()
        self._leave(tag)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and a second consecutive one as a block break."""
        if self.is_at_line_start:
            self.end_block()
        self.add_text(" ")
        self.is_at_line_start = True

    def _leave(self, tag: str) -> None:
        n_open_before = self.n_open[tag]
        while n_open_before and self.n_open[tag] == n_open_before:
            self.n_open[self.path.pop()[0]] -= 1
        self.lowest_since = min(self.lowest_since, self.path[-1][2])


def _parse_attribute_roles(attributes: str) -> int:
    roles = 0
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            for token in value.strip("\"'").split():
                for word in (
                    []
                    if token.startswith(_MODIFIER_PREFIXES)
                    else re.split("[^a-z]+", token)
                ):
                    roles |= _ROLE_BY_WORD.get(word, 0)
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            roles |= _HIDDEN_BIT
    return roles
