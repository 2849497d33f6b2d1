"""Parse HTML, including malformed markup, into a flat list of text blocks in one linear pass."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Page zones. An ARTICLE can be nested in a FRAME, but only a main element overrides an ASIDE.
PLAIN, ARTICLE, FRAME, ASIDE = range(4)

# Inline elements do not end a block, void elements have no content, and non-text ones are skipped.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture
    q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe|svg|select"

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_CLOSED_BY = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords in tag names, roles, classes and ids, grouped by the page section they indicate.
_COMMENT_NAMES = frozenset(("comment", "reply"))
_ASIDE_NAMES = _COMMENT_NAMES | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager aside complementary
    footer contentinfo comments replies respond discussion related recommended
    ad ads advert adverts advertisement advertising sponsor sponsored promo share sharing social
    cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe signup login
    disclaimer copyright button""".split()
)
_FRAME_NAMES = frozenset(
    "header masthead banner topbar sidebar side widget form search".split()
)
_ARTICLE_NAMES = frozenset("article main post entry story content".split())

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_NON_TEXT_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as "has-comments" or "tag-social" do not indicate an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    zone: int
    heading: bool


class _Element(NamedTuple):
    tag: str
    zone: int
    heading: bool


def parse_text_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed.

    Every non-inline tag ends a block. A single ``<br>`` becomes a space, and two in a row end the
    block. Text inside hidden inline elements is excluded.
    """
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", PLAIN, False)]
        self._depths = Counter()
        self._parts, self._link_words = [], 0
        self._in_link = self._after_break = False
        # Stack of the current hidden inline tag and any nested open tags with the same name.
        self._hiding: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if self._hiding:
            return
        text = _decode_entities(raw_text)
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._in_link:
            self._link_words += len(text.split())

    def open(self, tag: str, attributes: str) -> None:
        if self._hides(tag, attributes):
            self._hiding.append(tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while self._open[-1].tag in _CLOSED_BY.get(tag, ("p",)):
                self._pop()
            if tag not in _VOID_TAGS:
                parent = self._open[-1]
                is_heading = parent.heading or tag in (
                    "h1",
                    "h2",
                    "h3",
                    "h4",
                    "h5",
                    "h6",
                )
                self._open.append(
                    _Element(
                        tag, _classify_zone(parent.zone, tag, attributes), is_heading
                    )
                )
                self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in self._hiding[-1:]:
            self._hiding.pop()
        elif tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while self._depths[tag] and self._pop() != tag:
                pass

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            _, zone, is_heading = self._open[-1]
            link_density = min(self._link_words / len(words), 1.0)
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, zone, is_heading)
            )
        self._parts, self._link_words = [], 0

    def _hides(self, tag: str, attributes: str) -> bool:
        if self._hiding:
            return tag == self._hiding[-1]
        has_content = tag not in _VOID_TAGS and not attributes.endswith("/")
        return tag in _INLINE_TAGS and has_content and _is_hidden(_values(attributes))

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._depths[tag] -= 1
        self._in_link, self._hiding = False, []
        return tag


def _decode_entities(raw_text: str) -> str:
    # Truncate numeric references: Python refuses to parse integers with thousands of digits, and
    # no valid code point has more than seven.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _values(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a lowercase dict, converting camelCase to kebab-case."""
    return dict(
        _ATTRIBUTE_PATTERN.findall(
            re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
        )
    )


def _is_hidden(attr_values: dict[str, str]) -> bool:
    return "hidden" in attr_values or bool(
        _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )


@lru_cache(maxsize=1024)
def _classify_zone(outer: int, tag: str, attributes: str) -> int:
    attr_values = _values(attributes)
    roles = {tag, attr_values.get("role", "").strip("\"'")}
    # An aside enclosing the main element is either unclosed or a wrapper with a misleading class.
    if (outer == ASIDE and "main" not in roles) or tag in ("html", "body"):
        return outer
    if _is_hidden(attr_values):
        return ASIDE

    # Ignore ids on headings and paragraphs, since they are anchors generated from the text.
    hint_attrs = (
        ("class", "role") if re.fullmatch(r"p|h\d", tag) else ("class", "role", "id")
    )
    hints = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attr_values.get(name, "") for name in hint_attrs)
    )
    keywords = {tag, *re.findall("[a-z]+", hints)}
    # User comments are often marked up as separate articles.
    if "main" in roles or ("article" in roles and not keywords & _COMMENT_NAMES):
        return ARTICLE
    if keywords & _ASIDE_NAMES:
        return ASIDE
    # An article's header contains its headline, so it is not boilerplate.
    in_article = outer == ARTICLE or bool(keywords & _ARTICLE_NAMES - {"main"})
    if keywords & (_FRAME_NAMES - {"header"} if in_article else _FRAME_NAMES):
        return FRAME
    # Inside a FRAME, "content" is too generic to indicate an article.
    return (
        ARTICLE
        if keywords & _ARTICLE_NAMES - ({"content"} if outer == FRAME else set())
        else outer
    )
