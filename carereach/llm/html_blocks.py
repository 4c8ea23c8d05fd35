"""Parse an HTML page into a sequence of leaf blocks: the text between block-level tags, with tag path features."""

import re
from collections import Counter
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("li dt dd tr td th".split())
_TEXT_BLOCK_TAGS = (
    _HEADING_TAGS
    | _SIBLING_CLOSED_TAGS
    | frozenset("caption figcaption p pre summary".split())
)
_BLOCK_LEVEL_TAGS = _TEXT_BLOCK_TAGS | frozenset(
    """address article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr
    legend main menu nav ol search section table tbody tfoot thead ul""".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
_CONTROL_TAGS = frozenset(["button", "label"])
_SKIPPED_TAGS = frozenset(
    "annotation audio canvas datalist object select svg template video".split()
)
_SKIPPED_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Element features: the tag itself, and roles inferred from keywords in the id, class and role attributes.
_PLAIN_TAGS = "p h1 h2 h3 h4 h5 h6 li ul ol dl table pre blockquote figure div section label button address".split()
_SECTION_TAGS = "article main nav header footer aside form dialog".split()
ROLE_WORDS = {
    "content": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags",
    "header": "banner header logo masthead topbar",
    "footer": "colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice paywall popup",
    "form": "login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
}
PATH_FEATURES = (
    *_PLAIN_TAGS,
    *_SECTION_TAGS,
    *(f"role:{role}" for role in ROLE_WORDS),
    "role:hidden",
)
FEATURE_BITS = {feature: 1 << index for index, feature in enumerate(PATH_FEATURES)}
_ROLE_BIT_BY_WORD = {
    word: FEATURE_BITS[f"role:{role}"]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}
_AD_OR_HIDDEN_MASK = FEATURE_BITS["role:advert"] | FEATURE_BITS["role:hidden"]
# Match a role keyword with an optional position prefix or container suffix, as in topnav and commentlist.
_ROLE_WORD_RE = re.compile(
    f"(?:bottom|global|left|main|page|right|site|top)??({'|'.join(_ROLE_BIT_BY_WORD)})"
    "(?:area|bar|body|box|container|form|links|list|section|slot|text|unit|wrap|wrapper)?"
)
# Names such as has-sidebar, tag-search and menu-open describe a page's contents, topic or state, not an element's role.
_QUALIFIER_WORDS = frozenset("category has no tag topic with without".split())
_STATE_WORDS = frozenset("closed disabled enabled free open".split())

# Quantifiers are possessive and unterminated markup consumes the rest of the page, so matching takes linear time.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>{"|".join(_SKIPPED_RAW_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!["'\s]/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_SELF_CLOSING_RE = re.compile(r"""(?:^|["'\s])/$""")
_ROLE_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_RE = re.compile(
    r"""\shidden(?=[\s=]|$)(?![^"'=]*["'])|aria-hidden=.?true|display:\s*none""",
    re.IGNORECASE,
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A leaf text block.

    `path` is the union of the `FEATURE_BITS` of all its ancestors. `section` holds only the section and role
    bits of the nearest ancestor that has any.
    """

    text: str
    path: int
    section: int
    link_share: float
    levels_closed: int
    levels_opened: int


def _parse_role_bits(name: str) -> int:
    words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
    bits = 0
    if _STATE_WORDS.isdisjoint(words):
        for word in takewhile(lambda word: word not in _QUALIFIER_WORDS, words):
            if role_match := _ROLE_WORD_RE.fullmatch(word):
                bits |= _ROLE_BIT_BY_WORD[role_match[1]]
    return bits


def _element_feature_bits(tag: str, attributes: str) -> int:
    bits = _parse_role_bits(tag) if "-" in tag else FEATURE_BITS.get(tag, 0)
    if attributes:
        # Ignore ids on headings and inline elements: they are link anchors named after the topic, not the role.
        is_link_target = tag in _HEADING_TAGS or tag in _INLINE_TAGS
        for attribute, names in _ROLE_ATTRIBUTE_RE.findall(attributes):
            if not (is_link_target and attribute.lower() == "id"):
                for name in names.split():
                    bits |= _parse_role_bits(name)
        if _HIDDEN_RE.search(attributes):
            bits |= FEATURE_BITS["role:hidden"]
    return bits


class _Element(NamedTuple):
    """An open element. If it interrupts inline text, `interrupted` saves the text buffer to restore on close."""

    tag: str
    path: int = 0
    section: int = 0
    unseen: bool = False
    ends_block: bool = True
    interrupted: tuple[list[str], int] | None = None


class _BlockParser:
    """Track open elements and collect text blocks. Unmatched end tags are ignored and missing ones are inferred."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        self._last_depth = self._least_depth = 1

    def add_text(self, text: str) -> None:
        self._pieces.append(
            unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text)) if "&" in text else text
        )
        if self._link_depth:
            self._linked += len(text.strip())

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._close(tag)
            self._link_depth = (
                len(self._open)
                if not is_end_tag and "href" in attributes.lower()
                else 0
            )
        if tag in _BLOCK_LEVEL_TAGS:
            self._add_block_tag(tag, is_end_tag, attributes)
        elif tag == "br":
            self._pieces.append(" ")
        elif is_end_tag:
            self._close(tag)
        elif tag not in _IGNORED_TAGS and not _SELF_CLOSING_RE.search(attributes[-2:]):
            self._begin_in_text(tag, _element_feature_bits(tag, attributes))

    def finish(self) -> list[Block]:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._blocks

    def _add_block_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self._end_block()
        innermost = self._open[-1]
        if tag in _HEADING_TAGS and innermost.tag in _HEADING_TAGS:
            self._pop()
        if is_end_tag:
            self._close(tag)
            return
        if not innermost.unseen:
            self._close("p")
        if self._open[-1].tag == tag and tag in _SIBLING_CLOSED_TAGS:
            self._pop()
        if tag != "hr":
            self._push(tag, _element_feature_bits(tag, attributes))

    def _begin_in_text(self, tag: str, bits: int) -> None:
        """Handle a start tag that is not block-level.

        Skipped elements, controls, ads and hidden elements are buffered separately from the surrounding text.
        An unknown element is treated as inline within running text, and as a block otherwise.
        """
        if tag in _SKIPPED_TAGS or tag in _CONTROL_TAGS or bits & _AD_OR_HIDDEN_MASK:
            self._push(tag, bits, interrupted=(self._pieces, self._linked))
            self._pieces, self._linked = [], 0
        elif tag not in _INLINE_TAGS and not self._in_running_text():
            self._end_block()
            self._push(tag, bits)
        elif self._n_open[tag]:
            self._push(tag, 0, ends_block=False)

    def _in_running_text(self) -> bool:
        return self._open[-1].tag in _TEXT_BLOCK_TAGS or any(
            map(str.strip, self._pieces[-2:])
        )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        depth, element = len(self._open), self._open[-1]
        if not element.unseen and (text := " ".join("".join(self._pieces).split())):
            deltas = self._last_depth - self._least_depth, depth - self._least_depth
            self._blocks.append(
                Block(
                    text,
                    element.path,
                    element.section,
                    min(self._linked / len(text), 1),
                    *deltas,
                )
            )
            self._last_depth = self._least_depth = depth
        self._pieces, self._linked = [], 0

    def _push(self, tag: str, bits: int, **kwargs) -> None:
        parent = self._open[-1]
        section_bits = bits >> len(_PLAIN_TAGS) << len(_PLAIN_TAGS)
        is_skipped = parent.unseen or tag in _SKIPPED_TAGS
        self._open.append(
            _Element(
                tag,
                parent.path | bits,
                section_bits or parent.section,
                is_skipped,
                **kwargs,
            )
        )
        self._n_open[tag] += 1

    def _pop(self) -> None:
        if self._open[-1].ends_block:
            self._end_block()
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if element.interrupted:
            self._pieces, self._linked = element.interrupted

    def _close(self, tag: str) -> None:
        if n_open := self._n_open.get(tag):
            while self._n_open[tag] == n_open:
                self._pop()


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks of a page, with character references decoded and whitespace collapsed.

    A control, ad or hidden element inside a sentence becomes a separate block, emitted before the intact sentence.
    """
    parser = _BlockParser()
    parts = _MARKUP_RE.split(html)
    parser.add_text(parts[0])
    for end_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            parser.add_tag(tag.lower(), bool(end_slash), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()
