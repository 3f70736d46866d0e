"""Parse HTML into a flat list of text blocks, tolerating malformed markup as browsers do."""

import html
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class BlockContext(IntEnum):
    """A block's role in the page, inferred from its ancestors. FURNITURE means boilerplate."""

    FURNITURE = 0
    # Forms and layout wrappers, which some sites put around the whole page, article included.
    WRAPPER = 1
    NONE = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A contiguous run of text containing no block-level tags."""

    text: str
    words: int
    link_words: int
    is_heading: bool
    mark: BlockContext


_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)-\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references outside the Unicode range, possibly too long to parse as an int.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")

# Tags grouped by their role in the page layout.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav object select svg template
    video""".split()
)
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure form header hr html li main ol p pre section summary table td th tr ul""".split()
)
# Keywords in class names, ids and roles that indicate an element's purpose.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)
_LAYOUT_NAMES = frozenset("layout page wrap wrapper".split())
_MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())


class _Element(NamedTuple):
    tag: str
    mark: BlockContext
    in_link: bool
    in_heading: bool
    is_block: bool


def extract_text_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace normalized."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and accumulates their text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [
            _Element(
                "", BlockContext.NONE, in_link=False, in_heading=False, is_block=True
            )
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_words = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._open[-1].in_link:
            self._link_words += len(text.split())

    def open(self, tag: str, attributes: str) -> None:
        innermost_tag = self._open[-1].tag
        if tag in _BLOCK_TAGS:
            self.end_block()
        if (innermost_tag == "p" and tag in _BLOCK_TAGS) or (
            innermost_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self.close(innermost_tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return

        parent = self._open[-1]
        context = _derive_context(parent.mark, tag, attributes)
        if context != parent.mark:
            self.end_block()
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        in_heading = parent.in_heading or tag in _HEADINGS
        is_block = tag in _BLOCK_TAGS or context != parent.mark
        if is_block or tag == "a" or self._open_tags[tag]:
            self._open.append(_Element(tag, context, in_link, in_heading, is_block))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` element, if any, along with its unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1].is_block:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            element = self._open[-1]
            link_words = min(self._link_words, len(words))
            block = Block(
                " ".join(words),
                len(words),
                link_words,
                element.in_heading,
                element.mark,
            )
            self.blocks.append(block)
        self._pieces, self._link_words = [], 0


def _derive_context(
    parent_context: BlockContext, tag: str, attributes: str
) -> BlockContext:
    """Derive an element's context from its tag, its attributes and its parent's context."""
    if parent_context == BlockContext.FURNITURE or tag in _BOILERPLATE_TAGS:
        return BlockContext.FURNITURE
    if tag in ("html", "body"):
        return parent_context
    keywords, is_hidden = _parse_attributes(attributes)
    if is_hidden:
        return BlockContext.FURNITURE
    if tag == "main":
        return max(parent_context, BlockContext.MAIN)
    if boilerplate_keywords := keywords & _BOILERPLATE_NAMES:
        is_layout = boilerplate_keywords == {"sidebar"} and not keywords.isdisjoint(
            _LAYOUT_NAMES
        )
        return BlockContext.WRAPPER if is_layout else BlockContext.FURNITURE
    if tag == "article":
        return BlockContext.ARTICLE
    if tag == "form":
        return BlockContext.WRAPPER
    if tag in _BLOCK_TAGS and not keywords.isdisjoint(_MAIN_CONTENT_NAMES):
        return max(parent_context, BlockContext.MAIN)
    is_page_header = (
        tag == "header" or "header" in keywords
    ) and parent_context < BlockContext.MAIN
    return BlockContext.FURNITURE if is_page_header else parent_context


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = frozenset(
        map(str.lower, _NAME_PART.findall(_STATE_CLASS.sub("", identifiers)))
    )
    return keywords, "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
