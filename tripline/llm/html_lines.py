"""Parse possibly malformed HTML into lines of text and classify each line by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line roles inferred from markup: boilerplate, article content, or ambiguous.
FURNITURE, PROSE, UNDECIDED = range(3)

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hr html main "
    "menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects ints with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Keywords that commonly indicate boilerplate in class, id and role attributes.
_BOILERPLATE_KEYWORDS = (
    "ad advert advertisement alert banner breadcrumb comment complementary consent contentinfo cookie dialog footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe topbar"
).split()
_BOILERPLATE_NAME = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:{'|'.join(_BOILERPLATE_KEYWORDS)})s?(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_LINK_SEPARATORS = " \t\r\n|/·»>-"

_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)


class Line(NamedTuple):
    """The text of one block and its role as inferred from the markup."""

    text: str
    role: int


class _Element(NamedTuple):
    tag: str
    block: str
    region: int
    is_furniture: bool
    is_prose: bool


def _make_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    """Create an element from its tag, its attributes and the state inherited from its parent."""
    parsed_attrs = (
        dict(_ATTRIBUTE.findall(attributes.lower()))
        if attributes and not parent.is_furniture
        else {}
    )
    names = f"{parsed_attrs.get('class', '')} {parsed_attrs.get('id', '')} {parsed_attrs.get('role', '')}"
    block = tag if tag in _BLOCK_TAGS else parent.block
    if tag == "main" or parsed_attrs.get("role", "").strip("\"'") == "main":
        return _Element(tag, block, max(parent.region, _IN_MAIN), False, False)
    region = _IN_ARTICLE if tag == "article" else parent.region
    is_boilerplate = (
        parent.is_furniture
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and region == _OUTSIDE)
    )
    if parsed_attrs and tag not in ("html", "body"):
        is_hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
            "style", ""
        ).replace(" ", "")
        keyword_match = _BOILERPLATE_NAME.search(names) or (
            region == _OUTSIDE and _HEADER_NAME.search(names)
        )
        is_boilerplate = is_boilerplate or is_hidden or bool(keyword_match)
    return _Element(
        tag, block, region, is_boilerplate, parent.is_prose or tag in _PROSE_TAGS
    )


class _BlockParser:
    """Track the stack of open elements and collect each block's text with the element it starts in.

    Elements listed in ``content_tags`` do not inherit boilerplate status from their ancestors.
    """

    def __init__(self, content_tags: tuple[str, ...]) -> None:
        self._content_tags = content_tags
        self.blocks: list[tuple[str, _Element]] = []
        self._open = [_Element("", "", _OUTSIDE, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._begun_in = self._open[0]
        self._is_all_links = False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if self._pieces and element.is_furniture != self._begun_in.is_furniture:
            # Drop inline boilerplate, such as a button in a paragraph, and keep the surrounding text.
            if element.is_furniture or text.isspace():
                return
            self._pieces.clear()
        if not self._pieces:
            if text.isspace():
                return
            self._begun_in = element
            self._is_all_links = self._open_tags["a"] > 0
        self._is_all_links &= self._open_tags["a"] > 0 or not text.strip(
            _LINK_SEPARATORS
        )
        self._pieces.append(
            unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)
        )

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._begun_in
                is_menu = (
                    self._is_all_links
                    and element.region == _OUTSIDE
                    and element.block != "h1"
                )
                self.blocks.append(
                    (text, element._replace(is_furniture=True) if is_menu else element)
                )
            self._pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self.close(self._open[-1].block)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            parent = (
                self._open[-1]._replace(is_furniture=False)
                if tag in self._content_tags
                else self._open[-1]
            )
            self._open.append(_make_child_element(parent, tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1


def _parse_blocks(
    html: str, content_tags: tuple[str, ...] = ()
) -> list[tuple[str, _Element]]:
    parser, offset = _BlockParser(content_tags), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    if offset < len(html):
        parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks


def extract_lines(html: str) -> list[Line]:
    """Return a page's lines in document order, with character references decoded and whitespace collapsed.

    Text outside the article (or, failing that, the main region, if any) is boilerplate, as are link-only lines
    outside both. If no content remains, reparse the page to include articles nested inside boilerplate.
    """
    blocks = _parse_blocks(html)
    if all(element.is_furniture for _, element in blocks):
        blocks = _parse_blocks(html, ("article",))
    content_region = max(
        (element.region for _, element in blocks if not element.is_furniture),
        default=_OUTSIDE,
    )

    def classify_element(element: _Element) -> int:
        if element.is_furniture or element.region < content_region:
            return FURNITURE
        return PROSE if element.is_prose and content_region != _OUTSIDE else UNDECIDED

    return [Line(text, classify_element(element)) for text, element in blocks]
