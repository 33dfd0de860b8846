"""Parse HTML into blocks of visible text, each linked to its node in the element tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tag names, grouped by how they are handled.
CONTAINER_TAGS = frozenset("article body div main section td".split())
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open tags it implicitly closes and the tags that bound that scope.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Keywords in class names, ids and ARIA roles that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A name that begins with one of these describes the page's layout or topic, not the element.
_DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    classes: str = ""
    depth: int = 0
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    marked_as_content: bool = False
    excluded: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between two block-level tags."""

    element: Element
    text: str
    link_share: float


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return block-level elements, parents first, and text blocks outside scripts and boilerplate.

    Malformed markup is repaired where it affects blocks: missing end tags are inferred, unmatched
    end tags are ignored, and a truncated tag or comment at the end of the page is dropped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    if not _TAG_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _classify_attributes(attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return ``(is content, is boilerplate or hidden)`` based on an element's attributes."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    is_content = is_boilerplate = False
    for name in names:
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in _DESCRIPTIVE_WORDS:
            is_content |= _CONTENT_WORDS.issuperset(words)
            is_boilerplate |= not _BOILERPLATE_WORDS.isdisjoint(words)
            is_boilerplate |= "header" in words and _CONTENT_WORDS.isdisjoint(words)
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    return is_content, is_boilerplate or is_hidden


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("body")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._depths = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._close_implied(("p",), ("button", "object", "template"))
            self.end_block()
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self._line_break()
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        is_content, is_boilerplate = (
            _classify_attributes(attributes) if attrs else (False, False)
        )
        element = Element(
            tag, attributes.get("class") or "", len(self._open), parent.block
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.marked_as_content = is_content or tag in ("article", "main")
        # Some sites wrap the whole page in a form or in an element named after its sidebar.
        element.excluded = tag != "main" and (
            parent.excluded
            or is_boilerplate
            or tag in _NON_TEXT_TAGS
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.article)
        )
        self._depths[tag].append(element.depth)
        self._open.append(element)
        if element.block is element:
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or self._open[depth].excluded
                or self._open[-1].block.depth < depth
            ):
                self._close(depth)
            else:
                # An inline element that closes inside a later block must not close that block.
                self._depths[tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].excluded:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a new block."""
        if text := " ".join("".join(self._parts).split()):
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(Block(self._open[-1].block, text, link_density))
        self._parts, self._link_chars = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if not self._open[-1].excluded:
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_implied(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self.handle_endtag(self._open[depth].tag)

    def _close(self, depth: int) -> None:
        if self._open[-1].block.depth >= depth:
            self.end_block()
        while len(self._open) > depth:
            element = self._open.pop()
            if self._depths[element.tag][-1:] == [element.depth]:
                self._depths[element.tag].pop()
