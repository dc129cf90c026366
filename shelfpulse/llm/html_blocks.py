"""Parse an HTML page into a sequence of text blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags that delimit a text block.
BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
# Semantic roles, mapped to the tag names and the class, id and role keywords that indicate them.
ROLE_WORDS = {
    "article": "article articlebody entry post story",
    "main": "content main",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary recommended related share sidebar social widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "form": "fieldset form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion replies reply respond",
}
ROLES = list(ROLE_WORDS)

# Tags with no content, and tags whose content is not rendered as page text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# The open tags that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NON_WRAPPER_TAGS = {"aside", "footer", "nav"}
_TAG_INDEX = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
_ROLE_BIT = {
    word: 1 << index
    for index, words in enumerate(ROLE_WORDS.values())
    for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "category-social" describe context or topic rather than a role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_COMMENT = re.compile("<!--(?:-?>|.*?--!?>)", re.DOTALL)
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element. Tag and role sets are bitmasks; ``path_`` fields include its ancestors."""

    tag: str
    depth: int = 0
    roles: int = 0
    path_tags: int = 0
    unseen: bool = False
    in_link: bool = False
    parent: "Element | None" = field(default=None, repr=False)
    holder: "Element | None" = field(default=None, repr=False)
    characters: int = 0
    holds_content: bool = False
    path_roles: int = 0


@dataclass(frozen=True)
class Block:
    """A run of text and its enclosing block-level element (``holder``).

    ``shared_depth`` is the depth of its lowest common ancestor with the previous block.
    """

    text: str
    holder: Element
    link_share: float
    shared_depth: int


def role_mask(*roles: str) -> int:
    return sum(1 << ROLES.index(role) for role in roles)


CONTENT_MASK = role_mask("article", "main")
BOILERPLATE_MASK = role_mask(*ROLES) & ~CONTENT_MASK


def parse_blocks(html: str | None) -> list[Block]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed.

    Markup, comments and anything a browser would not render as text are dropped. Malformed markup
    is parsed on a best-effort basis, and an unterminated tag or comment at the end of the page is
    ignored. A null page has no blocks.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html or ""))
    parser.close()
    return parser.finished()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [Element("html")]
        self._open_tags = Counter()
        self._elements: list[Element] = []
        self._blocks: list[Block] = []
        self._pieces: list[str] = []
        self._linked = self._shared_depth = 0
        self._source = self._open[0]

    def finished(self) -> list[Block]:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        for element in self._elements:
            element.path_roles = element.parent.path_roles | self._roles_meant(element)
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TAG_INDEX
        if is_block:
            self._end_block()
            while (
                container := self._holder()
            ).tag == "p" or container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(container.tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self._pieces.append(" ")
            return
        parent = self._open[-1]
        roles, is_hidden = _parse_attributes(tag, dict(attrs)) if attrs else (0, False)
        element = Element(
            tag,
            parent.depth + is_block,
            roles | _ROLE_BIT.get(tag, 0),
            parent.path_tags | (1 << _TAG_INDEX[tag] if is_block else 0),
            parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
            parent.in_link or tag == "a",
            parent,
            None if is_block or tag in _NON_TEXT_TAGS else self._holder(),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        self._elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _TAG_INDEX:
            self._end_block()
        # A misnested inline end tag does not close the block elements opened inside it.
        elif tag not in _NON_TEXT_TAGS and self._open[-1].holder is None:
            return
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if n_chars := len(data.strip()):
                self._source = self._holder()
                self._linked += n_chars * element.in_link
                element.characters += n_chars

    def close(self) -> None:
        """Skip unterminated markup, which some Python versions parse as text in quadratic time."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()

    def parse_comment(self, start: int, report: int = 1) -> int:
        """Parse comments as browsers do: "--!>" also ends one, and "<!-->" is a complete one."""
        comment = _COMMENT.match(self.rawdata, start)
        return comment.end() if comment else -1

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat "<![" as a comment, as browsers do; the base method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and takes a significant share of parse time."""
        return end

    def _holder(self) -> Element:
        return self._open[-1].holder or self._open[-1]

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.parent.characters += element.characters
        is_content = bool(element.roles) and not element.roles & BOILERPLATE_MASK
        element.parent.holds_content |= is_content or element.holds_content
        self._shared_depth = min(self._shared_depth, element.parent.depth)
        return element

    def _end_block(self) -> None:
        if not self._pieces or self._open[-1].unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._linked / len(text), 1.0)
            self._blocks.append(
                Block(text, self._source, link_density, self._shared_depth)
            )
            self._shared_depth = self._source.depth
        self._pieces, self._linked = [], 0

    def _roles_meant(self, element: Element) -> int:
        """Return the element's effective roles.

        A wrapper around the content and most of the page's text, or a form around nearly all of it,
        keeps only its content and comments roles, regardless of its name.
        """
        text_ratio = element.characters / max(self._open[0].characters, 1)
        is_wrapper = (
            element.holds_content
            and text_ratio > 0.5
            and element.tag not in _NON_WRAPPER_TAGS
        )
        if is_wrapper or (element.tag == "form" and text_ratio > 0.9):
            return element.roles & (CONTENT_MASK | role_mask("comments"))
        return element.roles


def _parse_attributes(tag: str, attributes: dict[str, str | None]) -> tuple[int, bool]:
    """Return the role bitmask implied by an element's attributes, and whether they hide it."""
    if tag in ("html", "body"):
        return 0, False
    roles = 0
    for key in attributes.keys() & {"class", "id", "role", "itemprop"}:
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attributes[key] or "")):
            roles |= _ROLE_BIT.get(word.lower(), 0)
    return roles, "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
