"""Split an HTML page into lines of text, one per block, using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements that start a new line, have no content, or contain no readable text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Elements that mark up body text. All others are treated as layout tags.
_TEXT_MARKUP_TAGS = frozenset(
    "a abbr b blockquote br caption cite code dd del dfn dl dt em figcaption figure h1 h2 h3 h4 h5 h6 hr i kbd li "
    "mark ol p pre q s samp section strong sub sup table tbody td tfoot th thead tr u ul var wbr".split()
)
# Tags and ARIA roles that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Words in class names and ids that suggest boilerplate, and generic words to ignore, such as "slot" in "ad-slot".
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo replies reply sidebar signup sponsored subscribe toolbar topbar".split()
)
_GENERIC_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container list page section site slot top wrap wrapper".split()
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Box:
    """An HTML element whose text spans the page's lines from ``first`` (inclusive) to ``stop`` (exclusive).

    ``article`` and ``main`` are the outermost enclosing elements with that tag or role, possibly the element itself.
    ``furniture`` is set if its tag or role marks it as boilerplate; ``suspect`` is the weaker signal that a class name
    or id suggests so. ``outer_tags`` counts the layout tags on its first line that precede its own start tag.
    """

    tag: str
    parent: "Box | None" = None
    classes: str = ""
    furniture: bool = False
    suspect: bool = False
    unseen: bool = False
    article: "Box | None" = None
    main: "Box | None" = None
    first: int = 0
    stop: int = 0
    outer_tags: int = 0


@dataclass
class Line:
    """The text of one block, with its non-link text length (``prose``), total tag count and layout tag count."""

    text: str
    prose: int
    tags: int
    layout_tags: int
    box: Box


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    """Return whether a class name or the id consists solely of boilerplate words, ignoring generic layout words."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)}
        - _GENERIC_LAYOUT_WORDS
        for name in names
    )
    return any(words and words <= _BOILERPLATE_WORDS for words in word_sets)


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: Box) -> bool:
    is_page_header = tag == "header" and not (parent.article or parent.main)
    # By HTML convention, a nested article is a comment on the enclosing article.
    is_comment = tag == "article" and parent.article is not None
    return (
        is_page_header
        or is_comment
        or tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.boxes = [Box("")]
        self._open = self.boxes[:]
        self._block = self.boxes[0]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._tags = 0
        self._layout_tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                self._close_innermost()
        if tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})
        self._count(tag)

    def handle_endtag(self, tag):
        while self._open_tags[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._linked += len(" ".join(data.split())) + 1

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...]>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_line()
        for box in self._open:
            box.stop = len(self.lines)

    def _count(self, tag: str) -> None:
        """Count a start tag (end tags may be omitted). Skip ``pre`` so that syntax highlighting is not penalized."""
        if not self._open_tags["pre"]:
            self._tags += 1
            self._layout_tags += tag not in _TEXT_MARKUP_TAGS

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a" and "href" not in attributes:
            return
        parent = self._open[-1]
        box = Box(
            tag,
            self._block,
            attributes.get("class", ""),
            first=len(self.lines),
            outer_tags=self._layout_tags,
        )
        box.article, box.main = parent.article, parent.main
        box.unseen = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            box.furniture, box.suspect = _is_boilerplate(
                tag, attributes, parent
            ), _has_boilerplate_name(attributes)
            tag_and_role = (tag, attributes.get("role"))
            box.article = parent.article or (box if "article" in tag_and_role else None)
            box.main = parent.main or (box if "main" in tag_and_role else None)
            self.boxes.append(box)
            self._block = box
        self._open.append(box)
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        box = self._open.pop()
        self._open_tags[box.tag] -= 1
        if box is self._block:
            self._end_line()
            box.stop, self._block = len(self.lines), box.parent
        return box.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            non_link_length = max(0, len(text) - self._linked)
            self.lines.append(
                Line(
                    text,
                    non_link_length,
                    max(1, self._tags),
                    self._layout_tags,
                    self._block,
                )
            )
            self._tags = self._layout_tags = 0
        self._parts, self._linked = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Box]]:
    """Return a page's lines and block elements in document order. The first element is the root of the page."""
    parser = _LineParser()
    # Truncate numeric character references, as Python refuses to convert numbers with thousands of digits.
    # They remain outside the Unicode range, so they still decode to U+FFFD.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    return parser.lines, parser.boxes
