"""HTML element selectors and the page parser that applies them inside the HTML job.

Rules for malformed markup: void tags have no children; an end tag closes all elements up to the nearest open tag
of the same name, or is ignored if there is none; a start tag closes nothing; the end of the page closes everything.

This module is shipped to the executors with the job, so it imports only the standard library.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from functools import lru_cache
from html import unescape
from sys import intern
from typing import Literal, NamedTuple

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Matches the markup between text nodes: an end tag, a comment, a whole script or style, a start tag, or any other tag.
_MARKUP_PATTERN = re.compile(
    r"""(<(?: /[^>]*+>?
            | !--.*?(?:-->|\Z)
            | script(?=[\s/>]).*?(?:</script\s*>|\Z)
            | style(?=[\s/>]).*?(?:</style\s*>|\Z)
            | [a-z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+>?
            | [!?][^>]*+>? ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([^\s/>]*)", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""[\s/]*+([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""",
    re.ASCII,
)


class ElementSelector(NamedTuple):
    """Selects elements by tag and, optionally, by the value of one attribute.

    A single class name matches any of an element's classes; multiple names must equal its whole class list, in order.
    Other attributes match exactly.
    """

    tag: str
    value: str | None = None
    attribute: str = "class"

    def matches(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag != self.tag.lower():
            return False
        if self.value is None:
            return True
        if self.attribute.lower() != "class":
            return attributes.get(self.attribute.lower()) == self.value
        expected_classes = self.value.split()
        classes = attributes.get("class", "").split()
        return (
            expected_classes[0] in classes
            if len(expected_classes) == 1
            else expected_classes == classes
        )


class Field(NamedTuple):
    """A value to extract from the element found by taking the first match of each selector in ``path``."""

    path: tuple[ElementSelector, ...]
    reads: Literal["text", "attribute", "exists"]
    attribute: str | None = None


class Layout(NamedTuple):
    """The fields to extract from a page and from each repeated ``record`` element on it."""

    fields: dict[str, Field]
    record: ElementSelector | None = None
    record_fields: dict[str, Field] | None = None


# A parsed tag: (interned name, is end tag, has children, matching selector ids, attributes).
# A plain tuple unpacks faster than a named tuple, and every tag of every page is unpacked.
_Tag = tuple[str, bool, bool, tuple[int, ...], dict[str, str]]


class PageParser:
    """Extracts a layout's fields from HTML pages, in a single pass per page regardless of the number of fields."""

    def __init__(self, layout: Layout):
        self._selectors: dict[ElementSelector, int] = {}
        self._record = self._number(layout.record) if layout.record else None
        self._fields, self._record_fields = self._compile(layout.fields), self._compile(
            layout.record_fields or {}
        )
        # A site's pages repeat the same few tags, so nearly every lookup is a cache hit.
        self._tag = lru_cache(maxsize=2048)(self._read_tag)

    def _number(self, selector: ElementSelector) -> int:
        return self._selectors.setdefault(selector, len(self._selectors))

    def _compile(self, fields: dict[str, Field]) -> list[tuple]:
        """Compile fields to (name, selector ids, reads, attribute) tuples to avoid hashing selectors while parsing."""
        return [
            (name, [*map(self._number, path)], *read_spec)
            for name, (path, *read_spec) in fields.items()
        ]

    def _read_tag(self, markup: str) -> _Tag:
        name_match = _TAG_NAME_PATTERN.match(markup)
        name = intern(name_match[2].lower())
        pos = name_match.end()
        attributes = {}
        if name_match[1] or not name[:1].isalpha():
            return name, bool(name_match[1]), False, (), attributes
        while attr_match := _ATTRIBUTE_PATTERN.match(markup, pos):
            attributes[attr_match[1].lower()] = unescape(
                attr_match[2] or attr_match[3] or attr_match[4] or ""
            )
            pos = attr_match.end()
        is_leaf = (
            name in _VOID_TAGS
            or name in ("script", "style")
            or markup.endswith("/>", pos)
        )
        selector_ids = tuple(
            selector_id
            for selector, selector_id in self._selectors.items()
            if selector.matches(name, attributes)
        )
        return name, False, not is_leaf, selector_ids, attributes

    def read(self, html: str) -> dict:
        """Return the page's field values, with those of its records under the ``records`` key."""
        tokens = _MARKUP_PATTERN.split(html)
        texts = tokens[::2]
        tags = list(map(self._tag, tokens[1::2]))
        starts, ends = self._index(tags)

        def extract_fields(fields: list[tuple], root_pos: int) -> dict:
            values = {}
            for name, path, read_mode, attribute in fields:
                pos = root_pos
                for selector_id in path:
                    matches, end = starts[selector_id], ends[pos]
                    pos = matches[bisect_right(matches, pos)]
                    if pos >= end:
                        values[name] = False if read_mode == "exists" else None
                        break
                else:
                    if read_mode == "text":
                        parts = texts[pos + 1 : ends[pos] + 1]
                        joined = "".join(parts)
                        values[name] = (
                            "".join(map(unescape, parts)) if "&" in joined else joined
                        )
                    else:
                        values[name] = (
                            True
                            if read_mode == "exists"
                            else tags[pos][-1].get(attribute)
                        )
            return values

        page = extract_fields(self._fields, -1)
        if self._record is not None:
            page["records"] = [
                extract_fields(self._record_fields, pos)
                for pos in starts[self._record][:-1]
            ]
        return page

    def _index(self, tags: list[_Tag]) -> tuple[list[list[int]], list[int]]:
        """Return the start positions of each selector's matches and the end position of each element.

        Each list of starts ends with an end-of-page sentinel. Position -1 represents the whole page.
        """
        starts = [[] for _ in self._selectors]
        ends = [len(tags)] * (len(tags) + 1)
        stack, open_count = [], defaultdict(int)
        for pos, (name, is_end_tag, has_children, selector_ids, _) in enumerate(tags):
            if not is_end_tag:
                for selector_id in selector_ids:
                    starts[selector_id].append(pos)
                if has_children:
                    stack.append((name, pos))
                    open_count[name] += 1
                else:
                    ends[pos] = pos
            elif open_count[name]:
                closed_name = None
                while closed_name is not name:
                    closed_name, start = stack.pop()
                    ends[start] = pos
                    open_count[closed_name] -= 1
        for matches in starts:
            matches.append(len(tags))
        return starts, ends
