"""Main text extraction from web pages using text-to-tag ratios (based on Weninger, Hsu and Han, WWW 2010).

Articles have much text and few tags; menus, ads and comment threads are the opposite. Each line's ratio is smoothed
over its neighbors, and clustering finds the threshold between sparse and dense lines. This runs in two passes. The
first uses the dense lines of the whole page to select the content region. The second separates the article text from
boilerplate embedded in that region. Class names only affect the outcome for blocks that are already sparse.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftalk.llm.arrays import sizes_to_offsets, to_utf8_bytes
from shelftalk.llm.frames import map_text_batches
from shelftalk.llm.page_lines import Box, Line, parse_lines

# Elements that can contain an article, as opposed to its paragraphs, lists and quotations.
_CONTAINER_TAGS = frozenset(
    ["", "article", "body", "center", "div", "form", "html", "main", "section", "td"]
)
# Vote multiplier, applied once if the element is marked up as content and again if it contains the title.
_HINT_WEIGHT = 4
# Elements used to embed ads, menus and comments in an article.
_EMBEDDED_BLOCK_TAGS = frozenset(["center", "div", "ol", "section", "ul"])
_HEADING_TAGS = frozenset(["h2", "h3", "h4", "h5", "h6"])
_STRUCTURED_CONTENT_TAGS = frozenset(
    ["blockquote", "dl", "figure", "pre", "table", "tr"]
)
# Excess layout tags per line that mark a block as boilerplate; the higher threshold is for article-like blocks.
_MORE_LAYOUT, _MUCH_MORE_LAYOUT = 0.5, 1.5


def extract_main_text(
    pages: DataFrame, html: str = "html", *, sigma: float = 1.0
) -> DataFrame:
    """Add each page's main content as ``text``: one line per block, entities decoded and whitespace collapsed.

    ``sigma`` is the smoothing width in lines. Pages are never truncated, and malformed markup is tolerated. Null or
    empty HTML and boilerplate-only pages yield an empty string. Each input row, including duplicates, produces one
    output row, and an existing ``text`` column is overwritten.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive; got {sigma}")

    def extract_batch(sources: pa.Array) -> list:
        return [
            [
                extract_article(source.decode(errors="replace"), sigma)
                for source in to_utf8_bytes(sources)
            ]
        ]

    return map_text_batches(pages, html, "text string", extract_batch)


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines, boxes = parse_lines(html)
    _propagate_boilerplate_flags(lines, boxes)
    prose_lengths = _candidate_prose_lengths(lines, boxes)
    if not prose_lengths.any():
        return ""
    ratios = smooth(np.log1p(prose_lengths / [line.tags for line in lines]), sigma)
    is_dense = ratios >= content_threshold(
        ratios[prose_lengths > 0], prose_lengths[prose_lengths > 0] ** 2.0
    )
    in_region = _find_content_region(lines, boxes, prose_lengths * is_dense) & [
        not line.box.furniture for line in lines
    ]
    return "\n".join(
        line.text for line in _ContentRegion(lines, boxes, in_region, sigma).article()
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def content_threshold(ratios: np.ndarray, weights: np.ndarray | None = None) -> float:
    """Return the boundary between two k-means clusters, with the sparse cluster's centroid fixed at zero."""
    weights = np.ones(len(ratios)) if weights is None else weights
    while ratios.min() < (threshold := ratios @ weights / weights.sum() / 2):
        ratios, weights = ratios[ratios >= threshold], weights[ratios >= threshold]
    return threshold


def _candidate_prose_lengths(lines: list[Line], boxes: list[Box]) -> np.ndarray:
    """Return prose lengths, zero for non-candidates. An ``article`` with a title and paragraphs excludes non-articles."""
    with_title, with_paragraphs = (
        {box.article for box in boxes if box.tag == tag and not box.furniture}
        for tag in ("h1", "p")
    )
    lacks_article = not (with_title & with_paragraphs) - {None}
    return np.array(
        [
            (
                line.prose
                if (lacks_article or line.box.article) and not line.box.furniture
                else 0
            )
            for line in lines
        ]
    )


class _ContentRegion:
    """The lines of the page region that contains the article, with their ratios re-clustered within that region."""

    def __init__(
        self, lines: list[Line], boxes: list[Box], in_region: np.ndarray, sigma: float
    ):
        self._lines = list(compress(lines, in_region))
        offsets = sizes_to_offsets(in_region).tolist()
        spans = (
            (box, slice(offsets[box.first], offsets[box.stop]))
            for box in boxes
            if box.tag in _EMBEDDED_BLOCK_TAGS
        )
        self._inserts = [
            (box, span)
            for box, span in spans
            if 0 < span.stop - span.start < len(self._lines)
        ]
        counts = [
            (len(line.text), line.prose, line.tags, line.layout_tags)
            for line in self._lines
        ]
        self._chars, self._prose, self._tags, self._layout_tags = np.array(counts).T
        # Smooth text and tags separately, so tag-heavy lines stay sparse even between two long paragraphs.
        ratios = smooth(self._prose, sigma) / smooth(self._tags, sigma)
        # To stop boilerplate from skewing the threshold, weight long lines most and blend in their unsmoothed ratio.
        weights = (self._prose + 1.0) ** 2
        self._threshold = content_threshold(
            np.sqrt(ratios * self._prose / self._tags), weights
        )
        self._dense, self._is_long = (
            ratios >= self._threshold,
            self._prose >= self._threshold * self._tags,
        )
        self._usual_layout = np.quantile(
            self._layout_tags, 0.5, weights=weights, method="inverted_cdf"
        )

    def article(self) -> Iterator[Line]:
        """Return the lines outside embedded boilerplate blocks.

        Also drops headings whose block has no other content left, and bare text that a removed block separates from
        all dense lines, such as a footer after a menu.
        """
        keep_mask = np.ones(len(self._lines), bool)
        for box, span in self._inserts:
            if (
                keep_mask[span.start]
                and self._is_sparse(box, span)
                and self._is_foreign(box, span)
            ):
                keep_mask[span] = False
        for _, span in self._inserts:
            if (
                not keep_mask[span].all()
                and {
                    line.box.tag
                    for line in compress(self._lines[span], keep_mask[span])
                }
                <= _HEADING_TAGS
            ):
                keep_mask[span] = False
        dense_indices = np.flatnonzero(self._dense & keep_mask)
        for margin in (
            [slice(dense_indices[0], None, -1), slice(dense_indices[-1], None)]
            if len(dense_indices)
            else []
        ):
            is_marked_up = np.array(
                [line.box.tag != "div" for line in self._lines[margin]]
            )
            keep_mask[margin] &= (
                np.logical_and.accumulate(keep_mask[margin])
                | is_marked_up
                | self._is_long[margin]
            )
        return compress(self._lines, keep_mask)

    def _is_sparse(self, box: Box, span: slice) -> bool:
        """Return whether a block is below the threshold overall, with no dense paragraph and not mostly dense lines.

        A block whose name suggests boilerplate must reach the dense cluster's centroid, which is twice the threshold.
        """
        prose_lengths = self._prose[span]
        is_dense = self._dense[span]
        if (
            prose_lengths.sum()
            >= (1 + box.suspect) * self._threshold * self._tags[span].sum()
        ):
            return False
        if (is_dense & (prose_lengths >= 2 * self._threshold * self._tags[span])).any():
            return False
        return (
            box.suspect
            or self._is_links(span)
            or 2 * prose_lengths[is_dense].sum() < prose_lengths.sum()
        )

    def _is_links(self, span: slice) -> bool:
        return 4 * self._prose[span].sum() < self._chars[span].sum()

    def _is_foreign(self, box: Box, span: slice) -> bool:
        """Return whether a sparse block's markup differs from the article's. Headings and in-text lists are exempt."""
        tags = {line.box.tag for line in self._lines[span]}
        if tags <= _HEADING_TAGS or "h1" in tags:
            return False
        if box.suspect:
            return True
        if tags <= _HEADING_TAGS | {"li"} and self._is_amid_text(box, span):
            return False
        is_structured = all(
            {line.box.tag, line.box.parent.tag} & _STRUCTURED_CONTENT_TAGS
            for line in self._lines[span]
        )
        is_article_like = (
            box.tag == "section"
            or "h2" in tags
            or tags <= _HEADING_TAGS | {"li"}
            or is_structured
        )
        num_non_prose_lines = np.count_nonzero(self._prose[span] == 0)
        layout_count = (
            self._layout_tags[span].sum() - box.outer_tags + num_non_prose_lines
        )
        excess_layout = layout_count / (span.stop - span.start) - self._usual_layout
        return self._is_links(span) or excess_layout >= (
            _MUCH_MORE_LAYOUT if is_article_like else _MORE_LAYOUT
        )

    def _is_amid_text(self, box: Box, span: slice) -> bool:
        """Return whether both adjacent lines are paragraphs of the block's parent element."""
        neighbors = (
            self._lines[span.start - 1 : span.start]
            + self._lines[span.stop : span.stop + 1]
        )
        return (
            sum(
                line.prose > 0 and box.parent in (line.box, line.box.parent)
                for line in neighbors
            )
            == 2
        )


def _propagate_boilerplate_flags(lines: list[Line], boxes: list[Box]) -> None:
    """Clear the boilerplate flag on article wrappers, then propagate the remaining flags to descendants."""
    prose_offsets = sizes_to_offsets([line.prose for line in lines])
    article_ancestors, title_ancestors = set(), set()
    for box in reversed(boxes):
        if (
            box in article_ancestors
            or box.main is box
            or (box.article is box and box in title_ancestors)
        ):
            article_ancestors.add(box.parent)
        if box in title_ancestors or box.tag == "h1":
            title_ancestors.add(box.parent)
    for box in boxes[1:]:
        if box.furniture:
            has_most_prose = (
                box.stop - box.first > 2
                and 2 * (prose_offsets[box.stop] - prose_offsets[box.first])
                > prose_offsets[-1]
            )
            box.furniture = not (
                box in article_ancestors or (box in title_ancestors and has_most_prose)
            )
        box.furniture |= box.parent.furniture


def _find_content_region(
    lines: list[Line], boxes: list[Box], weights: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in the container with the most content votes and in siblings that continue it."""
    containers = {None: None}
    for box in boxes:
        can_be_container = (
            box.stop - box.first > 1 or box.article is box or box.parent is None
        )
        containers[box] = (
            box
            if box.tag in _CONTAINER_TAGS and can_be_container
            else containers[box.parent]
        )
    votes = Counter()
    for i in np.flatnonzero(weights):
        votes[lines[i].box.article or containers[lines[i].box]] += int(weights[i])
    title_indices = [
        i
        for i, line in enumerate(lines)
        if line.box.tag == "h1" and line.prose and not line.box.furniture
    ]
    title_boxes = {
        lines[i].box.article or containers[lines[i].box] for i in title_indices
    }
    best = max(
        votes,
        key=lambda box: votes[box]
        * _HINT_WEIGHT ** (bool(box.article or box.main) + (box in title_boxes)),
    )

    parent = containers[best.parent]
    if not best.article and best not in title_boxes:
        best = (
            parent if parent in title_boxes and parent in votes else best.main or best
        )
        parent = containers[best.parent]
    in_region = np.zeros(len(lines), bool)
    in_region[_find_content_bounds(best, boxes, weights)] = True
    if best.classes or best.tag == "section" or parent in title_boxes:
        for box in votes:
            if (
                box is not best
                and containers[box.parent] is parent
                and _element_signature(box) == _element_signature(best)
            ):
                in_region[box.first : box.stop] = True
    if not in_region[title_indices].any():
        start = in_region.argmax()
        in_region[[i for i in title_indices if i < start][-1:]] = True
    return in_region


def _find_content_bounds(region: Box, boxes: list[Box], weights: np.ndarray) -> slice:
    """Return the selected element's line range, narrowed to its top-level paragraphs if it spans the whole page.

    Pages with no wrapper around the article still put notices, comments and footers in their own blocks.
    """
    is_top_level = np.ones(len(weights), bool)
    if region.stop - region.first == len(weights) and not (
        region.article or region.main
    ):
        for box in boxes:
            if box.parent is region and (box.tag == "div" or box.furniture):
                is_top_level[box.first : box.stop] = False
        if np.count_nonzero(weights[is_top_level] >= weights[weights > 0].mean()) > 1:
            return slice(
                is_top_level.argmax(), len(is_top_level) - is_top_level[::-1].argmax()
            )
    return slice(region.first, region.stop)


def _element_signature(box: Box) -> tuple[str, str]:
    """Return the tag and classes used to match parts of one article, ignoring numeric suffixes as in ``part-2``."""
    return box.tag, (
        box.classes.rstrip("0123456789") if "-" in box.classes else box.classes
    )
