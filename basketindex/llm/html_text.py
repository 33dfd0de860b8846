"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestor
containers with decreasing weight. A container's score is discounted by its link density. The
top-scoring container is kept, along with related siblings. Pages are independent, so the job runs
in a single pass without a shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from basketindex.llm.batches import with_arrow_batch_limit, split_batches_by_bytes
from basketindex.llm.html_tree import CONTAINER_TAGS, Block, Element, parse_blocks

_BATCH_BYTES = 4 << 20
_COMMAS = ",，、،"
_CHARS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
# Fraction of a paragraph's points added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
# Sibling thresholds: minimum score and ratio to the best for containers, length for paragraphs.
_SIBLING_SCORE = 10
_SIBLING_SCORE_RATIO = 0.2
_SIBLING_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75
_MENU_TAGS = ("div", "ol", "section", "ul")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


class _ContentScores:
    """Text length, link text length and content points for each block-level element of a page."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.chars = Counter()
        self.linked = Counter()
        self.points = Counter()
        nearest_container = {None: None}
        for element in elements:
            nearest_container[element] = (
                element
                if element.tag in CONTAINER_TAGS
                else nearest_container[element.parent]
            )
        for block in blocks:
            self.chars[block.element] += len(block.text)
            self.linked[block.element] += len(block.text) * block.link_share
            points = 1 + sum(map(block.text.count, _COMMAS))
            points += min(len(block.text) / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
            ancestor = nearest_container[block.element]
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor is None:
                    break
                self.points[ancestor] += points * weight
                ancestor = nearest_container[ancestor.parent]
        for element in reversed(elements):
            self.chars[element.parent] += self.chars[element]
            self.linked[element.parent] += self.linked[element]

    def link_density(self, element: Element) -> float:
        return self.linked[element] / max(1, self.chars[element])

    def score(self, element: Element) -> float:
        bonus = _CONTENT_BONUS * element.marked_as_content
        return (self.points[element] + bonus) * (1 - self.link_density(element))

    def best(self) -> Element:
        """Return the top-scoring container, expanded to its article and wrappers adding no text."""
        best = max(self.points, key=self.score)
        best = best.article or best
        while not best.marked_as_content and best.parent:
            if self.chars[best.parent] > self.chars[best]:
                break
            best = best.parent
        return best

    def belongs_with(self, best: Element, sibling: Element) -> bool:
        """Return whether ``sibling`` is part of the same main content as ``best``.

        A container marked as content is considered complete, except for similar marked siblings.
        """
        if self.link_density(sibling) > _PROSE_LINK_DENSITY:
            return False
        is_similar = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        meets_score_ratio = (
            self.points[sibling] >= _SIBLING_SCORE_RATIO * self.points[best]
        )
        if best.marked_as_content:
            return is_similar and meets_score_ratio and sibling.marked_as_content
        if best.parent.marked_as_content or (
            is_similar and (meets_score_ratio or best.classes)
        ):
            return True
        if sibling.tag in CONTAINER_TAGS:
            return meets_score_ratio and self.score(sibling) >= _SIBLING_SCORE
        return sibling.tag in _HEADINGS or self.chars[sibling] >= _SIBLING_CHARS

    def is_menu(self, element: Element) -> bool:
        return (
            element.tag in _MENU_TAGS
            and self.link_density(element) > _MENU_LINK_DENSITY
        )


def extract_main_text(html: str) -> str:
    """Return a page's main content, one block per line. Score ties go to the first container."""
    elements, blocks = parse_blocks(html)
    if not blocks:
        return ""
    scores = _ContentScores(elements, blocks)
    best, content_elements = scores.best(), set()
    for element in elements:
        is_candidate = (
            element is best
            or element.parent in content_elements
            or (element.parent is best.parent and scores.belongs_with(best, element))
        )
        if is_candidate and not scores.is_menu(element):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each ``page_id, url, html`` row.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty
    HTML and boilerplate-only pages produce empty text. Pages are parsed in full regardless of
    length or depth. Null ids and duplicate rows pass through, extra columns are ignored, and
    empty input produces empty output.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
            decoded_html = (
                (html or b"").decode(errors="replace")
                for html in batch["html"].to_pylist()
            )
            texts = pa.array(
                [extract_main_text(html) for html in decoded_html], pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    key_schema = pages.select("page_id", "url").schema.toDDL()
    binary_pages = pages.select("page_id", "url", col("html").cast("binary"))
    extracted = with_arrow_batch_limit(binary_pages).mapInArrow(
        extract_batches, f"{key_schema}, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
