"""Extract the main content of web pages using text-to-tag ratios (Weninger et al., 2010).

Each text block is treated as a line, whose ratio is its number of non-link characters per tag.
Ratios are Gaussian-smoothed and split into a high- and a low-density cluster, in two passes:

1. Across the page, the dense lines are scored by region to locate the article.
2. Within that region, even if it is an `article`, boxes with no dense line are dropped, such as ads
   and short comments. Headings and short paragraphs are kept if their box has a dense line.

Text explicitly marked as boilerplate, such as a `nav` or a `div class="ad"`, gets a ratio of 0.
A boilerplate keyword within a longer name, such as `related-work`, only lowers a line's weight.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storecast.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    ROOT_TAGS,
    Element,
    Line,
    read_lines,
)
from storecast.llm.tasks import apply_text_udf

# Weight multiplier for text in a region with a headline, applied again in an `article` or `main`.
CUE_WEIGHT = 5
# Boilerplate labels that can also appear on an element wrapping the article.
WRAPPER_BOILERPLATE_NAMES = {
    "form",
    "sidebar",
    "widget",
    "comments",
    "ads",
    "sponsored",
}
MIN_ARTICLE_CHARS = 100
# Text-to-tag ratio at which text counts as prose, regardless of how dense the rest of the page is.
PROSE_RATIO = 100
# Code and tables are inherently tag-heavy.
MARKUP_HEAVY_TAGS = {"pre", "td", "th", "caption"}


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter with a standard deviation of `sigma` lines, using zero padding."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper of two clusters, split to minimize within-cluster variance."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    n_lower = np.arange(1, len(values))
    cumulative_deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    between_variance = cumulative_deviation**2 / (n_lower * (len(values) - n_lower))
    return values >= sorted_values[between_variance.argmax() + 1]


def main_text(html: str, sigma: float = 2.0) -> str:
    """Return the text blocks of a page's article, separated by blank lines."""
    page = read_lines(html)
    lines = _candidates(page)
    if not lines:
        return ""

    weights = _line_weights(lines)
    ratios = np.zeros(len(page))
    ratios[[line.number for line in lines]] = np.multiply(
        [line.ratio for line in lines], weights
    )
    # The geometric mean stops a low-density line from counting as dense just for being adjacent
    # to the article.
    is_dense = upper_cluster(np.sqrt(ratios * gaussian_smooth(ratios, sigma)))
    dense_by_region = defaultdict(list)
    scores = Counter()
    for line, weight in zip(lines, weights, strict=True):
        if is_dense[line.number]:
            dense_by_region[_candidate_region(line)].append(line)
            scores[_candidate_region(line)] += len(line.text) * weight
    article_lines = _extract_article(
        dense_by_region[max(scores, key=scores.get)], lines, page
    )
    return "\n\n".join(
        line.text for line in _drop_low_density_boxes(article_lines, sigma)
    )


def _candidate_region(line: Line) -> Element | tuple:
    """Return the line's article, or a key shared by sibling groups with the same tag and name."""
    group = line.element.group
    return line.element.article or (
        group.outer and group.outer.group,
        group.tag,
        group.name,
    )


def _is_page_wide(element: Element, page: list[Line]) -> bool:
    return element.tag in ROOT_TAGS or element.end - element.first == len(page)


def _count_prose_chars(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines if not line.is_heading)


def _candidates(page: list[Line]) -> list[Line]:
    """Return the candidate content lines, excluding those the markup identifies as boilerplate."""
    text_lines = [line for line in page if not line.is_links]
    prose_groups = {
        line.element.group
        for line in text_lines
        if not (line.is_heading or line.element.part)
    }
    lines_by_part = defaultdict(list)
    for line in text_lines:
        part = line.element.part
        if (
            part
            and line.element.tag in PROSE_TAGS
            and _is_article_header(part, prose_groups, page)
        ):
            part = part.outer.part
        lines_by_part[part].append(line)

    lines = lines_by_part.pop(None, [])
    if not any(line.is_headline or line.element.article for line in lines):
        wrapped_articles = [
            part_lines
            for part, part_lines in lines_by_part.items()
            if part.declares <= WRAPPER_BOILERPLATE_NAMES
            and _count_prose_chars(part_lines) >= MIN_ARTICLE_CHARS
            and any(
                line.is_headline or (not lines and _is_standalone_article(line, part))
                for line in part_lines
            )
        ]
        lines = max([lines, *wrapped_articles], key=_count_prose_chars)

    # If every headline is outside the `article` elements, those elements may only be teasers.
    headlines = [line for line in lines if line.is_headline]
    if headlines and not any(line.element.article for line in headlines):
        return lines
    return [line for line in lines if line.element.article] or lines


def _is_standalone_article(line: Line, part: Element) -> bool:
    return line.element.article is not None and "comments" not in part.declares


def _is_article_header(
    part: Element, prose_groups: set[Element], page: list[Line]
) -> bool:
    """Return whether `part` is an article or section header rather than the site header."""
    if part.declares != {"header"}:
        return False
    if part.article or part.tag in HEADING_TAGS:
        return True
    group = part.outer.group
    return group in prose_groups and not _is_page_wide(group, page)


def _line_weights(lines: list[Line]) -> list[float]:
    """Return each line's weight. A headline also boosts the region of the first prose after it."""
    headline_regions, awaiting_prose = set(), False
    for line in lines:
        if line.is_headline or (awaiting_prose and len(line.text) >= MIN_ARTICLE_CHARS):
            headline_regions.add(_candidate_region(line))
            awaiting_prose = line.is_headline and not line.element.article
        elif line.element.tag == "p" and _candidate_region(line) in headline_regions:
            awaiting_prose = False
    cues = (
        1 if _candidate_region(line) in headline_regions else -line.element.suspect
        for line in lines
    )
    return [
        CUE_WEIGHT ** (cue + bool(line.element.article))
        for cue, line in zip(cues, lines)
    ]


def _extract_article(
    dense_lines: list[Line], lines: list[Line], page: list[Line]
) -> list[Line]:
    """Expand the `dense_lines` of the highest-scoring region into the full article."""
    best_region = _candidate_region(dense_lines[0])
    group = dense_lines[0].element.group
    body = [line for line in lines if _candidate_region(line) == best_region]
    if dense_lines[0].element.article:
        return body

    # Siblings without a class may be unrelated, so keep only those that contain dense lines.
    if not (group.name or group.tag == "section"):
        dense_groups = {line.element.group for line in dense_lines}
        body = [line for line in body if line.element.group in dense_groups]
    first, last = _find_article_start(body, lines, page), body[-1].number

    # If the headline precedes the selected group, the article is their common ancestor.
    if first < group.first:
        while first < group.first:
            group = group.outer.group
        if first == group.first and not _is_page_wide(group, page):
            last = max(last, group.end - 1)
    return [line for line in lines if first <= line.number <= last]


def _drop_low_density_boxes(article_lines: list[Line], sigma: float) -> list[Line]:
    """Drop boxes with no dense line, unless their signature matches a box that has one.

    Titles, plain sections starting with a heading, code and tables are kept regardless of density.
    """
    ratios = np.array([line.ratio for line in article_lines])
    densities = np.minimum(ratios, gaussian_smooth(ratios, sigma)).clip(max=PROSE_RATIO)
    # Anchor the lower cluster with zeros so that every line of an all-prose article is dense.
    is_dense = upper_cluster(np.append(densities, 0 * densities))[: len(article_lines)]
    dense_lines = list(compress(article_lines, is_dense))
    dense_indices = [line.number for line in dense_lines]
    signatures = {_box_signature(line.element.box) for line in dense_lines}
    heading_indices = {line.number for line in article_lines if line.is_heading}
    boxes_with_text = {
        line.element.box for line in article_lines if not line.is_heading
    }

    def should_keep(line: Line) -> bool:
        box = line.element.box
        if bisect_left(dense_indices, box.first) < bisect_left(dense_indices, box.end):
            return True
        is_titled_section = (
            box.tag == "section" and not box.name and box.first in heading_indices
        )
        if box in boxes_with_text and (
            is_titled_section or _box_signature(box) in signatures
        ):
            return True
        is_title = line.is_headline or (line.is_heading and box.end - box.first == 1)
        return is_title or line.element.tag in MARKUP_HEAVY_TAGS

    return list(filter(should_keep, article_lines))


def _box_signature(box: Element) -> tuple:
    return box.tag, box.name, box.depth, box.end - box.first == 1


def _find_article_start(body: list[Line], lines: list[Line], page: list[Line]) -> int:
    """Return the article's first line number.

    If the body has no headline, use the nearest preceding one with no link-heavy line in between.
    Otherwise, or if there is none, include any headings directly above the body.
    """
    first = body[0].number
    if body[0].is_headline:
        return first
    candidates = {line.number for line in lines}
    if not any(line.is_headline for line in body):
        for line in reversed(page[:first]):
            if line.is_links:
                break
            if line.is_headline and line.number in candidates:
                return line.number
    while first - 1 in candidates and page[first - 1].is_heading:
        first -= 1
    return first


def extract_text(pages: DataFrame, sigma: float = 2.0) -> DataFrame:
    """Add a `text` column with the main content of each full `html` page, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace within a block (including line breaks) is
    collapsed to single spaces, and blocks are joined in document order with two newlines.

    Null or empty pages, and pages without an article, produce an empty string. Malformed HTML is
    parsed on a best-effort basis. Ties between regions go to the first. Output is deterministic.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in pages.to_pylist()], pa.string()
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", "html"))
