"""Main text extraction from web pages using tag-path ratios, based on Wu et al. (CIKM 2013).

Text blocks with the same role on a page share a tag path, and article paths contain long,
punctuated text with few links. Scoring is therefore done per path, so a short paragraph is kept
along with its longer siblings.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from blotter.llm.rows import add_struct_fields, make_row_udf, text_of
from blotter.llm.tag_paths import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TextBlock,
    TagPath,
    parse_page,
)

PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؟।]")

# Score multiplier for paths outside the detected article container, and the minimum share of the
# page's text that an element enclosing the headline needs to qualify as that container.
OUTSIDE_WEIGHT = 0.25
MIN_STORY_SHARE = 0.2

# Fraction of a region's score that propagates to a path one step away in the tree.
NEIGHBOUR_WEIGHT = 0.75

# Score multiplier for a container inside an article element when compared with a typical paragraph.
ARTICLE_WEIGHT = 2.0


def extract_main_text(
    pages: DataFrame, *, threshold: float = 0.5, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, and its length in code points as ``n_chars``.

    A tag path is selected if its score is at least ``threshold`` times the page's highest score.
    Character references in its blocks are decoded and whitespace is collapsed. All selected blocks
    are then joined with a single space in document order.

    Pages are parsed in full, even if very long, deeply nested or malformed. No shuffle is required.
    Null, empty and boilerplate-only pages yield an empty string. Tied paths are all selected, and
    duplicate rows are processed independently. Empty input returns an empty DataFrame, and existing
    columns with the same name as an output column are overwritten.
    """
    extract_udf = make_row_udf(
        lambda: lambda html: main_text(html, threshold), "string"
    )
    extracted = add_struct_fields(
        pages, struct(extract_udf(text_of(html_column)).alias("text"))
    )
    return add_struct_fields(
        extracted, struct(length("text").cast("long").alias("n_chars"))
    )


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract one page's main text by scoring its tag paths, smoothing and thresholding."""
    paths, blocks = parse_page(html)
    _accumulate_path_stats(blocks)
    priors = _compute_content_priors(paths)
    smoothed = _smooth_scores(
        paths, {path: priors[path] * _content_density_score(path) for path in paths}
    )
    scores = {
        path: smoothed[path] * priors[path] * _non_link_ratio(path)
        for path in paths
        if path.blocks
    }
    cutoff = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text for block in blocks if scores.get(block.path, 0) >= cutoff > 0
    )


def _accumulate_path_stats(blocks: list[TextBlock]) -> None:
    for block in blocks:
        block.path.blocks += 1
        block.path.length += len(block.text)
        block.path.linked += block.linked
        block.path.punctuation += len(PUNCTUATION_PATTERN.findall(block.text))


def _content_density_score(path: TagPath) -> float:
    """Return the geometric mean of total and per-block non-link length and punctuation count."""
    if not path.blocks:
        return 0.0
    n_chars = path.length - path.linked
    n_punct = path.punctuation + 1
    return (
        n_chars * (n_chars / path.blocks) * n_punct * (n_punct / path.blocks)
    ) ** 0.25


def _non_link_ratio(path: TagPath) -> float:
    """Return a link-density multiplier: near 1 for prose with inline links, 0 for a menu.

    Paragraphs and headings are exempt; a headline may consist of a single link.
    """
    return (
        1.0
        if path.tag in ("p", *HEADING_TAGS)
        else 1 - (path.linked / path.length) ** 3
    )


def _compute_content_priors(paths: list[TagPath]) -> dict[TagPath, float]:
    """Compute each path's content prior from its markup and position relative to the headline."""
    boilerplate = _find_boilerplate_paths(paths)
    subtree_chars = _sum_subtrees(
        paths, lambda path: 0 if path in boilerplate else path.length - path.linked
    )
    containers = [
        p
        for p in paths
        if p.holds_headline
        and subtree_chars[p] >= MIN_STORY_SHARE * subtree_chars[None]
    ]
    # An element with the headline and little other text is a header; the article body is adjacent.
    headers = {path for path in paths if path.holds_headline}.difference(containers)
    candidates = [
        p
        for p in paths
        if p.marked_as_article and subtree_chars[p] and p not in headers
    ]
    articles = [path for path in candidates if path.tag == "article"]
    headline_articles = [path for path in articles if path.holds_headline]
    innermost = ([path for path in containers if path.marked_as_article] or containers)[
        -1:
    ]
    content_paths = _with_descendants(
        paths, headline_articles or innermost or articles or candidates or paths[:1]
    )
    return {
        path: (
            0.0
            if path in boilerplate
            else 1.0 if path in content_paths else OUTSIDE_WEIGHT
        )
        for path in paths
    }


def _find_boilerplate_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return the paths marked as boilerplate, along with their descendants."""
    subtree_chars = _sum_subtrees(paths, lambda path: path.length - path.linked)
    article_counts = _sum_subtrees(
        paths, lambda path: path.marked_as_article and path.holds_headline
    )

    def is_page_wrapper(path: TagPath) -> bool:
        """Check for a form, or a container named after its sidebar, that wraps the whole page."""
        may_wrap = path.holds_headline and path.tag not in BOILERPLATE_TAGS - {"form"}
        return may_wrap and (
            article_counts[path] > 0 or 2 * subtree_chars[path] > subtree_chars[None]
        )

    roots = {
        path for path in paths if path.marked_as_furniture and not is_page_wrapper(path)
    }
    boilerplate = _with_descendants(paths, roots)
    headlines = {path for path in paths if path.tag == "h1"}
    if headlines - boilerplate:
        return boilerplate
    # An article's own header is boilerplate, except for the headline.
    article_paths = _with_descendants(
        paths, (path for path in paths if path.marked_as_article)
    )
    headers = {path for path in roots & article_paths if path.parent not in boilerplate}
    return boilerplate - (headlines & _with_descendants(paths, headers))


def _sum_subtrees(
    paths: list[TagPath], value_fn: Callable[[TagPath], int]
) -> dict[TagPath | None, int]:
    """Sum ``value_fn`` over each path's subtree. The page total is stored under ``None``."""
    totals = defaultdict(int)
    for path in reversed(paths):
        totals[path] += value_fn(path)
        totals[path.parent] += totals[path]
    return totals


def _with_descendants(paths: list[TagPath], roots: Iterable[TagPath]) -> set[TagPath]:
    result = set(roots)
    for path in paths:
        if path.parent in result:
            result.add(path)
    return result


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Smooth scores over the tree so headings, lists and quotes inherit from the surrounding text.

    A region is a layout element plus the prose directly inside it, or a whole article element. Each
    path gets the larger of its region's total and a fraction of the parent region's. Headings can
    also inherit from a descendant region, and the headline from a sibling region, since they often
    precede the container they introduce. An article element containing the headline can inherit
    from a sibling too. Plain text in a container nested in an article element gets a share of the
    article's score weighted by the container's own score.
    """
    root = paths[0]
    regions = {root: root}
    region_totals = defaultdict(float)
    containers = {root: root}
    container_totals = defaultdict(float)
    best_paths = {}
    for path in paths[1:]:
        parent_region = regions[path.parent]
        is_prose = path.tag in PROSE_TAGS and not path.holds_headline
        regions[path] = (
            parent_region if is_prose or parent_region.tag == "article" else path
        )
        # Lists, tables and quotes count as body text, regardless of enclosing or nested containers.
        is_structure = (
            path.tag in PROSE_TAGS
            and path.tag != "p"
            or containers[path.parent] is None
        )
        containers[path] = containers[path.parent] if is_prose else path
        if is_structure and parent_region.tag == "article":
            containers[path] = None
    for path in paths:
        region_totals[regions[path]] += scores[path]
        container_totals[containers[path]] += scores[path]
        best_paths[regions[path]] = max(
            best_paths.get(regions[path], path), path, key=scores.get
        )

    parent_scores = defaultdict(float)
    descendant_scores = defaultdict(float)
    for path in reversed(paths[1:]):
        if regions[path] is path:
            parent_region = regions[path.parent]
            descendant_scores[parent_region] = max(
                descendant_scores[parent_region],
                NEIGHBOUR_WEIGHT * max(region_totals[path], descendant_scores[path]),
            )
            parent_scores[path] = (
                0.0
                if parent_region is root
                else NEIGHBOUR_WEIGHT * region_totals[parent_region]
            )

    def compute_container_weight(path: TagPath) -> float:
        region = regions[path]
        best_path = best_paths[regions[path]]
        if (
            region.tag != "article"
            or containers[path] in (region, None)
            or not scores[best_path]
        ):
            return 1.0
        paragraph_score = scores[best_path] / best_path.blocks**0.5
        return min(
            ARTICLE_WEIGHT * container_totals[containers[path]] / paragraph_score, 1.0
        )

    def compute_smoothed_score(path: TagPath) -> float:
        region = regions[path]
        parent_region = regions.get(region.parent, root)
        descendant_score = (
            descendant_scores[region] if path.tag in HEADING_TAGS else 0.0
        )
        is_headline_article = region.tag == "article" and region.holds_headline
        sibling_score = (
            descendant_scores[parent_region]
            if is_headline_article or path.tag == "h1" and parent_region is not root
            else 0.0
        )
        return compute_container_weight(path) * max(
            region_totals[region],
            parent_scores[region],
            descendant_score,
            sibling_score,
        )

    return {path: compute_smoothed_score(path) for path in paths}
