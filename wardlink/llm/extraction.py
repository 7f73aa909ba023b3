"""Extract the main text of web pages using per-host voting on DOM paths.

Scoring a page in isolation is unreliable: a short article may sit beside a long comment thread. However, a site
renders its articles from a few templates. Each page therefore scores its containers and votes for the path of the
best one, Spark aggregates the votes by host, and a second pass extracts the text using each host's top paths.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.frames import map_batches, store, materialize_result, text_bytes
from wardlink.llm.markup import HEADING_RANKS, Element, Page, extract_host, parse_page
from wardlink.operators.skew import spread_join

# Fraction of a container's score passed to its parent, so the innermost container around the text scores highest.
_SCORE_PROPAGATION_FACTOR = 0.6
_TAG_BONUS = {"article": 2.0, "main": 1.3}
# A path scoring below this share of a page's best score is assumed to belong to another of the host's templates.
_MINOR_SHARE = 0.25
_HEADLINE_RANKS = 3
_PATH_SEPARATOR = " > "


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its source `path` for each row of (`page_id`, `url`, `html`).

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments.
    Character references are decoded, and blocks are joined in document order with single spaces.

    A page that has no host or matches none of its host's paths (see `select_content_paths_by_host`) falls back to
    its own best container. Null or empty HTML gives empty text, and malformed HTML is parsed on a best-effort basis.
    Every row votes as a separate page, regardless of its id. Ties go to the first container. A very long page is
    parsed in full, in one task and in linear time. Other columns are ignored, and empty input gives an empty result.
    """
    host_paths = materialize_result(
        pages.sparkSession,
        lambda: select_content_paths_by_host(pages, min_votes, min_share),
    )
    pages_with_host = pages.select(
        "page_id",
        "url",
        text_bytes("html").alias("html"),
        extract_host(F.col("url")).alias("host"),
    )

    @F.arrow_udf("text string, path string")
    def extract(html: pa.Array, paths: pa.Array) -> pa.Array:
        results = [
            _extract_page_text(page, page_paths or ())
            for page, page_paths in zip(_parse_pages(html), paths.to_pylist())
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))

    extracted = spread_join(pages_with_host, host_paths, ["host"], "left").withColumn(
        "main", extract("html", "paths")
    )
    return extracted.select("page_id", "url", "main.text", "main.path")


def select_content_paths_by_host(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each `host` with the `paths` that received at least `min_votes` and `min_share` of its votes.

    Paths are sorted by descending vote count, then by name. A host has at most `1 / min_share` paths, regardless
    of how many pages and templates it has.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1].")

    def find_best_paths(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            batch["host"],
            [
                _find_best_path(page, _score_containers(page))
                for page in _parse_pages(batch["html"])
            ],
        ]

    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), text_bytes("html").alias("html")
    ).filter("host != ''")
    page_votes = map_batches(
        pages_with_host, find_best_paths, "host string, path string"
    ).dropna()
    vote_counts = store(
        page_votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals = store(
        vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    )
    selected_paths = spread_join(
        vote_counts,
        host_totals,
        ["host"],
        where=f"votes >= {min_votes} AND votes >= {min_share} * turnout",
    )
    return selected_paths.groupBy("host").agg(
        F.expr("sort_array(collect_list(struct(-votes, path))).path AS paths")
    )


def _parse_pages(html: pa.Array) -> Iterator[Page]:
    return (parse_page(page.as_py().decode(errors="replace")) for page in html)


def _score_containers(page: Page) -> dict[Element, float]:
    """Score each non-boilerplate container by its amount of non-link text. Results are in document order."""
    scores = defaultdict(float)
    for text, link_chars, element in page.blocks:
        if not element.is_furniture:
            scores[element] += max(len(text) - link_chars, 1)
    for element in reversed(page.elements):
        if element in scores:
            scores[element.parent] += scores[element] * (
                _SCORE_PROPAGATION_FACTOR if element.is_container else 1
            )
    containers = (
        element
        for element in page.elements
        if element.is_container and not element.is_furniture
    )
    return {
        element: scores[element] * _TAG_BONUS.get(element.tag, 1)
        for element in containers
    }


def _find_best_path(page: Page, scores: dict[Element, float]) -> str | None:
    """Return the best container's path, expanded to cover its article or headline, or None if there is no text."""
    element, steps = max(scores, key=scores.get), []
    if not scores[element]:
        return None
    element = _expand_to_headline(page, element)
    while element is not None:
        if element.tag == "article":
            steps.clear()
        steps.append(element.step)
        element = element.parent
    return _PATH_SEPARATOR.join(reversed(steps))


def _expand_to_headline(page: Page, body: Element) -> Element:
    """Return the container holding `body`, its preceding headline and their siblings, or `body` if there is none."""
    wrapper = body
    while wrapper.parent is not None and wrapper.parent.chars == body.chars:
        wrapper = wrapper.parent
    ancestor, start = wrapper.parent, page.elements.index(wrapper)
    if ancestor is None:
        return body
    leaves = (
        node
        for node in page.elements[start:]
        if node.chars and not node.is_furniture and not node.has_blocks
    )
    # If the body starts with a heading, the headline must outrank it; otherwise it may tie with the subheadings.
    rank_limit = min(
        body.rank + (next(leaves, body).tag not in HEADING_RANKS), _HEADLINE_RANKS + 1
    )
    # Directly under the page's <body>, a heading in its own wrapper is the site name, not the article headline.
    preceding_siblings = (
        node
        for node in page.elements[:start]
        if node.parent is ancestor and node.chars and not node.is_furniture
    )
    has_headline = any(
        node.rank < rank_limit and (node.tag in HEADING_RANKS or ancestor.parent)
        for node in preceding_siblings
    )
    while has_headline and not ancestor.is_container:
        ancestor = ancestor.parent
    return ancestor if has_headline else body


def _find_elements_by_path(page: Page, path: str) -> list[Element]:
    steps = path.split(_PATH_SEPARATOR)
    matched_depths = {None: 0}
    for element in page.elements:
        depth = matched_depths.get(element.parent, len(steps))
        if depth < len(steps) and element.step == steps[depth]:
            matched_depths[element] = depth + 1
    return [element for element, depth in matched_depths.items() if depth == len(steps)]


def _extract_page_text(page: Page, host_paths: Sequence[str]) -> tuple[str, str | None]:
    scores = _score_containers(page)
    best_path = _find_best_path(page, scores)
    for path in filter(None, [*host_paths, best_path]):
        matches = {
            element: scores[element]
            for element in _find_elements_by_path(page, path)
            if element in scores
        }
        if not matches:
            continue
        # On a host with two templates, one template's path may match only a wrapper or a fragment in the other.
        is_fragment = max(matches.values()) < _MINOR_SHARE * max(scores.values())
        if best_path in host_paths and (
            best_path.startswith(path + _PATH_SEPARATOR)
            or is_fragment
            and path.startswith(best_path + _PATH_SEPARATOR)
        ):
            continue
        return _get_container_text(page, matches), path
    return "", None


def _get_container_text(page: Page, containers: Iterable[Element]) -> str:
    included = set(containers)
    for element in page.elements:
        if element.parent in included and not element.is_furniture:
            included.add(element)
    return " ".join(text for text, _, element in page.blocks if element in included)
