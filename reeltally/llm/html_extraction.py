"""Main-text extraction for web pages, using per-host voting on DOM paths.

Scoring a page in isolation is unreliable: its comments may be longer than its article. However, a host builds its
pages from a few templates. Each page therefore votes for its top containers by their path of tags and classes, Spark
aggregates the votes per host, and a second pass extracts each page's text using the top-ranked paths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.llm.html_page import Element, Page
from reeltally.llm.staging import StagedTable
from reeltally.llm.urls import host_of
from reeltally.llm.words import chunks

CANDIDATES_PER_PAGE = 3

# A path that ranks first on less than this fraction of the pages that vote for it is a wrapper or a sidebar.
_MIN_WIN_RATE = 0.25
# A path with identical text on all of at least this many pages is template text, unless it contains the title.
# Only pages whose remaining prose differs are counted, since duplicate pages also share their article.
_MIN_TEMPLATE_PAGES = 3
_MIN_SCORE_SHARE = 0.05

_CANDIDATE_TYPE = pa.struct(
    dict.fromkeys(("path", "percent", "digest", "rest"), pa.int64())
    | dict.fromkeys(("won", "has_title"), pa.bool_())
)
_PAGE_CANDIDATES_SCHEMA = pa.schema(
    {
        "site": pa.int64(),
        "page": pa.int64(),
        "paths": pa.list_(pa.int64()),
        "nominations": pa.list_(_CANDIDATE_TYPE),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and the DOM ``path`` it was extracted from for each row.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments. Blocks are
    whitespace-normalized and separated by a blank line. A page with no host, or with none of its host's paths, falls
    back to its own top-scoring container. HTML is never truncated, and null HTML gives an empty string. Duplicate
    rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    host = host_of(F.col("url"))
    pages = pages.select(
        "page_id", "url", "html", F.when(host != "", F.xxhash64(host)).alias("site")
    )
    pages = pages.withColumn("page", F.xxhash64("html"))
    pages_with_host = pages.where(F.col("site").isNotNull()).select(
        "site", "page", "html"
    )
    candidates = StagedTable(
        pages_with_host.mapInArrow(
            _generate_page_candidates, from_arrow_schema(_PAGE_CANDIDATES_SCHEMA)
        )
    )
    path_votes = StagedTable(
        _aggregate_path_votes(candidates.rows.select("site", F.inline("nominations")))
    )
    ranked_paths = StagedTable(_rank_page_paths(candidates.rows, path_votes.lookup))
    candidates.discard()
    path_votes.discard()
    pages_with_paths = pages.join(ranked_paths.lookup, ["site", "page"], "left")
    schema = (
        f"{pages.select('page_id', 'url').schema.toDDL()}, text string, path string"
    )
    return pages_with_paths.mapInArrow(_extract_batches, schema)


def _aggregate_path_votes(candidates: DataFrame) -> DataFrame:
    """Aggregate votes by ``site`` and ``path``. ``is_fixed`` flags the text matching ``digest`` as template text."""
    is_constant = (F.count_distinct("rest") >= _MIN_TEMPLATE_PAGES) & (
        F.min("digest") == F.max("digest")
    )
    return candidates.groupBy("site", "path").agg(
        (is_constant & ~F.bool_or("has_title")).alias("is_fixed"),
        (F.count_if("won") < _MIN_WIN_RATE * F.count("*")).alias("is_weak"),
        F.count_if("won").alias("wins"),
        F.sum("percent").alias("support"),
        F.min("digest").alias("digest"),
    )


def _rank_page_paths(candidates: DataFrame, path_votes: DataFrame) -> DataFrame:
    """Return each distinct page's ``paths`` that have votes on its host, best first, and its template paths (``fixed``)."""
    page_paths = candidates.select(
        "site", "page", F.explode("paths").alias("path")
    ).join(path_votes, ["site", "path"])
    sort_key = F.struct("is_weak", -F.col("wins"), -F.col("support"), "path")
    paths = F.sort_array(F.collect_set(F.when(~F.col("is_fixed"), sort_key)))["path"]
    template_digests = F.map_from_entries(
        F.collect_set(F.when(F.col("is_fixed"), F.struct("path", "digest")))
    )
    return page_paths.groupBy("site", "page").agg(
        paths.alias("paths"), template_digests.alias("fixed")
    )


def _generate_page_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, candidates = [], []
        for html in batch["html"]:
            page = Page(html.as_py())
            containers = _group_containers_by_path(page)
            paths.append(list(containers))
            candidates.append(list(_select_top_candidates(page, containers)))
        yield pa.record_batch(
            [batch["site"], batch["page"], paths, candidates],
            schema=_PAGE_CANDIDATES_SCHEMA,
        )


def _select_top_candidates(
    page: Page, containers: dict[int, list[Element]]
) -> Iterator[tuple]:
    ranked = [(path, group[0]) for path, group in containers.items() if group[0].score]
    for rank, (path, container) in enumerate(ranked[:CANDIDATES_PER_PAGE]):
        percent = round(100 * container.score / ranked[0][1].score)
        digest = _text_digest(page, container)
        outside_digest = _digest(page.prose_outside([container]))
        yield path, percent, digest, outside_digest, rank == 0, container.has_title


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["html"]):
            chunk = batch[rows]
            extracted = map(
                _extract_page_text,
                *(chunk[name].to_pylist() for name in ("html", "paths", "fixed")),
            )
            texts, paths = zip(*extracted, strict=True)
            yield pa.record_batch(
                {
                    "page_id": chunk["page_id"],
                    "url": chunk["url"],
                    "text": texts,
                    "path": paths,
                }
            )


def _extract_page_text(
    html: str | None, winners: Sequence[int] | None, fixed: list[tuple[int, int]] | None
) -> tuple[str, str]:
    page = Page(html)
    containers = _group_containers_by_path(page)
    fallback = next(iter(containers.values()))
    boilerplate = [
        container
        for path, digest in fixed or ()
        for container in containers.get(path, ())
        if _text_digest(page, container) == digest
    ]
    # If the page has no prose other than the template text, treat that text as its article.
    if boilerplate and not page.prose_outside(boilerplate):
        winners = ()
    candidates = [containers[path] for path in winners or () if path in containers]
    best, *others = next(
        (group for group in candidates if _can_override(group[0], fallback[0])),
        fallback,
    )
    page.remove(boilerplate if candidates else ())
    # Merge containers that share a path into one article, unless the path ends in a bare div or td, which is too generic.
    parts = (
        [best]
        if best.step in ("div", "td")
        else sorted([best, *others], key=lambda part: part.start)
    )
    return (
        "\n\n".join(block for part in parts for block in page.blocks(part)),
        best.path,
    )


def _can_override(candidate: Element, fallback: Element) -> bool:
    """Return whether the host's candidate may replace the page's top-scoring container.

    A candidate without the title is rejected if the fallback has the title or scores far higher, since the path then
    holds something other than the article in this page's template.
    """
    return candidate.has_title or (
        not fallback.has_title and candidate.score >= _MIN_SCORE_SHARE * fallback.score
    )


def _group_containers_by_path(page: Page) -> dict[int, list[Element]]:
    """Group containers by path digest, in descending score order across and within groups. Ties go to the innermost."""
    containers: dict[int, list[Element]] = {}
    for container in sorted(
        reversed(page.containers()), key=lambda container: -container.score
    ):
        containers.setdefault(_digest(container.path), []).append(container)
    return containers


def _text_digest(page: Page, container: Element) -> int:
    return _digest("".join(page.blocks(container)))


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
