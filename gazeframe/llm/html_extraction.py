"""Extract the main text of web pages using per-host consensus on DOM paths.

Scoring a page in isolation is unreliable: user comments or a long notice can outscore a short article.
However, a host generates its pages from a few templates. Each page therefore votes for the path of its
highest-scoring container, Spark aggregates the votes per host, and each page is parsed again using the
winning paths. The same aggregation detects template boilerplate, whose text is identical on every page.

Voting shuffles only hashes, after map-side aggregation. Pages are read twice and are not shuffled as long as
the host paths are small enough to broadcast. Otherwise, a skewed host is spread across many tasks.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import with_arrow_columns
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.page_content import ScoredPage
from gazeframe.llm.urls import split_url
from gazeframe.operators.groups import MaterializedTable
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import get_unique_column_name
from gazeframe.sources.scratch import materialize

_PATH_VOTES_SCHEMA = (
    "article long, paths array<struct<path: long, is_chosen: boolean, wording: long>>"
)
_RESULT_SCHEMA = "text string, content_path string, by_consensus boolean"

# Every page contains the root path, so its count equals the host's page count.
_WHOLE_PAGE_PATH = 0


@dataclass(frozen=True)
class ConsensusThresholds:
    """Minimum count (``min_pages``) and fraction (``min_share``) of a host's pages that a template path must appear on.

    ``min_share`` bounds the number of paths per host. Pages from rarer templates fall back to their own scores.
    """

    min_pages: int = 3
    min_share: float = 0.001


def _hash_texts(texts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts)) >> 1


def _compute_path_votes(html: str) -> tuple[int | None, list[dict]]:
    """Return a hash of the page's article, and each candidate path with a hash of the text directly under it."""
    page = ScoredPage(html)
    best_index = page.best()
    if best_index is None:
        return None, []
    texts_by_path: dict[int, list[str]] = {
        page.containers[i].path: [] for i in page.candidates()
    }
    for block in page.blocks:
        texts_by_path.get(page.containers[block.container].path, []).append(block.text)
    best_path = page.containers[best_index].path
    longest_text = max(
        (block.text for block in page.blocks_in([best_index])), key=len, default=""
    )
    return _hash_texts([longest_text]), [
        {
            "path": path,
            "is_chosen": path == best_path,
            "wording": _hash_texts(texts) if texts else None,
        }
        for path, texts in texts_by_path.items()
    ]


def _compute_path_votes_batch(htmls: pa.Array) -> list:
    return list(zip(*map(_compute_path_votes, htmls.to_pylist()), strict=True))


def learn_host_paths(
    pages: DataFrame,
    thresholds: ConsensusThresholds = ConsensusThresholds(),
    url_column: str = "url",
    html_column: str = "html",
) -> MaterializedTable:
    """Materialize each ``host``'s ``winning`` (content) paths and ``fixed`` (boilerplate) paths.

    A path wins if a majority of the pages containing it voted for it. Winning paths are sorted by vote share
    and then vote count, both descending, with ties broken by the smaller hash. A path is fixed if its text is
    identical on all pages containing it even though their articles differ.
    """
    host, _ = split_url(text_or_empty(url_column))
    pages = pages.select(host.alias("host"), text_or_empty(html_column).alias("html"))
    votes_df = with_arrow_columns(
        pages.filter("host != ''"),
        [F.col("html")],
        _compute_path_votes_batch,
        _PATH_VOTES_SCHEMA,
    )
    path_stats = (
        votes_df.select("host", "article", F.inline("paths"))
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if("is_chosen").alias("n_votes"),
            F.expr(
                "count(wording) = count(*) AND min(wording) = max(wording) AND min(article) < max(article) AS is_fixed"
            ),
        )
    )
    path_stats = materialize(
        path_stats.filter(F.col("n_pages") >= thresholds.min_pages)
    )
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("load"),
        F.max(F.when(F.col("path") == _WHOLE_PAGE_PATH, F.col("n_pages"))).alias(
            "n_voters"
        ),
    )
    frequent_paths = skew_aware_join(
        path_stats, materialize_lookup(host_stats), "host", F.col("path")
    )
    frequent_paths = frequent_paths.filter(
        F.col("n_pages") >= thresholds.min_share * F.col("n_voters")
    )
    sort_key = F.expr(
        "if(2 * n_votes > n_pages, struct(-n_votes / n_pages, -n_votes, path), NULL)"
    )
    host_paths = frequent_paths.groupBy("host").agg(
        F.sort_array(F.collect_list(sort_key))["path"].alias("winning"),
        F.collect_list(F.expr("if(is_fixed, path, NULL)")).alias("fixed"),
    )
    return materialize_lookup(
        pages.groupBy("host")
        .agg(F.count("*").alias("load"))
        .join(host_paths, "host", "left")
    )


def _extract_page(
    html: str, winning: list[int] | None, fixed: list[int] | None
) -> tuple[str, str | None, bool]:
    page = ScoredPage(html)
    candidate_paths, fixed = {page.containers[i].path for i in page.candidates()}, set(
        fixed or ()
    )
    consensus_path = next(
        (path for path in winning or () if path in candidate_paths), None
    )
    if consensus_path is None and page.best() is None:
        return "", None, False
    container_indices = page.on_path(
        page.containers[page.best()].path if consensus_path is None else consensus_path
    )
    text = "\n\n".join(block.text for block in page.blocks_in(container_indices, fixed))
    return text, page.spelled_path(container_indices[0]), consensus_path is not None


def _extract_batch(*columns: pa.Array) -> list:
    return list(
        zip(
            *map(_extract_page, *(column.to_pylist() for column in columns)),
            strict=True
        )
    )


def extract_main_text(
    pages: DataFrame,
    thresholds: ConsensusThresholds = ConsensusThresholds(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, its ``content_path``, and whether that path was selected ``by_consensus``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are excluded.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    in document order with a blank line. A page with none of its host's winning paths falls back to its own
    scores, with ties going to the first container.

    NULL pages, empty pages and pages without an article produce an empty string. Long and deeply nested pages
    are parsed in full. Pages whose URL is NULL or has no host are excluded from voting. Duplicate rows each vote
    and are all returned. The three output columns are overwritten if present and all others are preserved.
    Empty input returns an empty result.
    """
    temp_columns = {
        name: get_unique_column_name(pages, name)
        for name in ("host", "winning", "fixed")
    }
    host_paths = materialize_lookup(
        learn_host_paths(
            pages, thresholds, url_column, html_column
        ).df.withColumnsRenamed(temp_columns)
    )
    html, (host, _) = text_or_empty(html_column), split_url(text_or_empty(url_column))
    joined_df = skew_aware_join(
        pages.withColumn(temp_columns["host"], host),
        host_paths,
        temp_columns["host"],
        F.struct(url_column, html),
    )
    extracted_df = with_arrow_columns(
        joined_df,
        [html, F.col(temp_columns["winning"]), F.col(temp_columns["fixed"])],
        _extract_batch,
        _RESULT_SCHEMA,
    )
    return extracted_df.drop(*temp_columns.values())
