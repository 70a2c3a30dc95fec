"""Main text extraction from web pages, using per-host consensus on the content path.

Scoring a page in isolation is unreliable: comments or a legal notice may be longer than the
article. However, a host generates its pages from a few templates. Each page therefore votes for
the DOM path of its highest-scoring container, Spark aggregates the votes per host, and a second
pass extracts each page's text at the selected paths.
"""

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from tickstrata.llm.batches import apply_in_slices
from tickstrata.llm.columns import attach, sanitise_text, with_struct_fields
from tickstrata.llm.page_outline import Outline
from tickstrata.operators.joins import join_lookup
from tickstrata.sinks.scratch import materialize

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}
# Fraction of a nested container's text score that is propagated to its parent.
NESTING_DECAY = 0.6
ARTICLE_BONUS = 2.0
HEADLINE_BONUS = 1.8
# Minimum link count and link density for a list or container to be classified as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8


def extract_main_text(
    pages: DataFrame,
    *,
    min_votes: int = 2,
    min_share: float = 0.2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``, the ``content_path`` it was extracted from, and ``by_consensus``.

    The text blocks at that path are joined by single spaces in document order, excluding
    boilerplate such as menus, adverts, forms and comments. A page with no host, or with none of its
    host's consensus paths, falls back to its own highest-scoring container, with ties broken by
    document order. A null, empty or boilerplate-only page yields empty text and a null path.
    """
    host = _extract_host(url_column)
    consensus_paths = select_content_paths(
        pages, min_votes, min_share, url_column=url_column, html_column=html_column
    )
    # Materialize the lookup table so that Spark can use its size to decide whether to broadcast it.
    path_lookup = materialize(consensus_paths.toDF("key", "content_path"))

    @arrow_udf("text STRING, content_path STRING, by_consensus BOOLEAN")
    def extract(html_docs: pa.Array, path_lists: pa.Array) -> pa.Array:
        rows = zip(html_docs, path_lists, strict=True)
        results = [
            Page(html.as_py()).extract(paths.as_py() or ()) for html, paths in rows
        ]
        fields = {
            "text": pa.string(),
            "content_path": pa.string(),
            "by_consensus": pa.bool_(),
        }
        return pa.array(results, pa.struct(fields))

    joined = attach(pages, host, path_lookup)
    return with_struct_fields(
        joined, extract(sanitise_text(html_column), "content_path")
    )


def select_content_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ``paths`` per ``host`` that meet ``min_votes`` and ``min_share``, most votes first.

    Pages with identical text at a path count as one vote, so duplicate rows and site-wide notices
    cannot dominate. Ties are broken by higher text score, then by path name. ``min_share`` bounds
    the list length, and votes are partially aggregated before the shuffle, so hosts of any size
    are supported.
    """
    if not 0 < min_share <= 1:
        raise ValueError("The share of votes must lie in (0, 1].")

    def compute_votes(html_docs: pa.Array) -> pa.Array:
        fields = {"path": pa.string(), "score": pa.int64(), "content": pa.binary()}
        return pa.array(
            [Page(html).vote() for html in html_docs.to_pylist()], pa.struct(fields)
        )

    vote = apply_in_slices(
        compute_votes,
        "path STRING, score BIGINT, content BINARY",
        sanitise_text(html_column),
    )
    page_votes = pages.select(
        _extract_host(url_column).alias("host"), vote.alias("ballot")
    )
    vote_counts = page_votes.groupBy("host", col("ballot.path").alias("path")).agg(
        count_distinct("ballot.content").alias("votes"),
        F.sum("ballot.score").alias("score"),
    )
    valid_votes = materialize(vote_counts).dropna(subset=["host", "path"])
    host_totals = valid_votes.groupBy("host").agg(F.sum("votes").alias("cast"))
    sort_key = struct(-col("votes"), -col("score"), "path")
    return (
        join_lookup(
            valid_votes.filter(col("votes") >= min_votes), host_totals, "host", "inner"
        )
        .filter(col("votes") / col("cast") >= min_share)
        .groupBy("host")
        .agg(sort_array(collect_list(sort_key))["path"].alias("paths"))
    )


class Page:
    """A parsed HTML page with boilerplate detection, container scoring and text extraction."""

    def __init__(self, source: str):
        outline = Outline(source.removeprefix("\N{BYTE ORDER MARK}"))
        self.elements = outline.elements
        dropped = self._furniture(outline)
        self.blocks = [block for block in outline.blocks if not dropped[block.element]]
        # Elements with the same generalised path share a path id; boilerplate has no path.
        self._numbers: dict[tuple[int, str], int] = {}
        self._path_of = [0] * len(self.elements)
        for index, element in enumerate(self.elements[1:], 1):
            path_key = (self._path_of[element.parent], element.step)
            self._path_of[index] = (
                -1 if dropped[index] else self._numbers.setdefault(path_key, index)
            )

    def vote(self) -> tuple[str | None, int, bytes | None]:
        """Return the best container's path and score, and a hash of the text at that path."""
        if not self.blocks:
            return None, 0, None
        best_index, score = self._best_container()
        content_hash = xxhash.xxh3_64_digest(
            self._text_at(self._path_of[best_index]).encode()
        )
        return self._path_name(best_index), int(score), content_hash

    def extract(self, consensus_paths: Sequence[str]) -> tuple[str, str | None, bool]:
        """Extract the text at the first matching path, falling back to the best container."""
        if not self.blocks:
            return "", None, False
        for path in consensus_paths:
            path_id = 0
            for step in path.split("/")[1:]:
                path_id = self._numbers.get((path_id, step))
            if path_id is not None:
                return self._text_at(path_id), path, True
        best_index, _ = self._best_container()
        return (
            self._text_at(self._path_of[best_index]),
            self._path_name(best_index),
            False,
        )

    def _furniture(self, outline: Outline) -> list[bool]:
        """Return a mask of the elements to drop as boilerplate.

        A container holding ``<main>``, or the headline and most of the text, is not boilerplate.
        """
        chars, link_chars, n_links, n_paragraphs = (
            [0] * len(self.elements) for _ in range(4)
        )
        for block in outline.blocks:
            chars[block.element] += len(block.text)
            link_chars[block.element] += block.link_chars
            n_links[block.element] += block.n_links
            n_paragraphs[block.element] += self.elements[block.element].tag == "p"
        n_main_tags = [int(element.tag == "main") for element in self.elements]
        n_headlines = [int(element.tag == "h1") for element in self.elements]
        for totals in (
            chars,
            link_chars,
            n_links,
            n_paragraphs,
            n_main_tags,
            n_headlines,
        ):
            for index in range(len(self.elements) - 1, 0, -1):
                totals[self.elements[index].parent] += totals[index]

        dropped = [False] * len(self.elements)
        for index, element in enumerate(self.elements[1:], 1):
            has_article = (
                n_headlines[index]
                and n_paragraphs[index]
                and 2 * chars[index] > chars[0]
            )
            is_wrapper = element.tag in CONTAINER_TAGS and (
                n_main_tags[index] or has_article
            )
            is_menu = (
                element.tag in ("div", "ol", "section", "td", "ul")
                and n_links[index] >= MENU_LINKS
                and link_chars[index] >= MENU_LINK_SHARE * chars[index]
            )
            is_boilerplate = (element.furniture or is_menu) and not is_wrapper
            dropped[index] = dropped[element.parent] or element.unread or is_boilerplate
        return dropped

    def _best_container(self) -> tuple[int, float]:
        weighted_chars = [0.0] * len(self.elements)
        total_chars = [0.0] * len(self.elements)
        has_headline = [False] * len(self.elements)
        for block in self.blocks:
            weighted_chars[block.element] += len(block.text) - block.link_chars
            total_chars[block.element] = weighted_chars[block.element]
            has_headline[block.element] = self.elements[block.element].tag == "h1"
        best_index, best_score = 0, 0.0
        for index in range(len(self.elements) - 1, -1, -1):
            parent = self.elements[index].parent
            tag = self.elements[index].tag
            if tag in CONTAINER_TAGS:
                score = (
                    ARTICLE_BONUS * total_chars[index]
                    if tag == "article"
                    else weighted_chars[index]
                )
                score *= HEADLINE_BONUS if index and has_headline[index] else 1
                if score >= best_score:
                    best_index, best_score = index, score
            if index:
                weighted_chars[parent] += weighted_chars[index] * (
                    NESTING_DECAY if tag in CONTAINER_TAGS else 1
                )
                total_chars[parent] += total_chars[index]
                has_headline[parent] |= (
                    has_headline[index] and tag not in CONTAINER_TAGS
                )
        return best_index, best_score

    def _path_name(self, index: int) -> str:
        steps = []
        while index >= 0:
            steps.append(self.elements[index].step)
            index = self.elements[index].parent
        return "body" + "/".join(reversed(steps))

    def _text_at(self, path_id: int) -> str:
        in_subtree = [path_id == 0] * len(self.elements)
        for index, element in enumerate(self.elements[1:], 1):
            in_subtree[index] = (
                in_subtree[element.parent] or self._path_of[index] == path_id
            )
        return " ".join(
            block.text for block in self.blocks if in_subtree[block.element]
        )


def _extract_host(url_column: str) -> Column:
    return nullif(
        regexp_extract(lower(sanitise_text(url_column)), HOST_PATTERN, 1), lit("")
    )
