"""Extract the main text of web pages by voting across pages from the same host.

Scored in isolation, a page with a short article and a long sidebar yields the wrong container. Pages on a host share
templates, so each page votes for the tag-and-class path of its best container, and a second pass extracts every page
using its host's winning paths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stumpline.llm.arrays import split_batches_by_bytes
from stumpline.llm.frames import salted_join_groups, text_or_empty
from stumpline.llm.html_outline import Outline
from stumpline.scale.scratch import stash

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
EXTRACTED_SCHEMA = "page_id long, url string, text string, path string"


def extract_main_text(
    pages: DataFrame,
    separator: str = " ",
    max_templates: int = 4,
    min_share: float = 0.1,
) -> DataFrame:
    """Extract the article `text` and its container `path` for each row of `page_id`, `url` and `html`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by `separator`.

    Up to `max_templates` paths are selected per host, ranked by vote count with ties broken by path. Each needs at
    least two votes and at least `min_share` of the host's votes. A page uses the highest-ranked path it contains,
    falling back to its own best container.

    Null, empty or boilerplate-only HTML gives an empty text. Long pages are not truncated. A page without a host does
    not vote and always uses its own best container. Duplicate rows and rows with a null id are extracted and vote like
    any other. Other columns are ignored. Empty input gives an empty result.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.regexp_extract(F.lower(text_or_empty("url")), HOST_PATTERN, 1).alias("host"),
        text_or_empty("html").alias("text"),
    )
    winners = stash(
        _select_top_paths(_count_path_votes(pages), max_templates, min_share)
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            blocks, paths = zip(
                *map(
                    _extract_main_blocks,
                    batch["text"].to_pylist(),
                    batch["paths"].to_pylist(),
                )
            )
            texts = pa.array(
                [separator.join(page_blocks) for page_blocks in blocks], pa.string()
            )
            columns = [
                batch["page_id"],
                batch["url"],
                texts,
                pa.array(paths, pa.string()),
            ]
            yield pa.record_batch(columns, ["page_id", "url", "text", "path"])

    return salted_join_groups(pages, winners, ["host"], "pages", "left").mapInArrow(
        extract_batches, EXTRACTED_SCHEMA
    )


def _count_path_votes(pages: DataFrame) -> DataFrame:
    """Count `votes` per `host` and `path`. Pages without prose are counted under a null path."""

    def find_best_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            best_containers = (
                Outline(html).best_container() for html in batch["text"].to_pylist()
            )
            paths = pa.array(
                [container and container.path for container in best_containers],
                pa.string(),
            )
            yield pa.record_batch({"host": batch["host"], "path": paths})

    page_paths = pages.select("host", "text").mapInArrow(
        find_best_paths, "host string, path string"
    )
    return stash(page_paths.groupBy("host", "path").agg(F.count("*").alias("votes")))


def _select_top_paths(
    votes: DataFrame, max_templates: int, min_share: float
) -> DataFrame:
    """Return the page count (`pages`) and the winning `paths` in rank order for each host with multiple pages."""
    host_totals = votes.groupBy("host").agg(
        F.sum("votes").alias("pages"),
        F.sum(F.when(F.isnotnull("path"), F.col("votes"))).alias("valid"),
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    top_paths = (
        votes.filter("host <> '' AND path IS NOT NULL AND votes > 1")
        .withColumn("place", rank)
        .filter(F.col("place") <= max_templates)
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path", "votes"))).alias(
                "leading"
            )
        )
    )
    paths = F.filter(
        "leading", lambda candidate: candidate["votes"] >= min_share * F.col("valid")
    )["path"]
    return (
        host_totals.filter("pages > 1")
        .join(top_paths, "host", "left")
        .select("host", "pages", paths.alias("paths"))
    )


def _extract_main_blocks(
    html: str, winners: Sequence[str] | None
) -> tuple[list[str], str | None]:
    outline = Outline(html)
    for path in winners or ():
        if containers := outline.containers_at(path):
            return outline.blocks(containers), path
    best = outline.best_container()
    return (outline.blocks([best]), best.path) if best else ([], None)
