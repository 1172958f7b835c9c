"""Extract the main text of web pages by comparing each with its nearest neighbour by URL."""

from collections.abc import Iterator
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from triplake.llm.batches import Batches, rows_to_batches, blocks, batches_to_rows
from triplake.llm.html_lines import parse_page
from triplake.llm.page_diff import Layout
from triplake.llm.ranges import compute_range_ids
from triplake.session import get_shuffle_partitions

# Captures the host (group 1) and path (group 2) of a URL.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared_lines": pa.int64(),
    }
)
_PAGES_PER_BATCH = 256


class _ParsedPage(NamedTuple):
    page_id: int | None
    url: str | None
    host: str | None
    path: str | None
    layout: Layout
    # Number of output rows to emit; 0 for a boundary page replicated from an adjacent range.
    rows: int


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract `text`, `partner_id` and `n_shared_lines` from `html`, keeping `page_id` and `url`.

    Pages are sorted by host and path. A page's partner is whichever of its two neighbours shares
    the longer path prefix, provided that it has the same host and is not a duplicate of the page.
    See `page_diff` for how the two are compared. Without a partner (for example, with a null URL),
    extraction relies on markup alone.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are separated by one newline. The text is empty for null HTML or a page without an
    article. Duplicate rows each produce the same result.

    Pages are shuffled once, range-partitioned by URL, so a large host is spread across many tasks.
    Boundary pages are replicated to adjacent ranges, so the result is independent of partitioning.
    """
    url = make_valid_utf8("url")
    key = struct(
        lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_replace(regexp_extract(url, _URL_PATTERN, 2), "/$", "").alias("path"),
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
    )
    keyed_df = pages.select(key.alias("key"), make_valid_utf8("html").alias("html"))
    range_id, num_ranges = compute_range_ids(
        keyed_df, get_shuffle_partitions(pages.sparkSession)
    )
    ranged_df = keyed_df.withColumn("home", range_id)
    # Safe to broadcast: one row per range, and at most `ranges.MAX_RANGES` ranges.
    bounds = ranged_df.groupBy("home").agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    target_ranges = "sequence(home - int(key = first), home + int(key = last))"
    return (
        ranged_df.join(broadcast(bounds), "home")
        .selectExpr("key", "html", "home", f"explode({target_ranges}) AS range_no")
        .where(col("range_no").between(0, num_ranges - 1))
        .repartitionById(num_ranges, "range_no")
        .sortWithinPartitions("key", "html")
        .selectExpr(
            "key.page_id", "key.url", "key.host", "key.path", "html", "home = range_no"
        )
        .mapInArrow(_extract_partition, from_arrow_schema(_EXTRACTED_SCHEMA))
    )


def _extract_partition(batches: Batches) -> Batches:
    def parse_pages() -> Iterator[_ParsedPage]:
        for (*key, html, is_primary), duplicates in groupby(
            batches_to_rows(blocks(batches, "html"))
        ):
            layout = Layout(parse_page(html or ""))
            yield _ParsedPage(*key, layout, sum(is_primary for _ in duplicates))

    def extract_rows() -> Iterator[tuple]:
        prev_page = page = None
        for next_page in chain(parse_pages(), [None]):
            if page and page.rows:
                row = _extract_article(
                    page, [other for other in (prev_page, next_page) if other]
                )
                yield from (row for _ in range(page.rows))
            prev_page, page = page, next_page

    return rows_to_batches(extract_rows(), _EXTRACTED_SCHEMA, _PAGES_PER_BATCH)


def _extract_article(page: _ParsedPage, neighbours: list[_ParsedPage]) -> tuple:
    candidates = [
        other for other in neighbours if page.host and other.host == page.host
    ]
    candidates.sort(key=lambda other: -len(commonprefix([page.path, other.path])))
    partner_id, shared = None, set()
    for other in candidates:
        if (lines := page.layout.shared_with(other.layout)) is not None:
            partner_id, shared = other.page_id, lines
            break
    return (
        page.page_id,
        page.url,
        "\n".join(page.layout.article(shared)),
        partner_id,
        len(shared),
    )
