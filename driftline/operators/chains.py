"""Traverse backward-paginated scrapes to determine whether they completed or where to resume them.

Each request fetches the bars up to an ``end_time``, and the next request's end time is the time of the first
bar in the response. The pages of a series therefore form a linked chain that starts at its maximum end time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import materialize, materialize_with_metrics
from driftline.functions.documents import get_integer_at
from driftline.operators.payloads import is_valid_bar, with_elements
from driftline.operators.versions import get_latest_per_key

# Page size of a spot request, in bars. A response of any other size ends the scrape.
SPOT_PAGE_BARS = 1000


def futures_resume_points(history_pages: DataFrame) -> DataFrame:
    """Return ``resume_points`` per symbol. A futures scrape ends with a page that starts at its own end time."""
    start_time = get_integer_at(F.get(F.filter("elements", is_valid_bar), 0), "$[0]")
    pages = with_elements(history_pages).withColumn("start", start_time)
    pagination_cols = {
        "usable": F.expr("start <= end_time"),
        "wanted": F.expr("nullif(start, end_time)"),
    }
    return resume_points(pages.withColumns(pagination_cols), ["symbol"])


def spot_resume_points(
    spot_pages: DataFrame, page_size: int = SPOT_PAGE_BARS
) -> DataFrame:
    """Return ``resume_points`` per pair and interval. A spot scrape ends with a page that is not full."""
    is_full = F.array_size("elements") == page_size
    pages = with_elements(spot_pages).withColumn(
        "wanted", F.when(is_full, get_integer_at(F.get("elements", 0), "$[0]"))
    )
    return resume_points(
        pages.withColumn("usable", ~is_full | F.expr("wanted < end_time")),
        ["symbol", "bar_interval"],
    )


def resume_points(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' chain length (``page_count``), ``complete`` flag and, if incomplete, ``resume_end_time``.

    On a ``usable`` page, ``wanted`` is the earlier end time to request next, or null for the last page.
    Usable pages are deduplicated by end time, keeping the latest fetch. Traversal uses pointer jumping,
    so a chain of ``n`` pages takes ``log2(n)`` joins and is never collected into a single task.
    """
    pages = materialize(
        pages.select(*keys, "end_time", "fetched_at", "page_id", "usable", "wanted")
    )
    latest_pages = get_latest_per_key(
        pages.filter("usable"), [*keys, "end_time"], ["fetched_at", "page_id"]
    )
    # The head of each chain is a sentinel link with no page and a null end time.
    heads = pages.groupBy(*keys).agg(
        F.max("end_time").alias("wanted"), F.expr("0L AS page_count")
    )
    links = latest_pages.selectExpr(*keys, "end_time", "wanted", "1L AS page_count")
    links = links.unionByName(heads, allowMissingColumns=True).withColumn(
        "settled", F.isnull("wanted")
    )
    open_chain_count = 1
    while open_chain_count:
        links, metrics = materialize_with_metrics(
            _jump_pointers(links, keys),
            open_chains=F.expr("count_if(end_time IS NULL AND NOT settled)"),
        )
        open_chain_count = metrics["open_chains"]
    return links.filter("end_time IS NULL").selectExpr(
        *keys, "page_count", "wanted IS NULL AS complete", "wanted AS resume_end_time"
    )


def _jump_pointers(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each unresolved link with its successor. Links without a successor are marked ``settled``."""
    successors = links.filter("end_time IS NOT NULL").selectExpr(
        *keys, "end_time AS wanted", "struct(wanted, page_count, settled) AS successor"
    )
    updated_links = (
        links.filter("NOT settled")
        .join(successors, [*keys, "wanted"], "left")
        .selectExpr(
            *keys,
            "end_time",
            "if(successor IS NULL, wanted, successor.wanted) AS wanted",
            "page_count + coalesce(successor.page_count, 0) AS page_count",
            "coalesce(successor.settled, true) AS settled",
        )
    )
    # Rebalance so that the union does not increase the partition count on every iteration.
    return updated_links.unionByName(links.filter("settled")).hint("rebalance")
