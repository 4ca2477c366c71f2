"""A blocked Bloom filter for 64-bit hashes, built and probed using only built-in Spark functions.

All bits for a hash are set in one 64-bit cell (Putze, Sanders and Singler, 2007), so building is a ``bit_or``
aggregation and probing is a single broadcast join. Cells are grouped into pages to amortize per-row overhead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import stored

_BITS_PER_HASH = 6
_CELLS_PER_PAGE = 64
# Cell data plus the per-row overhead of a broadcast table.
_PAGE_BYTES = 8 * _CELLS_PER_PAGE + 96


@dataclass(frozen=True)
class BloomFilter:
    """Paged Bloom filter. ``table`` holds the ``cells`` of each non-empty ``page``; ``pages`` is the total count."""

    table: DataFrame
    pages: int

    @classmethod
    def of(cls, hashes_df: DataFrame, num_items: int, max_bytes: int) -> BloomFilter:
        """Build a filter from the ``hash`` column: one cell per item if ``max_bytes`` allows, and at least one page."""
        num_pages = max(
            min(num_items // _CELLS_PER_PAGE + 1, max_bytes // _PAGE_BYTES), 1
        )
        cells_df = hashes_df.groupBy(
            _page_index(num_pages).alias("page"), _cell_index().alias("cell")
        ).agg(F.bit_or(_bit_mask()).alias("bits"))
        pages_df = cells_df.groupBy("page").agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "bits"))).alias("filled")
        )
        cell_indices = F.sequence(F.lit(0), F.lit(_CELLS_PER_PAGE - 1))
        dense_cells = F.transform(
            cell_indices,
            lambda cell: F.coalesce(F.try_element_at("filled", cell), F.lit(0)),
        )
        return cls(
            stored(pages_df.select("page", dense_cells.alias("cells"))), num_pages
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a ``suspect`` column that is true for every inserted ``hash`` and a few false positives. No shuffle."""
        joined_df = df.withColumn("page", _page_index(self.pages)).join(
            F.broadcast(self.table), "page", "left"
        )
        might_contain = (
            F.get("cells", _cell_index())
            .bitwiseAND(_bit_mask())
            .eqNullSafe(_bit_mask())
        )
        return joined_df.select(*df.columns, might_contain.alias("suspect"))


def _page_index(num_pages: int) -> Column:
    return F.pmod(F.xxhash64("hash"), F.lit(num_pages))


def _cell_index() -> Column:
    return F.pmod(
        F.shiftright("hash", 6 * _BITS_PER_HASH), F.lit(_CELLS_PER_PAGE)
    ).cast("int")


def _bit_mask() -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {6 * n}) & 63))"
            for n in range(_BITS_PER_HASH)
        )
    )
