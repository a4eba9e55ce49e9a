"""A bounded-size Bloom filter for pruning rows with no matching join key before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has 2^20 64-bit cells. A hash's high bits select a cell, and its low bits select three bits within it.
CELL_BITS = 20
BIT_FIELDS = (0, 6, 12)
# Cells are packed into pages for broadcast. One row per cell would take several times the 8 MB of cell data.
PAGE_BITS = 7


@dataclass(frozen=True)
class BloomFilter:
    """A DataFrame-backed Bloom filter with no false negatives.

    The false positive rate is 1% at five million keys and grows beyond that, so matches must be confirmed with a join.
    """

    pages: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, key_hash: Column) -> BloomFilter:
        cells = (
            keys.withColumns(_get_bit_address(key_hash))
            .groupBy("_page", "_cell")
            .agg(F.bit_or("_bits").alias("_bits"))
        )
        sparse_pages = cells.groupBy("_page").agg(
            F.map_from_entries(F.collect_list(F.struct("_cell", "_bits"))).alias("set")
        )
        cell_indices = F.sequence(F.lit(0), F.lit(2**PAGE_BITS - 1))
        dense_page = F.transform(
            cell_indices,
            lambda index: F.coalesce(F.try_element_at("set", index), F.lit(0)),
        )
        return cls(sparse_pages.select("_page", dense_page.alias("_cells")))

    def flag(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key may be in the filter."""
        joined = df.withColumns(_get_bit_address(key_hash)).join(
            F.broadcast(self.pages), "_page", "left"
        )
        return joined.select(
            *df.columns,
            F.expr("(get(_cells, _cell) & _bits) <=> _bits").alias(output_col),
        )

    def keep(self, df: DataFrame, key_hash: Column) -> DataFrame:
        return self.flag(df, key_hash, "_passes").filter("_passes").drop("_passes")

    def for_tasks(self) -> Broadcast[np.ndarray]:
        """Broadcast the cells as an 8 MB NumPy array for use with `may_contain`."""
        pages_table = self.pages.toArrow()
        cells = np.zeros((2 ** (CELL_BITS - PAGE_BITS), 2**PAGE_BITS), np.int64)
        cells[pages_table["_page"].to_numpy()] = (
            pc.list_flatten(pages_table["_cells"]).to_numpy().reshape(-1, 2**PAGE_BITS)
        )
        return self.pages.sparkSession.sparkContext.broadcast(
            cells.ravel().view(np.uint64)
        )


def may_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned `hashes` that may be in the filter."""
    cell_values = cells[(hashes >> np.uint64(64 - CELL_BITS)).view(np.int64)]
    candidate_indices = np.flatnonzero(cell_values)
    for shift in BIT_FIELDS:
        bit_position = (hashes[candidate_indices] >> np.uint64(shift)) & np.uint64(63)
        candidate_indices = candidate_indices[
            (cell_values[candidate_indices] >> bit_position) & np.uint64(1) == 1
        ]
    return candidate_indices


def _get_bit_address(key_hash: Column) -> dict[str, Column]:
    """Map a hash to its page index (`_page`), cell index within the page (`_cell`) and bit mask (`_bits`)."""
    cell_index = F.shiftrightunsigned(key_hash, 64 - CELL_BITS).cast("int")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in BIT_FIELDS
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return {
        "_page": F.shiftright(cell_index, PAGE_BITS),
        "_cell": cell_index % 2**PAGE_BITS,
        "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), masks),
    }
