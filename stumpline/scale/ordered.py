"""Window functions for groups that may be too large for a single task.

A standard window sends a whole group to one task. Here the rows are range-partitioned into slices of
similar size, so a large group spans many slices. The window is evaluated per slice and then corrected with
values carried over from the group's other slices. Only one group can cross each slice boundary, so the
number of corrections is proportional to the number of slices and they are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stumpline.scale.scratch import materialize
from stumpline.scale.sizing import is_small

SLICE_COLUMN = "_slice"
ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`. Each `with_` method adds columns; `rows` returns the result."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        split: bool = True,
    ) -> OrderedGroups:
        """Group `frame` by `keys`. `order` must be unique within a group; pass `split=False` if all groups are small."""
        if not split or is_small(frame):
            return cls(frame, keys, order, sliced=False)
        partitioned = frame.repartitionByRange(*keys, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
        # Range boundaries are sampled, so checkpoint to keep them identical for all downstream steps.
        return cls(materialize(partitioned), keys, order, sliced=True)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE_COLUMN)

    def with_running_sums(self, **exprs: Column) -> OrderedGroups:
        """Add cumulative sums of non-null values from the start of the group through the current row."""
        running_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        frame = self.frame.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
        )
        return replace(self, frame=self._add_earlier_slices(frame, self.keys, exprs))

    def with_group_sums(self, **exprs: Column) -> OrderedGroups:
        """Add sums of non-null values over each row's entire group."""
        full_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        frame = self.frame.withColumns(
            {name: F.sum(expr).over(full_window) for name, expr in exprs.items()}
        )
        if self.sliced:
            group_window = Window.partitionBy(*self.keys)
            other_slice_sums = {
                name: F.nullifzero(F.sum(F.sum(expr)).over(group_window) - F.sum(expr))
                for name, expr in exprs.items()
            }
            frame = self._correct(frame, self.keys, other_slice_sums, _add_offset)
        return replace(self, frame=frame)

    def with_row_number(self, output_col: str) -> OrderedGroups:
        return self.with_running_sums(**{output_col: F.lit(1)})

    def with_rank(self, output_col: str, tied_on: Sequence[str]) -> OrderedGroups:
        """Add a rank with gaps (1, 2, 2, 4). Rows tie if they are equal on `tied_on`, the leading sort columns."""
        frame = self.frame.withColumn(
            output_col, F.rank().over(self._window(self.order[: len(tied_on)]))
        )
        frame = self._add_earlier_slices(frame, self.keys, {output_col: F.lit(1)})
        frame = self._add_earlier_slices(
            frame, [*self.keys, *tied_on], {output_col: F.lit(-1)}
        )
        return replace(
            self, frame=frame.withColumn(output_col, F.col(output_col).cast("int"))
        )

    def with_neighbours(self, *columns: str) -> OrderedGroups:
        """Add `previous` and `next` structs with the lag and lead of `columns`, null at group boundaries.

        The sort order must consist of plain ascending columns.
        """
        value, window = F.struct(*columns), self._window()
        frame = self.frame.withColumns(
            {"previous": F.lag(value).over(window), "next": F.lead(value).over(window)}
        )
        if self.sliced:
            sort_key = F.struct(*self.order)
            group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
            carry_exprs = {
                "previous": F.lag(F.max_by(value, sort_key)).over(group_window),
                "next": F.lead(F.min_by(value, sort_key)).over(group_window),
            }
            frame = self._correct(frame, self.keys, carry_exprs, F.coalesce)
        return replace(self, frame=frame)

    def moving_sums(
        self, row_number_col: str, width: int, **exprs: Column
    ) -> DataFrame:
        """Return the rows with rolling sums over each row and the `width - 1` before it, given `row_number_col`.

        Groups are split into blocks, and the trailing rows of each block are replicated into the next.
        """
        if not 0 < width <= ROWS_PER_BLOCK:
            raise ValueError(f"width must be between 1 and {ROWS_PER_BLOCK}")

        def add_rolling_sums(frame: DataFrame, window: WindowSpec) -> DataFrame:
            rolling_window = window.rowsBetween(1 - width, 0)
            return frame.withColumns(
                {name: F.sum(expr).over(rolling_window) for name, expr in exprs.items()}
            )

        if not self.sliced:
            return add_rolling_sums(self.frame, self._window())
        source_block = F.floor(F.col(row_number_col) / ROWS_PER_BLOCK)
        last_block = F.floor((F.col(row_number_col) + width - 1) / ROWS_PER_BLOCK)
        blocks = self.rows.withColumn(
            "_block", F.explode(F.sequence(source_block, last_block))
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy(row_number_col)
        return (
            add_rolling_sums(blocks, window)
            .filter(F.col("_block") == source_block)
            .drop("_block")
        )

    def _window(self, order: Sequence[Column | str] = ()) -> WindowSpec:
        partition_cols = [SLICE_COLUMN, *self.keys] if self.sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*(order or self.order))

    def _add_earlier_slices(
        self, frame: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]
    ) -> DataFrame:
        if not self.sliced:
            return frame
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_exprs = {
            name: F.sum(F.sum(expr)).over(preceding_window)
            for name, expr in exprs.items()
        }
        return self._correct(frame, keys, carry_exprs, _add_offset)

    def _correct(
        self,
        frame: DataFrame,
        keys: Sequence[str],
        carry_exprs: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Aggregate `carry_exprs` per slice and group, then combine the results with the matching columns of `frame`."""
        join_key = F.struct(SLICE_COLUMN, *keys).alias("_piece")
        carry_names = {name: f"_carried_{name}" for name in carry_exprs}
        corrections = (
            self.frame.groupBy(SLICE_COLUMN, *keys)
            .agg(
                *(carry.alias(carry_names[name]) for name, carry in carry_exprs.items())
            )
            .dropna(how="all", subset=list(carry_names.values()))
            .select(join_key, *carry_names.values())
        )
        return (
            frame.select("*", join_key)
            .join(F.broadcast(corrections), "_piece", "left")
            .withColumns(
                {
                    name: combine(F.col(name), F.col(carry))
                    for name, carry in carry_names.items()
                }
            )
            .drop("_piece", *carry_names.values())
        )


def _add_offset(own: Column, carry: Column) -> Column:
    return own + F.coalesce(carry, F.lit(0))
