"""Skew-aware window functions that split large groups across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import add
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from logloom.operators.skew import GROUP, PIECES, SALT, find_hot_keys, mark_hot_keys
from logloom.session import materialize

_BLOCK, _PLACE = "_block", "_place"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over ordered groups of any size.

    Non-skewed groups use a regular window and need one shuffle, however many functions are applied.
    Skewed groups are range-partitioned into consecutive blocks. Each function runs within a block,
    and one summary row per block propagates the result across block boundaries. Range boundaries
    are resampled on every execution, so blocks are materialized before a function reads them twice.
    """

    window: WindowSpec
    ordinary: DataFrame
    blocks: DataFrame | None
    is_stored: bool = False
    is_filtered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Self:
        """Group rows by `keys` and sort each group by `order_by`.

        `pre_aggregate` is a within-group aggregation that must run first, such as deduplicating
        ties. Passing it here lets it share one shuffle with the windows for non-skewed groups.
        """
        window = Window.partitionBy(*keys).orderBy(*order_by)
        hot_keys = find_hot_keys(df, keys)
        if hot_keys is None:
            return cls(window, pre_aggregate(df.repartition(*keys)), None)

        marked = mark_hot_keys(df, hot_keys, keys)
        non_skewed = marked.where(col(GROUP).isNull()).select(*df.columns)
        skewed = marked.where(col(GROUP).isNotNull()).select(*df.columns)
        # Salting lets rows that tie on all sort columns be split across blocks.
        blocks = (
            mark_hot_keys(pre_aggregate(skewed), hot_keys, keys)
            .withColumn(SALT, spark_partition_id())
            .repartitionByRange(GROUP, *order_by, SALT)
            .sortWithinPartitions(GROUP, *order_by)
            .withColumns(
                {_BLOCK: spark_partition_id(), _PLACE: monotonically_increasing_id()}
            )
            .drop(PIECES, SALT)
        )
        return cls(window, pre_aggregate(non_skewed.repartition(*keys)), blocks)

    def with_column(self, name: str, value: Column) -> Self:
        """Add or replace a column that depends only on the current row."""
        return self._each_part(lambda df: df.withColumn(name, value))

    def drop(self, *names: str) -> Self:
        """Drop columns so that they are not materialized with the blocks."""
        return self._each_part(lambda df: df.drop(*names))

    def where(self, condition: Column) -> Self:
        """Filter rows. Subsequent window functions see only the matching rows."""
        return replace(
            self._each_part(lambda df: df.where(condition)), is_filtered=True
        )

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group."""

        def row_number(window: WindowSpec) -> Column:
            return F.row_number().over(window).cast("bigint")

        if self.blocks is None or self.is_filtered:
            return self._with_window(
                name, row_number, count("*"), _sum_preceding, combine=add
            )

        # Unfiltered blocks are already numbered and only need an offset, which avoids shuffling
        # them. There is at most one offset per range partition, plus one per hot key.
        blocks = self._stored_blocks()
        preceding_count = _sum_preceding(
            count("*"), Window.partitionBy(GROUP).orderBy(_BLOCK)
        )
        offsets = blocks.groupBy(GROUP, _BLOCK).agg(
            (preceding_count + 1 - F.min(_PLACE)).alias(name)
        )
        with_offsets = blocks.join(broadcast(offsets), [GROUP, _BLOCK])
        return replace(
            self,
            ordinary=self.ordinary.withColumn(name, row_number(self.window)),
            blocks=with_offsets.withColumn(name, col(name) + col(_PLACE)),
            is_stored=True,
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous row's value (lag). Nullable values must be wrapped in a struct."""
        return self._with_window(
            name,
            inside=lag(value).over,
            summary=max_by(value, _PLACE),
            across=lambda last, window: lag(last).over(window),
            combine=coalesce,
        )

    def with_next(self, name: str, value: Column) -> Self:
        """Add the next row's value (lead). Nullable values must be wrapped in a struct."""
        return self._with_window(
            name,
            inside=lead(value).over,
            summary=min_by(value, _PLACE),
            across=lambda first, window: lead(first).over(window),
            combine=coalesce,
        )

    def with_greatest_before(self, name: str, value: Column) -> Self:
        """Add the maximum non-null value over all preceding rows in the group."""
        return self._with_window(
            name,
            inside=lambda window: F.max(value).over(_preceding_frame(window)),
            summary=F.max(value),
            across=lambda block_max, window: F.max(block_max).over(
                _preceding_frame(window)
            ),
            combine=greatest,
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        if self.blocks is None:
            return self.ordinary
        return self.ordinary.unionByName(self.blocks.drop(GROUP, _BLOCK, _PLACE))

    def _each_part(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        blocks = None if self.blocks is None else transform(self.blocks)
        return replace(
            self, ordinary=transform(self.ordinary), blocks=blocks, is_stored=False
        )

    def _stored_blocks(self) -> DataFrame:
        return self.blocks if self.is_stored else materialize(self.blocks)

    def _with_window(
        self,
        name: str,
        inside: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Apply `inside` per block and `combine` it with `across` over the block summaries."""
        non_skewed = self.ordinary.withColumn(name, inside(self.window))
        if self.blocks is None:
            return replace(self, ordinary=non_skewed)

        materialized = self._stored_blocks()
        block_window = Window.partitionBy(GROUP).orderBy(_BLOCK)
        row_window = Window.partitionBy(GROUP, _BLOCK).orderBy(_PLACE)
        cross_block_values = (
            materialized.groupBy(GROUP, _BLOCK)
            .agg(summary.alias("_summary"))
            .select(
                GROUP, _BLOCK, across(col("_summary"), block_window).alias("_carried")
            )
        )
        blocks = (
            materialized.withColumn(name, inside(row_window))
            .join(cross_block_values.hint("shuffle_hash"), [GROUP, _BLOCK])
            .withColumn(name, combine(col(name), col("_carried")))
            .drop("_carried")
        )
        return replace(self, ordinary=non_skewed, blocks=blocks, is_stored=True)
