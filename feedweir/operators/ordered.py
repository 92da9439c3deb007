"""Skew-resistant window functions for groups that are too large for one task.

A plain window sends a whole group to one task, and a single topic partition or patient ID can hold
a third of all rows. These operators split each group into blocks and process them in parallel.
Only one or two rows per block reach the group's task, to propagate results across block boundaries.
"""

import functools
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweir.operators.records import flatten_struct
from feedweir.workspace import materialize

_OFFSET_BLOCK_BITS = 14
_SALT_BUCKETS = 1024
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def offset_block(offset_col: str = "msg_offset") -> Column:
    """Bucket offsets into blocks of 16,384, so a block holds at most that many messages."""
    return F.shiftright(offset_col, _OFFSET_BLOCK_BITS)


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `order_by` and materialize it with the partition ID as `block`.

    Block numbers are non-decreasing in sort order, and blocks are roughly equal in size regardless
    of the value distribution. `df` is read twice.
    """
    partitioned = df.repartitionByRange(*order_by)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


class BlockedWindow:
    """A window partitioned by `keys` and sorted by `order_by`, evaluated in parallel blocks.

    `order_by` must be unique within a group, and block numbers must be non-decreasing in that
    order, e.g. offset ranges or time buckets. Each additional entry in `blocks` subdivides the
    previous level, for cases where many rows share a timestamp. Keys and blocks must not be null.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str], *blocks: Column):
        self._order = list(order_by)
        self._blocks = {f"_block_{depth}": block for depth, block in enumerate(blocks)}
        # Partition columns at each depth, from the whole group down to the finest block.
        self._pieces = [
            [*keys, *list(self._blocks)[:depth]] for depth in range(len(blocks) + 1)
        ]

    @classmethod
    def by_offset(cls, keys: Sequence[str]) -> Self:
        """Create a window ordered by message offset; `keys` must include topic and partition."""
        return cls(keys, ["msg_offset"], offset_block())

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` and `next`: lag and lead structs of `columns`, null at a group's ends."""
        payload = F.struct(*columns)
        at_boundary = F.col("previous").isNull() | F.col("next").isNull()
        unresolved = df.withColumns(
            self._blocks | dict.fromkeys(("previous", "next"), F.lit(None))
        )
        parts = []
        for partition_cols in reversed(self._pieces):
            window = Window.partitionBy(*partition_cols).orderBy(*self._order)
            neighbours = {
                "previous": F.coalesce("previous", F.lag(payload).over(window)),
                "next": F.coalesce("next", F.lead(payload).over(window)),
            }
            # Force a shuffle; otherwise Spark would reuse an upstream join's partitioning by key.
            linked = unresolved.repartition(*partition_cols).withColumns(neighbours)
            parts.append(
                linked
                if partition_cols is self._pieces[0]
                else linked.filter(~at_boundary)
            )
            unresolved = linked.filter(at_boundary)
        return functools.reduce(DataFrame.union, parts).drop(*self._blocks)

    def _with_running(
        self, df: DataFrame, value: Column, agg_func: Callable[[Column], Column]
    ) -> tuple[DataFrame, list[str]]:
        """Add the group aggregate `_group` and a partial aggregate of preceding rows per depth."""
        partial_cols = [f"_earlier_{depth}" for depth in range(len(self._pieces))]

        def prefix_scan(
            level_df: DataFrame, order_by: list[str], expr: Column, depth: int
        ) -> DataFrame:
            partition_cols = self._pieces[depth]
            window = Window.partitionBy(*partition_cols)
            prefix_agg = agg_func(expr).over(
                window.orderBy(*order_by).rowsBetween(*_PRECEDING_ROWS_FRAME)
            )
            scanned = level_df.repartition(*partition_cols).withColumn(
                partial_cols[depth], prefix_agg
            )
            if depth == 0:
                return scanned.withColumn("_group", agg_func(expr).over(window))
            subtotals = level_df.groupBy(*partition_cols).agg(
                agg_func(expr).alias("_subtotal")
            )
            block_prefixes = prefix_scan(
                subtotals, partition_cols[-1:], F.col("_subtotal"), depth - 1
            )
            return scanned.join(block_prefixes.drop("_subtotal"), partition_cols)

        return (
            prefix_scan(
                df.withColumns(self._blocks), self._order, value, len(self._blocks)
            ),
            partial_cols,
        )

    def with_sum_before(
        self, df: DataFrame, value: Column, output_col: str, total: str | None = None
    ) -> DataFrame:
        """Add the sum of `value` over preceding rows, and optionally the group's sum as `total`."""
        running, partial_cols = self._with_running(df, value, F.sum)
        sums = [sum(map(F.zeroifnull, partial_cols)).alias(output_col)]
        if total is not None:
            sums.append(F.col("_group").alias(total))
        return running.select(*df.columns, *sums)

    def with_max_before(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the maximum of `value` over preceding rows; null for a group's first row."""
        running, partial_cols = self._with_running(df, value, F.max)
        return running.select(*df.columns, F.greatest(*partial_cols).alias(output_col))


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_picked")
    )
    return flatten_struct(deduplicated, "_picked").select(*df.columns)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. Map-side aggregation prevents skew from hot keys."""
    return _one_per_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. See `last_per_key`."""
    return _one_per_key(df, keys, order_by, F.min_by)


def _with_group_aggregate(
    df: DataFrame,
    key: str,
    member_col: str,
    output_col: str,
    partial_agg: Column,
    merge_func: Callable,
) -> DataFrame:
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(member_col), F.lit(_SALT_BUCKETS))
    )
    totals = (
        salted.groupBy(key, "_salt")
        .agg(partial_agg.alias(output_col))
        .withColumn(output_col, merge_func(output_col).over(Window.partitionBy(key)))
    )
    return salted.join(totals, [key, "_salt"]).select(*df.columns, output_col)


def with_group_min(
    df: DataFrame, key: str, member_col: str, output_col: str
) -> DataFrame:
    """Add each group's minimum `member_col` as `output_col`, salting the key by `member_col`."""
    return _with_group_aggregate(
        df, key, member_col, output_col, F.min(member_col), F.min
    )


def with_group_size(
    df: DataFrame, key: str, member_col: str, output_col: str
) -> DataFrame:
    """Add each group's row count as `output_col`, salting the key by `member_col`."""
    return _with_group_aggregate(df, key, member_col, output_col, F.count("*"), F.sum)
