"""Window functions over groups that may be too large for one task.

A standard window sorts all rows of a key in one task, which fails for a skewed key such as an omnibus account.
Here the rows are range-partitioned by key and sort order into evenly sized *chunks*, so a large group spans many
chunks. Windows run within each chunk, and per-chunk summaries supply the carry-over from the other chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from assaylake.operators.joins import lookup_join
from assaylake.session import materialize

_CHUNK_COLUMN = "_chunk"

# Window frames that support chunked evaluation, as offsets from the current row.
WindowFrame = tuple[int, int]
RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
BEFORE = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be evaluated per chunk and then merged.

    Attributes:
        value: The input expression.
        summarize: Aggregates the values of one chunk, given the sort key.
        within: Applies the function to the values of one chunk.
        across: Applies the function to a group's chunk summaries to compute each chunk's carry-over.
        combine: Merges the chunk-local result with the carry-over; either may be null.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    within: Callable[[Column, WindowSpec], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _aggregate_over(
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    value: Column,
    frame: WindowFrame,
) -> ChunkedWindowFunction:
    """Build a chunked aggregate. The carry-over covers the preceding chunks, or all chunks for an unbounded frame."""
    is_running = frame != UNBOUNDED_FRAME
    return ChunkedWindowFunction(
        value,
        summarize=lambda values, sort_key: aggregate(values),
        within=lambda values, window: aggregate(values).over(
            window.rowsBetween(*frame)
        ),
        across=lambda values, window: aggregate(values).over(
            window.rowsBetween(*(BEFORE if is_running else frame))
        ),
        combine=merge if is_running else lambda local, carry: coalesce(carry, local),
    )


def sum_over(
    value: Column, frame: WindowFrame = RUNNING_FRAME
) -> ChunkedWindowFunction:
    return _aggregate_over(
        F.sum, lambda local, carry: coalesce(local + carry, local, carry), value, frame
    )


def max_over(
    value: Column, frame: WindowFrame = RUNNING_FRAME
) -> ChunkedWindowFunction:
    return _aggregate_over(F.max, greatest, value, frame)


def row_number() -> ChunkedWindowFunction:
    return sum_over(lit(1))


def _offset_function(
    offset_fn: Callable, boundary_agg: Callable, value: Column
) -> ChunkedWindowFunction:
    def apply_offset(values: Column, window: WindowSpec) -> Column:
        return offset_fn(values).over(window)

    return ChunkedWindowFunction(
        value,
        summarize=boundary_agg,
        within=apply_offset,
        across=apply_offset,
        combine=coalesce,
    )


def lag(value: Column) -> ChunkedWindowFunction:
    """Return the previous row's value, or null for a group's first row. Wrap nullable values in a struct."""
    return _offset_function(F.lag, max_by, value)


def lead(value: Column) -> ChunkedWindowFunction:
    """Return the next row's value, or null for a group's last row. Wrap nullable values in a struct."""
    return _offset_function(F.lead, min_by, value)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first. Null keys form a group."""

    chunks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition the rows into chunks, and materialize them so that every read sees the same boundaries."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned_df.withColumn(_CHUNK_COLUMN, spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.chunks.drop(_CHUNK_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, chunks=self.chunks.where(condition))

    def with_columns(self, **functions: ChunkedWindowFunction) -> OrderedGroups:
        """Add one column per function, with the same result as a window over the whole group."""
        # Each boundary splits at most one group, so there are at most two carry-over rows per shuffle partition.
        joined_df = lookup_join(
            self.chunks,
            broadcast(self._carried(functions)),
            [*self.keys, _CHUNK_COLUMN],
        )
        chunk_window = Window.partitionBy(*self.keys, _CHUNK_COLUMN).orderBy(
            *self.order
        )
        result_columns = {
            name: function.combine(
                function.within(function.value, chunk_window), col(f"_carried.{name}")
            )
            for name, function in functions.items()
        }
        return replace(
            self, chunks=joined_df.withColumns(result_columns).drop("_carried")
        )

    def _carried(self, functions: dict[str, ChunkedWindowFunction]) -> DataFrame:
        """Compute the per-chunk carry-over for each group that spans multiple chunks."""
        sort_key = struct(*self.order)
        summaries_df = self.chunks.groupBy(*self.keys, _CHUNK_COLUMN).agg(
            *(
                function.summarize(function.value, sort_key).alias(name)
                for name, function in functions.items()
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
        carry_columns = [
            function.across(col(name), group_window).alias(name)
            for name, function in functions.items()
        ]
        spans_chunks = count("*").over(group_window.rowsBetween(*UNBOUNDED_FRAME)) > 1
        carry_df = summaries_df.select(
            *self.keys,
            _CHUNK_COLUMN,
            struct(*carry_columns).alias("_carried"),
            spans_chunks.alias("divided"),
        )
        return carry_df.where("divided").drop("divided")
