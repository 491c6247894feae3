"""Join and union helpers that keep partitions balanced under heavy key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    inline,
    last,
    lit,
    pmod,
    struct,
    transform,
)

_PUSHDOWN_RANGES = 16

BROADCAST_KEYS = 50_000
# The blocked Bloom filter is a table of 64-bit words. Each key sets a few bits in a single word.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MOST_WORDS = 2**20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Predicate pushdown inlines an ordinary column's expression into every later filter that references it. Spark
    cannot push a filter through a generator, so the columns are emitted by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows``, whose keys may be heavily skewed, to a lookup table with one row per key.

    Spark broadcasts the table if it is small enough, and otherwise splits any skewed partitions of ``rows``.
    Skew join optimization applies only if the join shuffles both sides itself, which a plain join to an
    aggregate on the same key does not. The null-safe condition forces those shuffles.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``left_semi`` ``lookup_join`` against a narrow table that matches few of the rows.

    If the table is too large to broadcast, a size-bounded Bloom filter is broadcast instead, and only rows that may
    match are shuffled. The result is exact. ``rows`` is read at most twice; materialize or cache ``table`` first.
    """
    n_keys = table.count()
    if n_keys <= BROADCAST_KEYS:
        return lookup_join(rows, broadcast(table), on, how)
    word_index = pmod(F.hash(*on), min(n_keys // _KEYS_PER_WORD + 1, _MOST_WORDS))
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * index}) & 63)"
        for index in range(_BITS_PER_KEY)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = lookup_join(
        probed.where(may_match).drop(*bloom_filter.columns), table, on, how
    )
    return (
        union_by_name([joined, probed.where(~may_match).drop(*bloom_filter.columns)])
        if how == "left"
        else joined
    )


def filter_by_covering_ranges(
    rows: DataFrame, wanted: DataFrame, name: str, cluster: Column
) -> DataFrame:
    """Filter ``rows`` on integer column ``name`` to a few ranges that cover all of its values in ``wanted``.

    Unlike a join, this filter is pushed down to the scan, which can then skip most of a table sorted by that column.
    One range is collected per ``cluster`` value, so it must have low cardinality, as calendar dates do.
    """
    ranges = sorted(
        wanted.groupBy(cluster.alias("cluster"))
        .agg(F.min(name), F.max(name))
        .drop("cluster")
        .collect()
    )
    chunk_size = len(ranges) // _PUSHDOWN_RANGES + 1
    chunks = (
        ranges[start : start + chunk_size]
        for start in range(0, len(ranges), chunk_size)
    )
    predicates = (
        col(name).between(chunk[0][0], max(high for _, high in chunk))
        for chunk in chunks
    )
    return rows.where(reduce(or_, predicates, lit(False)))


def assign_grid_cells(rows: DataFrame, axes: Mapping[str, int]) -> DataFrame:
    """Add a task grid ``cell`` id. ``axes`` maps each axis's column name to its number of buckets.

    A row is hashed to one bucket on each axis whose column it has, and is replicated along the others. Each pair of
    rows from two tables is therefore co-located in exactly one cell, and no cell holds a whole table.
    """
    rows = rows.withColumn("cell", lit(0).cast("bigint"))
    for name, n_buckets in axes.items():
        buckets = expr(
            f"array(pmod(hash({name}), {n_buckets}))"
            if name in rows.columns
            else f"sequence(0, {n_buckets - 1})"
        )
        rows = rows.withColumn(
            "cell",
            explode(
                transform(buckets, lambda bucket: col("cell") * n_buckets + bucket)
            ),
        )
    return rows


def group_by_cell(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows by grid cell. Cells are small but compute-heavy, so Spark must not coalesce partitions by size."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, "cell", *keys).groupBy("cell", *keys)


def as_of_join(
    rows: DataFrame, changes: DataFrame, key: str, day: str, value: str
) -> DataFrame:
    """Add to each row the ``value`` of its key's latest change on or before its ``day``, or null.

    ``changes`` must have at most one row per key and day. Values are forward-filled over each key's distinct
    days, so the date range bounds the window size, and a hot key's rows are never joined to all its changes.
    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    timeline = union_by_name(
        [rows.select(key, day).distinct().withColumn("asked", lit(True)), changes]
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day, "asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_values = timeline.withColumn(
        value, last(value, ignorenulls=True).over(fill_window)
    ).where("asked")
    return lookup_join(rows, as_of_values.select(key, day, value), [key, day])
