"""Single-pass frequent value estimation using mergeable Misra-Gries sketches (Agarwal et al., PODS 2012).

Exact counts on an id column would shuffle nearly every value. Instead, each task keeps a fixed number of
counters per column, and only those are shuffled and summed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors can run the UDF without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_frequent_values(
    rows: DataFrame, columns: Sequence[str], max_error_fraction: float
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``estimated_rows`` for the frequent non-null values of string columns.

    Estimates never overcount, and undercount by at most ``max_error_fraction`` of the total row count. A value
    that is not listed has an estimate of 0.
    """
    build_sketches = partial(
        _build_frequency_sketches, math.ceil(1 / max_error_fraction)
    )
    counters = rows.select(*columns).mapInArrow(
        build_sketches, "value string, rows bigint, column_name string"
    )
    return counters.groupBy("column_name", "value").agg(
        F.sum("rows").alias("estimated_rows")
    )


def _build_frequency_sketches(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketches: dict[str, pa.Table] = {}
    for batch in batches:
        for name in batch.column_names:
            counters = pa.table(
                pc.value_counts(batch[name].drop_null()).flatten(), ["value", "rows"]
            )
            if name in sketches:
                grouped = pa.concat_tables([sketches[name], counters]).group_by(
                    "value", use_threads=False
                )
                counters = grouped.aggregate([("rows", "sum")]).rename_columns(
                    {"rows_sum": "rows"}
                )
            sketches[name] = _prune_counters(counters, capacity)
    for name, counters in sketches.items():
        yield from counters.append_column(
            "column_name", pa.repeat(name, len(counters))
        ).to_batches()


def _prune_counters(counters: pa.Table, capacity: int) -> pa.Table:
    """Decrement all counters by the smallest amount that leaves at most ``capacity`` positive, and drop the rest."""
    if len(counters) <= capacity:
        return counters
    counts = counters["rows"].to_numpy()
    decremented = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({"value": counters["value"], "rows": decremented}).filter(
        decremented > 0
    )
