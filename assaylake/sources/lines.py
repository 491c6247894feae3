"""Read lines from the CSV files under a set of folders, using Spark's text source where suitable."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_trunc,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from assaylake.functions import csv_text
from assaylake.operators.joins import union_by_name
from assaylake.session import materialize
from assaylake.sources import objects
from assaylake.sources.lake import Lake
from assaylake.sources.literal import create_local_dataframe

_SCHEMA = (
    "path string, file_size bigint, modified_at timestamp, block bigint, number bigint, line string, "
    "may_be_first boolean"
)
_CSV_GLOB = "[!_]*.[cC][sS][vV]"
# Spark skips names that start with an underscore or dot, and Hadoop cannot open names containing a colon.
_SPARK_UNSUPPORTED_GLOB = "{[_.],*:}*.[cC][sS][vV]"
_EXTENSION_ONLY_GLOB = ".[cC][sS][vV]"
# Equivalent patterns for folder-relative keys: Spark-readable files at any depth, and all top-level CSV files.
_SPARK_KEY_PATTERN = r"(?:(?:[^_./]|_[^/=]*=)[^/]*/)*[^_./:][^/:]*\.(?i:csv)\z"
_DIRECT_KEY_PATTERN = r"[^/]*\.(?i:csv)\z"

CROWDED_ENTRIES = 1000


def read_lines(lake: Lake, folders: Sequence[str]) -> DataFrame:
    """Return every ``line`` with its file's URL-encoded ``path``, ``file_size`` and ``modified_at``.

    Lines within a file are ordered by ``block``, then ``number``. These values are not stable across reads, so
    persist the result. ``may_be_first`` flags the candidates for each file's first line. Missing folders are
    treated as empty.

    Arrow reads the few files that Spark cannot, as well as small files in mounted folders with many entries:
    Spark would list those in a single thread and spend longer opening each file than reading it.
    """
    existing_folders = [folder for folder in folders if lake.exists(folder)]
    if not existing_folders:
        return create_local_dataframe(lake.spark, [], _SCHEMA)
    if objects.mount_exceeds_entry_limit(lake, existing_folders, CROWDED_ENTRIES):
        spark_keys, arrow_files = _split_files_by_size(lake, existing_folders)
    else:
        spark_keys = existing_folders
        arrow_files = _list_spark_unsupported_files(lake, existing_folders)
    line_dfs = [_read_lines_with_spark(lake, spark_keys)] if spark_keys else []
    return union_by_name(
        line_dfs
        if arrow_files is None
        else [*line_dfs, _read_lines_directly(lake, arrow_files)]
    )


def path_to_object_key(lake: Lake, path_column: str) -> Column:
    """Convert a ``path`` column from ``read_lines`` to an object key."""
    scheme_pattern = r"^\w+:/+"
    decoded = regexp_replace(
        url_decode(replace(path_column, lit("+"), lit("%2B"))), scheme_pattern, ""
    )
    return substr(decoded, lit(len(re.sub(scheme_pattern, "", lake.path(""))) + 1))


def _list_spark_unsupported_files(
    lake: Lake, folders: Sequence[str]
) -> DataFrame | None:
    keys = [
        key
        for folder in folders
        for key in lake.names(
            folder, f"{{{_SPARK_UNSUPPORTED_GLOB},{_EXTENSION_ONLY_GLOB}}}"
        )
    ]
    return (
        objects.describe_files(
            lake, create_local_dataframe(lake.spark, zip(keys), "object_key string")
        )
        if keys
        else None
    )


def _split_files_by_size(
    lake: Lake, folders: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the keys of large files for Spark to split, and a listing of the remaining files.

    At most one key per block of data is collected to the driver.
    """
    key = col("object_key")
    prefix_pattern = rf"\A(?:{'|'.join(map(re.escape, folders))})/"
    csv_files = objects.list_files(lake, folders).where(
        key.rlike(f"{prefix_pattern}(?:{_DIRECT_KEY_PATTERN}|{_SPARK_KEY_PATTERN})")
    )
    files = materialize(
        csv_files.withColumn("modified_at", date_trunc("millisecond", "modified_at"))
    )
    is_large = (col("file_size") > objects.BLOCK_BYTES) & key.rlike(
        prefix_pattern + _SPARK_KEY_PATTERN
    )
    return [
        file.object_key for file in files.where(is_large).select(key).collect()
    ], files.where(~is_large)


def _read_lines_with_spark(lake: Lake, keys: Sequence[str]) -> DataFrame:
    paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", lake.path(key)) for key in keys]
    text = lake.spark.read.text(
        paths, pathGlobFilter=_CSV_GLOB, recursiveFileLookup=True
    )
    lines = text.where(~col("_metadata.file_name").contains(":")).select(
        col("_metadata.file_path").alias("path"),
        "_metadata.file_size",
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        make_valid_utf8("value").alias("line"),
        (col("_metadata.file_block_start") == 0).alias("may_be_first"),
    )
    # Coalesce to avoid launching a task for every few dozen small files.
    num_partitions = max(
        lake.spark.sparkContext.defaultParallelism,
        int(lake.spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return lines.coalesce(num_partitions)


def _read_lines_directly(lake: Lake, files: DataFrame) -> DataFrame:
    file_count, total_bytes = files.agg(count("*"), F.sum("file_size")).first()
    blocks = objects.read_line_blocks(
        lake, files, objects.estimate_read_tasks(lake, file_count, total_bytes or 0)
    )
    # Prepend a newline to later blocks so their first character is not mistaken for a byte order mark (BOM).
    content = when(col("offset") == 0, col("content")).otherwise(
        concat(lit(b"\n"), "content")
    )
    path = replace(concat(lit(lake.path("")), "object_key"), lit("%"), lit("%25"))
    # Match Spark's text source: a file containing only a BOM has no lines.
    text_blocks = blocks.where(content != lit(csv_text.BYTE_ORDER_MARK)).withColumn(
        "path", path
    )
    lines = posexplode(csv_text.split_lines(csv_text.decode_leniently(content))).alias(
        "number", "line"
    )
    numbered_lines = text_blocks.select(
        "path", "file_size", "modified_at", col("offset").alias("block"), lines
    )
    return numbered_lines.withColumn("may_be_first", expr("block = 0 AND number = 0"))
