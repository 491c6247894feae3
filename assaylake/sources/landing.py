"""List files in the lake's ``landing`` directory as ``upload_id``, ``object_key``, ``landed_at`` and ``file_size``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_trunc, length, lit, substr, xxhash64

from assaylake.functions.object_keys import LANDING_PREFIX, in_landing
from assaylake.sources import objects
from assaylake.sources.lake import Lake

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _as_uploads(files: DataFrame) -> DataFrame:
    """Map file metadata to upload rows, truncating timestamps to milliseconds since file system precision varies."""
    landed_at = date_trunc("millisecond", "modified_at")
    upload_id = xxhash64("object_key", landed_at)
    return files.select(
        upload_id.alias("upload_id"),
        "object_key",
        landed_at.alias("landed_at"),
        "file_size",
    )


def list_landing_files(lake: Lake) -> DataFrame:
    """List all landing files, including empty and hidden ones. Each action on the result re-lists the directory."""
    return _as_uploads(objects.list_files(lake, [LANDING_PREFIX]))


def describe_notified_files(lake: Lake, notifications: DataFrame) -> DataFrame:
    """Get current metadata for each notified ``object_key`` that exists in landing, without listing the directory."""
    keys = (
        notifications.where(in_landing(col("object_key")))
        .select("object_key")
        .distinct()
    )
    return _as_uploads(objects.describe_files(lake, keys))


def read_landing_stream(lake: Lake) -> DataFrame:
    """Stream the metadata of each landing file when it first appears, without opening the file.

    Spark's file source skips empty files, names that start with ``_`` or ``.``, and re-uploads to a path
    it has already seen. ``list_landing_files`` and ``describe_notified_files`` include those files.
    """
    reader = lake.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.option("recursiveFileLookup", True).load(lake.path(LANDING_PREFIX))
    key = substr("path", length(lit(f"{lake.root}/")) + 1)
    return _as_uploads(
        files.select(key, "length", "modificationTime").toDF(
            "object_key", "file_size", "modified_at"
        )
    )
