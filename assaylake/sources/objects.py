"""List, read and write the lake's raw objects on the executors, representing files as DataFrame rows.

Spark has no sink for raw bytes, and its file sources skip empty files and names that start with ``_``
or ``.``, all of which admission must validate. Tasks therefore access storage through Arrow's file
systems. Keys are relative to the lake root. Listings and content are never collected to the driver.
"""

from __future__ import annotations

import io
import math
import os
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from assaylake.functions.csv_text import BYTE_ORDER_MARK
from assaylake.functions.object_keys import sanitize_key
from assaylake.sources.lake import Lake
from assaylake.sources.literal import create_local_dataframe

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 16 * 2**20
_MAX_TASK_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 16 * 2**20
_OPEN_COST_BYTES = 32 * 2**10
_REQUESTS_PER_TASK = 16
_PAGE_ENTRIES = 10_000
# Object store size limit for a single copy request.
_LARGEST_DIRECT_COPY = 5 * 10**9

_ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, file_size bigint, modified_at timestamp"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "is_folder": pa.bool_(),
        "file_size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

# Matches a line that ends inside a quoted field.
_OPEN_QUOTE = re.compile(
    rb'(?:(?:"[^"]*(?:""[^"]*)*"(?!")|(?!"))[^,]*,)*"[^"]*(?:""[^"]*)*'
)

Batches = Iterator[pa.RecordBatch]


def list_files(lake: Lake, folders: Sequence[str]) -> DataFrame:
    """Recursively list the ``object_key``, ``file_size`` and ``modified_at`` of every file under the folders.

    The folders are listed in parallel, followed by their subfolders. Missing folders are treated as empty.
    Listings of mounted file systems are paginated. Arrow returns a remote folder's listing all at once, so use
    notifications to discover files in very large remote folders.
    """
    entries = create_local_dataframe(
        lake.spark, [(folder, True, None, None) for folder in folders], _ENTRY_SCHEMA
    )
    children = entries.mapInArrow(
        partial(_expand_folders, lake.root, False), _ENTRY_SCHEMA
    )
    repartitioned = children.repartition(
        lake.spark.sparkContext.defaultParallelism, "object_key"
    )
    all_entries = repartitioned.mapInArrow(
        partial(_expand_folders, lake.root, True), _ENTRY_SCHEMA
    )
    return all_entries.where(~col("is_folder")).drop("is_folder")


def mount_exceeds_entry_limit(lake: Lake, folders: Sequence[str], limit: int) -> bool:
    """Return whether the folders are mounted and exceed ``limit`` entries in total, stopping once they do."""
    if not lake.root.startswith("file:"):
        return False
    for folder in filter(
        os.path.isdir, (lake.path(folder).removeprefix("file:") for folder in folders)
    ):
        with os.scandir(folder) as entries:
            limit -= len(list(islice(entries, limit + 1)))
        if limit < 0:
            return True
    return False


def describe_files(lake: Lake, keys: DataFrame) -> DataFrame:
    """Return the ``list_files`` metadata for each ``object_key`` that is a file, without listing any folder."""
    key = col("object_key")
    valid_keys = keys.select(key).where(
        key == sanitize_key(key, lake.longest_name_bytes)
    )
    repartitioned = valid_keys.repartition(
        lake.spark.sparkContext.defaultParallelism, key
    )
    return repartitioned.mapInArrow(
        partial(_describe_files, lake.root), _ENTRY_SCHEMA
    ).drop("is_folder")


def estimate_read_tasks(lake: Lake, files: int, total_bytes: int) -> int:
    """Estimate the number of read tasks, allowing a fixed cost for opening each file."""
    cost_bytes = total_bytes + files * _OPEN_COST_BYTES
    bytes_per_core = cost_bytes / lake.spark.sparkContext.defaultParallelism
    return max(
        math.ceil(
            cost_bytes / min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
        ),
        1,
    )


def read_line_blocks(
    lake: Lake, files: DataFrame, tasks: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files in blocks, so that large files are split across tasks.

    Returns one row per block, even for an empty file. ``content`` holds the lines that begin within
    ``block_bytes`` of ``offset``. A file's first block also includes the full ``first_record``, regardless of length.
    """
    requests = _build_block_requests(files, tasks, block_bytes)
    return _with_bytes(
        lake, requests, content=_read_lines, first_record=_read_first_record
    )


def write_files(lake: Lake, files: DataFrame) -> None:
    """Write each row's ``content`` to its ``destination``. Task retries are idempotent."""
    _run_write_job(lake, files, "content", _write_bytes)


def copy_files(lake: Lake, files: DataFrame) -> None:
    """Copy each row's ``object_key`` to its ``destination`` within storage, without passing content through Spark."""
    _run_write_job(
        lake,
        files.repartition(lake.spark.sparkContext.defaultParallelism, "destination"),
        "object_key",
        _copy,
    )


def _run_write_job(lake: Lake, files: DataFrame, source: str, put: Callable) -> None:
    destination = sanitize_key(col("destination"), lake.longest_name_bytes).alias(
        "destination"
    )
    requests = files.select(destination, col(source).alias("source"))
    write_counts = requests.mapInArrow(
        partial(_store_files, lake.root, put), "files bigint"
    )
    write_counts.write.format("noop").mode("append").save()


def _build_block_requests(files: DataFrame, tasks: int, block_bytes: int) -> DataFrame:
    offsets = sequence(lit(0), greatest(col("file_size") - 1, lit(0)), lit(block_bytes))
    blocks = files.withColumn("offset", explode(offsets)).repartition(
        tasks, "object_key", "offset"
    )
    return blocks.withColumn(
        "length", least(col("file_size") - col("offset"), lit(block_bytes))
    )


def _with_bytes(lake: Lake, requests: DataFrame, **readers: Callable) -> DataFrame:
    schema = ", ".join(
        [requests.schema.toDDL(), *(f"{name} binary" for name in readers)]
    )
    return requests.mapInArrow(partial(_read_files, lake.root, readers), schema).drop(
        "length"
    )


def _open_storage(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style root such as ``s3a://bucket/lake``."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")


@contextmanager
def _request_mapper(storage: fs.FileSystem) -> Iterator[Callable]:
    """Yield a ``map`` that runs remote requests concurrently. Local requests are faster without a thread pool."""
    if storage.type_name == "local":
        yield map
    else:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            yield pool.map


def _to_entry_batch(base: str, entries: Sequence[fs.FileInfo]) -> pa.RecordBatch:
    columns = [
        [entry.path.removeprefix(f"{base}/") for entry in entries],
        [not entry.is_file for entry in entries],
        [entry.size for entry in entries],
        [entry.mtime for entry in entries],
    ]
    return pa.record_batch(columns, schema=_ENTRY_ARROW_SCHEMA)


def _list_pages(storage: fs.FileSystem, folder: str) -> Iterator[list[fs.FileInfo]]:
    """Yield pages of the entries directly under a folder."""
    if storage.type_name != "local":
        listing = storage.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        yield from (
            listing[start : start + _PAGE_ENTRIES]
            for start in range(0, len(listing), _PAGE_ENTRIES)
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            while paths := [entry.path for entry in islice(entries, _PAGE_ENTRIES)]:
                yield storage.get_file_info(paths)


def _expand_folders(root: str, recursive: bool, batches: Batches) -> Batches:
    storage, base = _open_storage(root)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_ARROW_SCHEMA)
        pending_folders = [
            f"{base}/{folder}"
            for folder in batch.filter(batch["is_folder"])["object_key"].to_pylist()
        ]
        while pending_folders:
            for page in _list_pages(storage, pending_folders.pop()):
                pending_folders += [
                    entry.path
                    for entry in page
                    if recursive and entry.type == fs.FileType.Directory
                ]
                yield _to_entry_batch(base, page)


def _describe_files(root: str, batches: Batches) -> Batches:
    storage, base = _open_storage(root)
    with _request_mapper(storage) as map_requests:
        for batch in batches:
            entries = map_requests(
                storage.get_file_info,
                (f"{base}/{key}" for key in batch["object_key"].to_pylist()),
            )
            yield _to_entry_batch(base, [entry for entry in entries if entry.is_file])


def _read_first_record(file: BinaryIO, request: dict) -> bytes | None:
    if request["offset"]:
        return None
    file.seek(0)
    lines = [file.readline()]
    fragment = lines[0].removeprefix(BYTE_ORDER_MARK)
    while _OPEN_QUOTE.fullmatch(fragment) and (line := file.readline()):
        lines.append(line)
        fragment = b'"' + line
    return b"".join(lines)


def _read_lines(file: BinaryIO, request: dict) -> bytes:
    if request["offset"]:
        file.seek(request["offset"] - 1)
        file.readline(request["length"] + 1)
    lines = file.read(request["offset"] + request["length"] - file.tell())
    rest_of_line = file.readline() if lines and not lines.endswith(b"\n") else b""
    return lines + rest_of_line


def _read_files(root: str, readers: dict[str, Callable], batches: Batches) -> Batches:
    storage, base = _open_storage(root)

    def read_block(request: dict) -> list[bytes | None]:
        with io.BufferedReader(
            storage.open_input_file(f"{base}/{request['object_key']}")
        ) as file:
            return [read(file, request) for read in readers.values()]

    with _request_mapper(storage) as map_requests:
        for batch in batches:
            for requests in _split_requests_by_size(batch):
                byte_ranges = requests.select(
                    ["object_key", "offset", "length"]
                ).to_pylist()
                columns = [
                    pa.array(values, pa.binary())
                    for values in zip(*map_requests(read_block, byte_ranges))
                ]
                yield pa.record_batch(
                    [*requests.columns, *columns],
                    names=[*requests.column_names, *readers],
                )


def _split_requests_by_size(requests: pa.RecordBatch) -> Batches:
    """Yield slices that each request about ``BLOCK_BYTES``, to bound a task's memory usage."""
    start = pending_bytes = 0
    for end, length in enumerate(requests["length"].to_pylist(), start=1):
        pending_bytes += length
        if pending_bytes >= BLOCK_BYTES or end == len(requests):
            yield requests.slice(start, end - start)
            start, pending_bytes = end, 0


def _write_bytes(
    storage: fs.FileSystem, base: str, content: bytes, target: str
) -> None:
    with storage.open_output_stream(target, compression=None) as file:
        file.write(content)


def _copy(storage: fs.FileSystem, base: str, key: str, target: str) -> None:
    source = f"{base}/{key}"
    with storage.open_input_file(source) as source_file:
        if source_file.size() <= _LARGEST_DIRECT_COPY:
            storage.copy_file(source, target)
        else:
            with storage.open_output_stream(target, compression=None) as target_file:
                shutil.copyfileobj(source_file, target_file, BLOCK_BYTES)


def _store_files(root: str, put: Callable, batches: Batches) -> Batches:
    storage, base = _open_storage(root)
    # Object store writes are atomic; file systems need a temporary file and a rename.
    has_folders = storage.type_name in ("local", "hdfs")

    def write_file(key: str, source: bytes | str) -> None:
        target = f"{base}/{key}"
        write_path = (
            f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.draft"
            if has_folders
            else target
        )
        put(storage, base, source, write_path)
        if has_folders:
            storage.move(write_path, target)

    with _request_mapper(storage) as map_requests:
        for batch in batches:
            keys = batch["destination"].to_pylist()
            for folder in set(map(posixpath.dirname, keys)) if has_folders else ():
                storage.create_dir(f"{base}/{folder}")
            results = list(map_requests(write_file, keys, batch["source"].to_pylist()))
            yield pa.record_batch({"files": [len(results)]})
