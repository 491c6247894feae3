"""Prepare a Spark session for operators that run this package's Python code on executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from assaylake.session import configure, new_scratch_path

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "assaylake-modules.zip"
_archive_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> SparkSession:
    """Ship the package to the executors and set a byte limit for Arrow batches if none is configured."""
    configure(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4MB")
    with _archive_lock:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_archive(spark))
    return spark


def _write_archive(spark: SparkSession) -> str:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{new_scratch_path(spark, 'modules')}/{_ARCHIVE_NAME}"
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(path.getParent())
    return fs.makeQualified(path).toUri().toString()
