"""Readers for the raw input tables: bronze rows, uploads and storage notifications, each a Parquet dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.entities import Entity
from assaylake.session import configure

LINEAGE_SCHEMA = "source_file string, landed_at timestamp"
UPLOAD_SCHEMA = (
    "upload_id bigint, object_key string, landed_at timestamp, content binary"
)
MESSAGE_SCHEMA = "message_id bigint, sent_at timestamp, payload string"


def bronze_table(entity: Entity) -> str:
    return f"bronze_{entity.name}"


class InputTables:
    """Batch reader for a folder containing ``bronze_<entity>``, ``landing_files`` and ``arrival_events``.

    Each table is stored as ``<name>.parquet``, either a single file or a folder of files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def bronze(self, entity: Entity) -> DataFrame:
        """Read an entity's rows as text, using the stored schema so that its columns can be validated."""
        return self.read(bronze_table(entity))

    def uploads(self) -> DataFrame:
        return self.read("landing_files", UPLOAD_SCHEMA)

    def messages(self) -> DataFrame:
        return self.read("arrival_events", MESSAGE_SCHEMA)


class InputStreams:
    """Streaming reader for the input tables. Uses explicit schemas and picks up files as they are added."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> None:
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")
        self.files_per_batch = files_per_batch

    def read(self, name: str, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A plain path would have to be a folder; the braces make it a glob, which may match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def bronze(self, entity: Entity) -> DataFrame:
        return self.read(
            bronze_table(entity), f"{entity.text_schema}, {LINEAGE_SCHEMA}"
        )

    def uploads(self) -> DataFrame:
        return self.read("landing_files", UPLOAD_SCHEMA)

    def messages(self) -> DataFrame:
        return self.read("arrival_events", MESSAGE_SCHEMA)
