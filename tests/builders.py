"""Builders for small test inputs. All people, accounts and files are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylake.entities import (
    ACCOUNT,
    CUSTOMER,
    ENTITIES,
    PORTFOLIO,
    PRODUCT,
    TRANSACTION,
    Entity,
)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
UPLOAD_ARROW_SCHEMA = pa.schema(
    {
        "upload_id": pa.int64(),
        "object_key": pa.string(),
        "landed_at": TIMESTAMP_TYPE,
        "content": pa.binary(),
    }
)
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"message_id": pa.int64(), "sent_at": TIMESTAMP_TYPE, "payload": pa.string()}
)

_VALID_LINES = {
    CUSTOMER: "C1,Asha Rao,asha@example.com,98450 12345,Pune,MH,India,2023-05-01,2024-01-01 09:00:00",
    ACCOUNT: "A1,C1,SAVINGS,ACTIVE,2023-05-02,1000.50,INR,2024-01-01 09:00:00",
    PRODUCT: "P1,Index Fund,INVESTMENT,HIGH,7.5,ACTIVE,2023-01-01",
    TRANSACTION: "T1,C1,A1,P1,2024-01-01,BUY,2,50.25,100.50,INR,COMPLETED,2024-01-01 09:00:00",
    PORTFOLIO: "PF1,C1,A1,Retirement,GROWTH,2500.00,INR,2024-01-31,2024-02-01 09:00:00",
}


def day_to_timestamp(day: float) -> datetime:
    """Return the UTC timestamp ``day`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)


def make_row(entity: Entity, key: str | None = "", **overrides) -> dict:
    """Build a valid raw row with the given key, then apply the column overrides."""
    row = dict(zip(entity.columns, _VALID_LINES[entity].split(","), strict=True))
    if key != "":
        row[entity.key[0]] = key
    return (
        row
        | {"source_file": "delivery.csv", "landed_at": day_to_timestamp(1)}
        | overrides
    )


def make_bronze_table(entity: Entity, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {name: pa.string() for name in [*entity.columns, "source_file"]}
        | {"landed_at": TIMESTAMP_TYPE}
    )
    return pa.Table.from_pylist(rows, schema)


def bronze(spark: SparkSession, entity: Entity, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_bronze_table(entity, rows))


def make_csv(
    entity: Entity,
    rows: Sequence[dict],
    columns: Sequence[str] | None = None,
    end: str = "\n",
) -> bytes:
    """Serialize rows as CSV with a header. Columns missing from a row are left empty."""

    def format_field(value: str | None) -> str:
        needs_quotes = any(char in (value or "") for char in ',"\n')
        return '"{}"'.format(value.replace('"', '""')) if needs_quotes else value or ""

    columns = columns or entity.columns
    lines = [columns, *([row.get(name) for name in columns] for row in rows)]
    return "".join(",".join(map(format_field, line)) + end for line in lines).encode()


def make_valid_files() -> dict[str, bytes]:
    """Build one landing file per entity, each with a single valid row."""
    return {
        f"landing/{entity.name}/first.csv": make_csv(entity, [make_row(entity)])
        for entity in ENTITIES
    }


def uploads(
    spark: SparkSession, files: Mapping[str, bytes], day: float = 0
) -> DataFrame:
    """Build an uploads DataFrame from the files, with landing times one second apart."""
    rows = [
        dict(
            upload_id=int(day * 1000) + i,
            object_key=key,
            landed_at=day_to_timestamp(day) + timedelta(seconds=i),
            content=content,
        )
        for i, (key, content) in enumerate(files.items())
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, UPLOAD_ARROW_SCHEMA))


def record(key: str | None, bucket: str | None = "lake") -> dict:
    return {
        "eventName": "ObjectCreated:Put",
        "s3": {"bucket": {"name": bucket}, "object": {"key": key}},
    }


def make_payload(*records) -> str:
    return json.dumps({"Records": list(records)})


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table]) -> Path:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


def write_files(root: Path, files: Mapping[str, bytes]) -> None:
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)


def read_files(root: Path, *folders: str) -> dict[str, bytes]:
    paths = (
        path
        for folder in folders
        for path in (root / folder).rglob("*")
        if path.is_file()
    )
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in paths}


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``repr``."""
    rows = df.select(*columns).collect()
    return sorted(
        (row[0] if len(columns) == 1 else tuple(row) for row in rows), key=repr
    )


def evaluate(spark: SparkSession, column_fn, inputs: Sequence) -> list:
    """Apply a column function to the inputs and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": inputs}))
    return df.select(column_fn(col("value"))).toArrow()[0].to_pylist()
