"""Tests for the status reported by the file arrival stream after its last batch."""

from __future__ import annotations

from unittest.mock import Mock

from assaylake.entities import ENTITIES, PRODUCT
from assaylake.plans import bronze
from assaylake.streaming.queries import file_arrival_refresh
from tests.builders import (
    make_csv,
    make_row,
    uploads,
    make_valid_files,
    values,
    write_tables,
)


def test_file_count_does_not_rescan_bronze(spark, tmp_path, monkeypatch):
    files = make_valid_files() | {
        "landing/product/second.csv": make_csv(PRODUCT, [make_row(PRODUCT, "P2")]),
        "landing/product/noted.csv": make_csv(
            PRODUCT, [make_row(PRODUCT, "P3")], [*PRODUCT.columns, "note"]
        ),
    }
    write_tables(tmp_path, {"landing_files": uploads(spark, files).toArrow()})
    monkeypatch.setattr(bronze, "read_lines", Mock(wraps=bronze.read_lines))
    status_df = file_arrival_refresh(spark, str(tmp_path))
    assert dict(values(status_df, "entity", "bronze_files")) == {
        entity.name: 1 for entity in ENTITIES
    } | {"product": 2}
    assert bronze.read_lines.call_count == 1
