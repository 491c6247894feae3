"""Tests for diagnosing missing fields in shifted rows and the causes of file rejections."""

from __future__ import annotations

import gzip
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnotnull

from assaylake.entities import ACCOUNT, CUSTOMER, ENTITIES, TRANSACTION, Entity
from assaylake.operators.admission import validate_uploads
from assaylake.operators.validation import (
    breaks_any_rule,
    is_incomplete,
    cast_to_schema,
)
from assaylake.quality.layouts import find_shifted_rows
from assaylake.quality.queries import rejected_file_triage
from assaylake.quality.raw_values import find_unparseable_rows
from assaylake.quality.triage import triage_rejections
from assaylake.sql_definitions import build_sql
from tests.builders import bronze, make_csv, make_row, uploads, values
from tests.comparison import assert_matches_sql

GOOD = make_csv(CUSTOMER, [make_row(CUSTOMER)])

# Deliberately invalid files, with the expected cause and advice for each.
REJECTION_CASES = {
    "customer/nothing.csv": (
        b"",
        "no_records",
        "Send a header and at least one record.",
    ),
    "customer/header.csv": (
        make_csv(CUSTOMER, []),
        "no_records",
        "Send a header and at least one record.",
    ),
    "customer/packed.csv.gz": (gzip.compress(GOOD), "archive", "Send plain CSV text."),
    "customer/wide.csv": (
        GOOD.decode().encode("utf-16"),
        "encoding",
        "Save the file as UTF-8.",
    ),
    "customer/semicolons.csv": (
        GOOD.replace(b",", b";"),
        "delimiter",
        "Separate the fields by commas.",
    ),
    "account/people.csv": (
        GOOD,
        "wrong_folder",
        "Upload the file to landing/customer/.",
    ),
    "loose.csv": (
        make_csv(ACCOUNT, [make_row(ACCOUNT)]),
        "wrong_folder",
        "Upload the file to landing/account/.",
    ),
    "branch/list.csv": (
        b"branch_id\nB1\n",
        "unknown_feed",
        "Have the feed declared before sending it.",
    ),
    "customer/typed.csv": (
        GOOD.replace(b"email", b" E-Mail").replace(b"city", b"ctiy"),
        "misspelt_columns",
        "Rename ' E-Mail' to email, 'ctiy' to city.",
    ),
    "customer/narrow.csv": (
        GOOD.replace(b"phone,city", b"fone,town"),
        "missing_columns",
        "Add phone, city.",
    ),
    "customer/twice.csv": (
        GOOD.replace(b"city", b"city,city"),
        "repeated_columns",
        "Name each column once.",
    ),
    "customer/notes.txt": (GOOD, "extension", "End the file's name in .csv."),
}


def with_values(
    row: dict, entity: Entity, fields: list[str | None], source_file: str
) -> dict:
    return (
        row
        | dict(zip(entity.columns, fields, strict=True))
        | {"source_file": source_file}
    )


def shift_fields_left(
    row: dict, entity: Entity, position: int, source_file: str = ""
) -> dict:
    fields = [row[name] for name in entity.columns]
    return with_values(
        row, entity, [*fields[:position], *fields[position + 1 :], None], source_file
    )


def shift_fields_right(row: dict, entity: Entity, position: int) -> dict:
    fields = [row[name] for name in entity.columns]
    return with_values(
        row,
        entity,
        [*fields[:position], None, *fields[position:-1]],
        f"{row['source_file']} {position}",
    )


def test_identifies_missing_date_field(spark):
    rows = [
        shift_fields_left(
            make_row(TRANSACTION),
            TRANSACTION,
            TRANSACTION.columns.index("transaction_date"),
        ),
        make_row(TRANSACTION),
    ]
    shifted_df = find_shifted_rows(bronze(spark, TRANSACTION, rows), TRANSACTION)
    assert values(shifted_df, "record_key", "lost_one_of", "recoverable") == [
        ("T1", ["transaction_date"], False)
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_missing_field_diagnosis_matches_brute_force_search(spark, awkward, entity):
    column_count = len(entity.columns)
    source_rows = pq.read_table(awkward / f"bronze_{entity.name}.parquet").to_pylist()[
        :300
    ]
    rows = [
        shift_fields_left(row, entity, i % column_count, str(i))
        for i, row in enumerate(source_rows)
    ]
    candidates_df = bronze(
        spark,
        entity,
        [
            shift_fields_right(row, entity, position)
            for row in rows
            for position in range(column_count)
        ],
    )
    parseable_df = candidates_df.join(
        find_unparseable_rows(candidates_df, entity), "source_file", "left_anti"
    )
    valid_df = cast_to_schema(parseable_df, entity).where(~breaks_any_rule(entity))
    positions_by_row = defaultdict(dict)
    for label, is_complete in valid_df.select(
        "source_file", ~is_incomplete(entity)
    ).collect():
        row_id, position = label.split()
        positions_by_row[row_id][int(position)] = is_complete
    # A null in the last position leaves the input row unchanged, so if that is valid there is no shift to report.
    expected = [
        (
            row_id,
            [entity.columns[position] for position in sorted(positions)],
            all(positions.values()),
        )
        for row_id, positions in positions_by_row.items()
        if column_count - 1 not in positions
    ]
    shifted_df = find_shifted_rows(bronze(spark, entity, rows), entity)
    assert expected and values(
        shifted_df, "source_file", "lost_one_of", "recoverable"
    ) == sorted(expected, key=repr)


def test_triage_reports_cause_and_resolves_only_on_later_valid_upload(spark):
    invalid_df = uploads(
        spark,
        {f"landing/{key}": content for key, (content, *_) in REJECTION_CASES.items()},
        day=1,
    )
    earlier_df = uploads(spark, {"landing/customer/wide.csv": GOOD}, day=0)
    later_df = uploads(spark, {"landing/customer/again/typed.csv": GOOD}, day=2)
    triaged_df = triage_rejections(
        validate_uploads(invalid_df.union(earlier_df).union(later_df))
    )
    expected = [
        (f"landing/{key}", *diagnosis, key == "customer/typed.csv")
        for key, (_, *diagnosis) in REJECTION_CASES.items()
    ]
    assert values(triaged_df, "object_key", "cause", "advice", "resolved") == sorted(
        expected, key=repr
    )


def test_every_rejected_file_has_cause_and_advice(spark, awkward):
    diagnosed_df = rejected_file_triage(spark, str(awkward)).where(
        isnotnull("cause") & isnotnull("advice")
    )
    rejected_sql = (
        f"SELECT upload_id FROM ({build_sql('file_verdicts')}) WHERE NOT valid"
    )
    assert_matches_sql(diagnosed_df.select("upload_id"), awkward, rejected_sql)
