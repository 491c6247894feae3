"""Tests for validating landing files and routing them to bronze or rejected."""

from __future__ import annotations

from random import Random
from unittest.mock import Mock

import pytest

from assaylake.entities import ACCOUNT, CUSTOMER
from assaylake.operators import admission as errors
from assaylake.operators.admission import validate_blocks, validate_uploads
from assaylake.plans.admission import (
    ADMISSION_LOG,
    read_landing_times,
    landing_to_bronze,
    list_new_files,
    record_daily_runs,
)
from assaylake.sources import objects
from assaylake.sources.lake import Run
from assaylake.sources.landing import list_landing_files
from tests.builders import make_csv, read_files, write_files, make_row, uploads, values
from tests.comparison import assert_same_rows

GOOD = make_csv(CUSTOMER, [make_row(CUSTOMER)])
HEADER_ONLY_CSV = make_csv(CUSTOMER, [])

# Valid and deliberately malformed files, with their expected validation errors.
ADMISSION_CASES = {
    "landing/customer/plain.csv": (GOOD, []),
    "landing/customer/marked é+%20.CSV": (
        b"\xef\xbb\xbf" + GOOD.replace(b"\n", b"\r\n"),
        [],
    ),
    "landing/customer/_hidden.csv": (GOOD + b"short,row\n", []),
    "landing/customer/extra.csv": (
        make_csv(CUSTOMER, [make_row(CUSTOMER)], ["note", *CUSTOMER.columns[::-1]]),
        [],
    ),
    "landing/customer/sheet.xlsx": (GOOD, [errors.INVALID_EXTENSION]),
    "landing/loose.csv": (GOOD, [errors.INVALID_PATH]),
    "landing/Customer/x.txt": (
        GOOD,
        [errors.INVALID_EXTENSION, "Unsupported entity: Customer"],
    ),
    "landing/customer/nothing.csv": (b"", [errors.EMPTY_FILE]),
    "landing/customer/latin.csv": (GOOD + b"Jos\xe9", [errors.NOT_UTF8]),
    "landing/customer/blank.csv": (b"\xef\xbb\xbf \r\n\t", [errors.NO_DATA]),
    "landing/customer/narrow.csv": (
        b"customer_id,customer_name,email\nC1,A,a@example.com",
        [
            "Missing required columns: city, country, created_date, phone, state, updated_at"
        ],
    ),
    "landing/customer/header.csv": (
        HEADER_ONLY_CSV.replace(b"city", b"state") + b"\n\n",
        ["Missing required columns: city", errors.DUPLICATE_COLUMNS, errors.NO_RECORDS],
    ),
}
FILES = {key: content for key, (content, _) in ADMISSION_CASES.items()}


def get_expected_routed_files() -> dict[str, bytes]:
    def get_destination(key: str, expected_errors: list[str]) -> str:
        _, *entity, name = key.split("/")
        return f"{'rejected' if expected_errors else 'bronze'}/{entity[0] if entity else 'None'}/{name}"

    return {
        get_destination(key, expected_errors): content
        for key, (content, expected_errors) in ADMISSION_CASES.items()
    }


def test_validation_reports_expected_errors_and_ignores_files_outside_landing(spark):
    results_df = validate_uploads(
        uploads(spark, FILES | {"archive/customer/old.csv": GOOD})
    )
    assert dict(values(results_df, "object_key", "errors")) == {
        key: expected_errors for key, (_, expected_errors) in ADMISSION_CASES.items()
    }


def test_record_count_ignores_quoted_newlines(spark):
    content = make_csv(
        CUSTOMER,
        [make_row(CUSTOMER, customer_name="two\nlines"), make_row(CUSTOMER, "C2")],
    )
    results_df = validate_uploads(uploads(spark, {"landing/customer/a.csv": content}))
    assert values(results_df, "record_count", "file_size") == [(2, len(content))]


@pytest.mark.parametrize("block_bytes", [40, len(HEADER_ONLY_CSV) + 4, 200, 10_000])
def test_block_validation_matches_whole_file_validation(spark, lake, root, block_bytes):
    # Deliberately malformed CSV whose quoted fields often span block boundaries.
    rng = Random(1)
    tokens = ['"', '""', ",", "\n", "\r\n", "é", "\ufeff", "text", "long " * 60]
    bodies = [
        "".join(rng.choices(tokens, [9] * 8 + [1], k=400)).encode() for _ in range(40)
    ]
    contents = [
        *(HEADER_ONLY_CSV + body for body in bodies),
        HEADER_ONLY_CSV + bodies[0] + b"\xe9",
        b" \n" * 300,
        b" \n" * 300 + b"x",
    ]
    contents += [HEADER_ONLY_CSV.replace(b"\n", b',"') + body for body in bodies]
    contents.append(b'\xef\xbb\xbf"' + b"a\n" * 150 + b'",' + GOOD)
    files = FILES | {
        f"landing/customer/{i}.csv": content for i, content in enumerate(contents)
    }
    write_files(root, files)
    block_results_df = validate_blocks(
        objects.read_line_blocks(
            lake, list_landing_files(lake), tasks=3, block_bytes=block_bytes
        )
    )
    result_columns = [
        "object_key",
        "errors",
        "file_size",
        "header",
        "record_count",
        "destination",
    ]
    assert_same_rows(
        block_results_df.select(result_columns),
        validate_uploads(uploads(spark, files)).select(result_columns),
    )


def test_file_over_direct_copy_limit_is_streamed(lake, root, run, monkeypatch):
    monkeypatch.setattr(objects, "_LARGEST_DIRECT_COPY", len(GOOD))
    write_files(root, FILES)
    landing_to_bronze(lake, run)
    assert read_files(root, "bronze", "rejected") == get_expected_routed_files()


def test_file_is_listed_as_new_until_copy_succeeds(lake, root, monkeypatch):
    def ingest_new_files() -> list[str]:
        run = Run.start("test")
        return values(
            landing_to_bronze(lake, run, list_new_files(lake, run)), "file_name"
        )

    write_files(
        root,
        {"landing/customer/a.csv": GOOD, "landing/customer/b.csv": HEADER_ONLY_CSV},
    )
    assert ingest_new_files() == ["a.csv", "b.csv"]
    write_files(root, {"landing/customer/b.csv": GOOD, "landing/customer/c.csv": GOOD})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(objects, "copy_files", Mock(side_effect=ConnectionError))
        ingest_new_files()
    assert ingest_new_files() == ["b.csv", "c.csv"]
    assert read_files(root, "bronze") == {
        f"bronze/customer/{name}.csv": GOOD for name in "abc"
    }


@pytest.mark.parametrize("run_id", ["..", "x/../../silver", "a*"])
def test_run_id_rejects_path_traversal_and_wildcards(run_id):
    with pytest.raises(ValueError, match="run id"):
        Run.start("test", run_id)


@pytest.mark.parametrize("source", ["table", "folder"])
def test_file_copy_is_byte_exact_and_idempotent(spark, lake, root, source):
    write_files(root, FILES)
    for attempt in (1, 2):
        run = Run.start("test")
        results_df = landing_to_bronze(
            lake, run, uploads(spark, FILES) if source == "table" else None
        )
        assert read_files(root, "bronze", "rejected") == get_expected_routed_files()
        assert values(results_df, "run_id") == [run.id] * len(FILES)
        assert lake.read(ADMISSION_LOG).count() == attempt * len(FILES)
    assert read_files(root, "landing") == FILES


def test_missing_landing_directory_ingests_nothing(lake, root, run):
    assert landing_to_bronze(lake, run).isEmpty()
    assert not read_files(root, "bronze", "rejected")


def test_bronze_keeps_latest_valid_upload_per_file_name(spark, lake, root):
    versions = [make_csv(ACCOUNT, [make_row(ACCOUNT, f"A{i}")]) for i in range(4)]
    same_name_files = {
        "landing/account/west/a.csv": versions[1],
        "landing/account/east/a.csv": versions[2],
    }
    for day, files in [
        (5, same_name_files),
        (1, {"landing/account/a.csv": versions[0]}),
        (9, {"landing/account/a.csv": b""}),
    ]:
        landing_to_bronze(lake, Run.start("test"), uploads(spark, files, day))
        assert read_files(root, "bronze") == {"bronze/account/a.csv": versions[2]}
    landing_to_bronze(
        lake,
        Run.start("test"),
        uploads(spark, {"landing/account/a.csv": versions[3]}, day=7),
    )
    assert read_files(root, "bronze") == {"bronze/account/a.csv": versions[3]}
    assert read_files(root, "rejected") == {"rejected/account/a.csv": b""}


def test_path_traversal_key_cannot_escape_rejected_directory(spark, lake, root, run):
    landing_to_bronze(
        lake, run, uploads(spark, {"landing/../x.csv": GOOD, "landing/customer/": b""})
    )
    assert list(read_files(root, "rejected").values()) == [GOOD]
    assert not (root / "x.csv").exists()


def test_record_daily_runs_is_idempotent(spark, lake):
    first_day_df = uploads(
        spark, {"landing/customer/a.csv": GOOD, "landing/customer/b.csv": b""}, day=0
    )
    second_day_df = uploads(
        spark,
        {"landing/customer/extra.csv": FILES["landing/customer/extra.csv"]},
        day=1,
    )
    record_daily_runs(lake, validate_uploads(first_day_df))
    log_df = record_daily_runs(
        lake, validate_uploads(first_day_df.union(second_day_df))
    )
    assert values(log_df, "run_id", "status", "files_accepted", "files_rejected") == [
        ("RUN-20240101-000001-000000", "SUCCEEDED", 1, 1),
        ("RUN-20240102-000000-000000", "FAILED", 1, 0),
    ]


@pytest.mark.parametrize("repeats_the_morning", [True, False])
def test_record_daily_runs_merges_same_day_calls_into_one_row(
    spark, lake, repeats_the_morning
):
    morning_df, evening_df = (
        uploads(spark, {f"landing/customer/{day}.csv": GOOD}, day)
        for day in (0.25, 0.75)
    )
    record_daily_runs(lake, validate_uploads(morning_df))
    log_df = record_daily_runs(
        lake,
        validate_uploads(
            morning_df.union(evening_df) if repeats_the_morning else evening_df
        ),
    )
    assert values(log_df, "run_id", "files_accepted") == [
        ("RUN-20240101-180000-000000", 2)
    ]


def test_log_records_stored_key_when_file_name_is_too_long(spark, lake, root, run):
    results_df = landing_to_bronze(
        lake, run, uploads(spark, {f"landing/customer/{'n' * 300}.csv": GOOD})
    )
    assert values(results_df, "destination") == [f"bronze/customer/{'n' * 300}.csv"]
    assert (
        values(results_df, "stored_key")
        == values(read_landing_times(lake), "object_key")
        == [*read_files(root, "bronze")]
    )


def test_file_with_invalid_key_is_rejected_without_being_read(
    lake, root, run, monkeypatch
):
    def fail_on_read(file, request):
        raise AssertionError(request)

    monkeypatch.setattr(objects, "_read_lines", fail_on_read)
    write_files(root, {"landing/loose.csv": GOOD, "landing/branch/a.csv": GOOD})
    assert values(landing_to_bronze(lake, run), "errors") == [
        [errors.INVALID_PATH],
        ["Unsupported entity: branch"],
    ]
    assert read_files(root, "rejected") == {
        "rejected/None/loose.csv": GOOD,
        "rejected/branch/a.csv": GOOD,
    }


def test_directory_listing_is_paginated(lake, root, monkeypatch):
    monkeypatch.setattr(objects, "_PAGE_ENTRIES", 3)
    files = {f"landing/customer/{'deep/' * (i % 3)}{i}.csv": b"" for i in range(20)}
    write_files(root, files)
    assert values(list_landing_files(lake), "object_key") == sorted(files)
    assert (
        max(
            map(
                len,
                objects._list_pages(
                    *objects._open_storage(lake.path("landing/customer"))
                ),
            )
        )
        == 3
    )
