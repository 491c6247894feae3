"""Tests for storage notification parsing, using Python's JSON parser as the reference."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pytest

from assaylake.operators.notifications import (
    WHOLE_MESSAGE_INDEX,
    find_dead_letters,
    extract_run_requests,
)
from tests.builders import (
    MESSAGE_ARROW_SCHEMA,
    day_to_timestamp,
    make_payload,
    record,
    uploads,
    values,
)

OBJECT_KEY = "landing/account/a.csv"
GOOD = json.dumps(record(OBJECT_KEY))

# Synthetic edge-case payloads. GOOD is a placeholder for a valid record.
PAYLOADS = [
    template.replace("GOOD", GOOD)
    for template in [
        ' \n{"Records": [GOOD]}\t',
        '{"Records": [GOOD, [GOOD], null, 5, true, {}, GOOD]}',
        '{"Records": [{"note": 1, "note": 2}, GOOD]}',
        '{"Records": [{"size": 1e999}, {"size": 1234567890123456789012345678901234567890123}, GOOD]}',
        '{"Records": [{"s3": "text"}, {"s3": []}, {"s3": {"bucket": "lake", "object": {"key": "k"}}}, GOOD]}',
        '{"Records": [{"S3": {"bucket": {"name": "lake"}, "object": {"key": "k"}}}]}',
        '{"Records": [{"s3": {"object": {"key": "\\u00e9\\"\\n\\ud83d\\ude00"}, "bucket": {"name": ""}}}]}',
        '{"other": {"Records": [GOOD]}, "records": [GOOD]}',
        '{"Records": GOOD}',
        '{"Records": null}',
        '{"Records": ""}',
        '{"Records": [GOOD,]}',
        '{"Records": [GOOD]}{}',
        '{"Records": [GOOD]}, "end"',
        '{"Records": [GOOD]}, "end"]',
        '{"Records": [GOOD]}]',
        '{"Records": [GOOD], "size": 01}',
        '{"Records": [GOOD], "note": "raw\ttab"}',
        '{"Records": [GOOD], "note": "\\x"}',
        "{'Records': [GOOD]}",
        '\ufeff{"Records": [GOOD]}',
        '[{"Records": [GOOD]}]',
        "null",
    ]
] + [
    make_payload(GOOD),
    json.dumps({"Records": f"[{GOOD}]"}),
    json.dumps(make_payload(record(OBJECT_KEY))),
]


def parse_payload_in_python(payload: str) -> Iterator[tuple[int, str, str | None]]:
    """Yield (index, outcome, object key) per record, or once if the message is malformed or has no records."""
    try:
        records = json.loads(payload).get("Records")
    except (ValueError, AttributeError):
        yield WHOLE_MESSAGE_INDEX, "malformed", None
        return
    if not isinstance(records, list) or not records:
        yield WHOLE_MESSAGE_INDEX, "no_records", None
        return
    for index, element in enumerate(records):
        match element:
            case {"s3": {"bucket": {"name": str()}, "object": {"key": str(key)}}}:
                yield index, "usable", key
            case _:
                yield index, "incomplete", None


EXPECTED_OUTCOMES = [
    (message_id, *outcome)
    for message_id, payload in enumerate(PAYLOADS)
    for outcome in parse_payload_in_python(payload)
]


@pytest.fixture
def messages(spark):
    rows = [
        dict(message_id=message_id, sent_at=day_to_timestamp(0), payload=payload)
        for message_id, payload in enumerate(PAYLOADS)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, MESSAGE_ARROW_SCHEMA))


def test_every_valid_record_produces_run_request(messages):
    expected = [
        (message_id, index, key)
        for message_id, index, outcome, key in EXPECTED_OUTCOMES
        if outcome == "usable"
    ]
    assert values(
        extract_run_requests(messages), "message_id", "record_index", "object_key"
    ) == sorted(expected, key=repr)


def test_invalid_messages_and_records_are_dead_lettered_with_payload(spark, messages):
    expected = [
        (message_id, index, outcome, PAYLOADS[message_id])
        for message_id, index, outcome, _ in EXPECTED_OUTCOMES
        if outcome != "usable"
    ]
    dead_letters_df = find_dead_letters(messages, uploads(spark, {OBJECT_KEY: b""}))
    assert values(
        dead_letters_df, "message_id", "record_index", "reason", "payload"
    ) == sorted(expected, key=repr)
