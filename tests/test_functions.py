"""Tests that check column expressions against explicit cases and Python's CSV and URL parsers."""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import array, size

from assaylake.functions import csv_text
from assaylake.functions.casts import parse_as, parse_loose_date
from assaylake.functions.money import money
from assaylake.functions.object_keys import decode_key, entity_of, sanitize_key
from assaylake.functions.text import is_blank, trimmed_lower
from tests.builders import evaluate

CAST_CASES = {
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "1500-01-01": date(1500, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-5",
                " 2024-01-05",
                "2024-01-05\n",
                "2024-01-05 10:00:00",
                "٢٠٢٤-٠١-٠٥",
            ]
        ),
    },
    "timestamp": {
        "2024-01-05 23:59:59": datetime(2024, 1, 5, 23, 59, 59, tzinfo=timezone.utc),
        **dict.fromkeys(
            [
                "2024-01-05",
                "2024-01-05T10:00:00",
                "2024-01-05 24:00:00",
                "2024-01-05 10:00:00.5",
                "",
            ]
        ),
    },
    "int": {
        **{
            "7.9": 7,
            "0.5": 0,
            "-0.9": 0,
            " +12\t": 12,
            "007": 7,
            "2147483647.9": 2147483647,
        },
        **dict.fromkeys(["1e2", "2147483648", "1,000", "- 1", "٣", ""]),
    },
    "double": {
        **{
            " 1.5 ": 1.5,
            "-1e3": -1000.0,
            ".5": 0.5,
            "INF": math.inf,
            "-infinity": -math.inf,
        },
        **dict.fromkeys(["1,200.00", "12 INR", "1e", ""]),
    },
}


def assert_cases(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", CAST_CASES)
def test_parse_as_is_strict_regardless_of_ansi_mode(spark, type_name, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert_cases(session, lambda text: parse_as(text, type_name), CAST_CASES[type_name])


def test_parse_loose_date_accepts_two_additional_formats(spark):
    expected_date = date(2024, 1, 5)
    cases = {
        " 05/01/2024 ": expected_date,
        "20240105": expected_date,
        "2024-01-05 ": expected_date,
        "5/1/2024": None,
        "31/02/2024": None,
    }
    assert_cases(spark, parse_loose_date, cases)


def test_money_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    cases = {2.675: Decimal("2.68"), -0.005: Decimal("-0.01"), 0.004: Decimal("0.00")}
    assert_cases(
        spark,
        lambda _: money("value"),
        cases | dict.fromkeys([math.nan, math.inf, 1e16]),
    )


def test_money_is_exact_at_every_magnitude(spark):
    rng = Random(1)
    amounts = [
        round(rng.uniform(-1, 1) * 10**exponent, rng.choice((2, 3)))
        for exponent in range(17)
        for _ in range(200)
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(spark, lambda _: money("value"), amounts) == expected


def test_only_spaces_are_trimmed(spark):
    assert_cases(
        spark, is_blank, {None: True, "": True, "  ": True, "\t": False, " ": False}
    )
    assert_cases(spark, trimmed_lower, {" ÉMILE@X.IN ": "émile@x.in", "\tA": "\ta"})


def test_entity_is_second_of_at_least_three_key_segments(spark):
    cases = {
        "landing/account/a.csv": "account",
        "landing/a/b/c.csv": "a",
        "landing//a.csv": "",
        "landing/a.csv": None,
    }
    assert_cases(spark, entity_of, cases)


def test_decode_key_matches_unquote_plus(spark):
    rng = Random(1)
    tokens = [
        "a",
        "+",
        "%",
        "%2",
        "%20",
        "%2B",
        "%25",
        "%C3%A9",
        "%C3",
        "%e2%82%ac",
        "%E2%82",
        "%FF",
        "%zz",
        "é",
        "/",
    ]
    keys = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(500)]
    assert evaluate(spark, decode_key, keys) == [unquote_plus(key) for key in keys]


def test_sanitize_key_prevents_path_traversal_and_shortens_long_names(spark):
    keys = [
        "rejected/../gold/x.csv",
        "rejected//x",
        f"bronze/account/{'n' * 300}.csv",
        "bronze/account/a b%é.csv",
    ]
    traversal_key, double_slash_key, long_key, valid_key = evaluate(
        spark, lambda key: sanitize_key(key, 255), keys
    )
    assert ".." not in traversal_key and "//" not in double_slash_key
    assert long_key.endswith(".csv") and len(long_key) < 100
    assert valid_key == keys[-1]
    assert evaluate(spark, lambda key: sanitize_key(key, 1024), keys)[2:] == keys[2:]


@pytest.fixture(scope="module")
def csv_texts() -> list[str]:
    """Generate random, deliberately malformed CSV strings."""
    rng = Random(2)
    tokens = ["a", "b c", ",", ",", '"', '"', '""', "\n", "\r\n", " ", "é"]
    return ["".join(rng.choices(tokens, k=rng.randrange(1, 16))) for _ in range(3000)]


def parse_csv_in_python(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


def test_headers_match_python_csv_reader(spark, csv_texts):
    assert evaluate(spark, csv_text.header_names, csv_texts) == [
        parse_csv_in_python(text)[0] for text in csv_texts
    ]


def test_record_counts_match_python_csv_reader(spark, csv_texts):
    expected = [sum(map(bool, parse_csv_in_python(text)[1:])) for text in csv_texts]
    assert evaluate(spark, csv_text.count_records, csv_texts) == expected


def test_fields_match_python_csv_reader(spark, csv_texts):
    lines = [line for text in csv_texts for line in text.splitlines() if line]
    assert evaluate(spark, csv_text.split_fields, lines) == [
        parse_csv_in_python(line)[0] for line in lines
    ]


def test_spark_parser_is_used_only_where_it_matches_python_csv_reader(spark, csv_texts):
    lines = [line for text in csv_texts for line in text.splitlines() if line]
    lines += [
        "#a,b",
        "\t",
        "\ufeffa,b",
        "a\0b,\0",
        '\\,"\\","\\"""',
        '"""a",""""," "',
        "a,b,c,d,e,f",
        "null,NULL,\\N",
    ]
    lines += [f'{line},"quoted"' for line in lines]
    actual = evaluate(spark, lambda line: csv_text.leading_fields(line, 3), lines)

    def normalize_leading_fields(fields: list) -> list[str]:
        return [field or "" for field in [*fields, "", ""][:3]]

    assert list(map(normalize_leading_fields, actual)) == [
        normalize_leading_fields(parse_csv_in_python(line)[0]) for line in lines
    ]


def test_large_quoted_field_does_not_cause_stack_overflow(spark):
    text = 'a,b\n"' + 'x""\n' * 500_000 + '",y\n'
    counts = evaluate(
        spark,
        lambda value: array(
            csv_text.count_records(value), size(csv_text.header_names(value))
        ),
        [text],
    )
    assert counts == [[1, 2]]


def test_only_utf8_is_decoded(spark):
    assert_cases(
        spark,
        csv_text.decode_utf8,
        {b"\xef\xbb\xbfa": "a", "é".encode(): "é", b"\xe9": None, b"": ""},
    )
