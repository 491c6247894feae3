"""Seeded synthetic test tables with a high rate of every kind of data quality issue.

Values are drawn from small pools so that ties, duplicates and boundary cases occur within a few hundred rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random
from urllib.parse import quote_plus

import pyarrow as pa

from assaylake.entities import (
    ACCOUNT,
    CUSTOMER,
    ENTITIES,
    PORTFOLIO,
    PRODUCT,
    TRANSACTION,
    TRANSACTION_TYPES,
    Entity,
)
from tests.builders import (
    MESSAGE_ARROW_SCHEMA,
    UPLOAD_ARROW_SCHEMA,
    day_to_timestamp,
    make_bronze_table,
    make_csv,
    make_payload,
    record,
)

EDGE_CASE_TEXT = (None, "", "  ", "\t")
EDGE_CASE_DATES = (
    *EDGE_CASE_TEXT,
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "05/01/2024",
    "20240105",
    "31/02/2024",
    "soon",
)
EDGE_CASE_TIMESTAMPS = (
    *EDGE_CASE_TEXT,
    "2024-01-05",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2031-01-01 00:00:00",
)
EDGE_CASE_DOUBLES = (
    *EDGE_CASE_TEXT,
    "NaN",
    "inf",
    "-Infinity",
    "-1",
    "-0.0",
    "0",
    "1e300",
    "1e16",
    "2.675",
    " 7 ",
    "1,200.00",
)
EDGE_CASE_EMAILS = (" U1@Example.com", "no@x.invalid", "none", None)
EDGE_CASE_FILE_NAMES = (
    "same.csv",
    "a b+c%20é.CSV",
    "_x.csv",
    ".csv",
    "a:b*.csv",
    "x.txt",
    "",
)
EDGE_CASE_FOLDERS = (
    "landing",
    "landing/",
    "landing/Customer",
    "Landing/account",
    "tmp",
)
EDGE_CASE_INTS = (
    *EDGE_CASE_TEXT,
    "0",
    "-3",
    "7.9",
    "0.5",
    "1e2",
    "+4",
    "2147483647",
    "2147483648",
    "many",
)

NAMES = (
    "Asha Rao",
    "Asha Roa",
    "ASHA RAO",
    "Asha  Rao",
    "Åsha Rao",
    "Ash Ra",
    "Li Na",
    'Ravi "RK", Jr',
    "李小龙李小龙",
)
LONG_NAME = "Wolfeschlegelstein Hausenbergerdorff the Elder"
# Event dates cluster around month ends, year ends and load cutoff dates.
DAY_OFFSETS = (
    0,
    1,
    2,
    30,
    31,
    59,
    60,
    89,
    90,
    91,
    92,
    200,
    365,
    366,
    367,
    400,
    546,
    547,
    548,
    669,
    670,
    671,
    699,
    700,
    730,
)
MINUTE_OFFSETS = (0, 0, 1, 14, 15, 30, 45, 59, 60, 61, 90, 121, 600, 1439)


class _RandomValueGenerator(Random):
    def mostly(self, default, edge_cases, edge_case_rate: float = 0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def id(self, prefix: str, number: int) -> str | None:
        clean_id = f"{prefix}{number}"
        return self.mostly(
            clean_id,
            (
                f" {clean_id}",
                f"{clean_id} ",
                f"  {clean_id} ",
                clean_id.lower(),
                *EDGE_CASE_TEXT,
            ),
            0.08,
        )

    def key(self, prefix: str, number: int, duplicate_rate: float) -> str | None:
        return self.id(
            prefix,
            self.mostly(
                number,
                (0, 0, self.randrange(number + 1), max(number - 1, 0)),
                duplicate_rate,
            ),
        )

    def skewed(self, prefix: str, cardinality: int) -> str | None:
        """Return a random id, with a third of the draws going to a single hot key."""
        return self.id(prefix, self.mostly(self.randrange(cardinality), [7], 1 / 3))

    def code(self, *codes: str) -> str | None:
        code = self.choice(codes)
        return self.mostly(
            code, (code.lower(), f" {code} ", "OTHER", *EDGE_CASE_TEXT), 0.1
        )

    def moment(self) -> datetime:
        return day_to_timestamp(self.choice(DAY_OFFSETS)) + timedelta(
            minutes=self.choice(MINUTE_OFFSETS)
        )

    def date(self, moment: datetime) -> str | None:
        return self.mostly(f"{moment:%Y-%m-%d}", EDGE_CASE_DATES)

    def double(self, *typical_values: float) -> str | None:
        return self.mostly(
            f"{self.choice(typical_values):.2f}", EDGE_CASE_DOUBLES, 0.12
        )


def _generate_customer(
    dice: _RandomValueGenerator, number: int, moment: datetime
) -> dict:
    typo_index = dice.randrange(len(LONG_NAME))
    name = dice.choice(
        (
            *NAMES,
            LONG_NAME,
            LONG_NAME[:typo_index] + LONG_NAME[typo_index + 1 :],
            f"Person {number * 7919}",
        )
    )
    return dict(
        customer_id=dice.key("C", number, 0.35),
        customer_name=dice.mostly(name, (f" {name} ", *EDGE_CASE_TEXT)),
        email=dice.mostly(f"u{dice.randrange(200)}@example.com", EDGE_CASE_EMAILS, 0.2),
        phone=dice.mostly(
            f"98450 {dice.randrange(150):05}",
            ("(98450)-00001", "0000000", "12345", *EDGE_CASE_TEXT),
            0.2,
        ),
        city=dice.code("Pune", "Pune", "Kochi"),
        state=dice.code("MH", "KL"),
        country="India",
        created_date=dice.date(moment),
    )


def _generate_account(
    dice: _RandomValueGenerator, number: int, moment: datetime
) -> dict:
    return dict(
        account_id=dice.key("A", number, 0.4),
        customer_id=dice.skewed("C", 60),
        account_type=dice.code("SAVINGS", "BROKERAGE"),
        account_status=dice.code("ACTIVE", "ACTIVE", "INACTIVE", "CLOSED"),
        opening_date=dice.date(dice.moment()),
        balance=dice.double(10, 10, 2500.75),
        currency=dice.code("INR", "INR", "USD"),
    )


def _generate_product(
    dice: _RandomValueGenerator, number: int, moment: datetime
) -> dict:
    product_type = "INVESTMENT" if number % 3 else "DEPOSIT"
    return dict(
        product_id=dice.key("P", number, 0.15) if number != 7 else "P7",
        product_name=(
            dice.code("Index Fund", "Home Loan") if number != 7 else "Busy Fund"
        ),
        product_type=(
            dice.code(product_type, product_type, "LOAN")
            if number != 7
            else "investment"
        ),
        risk_category=dice.code("LOW", "HIGH"),
        interest_rate=dice.double(0, 7.5) if number != 7 else None,
        status=dice.code("ACTIVE", "ACTIVE", "INACTIVE") if number != 7 else "ACTIVE",
        created_date=dice.date(moment),
    )


def _generate_transaction(
    dice: _RandomValueGenerator, number: int, moment: datetime
) -> dict:
    account_number = dice.mostly(dice.randrange(70), [7], 1 / 3)
    quantity = dice.choice((1, 1, 2, 5, 400))
    price = dice.choice((10, 10, 10.01, 33.33))
    return dict(
        transaction_id=dice.key("T", number, 0.2),
        customer_id=dice.id(
            "C", dice.mostly(account_number, [dice.randrange(130)], 0.02)
        ),
        account_id=dice.id("A", account_number),
        product_id=dice.skewed("P", 35),
        transaction_date=dice.date(moment),
        transaction_type=dice.code("BUY", "SELL", *TRANSACTION_TYPES),
        quantity=dice.mostly(str(quantity), EDGE_CASE_INTS, 0.1),
        price=dice.double(price),
        amount=dice.double(
            *[quantity * price] * 8, quantity * price + 0.01, quantity * price + 0.02
        ),
        currency=dice.code("INR", "INR", "INR", "USD"),
        status=dice.code("COMPLETED", "COMPLETED", "COMPLETED", "PENDING", "FAILED"),
    )


def _generate_portfolio(
    dice: _RandomValueGenerator, number: int, moment: datetime
) -> dict:
    return dict(
        portfolio_id=dice.key("PF", number, 0.5),
        customer_id=dice.skewed("C", 60),
        account_id=dice.skewed("A", 60),
        portfolio_name=dice.code("Retirement", "School"),
        portfolio_type=dice.code("GROWTH", "BALANCED"),
        total_value=dice.double(100, 80, 120.5, 0.004),
        currency=dice.code("INR", "INR", "USD"),
        valuation_date=dice.date(dice.moment()),
    )


_ROW_GENERATORS = {
    CUSTOMER: _generate_customer,
    ACCOUNT: _generate_account,
    PRODUCT: _generate_product,
    TRANSACTION: _generate_transaction,
    PORTFOLIO: _generate_portfolio,
}
_ROW_COUNTS = {
    CUSTOMER: 160,
    ACCOUNT: 160,
    PRODUCT: 30,
    TRANSACTION: 2000,
    PORTFOLIO: 200,
}


def _rows(
    dice: _RandomValueGenerator, entity: Entity, row_numbers: range
) -> list[dict]:
    rows = []
    for number in row_numbers:
        moment = dice.moment()
        values = _ROW_GENERATORS[entity](dice, number, moment)
        values["updated_at"] = dice.mostly(
            f"{moment:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMESTAMPS
        )
        for _ in range(dice.mostly(1, (2, 2, 3)) if number != 7 else 1):
            landed_at = dice.mostly(
                moment + timedelta(hours=dice.choice((0, 1, 72, 73, 200))),
                [dice.moment()],
                0.15,
            )
            rows.append(
                values
                | {"source_file": f"{landed_at:%Y%m%d}.csv", "landed_at": landed_at}
            )
    return rows


def _generate_file_content(
    dice: _RandomValueGenerator, entity: Entity, number: int
) -> bytes:
    rows = _rows(dice, entity, range(number * 4, number * 4 + dice.randrange(1, 6)))
    columns = entity.columns
    header_variants = (
        dice.sample(columns, len(columns)),
        columns[::-1],
        columns[1:],
        [*columns, "note"],
        columns * 2,
    )
    content = make_csv(
        entity,
        rows,
        dice.mostly(columns, header_variants, 0.3),
        dice.choice(("\n", "\r\n")),
    )
    header = make_csv(entity, [])
    malformed_variants = (
        b"\xef\xbb\xbf" + content,
        content[:-9],
        content + b"\n  \nshort,line\n" + header + b"a," * 14,
        content + b'"two\nlines",x"y,"a""b"c,"open',
        content.replace(b",", b";"),
        content.decode().encode("utf-16"),
        content + b"caf\xe9",
        b"\n" + content,
        header,
        header + b"\r\n\n",
        " \r\n\t ".encode(),
        b"",
    )
    return dice.mostly(content, malformed_variants, 0.35)


def _generate_uploads(dice: _RandomValueGenerator) -> list[dict]:
    uploads = []
    for number in range(220):
        entity = dice.choice((*ENTITIES, TRANSACTION, ACCOUNT))
        file_name = dice.mostly(f"f{number}.csv", EDGE_CASE_FILE_NAMES, 0.3)
        edge_case_folders = (f"landing/{entity.name}/sub", *EDGE_CASE_FOLDERS)
        folder = dice.mostly(f"landing/{entity.name}", edge_case_folders, 0.15)
        upload = dict(
            object_key=f"{folder}/{file_name}",
            content=_generate_file_content(dice, entity, number),
        )
        if uploads and dice.random() < 0.12:
            original = dice.choice(uploads)
            copy_key = original["object_key"].replace(".csv", "-copy.csv")
            upload = dict(
                object_key=dice.choice((original["object_key"], copy_key)),
                content=original["content"],
            )
        landed_at = dice.moment() + timedelta(microseconds=dice.choice((0, 0, 250_001)))
        uploads.append(
            upload | {"upload_id": number * 7919 % 1000, "landed_at": landed_at}
        )
    return uploads


def _generate_messages(dice: _RandomValueGenerator, uploads: list[dict]) -> list[dict]:
    messages = []
    for message_id, upload in enumerate(dice.choices(uploads, k=260)):
        s3_record = record(quote_plus(upload["object_key"], safe="/"))
        edge_case_payloads = (
            make_payload(s3_record, s3_record),
            make_payload(
                record(None),
                s3_record,
                record("landing/x.csv", bucket=None),
                {},
                None,
                5,
            ),
            make_payload(
                record("landing/100%.csv"),
                record("landing/%e9%ZZ%4"),
                record("elsewhere/x.csv"),
            ),
            make_payload(),
            make_payload(s3_record)[:-3],
            make_payload(s3_record) + " trailing",
            json.dumps([s3_record]),
            json.dumps({"Records": s3_record}),
            '{"Event": "test"}',
            "",
        )
        sent_at = upload["landed_at"] + timedelta(
            seconds=dice.choice((-1, 0, 2, 2, 899, 900, 901, 90_000))
        )
        message = dict(
            message_id=message_id,
            sent_at=sent_at,
            payload=dice.mostly(make_payload(s3_record), edge_case_payloads, 0.25),
        )
        messages += [message] * dice.mostly(1, (2, 3), 0.2)
    return messages


def _generate_trade_tables(dice: _RandomValueGenerator) -> dict[str, pa.Table]:
    def generate_column(
        num_rows: int,
        typical_values: tuple,
        edge_cases: tuple = (None,),
        data_type: pa.DataType | None = None,
    ) -> pa.Array:
        return pa.array(
            [
                dice.mostly(dice.choice(typical_values), edge_cases, 0.1)
                for _ in range(num_rows)
            ],
            data_type,
        )

    edge_case_doubles = (None, -1.0, 0.0, float("nan"))
    customers = dict(
        c_custkey=generate_column(40, tuple(range(100))),
        c_name=generate_column(40, NAMES, EDGE_CASE_TEXT),
        c_nationkey=generate_column(40, (1, 2), data_type=pa.int32()),
        c_acctbal=generate_column(40, (5.5, -5.5), edge_case_doubles),
        c_mktsegment=generate_column(40, ("BUILDING",)),
    )
    line_items = {
        name: generate_column(200, tuple(range(90)))
        for name in ("l_orderkey", "l_partkey", "l_suppkey")
    }
    line_items["l_linenumber"] = generate_column(200, (1, 2, 3), data_type=pa.int32())
    line_items |= {
        name: generate_column(200, (2.0,), edge_case_doubles)
        for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    }
    line_items |= {
        name: generate_column(200, ("A", "N", "R"), ("a", *EDGE_CASE_TEXT))
        for name in ("l_returnflag", "l_linestatus")
    }
    line_items["l_shipdate"] = generate_column(200, (datetime(2024, 1, 1),))
    return {"customer": pa.table(customers), "lineitem": pa.table(line_items)}


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    dice = _RandomValueGenerator(seed)
    tables = {
        f"bronze_{entity.name}": make_bronze_table(
            entity, _rows(dice, entity, range(num_rows))
        )
        for entity, num_rows in _ROW_COUNTS.items()
    }
    uploads = _generate_uploads(dice)
    tables["landing_files"] = pa.Table.from_pylist(uploads, UPLOAD_ARROW_SCHEMA)
    tables["arrival_events"] = pa.Table.from_pylist(
        _generate_messages(dice, uploads), MESSAGE_ARROW_SCHEMA
    )
    return tables | _generate_trade_tables(dice)
