"""Tests for type casting, row validation, and defining entities for new feeds."""

from __future__ import annotations

import pytest

from assaylake.entities import (
    ACCOUNT,
    CUSTOMER,
    ENTITIES,
    PORTFOLIO,
    PRODUCT,
    TRANSACTION,
    Entity,
    Field,
    positive,
)
from assaylake.operators.gold import clean_rows, build_dimension
from assaylake.operators.validation import (
    REASON_COLUMN,
    SchemaError,
    classify,
    select_silver_rows,
    cast_to_schema,
)
from assaylake.plans.layers import Layers
from tests.builders import bronze, make_row, values
from tests.comparison import assert_same_rows

SINGLE_VIOLATION_CASES = {
    TRANSACTION: [
        ({}, None),
        ({"customer_id": "  "}, "null"),
        ({"customer_id": "\t"}, None),
        ({"amount": "INR"}, "null"),
        ({"transaction_date": "2024-02-30"}, "null"),
        ({"amount": None, "status": "LOST"}, "null"),
        ({"price": "n/a"}, None),
        ({"amount": "NaN", "status": None, "quantity": None}, None),
        ({"amount": "0", "price": "-0.0"}, None),
        ({"amount": "-0.01", "status": None}, "business_rule"),
        ({"price": "-1"}, "business_rule"),
        ({"quantity": "0.5"}, "business_rule"),
        ({"quantity": "1e2"}, None),
        ({"status": "completed"}, "business_rule"),
        ({"status": "COMPLETED "}, "business_rule"),
    ],
    CUSTOMER: [
        ({"email": "not an address"}, None),
        ({"email": ""}, "null"),
        ({"created_date": "soon"}, None),
    ],
    ACCOUNT: [
        ({"balance": "-1"}, "business_rule"),
        ({"account_status": "FROZEN"}, "business_rule"),
        ({}, None),
    ],
    PRODUCT: [
        ({"interest_rate": "-1"}, "business_rule"),
        ({"status": "CLOSED"}, "business_rule"),
        ({}, None),
    ],
    PORTFOLIO: [
        ({"total_value": "-1"}, "business_rule"),
        ({"valuation_date": None}, "null"),
        ({}, None),
    ],
}


def classified(spark, entity, rows):
    return classify(cast_to_schema(bronze(spark, entity, rows), entity), entity)


@pytest.mark.parametrize(
    "entity", SINGLE_VIOLATION_CASES, ids=lambda entity: entity.name
)
def test_each_violation_gets_expected_rejection_reason(spark, entity):
    cases = {
        f"K{number:02}": case
        for number, case in enumerate(SINGLE_VIOLATION_CASES[entity])
    }
    classified_df = classified(
        spark,
        entity,
        [make_row(entity, key, **overrides) for key, (overrides, _) in cases.items()],
    )
    assert values(classified_df, *entity.key, REASON_COLUMN) == [
        (key, reason) for key, (_, reason) in cases.items()
    ]


def test_all_complete_rows_sharing_a_key_are_rejected_as_duplicates(spark):
    rows = [
        *[make_row(TRANSACTION, "identical")] * 2,
        *(
            make_row(TRANSACTION, "one incomplete", amount=amount)
            for amount in ("1", None)
        ),
        *(
            make_row(TRANSACTION, "one negative", amount=amount)
            for amount in ("1", "-1")
        ),
        *(
            make_row(TRANSACTION, key)
            for key in ("padded", "padded ", "PADDED", None, None)
        ),
    ]
    assert values(
        classified(spark, TRANSACTION, rows), "transaction_id", REASON_COLUMN
    ) == [
        ("PADDED", None),
        *[("identical", "duplicate")] * 2,
        ("one incomplete", "null"),
        ("one incomplete", None),
        *[("one negative", "duplicate")] * 2,
        ("padded ", None),
        ("padded", None),
        *[(None, "null")] * 2,
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_silver_matches_valid_rows_and_validation_is_idempotent(spark, awkward, entity):
    layers = Layers(spark, str(awkward))
    silver_df = layers.silver(entity)
    assert_same_rows(
        silver_df,
        layers.classified(entity)
        .where(f"{REASON_COLUMN} IS NULL")
        .select(entity.columns),
    )
    assert_same_rows(
        select_silver_rows(cast_to_schema(silver_df.repartition(3), entity), entity),
        silver_df,
    )


def test_schema_requires_exact_column_names_in_any_order(spark):
    raw_df = bronze(spark, PRODUCT, [make_row(PRODUCT)])
    assert cast_to_schema(raw_df.select(raw_df.columns[::-1]), PRODUCT).count() == 1
    with pytest.raises(
        SchemaError,
        match=r"product: missing columns \['status'\] and unexpected columns \['Status'\]",
    ):
        cast_to_schema(raw_df.withColumnRenamed("status", "Status"), PRODUCT)


def test_new_feed_requires_only_an_entity_definition(spark):
    rate_entity = Entity(
        "rate",
        key=("pair", "day"),
        fields=(
            Field("pair"),
            Field("day", "date"),
            Field("rate", "double", rule=positive),
        ),
    )
    raw_df = spark.sql(
        """VALUES ('EURINR', '2024-01-01', '90.1'), ('EURINR', '2024-01-02', '0'), ('EURINR', 'today', '1'),
                  ('USDINR', '2024-01-01', '83.0'), ('USDINR', '2024-01-01', '83.2') AS raw (pair, day, rate)"""
    )
    assert values(
        classify(cast_to_schema(raw_df, rate_entity), rate_entity),
        "rate",
        REASON_COLUMN,
    ) == [
        (0.0, "business_rule"),
        (1.0, "null"),
        (83.0, "duplicate"),
        (83.2, "duplicate"),
        (90.1, None),
    ]


@pytest.mark.parametrize(
    "key, names",
    [((), ["a"]), (("b",), ["a"]), (("a",), ["a", "a"]), (("a",), ["a", "b c"])],
)
def test_invalid_entity_definition_raises(key, names):
    with pytest.raises(ValueError):
        Entity("feed", key, tuple(map(Field, names)))


def test_trimmed_keys_are_deduplicated_in_dimensions_but_not_facts(spark):
    tags_by_key = {"  A1": "far", "A1 ": "after", " A1": "before"}
    tagged_rows = [
        make_row(ACCOUNT, key, currency=tag) for key, tag in tags_by_key.items()
    ]
    accounts_df = cast_to_schema(bronze(spark, ACCOUNT, tagged_rows), ACCOUNT)
    facts_df = cast_to_schema(
        bronze(spark, TRANSACTION, [make_row(TRANSACTION, key) for key in tags_by_key]),
        TRANSACTION,
    )
    assert values(build_dimension(accounts_df, ACCOUNT), "account_id", "currency") == [
        ("A1", "BEFORE")
    ]
    assert values(clean_rows(facts_df, TRANSACTION), "transaction_id") == ["A1"] * 3
