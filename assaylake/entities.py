"""Feed definitions: columns, primary key, required fields, validation rules and gold-layer cleaning.

These definitions drive every job, so adding a feed only requires a new ``Entity``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from assaylake.functions.text import trimmed, trimmed_lower, trimmed_upper

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A column in a feed's schema.

    Attributes:
        type: The Spark type to parse the raw string as.
        required: Whether a null or blank value rejects the row. Key columns are always required.
        rule: Validation predicate applied to the typed value. Nulls pass every rule.
        clean: Normalization applied to the value between silver and gold.
        keep_text: Whether to retain the raw string of an unparseable value in quarantine for later repair.
    """

    name: str
    type: str = "string"
    required: bool = False
    rule: Expression | None = None
    clean: Expression | None = None
    keep_text: bool = False


@dataclass(frozen=True)
class Entity:
    """A feed definition: its directory name in the lake, primary key columns and fields."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if not all(name.isidentifier() for name in [self.name, *self.columns]):
            raise ValueError(
                f"{self.name}: names may hold only letters, digits and underscores"
            )
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"{self.name}: a column is declared twice")
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(
                f"{self.name}: the key must name one or more declared columns"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[Field]:
        return [
            field for field in self.fields if field.required or field.name in self.key
        ]

    @property
    def schema(self) -> str:
        """The typed schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        """The raw, all-string schema as a DDL string."""
        return ", ".join(f"{name} string" for name in self.columns)


def not_negative(value: Column) -> Column:
    """Check that the value is at least 0. NaN passes because Spark orders it above every number."""
    return value >= 0


def positive(value: Column) -> Column:
    """Check that the value is greater than 0. NaN passes because Spark orders it above every number."""
    return value > 0


def one_of(*allowed: str) -> Expression:
    """Build a rule that requires an exact match with one of the allowed values."""
    return lambda value: value.isin(*allowed)


CUSTOMER = Entity(
    "customer",
    key=("customer_id",),
    fields=(
        Field("customer_id"),
        Field("customer_name", required=True, clean=trimmed),
        Field("email", required=True, clean=trimmed_lower),
        Field("phone"),
        Field("city"),
        Field("state"),
        Field("country"),
        Field("created_date", "date"),
        Field("updated_at", "timestamp"),
    ),
)

ACCOUNT = Entity(
    "account",
    key=("account_id",),
    fields=(
        Field("account_id", clean=trimmed),
        Field("customer_id", required=True, clean=trimmed),
        Field("account_type", required=True, clean=trimmed_upper),
        Field(
            "account_status",
            rule=one_of("ACTIVE", "INACTIVE", "CLOSED"),
            clean=trimmed_upper,
        ),
        Field("opening_date", "date"),
        Field("balance", "double", rule=not_negative),
        Field("currency", clean=trimmed_upper),
        Field("updated_at", "timestamp"),
    ),
)

PRODUCT = Entity(
    "product",
    key=("product_id",),
    fields=(
        Field("product_id", clean=trimmed),
        Field("product_name", required=True, clean=trimmed),
        Field("product_type", required=True, clean=trimmed_upper),
        Field("risk_category", clean=trimmed_upper),
        Field("interest_rate", "double", rule=not_negative),
        Field("status", rule=one_of("ACTIVE", "INACTIVE"), clean=trimmed_upper),
        Field("created_date", "date"),
    ),
)

TRANSACTION = Entity(
    "transaction",
    key=("transaction_id",),
    fields=(
        Field("transaction_id", clean=trimmed),
        Field("customer_id", required=True, clean=trimmed),
        Field("account_id", required=True, clean=trimmed),
        Field("product_id", required=True, clean=trimmed),
        Field("transaction_date", "date", required=True, keep_text=True),
        Field("transaction_type", clean=trimmed_upper),
        Field("quantity", "int", rule=positive),
        Field("price", "double", rule=not_negative),
        Field("amount", "double", required=True, rule=not_negative),
        Field("currency", clean=trimmed_upper),
        Field(
            "status", rule=one_of("COMPLETED", "PENDING", "FAILED"), clean=trimmed_upper
        ),
        Field("updated_at", "timestamp"),
    ),
)

PORTFOLIO = Entity(
    "portfolio",
    key=("portfolio_id",),
    fields=(
        Field("portfolio_id", clean=trimmed),
        Field("customer_id", required=True, clean=trimmed),
        Field("account_id", required=True, clean=trimmed),
        Field("portfolio_name", clean=trimmed),
        Field("portfolio_type", clean=trimmed_upper),
        Field("total_value", "double", rule=not_negative),
        Field("currency", clean=trimmed_upper),
        Field("valuation_date", "date", required=True),
        Field("updated_at", "timestamp"),
    ),
)

# The bank's feeds, in publish order.
ENTITIES = (CUSTOMER, ACCOUNT, PRODUCT, TRANSACTION, PORTFOLIO)

# Standard transaction types, and the subset that credits an account.
TRANSACTION_TYPES = ("BUY", "SELL", "DEPOSIT", "WITHDRAWAL", "PAYMENT", "REPAYMENT")
CREDIT_TYPES = ("SELL", "DEPOSIT")
