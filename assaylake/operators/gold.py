"""Build the gold star schema from silver rows: dimensions, the transaction fact table and a daily summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    explode,
    isnotnull,
    length,
    month,
    quarter,
    row_number,
    sequence,
    struct,
    weekday,
    year,
)

from assaylake.entities import Entity
from assaylake.functions.money import money, money_sum


def _cleaning_expressions(entity: Entity) -> dict[str, Column]:
    return {
        field.name: field.clean(col(field.name))
        for field in entity.fields
        if field.clean
    }


def clean_column(entity: Entity, name: str) -> Column:
    """Return the named column with its gold cleaning rule applied, if it has one."""
    field = next(field for field in entity.fields if field.name == name)
    return field.clean(col(name)) if field.clean else col(name)


def clean_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Apply each field's cleaning rule. No rows are added or removed, even if cleaning produces duplicate ids."""
    return rows.withColumns(_cleaning_expressions(entity))


def needs_cleaning(entity: Entity) -> Column:
    """Check whether ``clean_rows`` would change at least one value in a row."""
    cleaning_exprs = _cleaning_expressions(entity)
    return struct(*cleaning_exprs) != struct(
        *(expr.alias(name) for name, expr in cleaning_exprs.items())
    )


def build_dimension(silver: DataFrame, entity: Entity) -> DataFrame:
    """Return cleaned rows with a unique key, so that joining to them never duplicates fact rows.

    If cleaning produces duplicate ids, keep the row with the shortest raw id, breaking ties by raw id order.
    """
    cleaning_exprs = _cleaning_expressions(entity)
    if cleaning_exprs.keys().isdisjoint(entity.key):
        return clean_rows(silver, entity)
    key_window = Window.partitionBy(
        *(cleaning_exprs.get(name, name) for name in entity.key)
    )
    row_num = row_number().over(
        key_window.orderBy(*map(length, entity.key), *entity.key)
    )
    return clean_rows(
        silver.withColumn("_place", row_num).where("_place = 1").drop("_place"), entity
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last transaction date, with calendar attributes."""
    date_bounds = facts.agg(
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )
    date_col = "calendar_date"
    return date_bounds.select(
        explode(sequence("first", "last")).alias(date_col)
    ).select(
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
        (weekday(date_col) + 1).alias("iso_weekday"),
    )


def build_portfolio_summary(portfolios: DataFrame) -> DataFrame:
    """Aggregate portfolio count, distinct customer count and total value by valuation date and currency."""
    return portfolios.groupBy("valuation_date", "currency").agg(
        count("*").alias("portfolios"),
        count_distinct("customer_id").alias("customers"),
        money_sum(money("total_value")).alias("total_value"),
    )


def filter_completed(facts: DataFrame) -> DataFrame:
    return facts.where(col("status") == "COMPLETED")


def filter_valid_amounts(facts: DataFrame) -> DataFrame:
    """Cast ``amount`` to an exact decimal and drop facts without a valid monetary amount."""
    return facts.withColumn("amount", money("amount")).where(isnotnull("amount"))
