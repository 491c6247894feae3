"""Named analytical queries over a directory of input tables or a lake's published gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.analytics import (
    accounts,
    customers,
    deposits,
    investments,
    portfolios,
    settlement,
    turnover,
)
from assaylake.entities import ACCOUNT, CUSTOMER, PORTFOLIO, PRODUCT, TRANSACTION
from assaylake.plans.layers import Layers


def transaction_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, customers and amounts by type and status, with subtotals per currency."""
    return turnover.totals_cube(Layers(spark, data_dir).facts())


def monthly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly product turnover with the prior month, year-to-date total and share of product type."""
    layers = Layers(spark, data_dir)
    return turnover.product_trend(layers.facts(), layers.gold(PRODUCT))


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by completed turnover per state, currency and year."""
    layers = Layers(spark, data_dir)
    return turnover.top_customers(layers.facts(), layers.gold(CUSTOMER))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed amounts per type and currency."""
    return turnover.amount_quantiles(Layers(spark, data_dir).facts())


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's completed transactions in order, with a running net total."""
    return accounts.account_statements(Layers(spark, data_dir).facts())


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions exceeding ten times their account's mean over the previous 90 days."""
    return accounts.find_outlier_transactions(Layers(spark, data_dir).facts())


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are marked active but have had no completed transaction for 180 days."""
    layers = Layers(spark, data_dir)
    return accounts.find_dormant_accounts(layers.gold(ACCOUNT), layers.facts())


def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who are connected by transactions on the same accounts."""
    return accounts.group_customers_by_shared_accounts(Layers(spark, data_dir).facts())


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's accounts, portfolios and completed transactions per currency."""
    layers = Layers(spark, data_dir)
    return customers.summarize_customers(
        layers.gold(CUSTOMER),
        layers.gold(ACCOUNT),
        layers.gold(PORTFOLIO),
        layers.facts(),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts based on the first completed transaction."""
    return customers.monthly_retention(Layers(spark, data_dir).facts())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active customers."""
    return customers.estimate_active_customers(Layers(spark, data_dir).facts())


def pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of pending transactions that complete, fail or stay open, with settlement times."""
    return settlement.monthly_settlement(Layers(spark, data_dir).sound(TRANSACTION))


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return investments.investment_trades(layers.facts(), layers.gold(PRODUCT))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low, close and volume-weighted prices for each investment product."""
    return investments.price_bars(_read_trades(spark, data_dir))


def investment_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's net position per investment product, valued at the latest traded price."""
    return investments.positions(_read_trades(spark, data_dir))


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's realised gain and remaining cost basis using FIFO matching."""
    return investments.fifo_gains(_read_trades(spark, data_dir))


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth and maximum drawdown for each portfolio with more than one valuation."""
    return portfolios.growth_and_drawdown(Layers(spark, data_dir).sound(PORTFOLIO))


def month_end_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end assets under management."""
    return portfolios.assets_by_month(Layers(spark, data_dir).sound(PORTFOLIO))


def deposit_interest_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly closing balance, average balance and accrued interest for each deposit holding."""
    layers = Layers(spark, data_dir)
    return deposits.monthly_interest(layers.facts(), layers.gold(PRODUCT))
