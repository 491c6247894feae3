"""Investment reports: prices, positions and realised gains derived from trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, when

from assaylake.functions.money import MONEY_TOTAL, money, money_sum, ratio
from assaylake.operators.gold import filter_completed
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import (
    BEFORE,
    UNBOUNDED_FRAME,
    OrderedGroups,
    max_over,
    sum_over,
)
from assaylake.session import materialize

HOLDING_KEY = ("account_id", "product_id", "currency")
_TRADE_ORDER = ("transaction_date", "updated_at", "transaction_id")


def investment_trades(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return completed investment buys and sells, with ``price`` cast to money and the product's risk category."""
    trades = filter_completed(facts).where(col("transaction_type").isin("BUY", "SELL"))
    valid_trades = trades.withColumn("price", money("price")).dropna(
        subset=["quantity", "currency", "price"]
    )
    investment_products = products.where("product_type = 'INVESTMENT'").select(
        "product_id", "risk_category"
    )
    return lookup_join(valid_trades, investment_products, ["product_id"], "inner")


def _quantity_for_type(transaction_type: str) -> Column:
    return when(col("transaction_type") == transaction_type, col("quantity")).otherwise(
        0
    )


def _price_with_sort_key() -> Column:
    return struct(*_TRADE_ORDER, "price")


def price_bars(trades: DataFrame) -> DataFrame:
    """Compute OHLC bars and the volume-weighted average price (VWAP) per product, currency and day."""
    return trades.groupBy("product_id", "currency", "transaction_date").agg(
        F.min(_price_with_sort_key())["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(_price_with_sort_key())["price"].alias("close_price"),
        count("*").alias("trades"),
        F.sum("quantity").alias("units"),
        ratio(money_sum(col("quantity") * col("price")), F.sum("quantity")).alias(
            "average_price"
        ),
    )


def positions(trades: DataFrame) -> DataFrame:
    """Return each account's open net positions, long or short, valued at the product's last traded price."""
    net_units = _quantity_for_type("BUY") - _quantity_for_type("SELL")
    holdings = materialize(
        trades.groupBy(*HOLDING_KEY, "risk_category").agg(
            F.sum(net_units).alias("net_units"),
            money_sum(net_units * col("price")).alias("net_invested"),
            F.max(_price_with_sort_key()).alias("own_last"),
        )
    )
    last_trades = holdings.groupBy("product_id", "currency").agg(
        F.max("own_last").alias("last")
    )
    return lookup_join(
        holdings.where("net_units != 0"), last_trades, ["product_id", "currency"]
    ).select(
        *HOLDING_KEY,
        "risk_category",
        "net_units",
        col("last.price").alias("last_price"),
        col("last.transaction_date").alias("price_date"),
        (col("net_units") * col("last.price")).cast(MONEY_TOTAL).alias("market_value"),
        "net_invested",
    )


def fifo_gains(trades: DataFrame) -> DataFrame:
    """Compute each holding's realised gain and remaining cost basis using FIFO matching.

    No lot queue is needed. The *shortfall* is cumulative units sold minus cumulative units bought. A sale's
    unmatched quantity is the amount by which the shortfall exceeds its previous peak (floored at zero). All
    other sold units are matched, and N matched units consume the first N units bought.
    """
    order_cols = [*_TRADE_ORDER, "transaction_type", "price", "quantity"]
    bought = _quantity_for_type("BUY")
    sold = _quantity_for_type("SELL")
    price = col("price")
    zero = lit(0)
    shortfall = col("shortfall")
    ledger = (
        OrderedGroups.of(
            trades.select(*HOLDING_KEY, *order_cols), HOLDING_KEY, order_cols
        )
        .with_columns(
            shortfall=sum_over(sold - bought),
            bought_so_far=sum_over(bought),
            all_sold=sum_over(sold, UNBOUNDED_FRAME),
        )
        .with_columns(
            earlier_peak=max_over(shortfall, BEFORE),
            peak=max_over(shortfall, UNBOUNDED_FRAME),
        )
    )
    unmatched = greatest(shortfall - greatest("earlier_peak", zero), zero)
    total_matched = col("all_sold") - greatest("peak", zero)
    remaining = least(greatest(col("bought_so_far") - total_matched, zero), bought)
    return ledger.rows.groupBy(*HOLDING_KEY).agg(
        F.sum(sold - unmatched).alias("matched_units"),
        F.sum(unmatched).alias("unmatched_units"),
        money_sum(((sold - unmatched) - (bought - remaining)) * price).alias(
            "realized_gain"
        ),
        F.sum(remaining).alias("held_units"),
        money_sum(remaining * price).alias("held_cost"),
    )
