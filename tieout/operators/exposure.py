"""Exposure reports. A pair's ``exposure`` is the difference in notional (price times quantity) between its sides.

Every ``ledger`` argument in this module may be plain or merged.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    datediff,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tieout import labels
from tieout.functions.counting import count_pairs, total, pair_weight
from tieout.functions.sla import is_resolved
from tieout.operators.outcomes import is_break, price_gap, quantity_gap
from tieout.operators.reports import with_match_rate
from tieout.schemas import DATE, LONG, MONEY_TOTAL, PRICE

PRICE_TOLERANCES = tuple(map(Decimal, ("0.00", "0.01", "0.05", "0.10", "1.00")))


def _sum_money(amount: Column, condition: Column | None = None) -> Column:
    return total(amount.cast(MONEY_TOTAL), condition)


def _aggregate_breaks_by_trade(
    ledger: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Pre-aggregate breaks by trade and ``group_columns``, reducing a heavily duplicated id to a few rows."""
    return (
        ledger.filter(is_break())
        .groupBy("trade_id", *group_columns)
        .agg(
            count_pairs(ledger).alias("break_count"),
            _sum_money(col("exposure") * pair_weight(ledger)).alias("total_exposure"),
            F.max("exposure").alias("max_exposure"),
        )
    )


def break_exposure_cube(ledger: DataFrame) -> DataFrame:
    """Build a cube of breaks and exposure by symbol, type and priority; ``all`` marks a rolled-up dimension."""
    dimensions = ["symbol", "break_type", "priority"]
    return (
        _aggregate_breaks_by_trade(
            ledger, "symbol", col("outcome").alias("break_type"), "priority"
        )
        .cube(*dimensions)
        .agg(
            F.sum("break_count").alias("break_count"),
            count_distinct("trade_id").alias("trade_count"),
            F.sum("total_exposure").alias("total_exposure"),
            F.max("max_exposure").alias("max_exposure"),
        )
        .fillna("all", dimensions)
    )


def top_breaks_per_symbol(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` broken trades by total exposure for each symbol."""
    # Spark applies the rank limit within each task before the shuffle, so even a hot symbol shuffles few rows.
    largest_first = Window.partitionBy("symbol").orderBy(
        desc("total_exposure"), "trade_id"
    )
    return (
        _aggregate_breaks_by_trade(ledger, "symbol")
        .withColumn("place", row_number().over(largest_first))
        .filter(col("place") <= top_n)
        .select("symbol", "place", "trade_id", "break_count", "total_exposure")
    )


def break_aging(ledger: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Summarise the breaks of unresolved trades by priority and age in calendar days since the trade."""
    age = datediff(lit(as_of.date()), col("traded_at").cast(DATE))
    resolution_status = log.groupBy("trade_id").agg(
        bool_or(is_resolved()).alias("resolved")
    )
    is_unlogged = col("resolved").isNull()
    oldest_first = Window.partitionBy("priority").orderBy(desc("age_days"))
    return (
        _aggregate_breaks_by_trade(ledger, "priority", age.alias("age_days"))
        .join(resolution_status, "trade_id", "left")
        .filter(is_unlogged | ~col("resolved"))
        .groupBy("priority", "age_days")
        .agg(
            F.sum("break_count").alias("break_count"),
            total(col("break_count"), is_unlogged).alias("unlogged_count"),
            F.sum("total_exposure").alias("total_exposure"),
        )
        .withColumn("this_old_or_older", F.sum("break_count").over(oldest_first))
    )


def price_tolerance_what_if(
    ledger: DataFrame, tolerances: Sequence[Decimal] = PRICE_TOLERANCES
) -> DataFrame:
    """Compute the match rate and waived exposure that each price tolerance would produce, in a single pass."""
    scenarios = []
    for tolerance in tolerances:
        within_tolerance = (quantity_gap() == 0) & (price_gap() <= lit(tolerance))
        scenarios.append(
            struct(
                lit(tolerance).cast(PRICE).alias("price_tolerance"),
                count_pairs(ledger, within_tolerance).alias("matched_count"),
                _sum_money(
                    col("exposure") * pair_weight(ledger), within_tolerance & is_break()
                ).alias("waived_exposure"),
            )
        )
    totals = ledger.agg(
        array(*scenarios).alias("scenarios"), count_pairs(ledger).alias("total_trades")
    )
    return with_match_rate(totals.select(inline("scenarios"), "total_trades")).select(
        "price_tolerance",
        "total_trades",
        "matched_count",
        "total_breaks",
        "match_rate",
        "waived_exposure",
    )


def net_position_differences(staged: DataFrame) -> DataFrame:
    """Return the symbols and dates where the sides differ in net shares bought or net cash received, ignoring ids."""
    quantity = col("quantity").cast(LONG)
    signed_qty = when(col("side") == labels.BUY, quantity).otherwise(-quantity)
    source_filters = {source: col("source") == source for source in labels.SOURCES}
    net_positions = (
        staged.filter(col("side").isin(*labels.SIDES))
        .groupBy("symbol", col("traded_at").cast(DATE).alias("trade_date"))
        .agg(
            *(
                total(signed_qty, condition).alias(f"{source}_net_qty")
                for source, condition in source_filters.items()
            ),
            *(
                _sum_money(-signed_qty * col("price"), condition).alias(
                    f"{source}_net_cash"
                )
                for source, condition in source_filters.items()
            ),
        )
    )
    columns = []
    for measure in ("qty", "cash"):
        broker, exchange = (col(f"{source}_net_{measure}") for source in labels.SOURCES)
        columns += [broker, exchange, (broker - exchange).alias(f"{measure}_gap")]
    return net_positions.select("symbol", "trade_date", *columns).filter(
        (col("qty_gap") != 0) | (col("cash_gap") != 0)
    )
