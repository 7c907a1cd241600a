"""The outcome of a pair of rows, and the parts of a ledger of such pairs.

A pair matches when price and quantity are equal; symbol, side and time are not compared, and the broker's are
reported. A row whose id the other side lacks is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from tieout import labels
from tieout.functions.counting import PAIR_COUNT_COLUMN
from tieout.functions.grading import break_priority, break_type
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import MONEY, TRADE


def price_gap() -> Column:
    """Absolute gap between a pair's prices; null for a lone row."""
    return expr("abs(broker_price - exchange_price)")


def quantity_gap() -> Column:
    """Absolute gap between a pair's quantities; null for a lone row."""
    return expr("abs(broker_qty - exchange_qty)")


def is_break() -> Column:
    """Whether an outcome needs the desk's attention."""
    return col("outcome") != labels.MATCHED


def verdict(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The ``outcome``, ``priority`` and ``exposure`` that follow from both sides' price and quantity."""
    price_differs = expr("broker_price != exchange_price")
    quantity_differs = expr("broker_qty != exchange_qty")
    # Staged prices are never null, so a null price is an absent side.
    outcome = (
        when(isnull("exchange_price"), labels.MISSING_FROM_EXCHANGE)
        .when(isnull("broker_price"), labels.MISSING_FROM_BROKER)
        .otherwise(
            break_type(price_differs, quantity_differs).otherwise(labels.MATCHED)
        )
    )
    differs = price_differs | quantity_differs
    priority = when(price_differs.isNull(), labels.HIGH).when(
        differs, break_priority(price_gap(), rules)
    )
    value_gap = expr(
        "abs(zeroifnull(broker_price * broker_qty) - zeroifnull(exchange_price * exchange_qty))"
    )
    # Nearly all pairs match, and are spared the wide decimal arithmetic.
    exposure = when(~differs, 0).otherwise(value_gap)
    return {"outcome": outcome, "priority": priority, "exposure": exposure.cast(MONEY)}


def _weight_columns(ledger: DataFrame) -> list[str]:
    """The column that says how many pairs a row stands for, if the ledger has merged rows."""
    return [PAIR_COUNT_COLUMN] if PAIR_COUNT_COLUMN in ledger.columns else []


def _as_trades(ledger: DataFrame, *more: Column | str) -> DataFrame:
    quantity = coalesce("broker_qty", "exchange_qty")
    price = coalesce("broker_price", "exchange_price")
    return ledger.withColumns({"quantity": quantity, "price": price}).select(
        *TRADE.names, *more, *_weight_columns(ledger)
    )


def matched(ledger: DataFrame) -> DataFrame:
    """The pairs that agree, as the broker reports them."""
    return _as_trades(ledger.filter(~is_break()), col("outcome").alias("status"))


def mismatched(ledger: DataFrame) -> DataFrame:
    """The pairs that differ, with both sides' values and the gaps between them."""
    return ledger.filter(col("outcome").isin(*labels.MISMATCH_TYPES)).select(
        *(
            "trade_id",
            "symbol",
            "side",
            "traded_at",
            "broker_price",
            "broker_qty",
            "exchange_price",
            "exchange_qty",
        ),
        price_gap().alias("price_diff"),
        quantity_gap().alias("qty_diff"),
        col("outcome").alias("break_type"),
        "priority",
        *_weight_columns(ledger),
    )


def missing(ledger: DataFrame) -> DataFrame:
    """The rows that only one side reports, with that side's values."""
    lone = ledger.filter(col("outcome").isin(*labels.MISSING_TYPES))
    return _as_trades(lone, col("outcome").alias("break_type"), "priority")


# The three parts of a ledger under the names by which analysts and the checks know them.
LEDGER_VIEWS = {
    "matched_trades": matched,
    "mismatched_trades": mismatched,
    "missing_trades": missing,
}


def comparison_views(ledger: DataFrame) -> dict[str, DataFrame]:
    """Each of the ``LEDGER_PARTS`` of a ledger, by name."""
    return {name: part(ledger) for name, part in LEDGER_VIEWS.items()}


def register_views(relations: dict[str, DataFrame]) -> None:
    """Make ``relations`` available to SQL in their session."""
    for name, rows in relations.items():
        rows.createOrReplaceTempView(name)


def sql_over_views(relations: dict[str, DataFrame], sql: str) -> DataFrame:
    """Answer ``sql`` over ``relations``, such as the matched, mismatched and missing trades."""
    register_views(relations)
    return next(iter(relations.values())).sparkSession.sql(sql)
