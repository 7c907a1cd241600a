"""Root-cause diagnostics for individual breaks, and checks for discrepancies that reconciliation does not flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from tieout import labels
from tieout.feeds import Feeds
from tieout.functions.clock import as_micros, micros_between
from tieout.functions.counting import PAIR_COUNT_COLUMN, count_pairs, pair_weight
from tieout.operators.outcomes import is_break, price_gap
from tieout.operators.staging import rejected_trades
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import salted_lookup_join, repeat_rows
from tieout.plans.timeline import as_of_join
from tieout.rules import BOARD_LOT
from tieout.schemas import LONG, MONEY_TOTAL, TRADE

NEVER_SENT = "NEVER_SENT"

_BOOKING_COLUMNS = ["symbol", "side", "quantity", "price", "traded_at"]


def find_double_bookings(tally: DataFrame) -> DataFrame:
    """Find broker-only trades in a materialised tally that duplicate a matched trade in every field except the id."""
    broker_only = checkpoint_to_storage(
        tally.filter(col("outcome") == labels.MISSING_FROM_EXCHANGE)
        .select(*TRADE.names)
        .distinct()
    )
    matched = tally.filter(~is_break()).select(*TRADE.names)
    candidates = broadcast_join_if_small(
        matched,
        broker_only.select(*_BOOKING_COLUMNS).distinct(),
        _BOOKING_COLUMNS,
        "left_semi",
    )
    originals = candidates.groupBy(*_BOOKING_COLUMNS).agg(
        F.min("trade_id").alias("original_trade_id"),
        count_distinct("trade_id").alias("original_count"),
    )
    return salted_lookup_join(broker_only, originals, _BOOKING_COLUMNS).select(
        *TRADE.names, "original_trade_id", "original_count"
    )


def missing_trade_causes(missing: DataFrame, raw: Feeds) -> DataFrame:
    """Determine for each missing id whether the other side never sent it or sent rows that staging rejected."""
    is_broker = col("source") == labels.BROKER
    missing_type = when(is_broker, labels.MISSING_FROM_BROKER).otherwise(
        labels.MISSING_FROM_EXCHANGE
    )
    rejections = (
        rejected_trades(raw)
        .groupBy("trade_id", missing_type.alias("break_type"))
        .agg(
            count("*").alias("refused_rows"),
            bool_or(col("reason") == "NO_STAMP").alias("unstamped"),
            F.max("ingested_at").alias("last_refused_at"),
        )
    )
    rejected_count = zeroifnull("refused_rows")
    cause = (
        when(rejected_count == 0, NEVER_SENT)
        .when(col("unstamped"), "NO_STAMP")
        .otherwise("INVALID_VALUES")
    )
    join_keys = ["trade_id", "break_type"]
    joined = missing.select(*join_keys).distinct().join(rejections, join_keys, "left")
    return joined.select(
        *join_keys,
        cause.alias("cause"),
        rejected_count.alias("refused_rows"),
        "last_refused_at",
    )


def find_attribute_mismatches(pairs: DataFrame) -> DataFrame:
    """Find matched pairs whose sides differ in symbol, direction or trade time."""
    compared_columns = [
        "broker_symbol",
        "exchange_symbol",
        "broker_side",
        "exchange_side",
    ]
    time_gap = micros_between(col("broker_traded_at"), col("exchange_traded_at"))
    broker, exchange = (
        array(f"{source}_symbol", f"{source}_side") for source in labels.SOURCES
    )
    mismatches = pairs.filter(~is_break() & ((broker != exchange) | (time_gap != 0)))
    return mismatches.select(
        "trade_id", *compared_columns, time_gap.alias("time_gap_us")
    )


def _classify_entry_error(broker: Column, exchange: Column, step: Column) -> Column:
    """Return the simplest entry error that explains two differing integers, where ``step`` is the normal increment."""
    low = least(broker, exchange)
    high = greatest(broker, exchange)
    low_text = low.cast("string")
    high_text = high.cast("string")
    return (
        when(high.isin(low * 10, low * 100, low * 1000), "DECIMAL_SHIFT")
        .when(high - low == step, "ONE_STEP")
        .when(
            sort_array(split(low_text, "")) == sort_array(split(high_text, "")),
            "REORDERED_DIGITS",
        )
        .when(levenshtein(low_text, high_text) == 1, "ONE_DIGIT")
        .otherwise("OTHER")
    )


def mismatch_patterns(ledger: DataFrame) -> DataFrame:
    """Summarise mismatches by field and error pattern: break count, how often the broker is higher, and exposure.

    A shifted decimal point suggests a unit error in a system, a difference of one cent or one lot suggests rounding,
    and wrong digits suggest manual entry. ``ledger`` may be plain or merged. A pair that differs in both fields is
    counted under each.
    """
    mismatches = ledger.filter(col("outcome").isin(*labels.MISMATCH_TYPES))
    integer_values = {
        "price": (col("broker_price") * 100, col("exchange_price") * 100, lit(1)),
        "quantity": (col("broker_qty"), col("exchange_qty"), lit(BOARD_LOT)),
    }
    fields = [
        struct(
            lit(field).alias("field"),
            array(*(value.cast(LONG) for value in values)).alias("numbers"),
        )
        for field, values in integer_values.items()
    ]
    broker, exchange, step = (col("numbers")[index] for index in range(3))
    return (
        mismatches.select("*", inline(array(*fields)))
        .filter(broker != exchange)
        .groupBy(
            "field", _classify_entry_error(broker, exchange, step).alias("pattern")
        )
        .agg(
            count_pairs(ledger).alias("break_count"),
            count_pairs(ledger, broker > exchange).alias("broker_higher"),
            F.sum((col("exposure") * pair_weight(ledger)).cast(MONEY_TOTAL)).alias(
                "total_exposure"
            ),
        )
    )


def price_break_context(ledger: DataFrame) -> DataFrame:
    """Enrich each price break with its symbol's last matched price as of the trade, and the side closer to it."""
    output_columns = [
        "trade_id",
        "symbol",
        "traded_at",
        "broker_price",
        "exchange_price",
    ]
    # Matched trades only contribute their minimum price per symbol and timestamp, so aggregate before checkpointing.
    break_key = when(
        is_break(), struct("trade_id", "broker_price", "exchange_price")
    ).alias("broken")
    min_prices = (
        F.min(name).alias(name) for name in ("broker_price", "exchange_price")
    )
    prices = checkpoint_to_storage(
        ledger.filter(~is_break() | (price_gap() > 0))
        .groupBy("symbol", "traded_at", break_key)
        .agg(*min_prices, count_pairs(ledger).alias(PAIR_COUNT_COLUMN))
        .withColumn("trade_id", col("broken.trade_id"))
        .select(
            *output_columns,
            PAIR_COUNT_COLUMN,
            as_micros(col("traded_at")).alias("micros"),
        )
    )
    reference = struct(
        col("broker_price").alias("reference_price"),
        col("traded_at").alias("reference_at"),
    )
    reference_prices = prices.filter(price_gap() == 0).withColumn("agreed", reference)
    broker_diff, exchange_diff = (
        F.abs(col(f"{source}_price") - col("agreed.reference_price"))
        for source in labels.SOURCES
    )
    nearer_side = (
        when(broker_diff < exchange_diff, labels.BROKER)
        .when(exchange_diff < broker_diff, labels.EXCHANGE)
        .when(broker_diff == exchange_diff, "tie")
    )
    enriched = as_of_join(
        repeat_rows(prices.filter(price_gap() > 0), PAIR_COUNT_COLUMN),
        reference_prices,
        ["symbol"],
        "micros",
        "agreed",
    )
    return enriched.select(
        *output_columns, "agreed.*", nearer_side.alias("nearer_side")
    )
