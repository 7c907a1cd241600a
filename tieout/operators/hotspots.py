"""Detect break hotspots: symbols, dates, hours and trade sizes with a significantly elevated break rate."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hour,
    length,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tieout.functions.counting import count_pairs
from tieout.functions.ratios import percent
from tieout.operators.outcomes import is_break
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import with_totals_by_broadcast
from tieout.schemas import DATE

# Significance threshold: report a segment only if the probability of so many breaks by chance is at most this value.
MAX_P_VALUE = 1 / 750


def _dimensions() -> dict[str, Column]:
    return {
        "symbol": col("symbol"),
        "trade_date": col("traded_at").cast(DATE),
        "hour": hour("traded_at"),
        "quantity_digits": length(col("quantity").cast("string")),
    }


def _chernoff_score(breaks: Column, trades: Column, rate: Column) -> Column:
    """Return the negative log of the Chernoff bound on the probability of deviating this far from ``rate``."""
    counts = ((breaks, trades * rate), (trades - breaks, trades * (1 - rate)))
    return sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(0)
        for observed, expected in counts
    )


def find_break_hotspots(
    tally: DataFrame, max_p_value: float = MAX_P_VALUE
) -> DataFrame:
    """Return segments with more breaks than a random sample of the same size, at significance level ``max_p_value``.

    The test bounds the tail probability directly, so it is valid for segments of any size. ``z_score`` is the number
    of standard errors by which the segment's break rate exceeds that of all other trades.
    """
    dimensions = _dimensions()
    segments = checkpoint_to_storage(
        tally.groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(
            count_pairs(tally).alias("trades"),
            count_pairs(tally, is_break()).alias("breaks"),
        )
        .withColumns({name: col(name).cast("string") for name in dimensions})
        .unpivot(["trades", "breaks"], list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("trades").alias("total_trades"), F.sum("breaks").alias("total_breaks")
        )
    )
    trades = col("total_trades")
    breaks = col("total_breaks")
    # The totals have one row per dimension, so they are safe to broadcast.
    segments = with_totals_by_broadcast(
        segments,
        ["dimension"],
        {"all_trades": F.sum(trades), "all_breaks": F.sum(breaks)},
    )

    other_trades = col("all_trades") - trades
    other_breaks = col("all_breaks") - breaks
    pooled_rate = col("all_breaks") / col("all_trades")
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / trades + try_divide(lit(1), other_trades))
    )
    z_score = try_divide(
        breaks / trades - try_divide(other_breaks, other_trades), standard_error
    )
    # An excess of breaks in the segment implies a deficit outside it, so use the tighter of the two bounds.
    chernoff_score = greatest(
        _chernoff_score(breaks, trades, pooled_rate),
        _chernoff_score(other_breaks, other_trades, pooled_rate),
    )
    return segments.filter(
        (z_score > 0) & (chernoff_score >= -math.log(max_p_value))
    ).select(
        *("dimension", "segment", "total_trades", "total_breaks"),
        percent(breaks, trades).alias("break_rate"),
        percent(other_breaks, other_trades).alias("rate_elsewhere"),
        z_score.cast(DecimalType(12, 1)).alias("z_score"),
    )
