"""Time-series reconciliation reports: daily match rates, break bursts and break forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType

from tieout import labels
from tieout.functions.counting import count_pairs
from tieout.functions.grading import health_grade
from tieout.functions.ratios import WIDE_INTEGER, percent, rounded_ratio
from tieout.operators.outcomes import is_break
from tieout.operators.reports import outcome_counts
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.timeline import with_session_start
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import DATE

ROLLING_WINDOW_DAYS = 7
BURST_MAX_GAP = timedelta(minutes=5)
BURST_MIN_TRADES = 3

_FORECAST_TYPE = DecimalType(18, 4)


def match_rate_trend(outcomes_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the match rate per trade date, its change from the previous date and the rolling 7-day rate."""
    daily_df = outcome_counts(
        outcomes_df, col("traded_at").cast(DATE).alias("trade_date")
    )
    # Unpartitioned windows are safe here: there is only one row per calendar day.
    by_day = Window.orderBy(unix_date("trade_date"))
    rolling_window = by_day.rangeBetween(1 - ROLLING_WINDOW_DAYS, Window.currentRow)
    window_columns = {
        "previous_rate": lag("match_rate").over(by_day),
        "week_matched": F.sum("matched_count").over(rolling_window),
        "week_total": F.sum("total_trades").over(rolling_window),
    }
    return daily_df.withColumns(window_columns).select(
        *("trade_date", "total_trades", "matched_count", "total_breaks", "match_rate"),
        health_grade(col("match_rate"), rules).alias("status"),
        (col("match_rate") - col("previous_rate"))
        .cast(daily_df.schema["match_rate"].dataType)
        .alias("rate_change"),
        percent(col("week_matched"), col("week_total")).alias("rate_7d"),
    )


def find_break_bursts(
    breaks_df: DataFrame,
    gap: timedelta = BURST_MAX_GAP,
    min_trades: int = BURST_MIN_TRADES,
) -> DataFrame:
    """Sessionise each symbol's stored breaks by ``gap`` and return sessions with at least ``min_trades`` trades."""
    return (
        with_session_start(breaks_df, ["symbol"], "traded_at", gap, "started_at")
        .groupBy("symbol", "started_at")
        .agg(
            F.max("traded_at").alias("ended_at"),
            count_pairs(breaks_df).alias("break_count"),
            count_pairs(breaks_df, col("priority") == labels.HIGH).alias("high_count"),
            count_distinct("trade_id").alias("trade_count"),
        )
        .filter(col("trade_count") >= min_trades)
    )


def forecast_symbol_breaks(outcomes_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to each symbol's break counts on trading days 1 to n and forecast day n + 1.

    Days without breaks contribute nothing to the two regression sums, so the series is not zero-filled.
    """
    daily_df = checkpoint_to_storage(
        outcomes_df.groupBy(
            "symbol", col("traded_at").cast(DATE).alias("trade_date")
        ).agg(count_pairs(outcomes_df, is_break()).alias("breaks"))
    )
    # Unpartitioned windows are safe here: there is only one row per calendar day.
    by_day = Window.orderBy("trade_date")
    unbounded_window = by_day.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_columns = {
        "day": row_number().over(by_day),
        "day_count": count("*").over(unbounded_window),
    }
    weighted_sum = F.sum(col("breaks").cast(WIDE_INTEGER) * col("day"))
    sums_df = (
        daily_df.join(
            daily_df.select("trade_date").distinct().withColumns(day_columns),
            "trade_date",
        )
        .groupBy("symbol", "day_count")
        .agg(F.sum("breaks").alias("break_count"), weighted_sum.alias("moment"))
    )

    n, sum_y, sum_xy = (
        col(name).cast(WIDE_INTEGER) for name in ("day_count", "break_count", "moment")
    )
    slope = rounded_ratio(
        sum_xy * 12 - sum_y * (n + 1) * 6, n * (n * n - 1), _FORECAST_TYPE
    )
    forecast = rounded_ratio(
        sum_xy * 6 - sum_y * (n + 2) * 2, n * (n - 1), _FORECAST_TYPE
    )
    zero = lit(0).cast(_FORECAST_TYPE)
    return sums_df.select(
        *("symbol", "day_count", "break_count"),
        coalesce(slope, zero).alias("daily_trend"),
        when(n == 1, sum_y.cast(_FORECAST_TYPE))
        .otherwise(greatest(forecast, zero))
        .alias("forecast_breaks"),
    )
