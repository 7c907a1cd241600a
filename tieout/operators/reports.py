"""Build the break report, match summary and daily alert.

Unless noted otherwise, ``outcomes_df`` is a ledger or a tally (pre-aggregated pair counts), and ``breaks_df`` is a
break report or a break tally.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    format_number,
    format_string,
    lit,
    rank,
    struct,
    when,
    zeroifnull,
)

from tieout import labels
from tieout.functions.counting import count_pairs
from tieout.functions.grading import alert_level, health_grade, priority_rank
from tieout.functions.ratios import percent
from tieout.operators.outcomes import is_break, price_gap
from tieout.plans.frames import concat_columns
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import BREAK_REPORT, LONG, PERCENT, SUMMARY


def break_report(ledger: DataFrame) -> DataFrame:
    """Return one row per break in the ledger.

    If one side is missing, the available price is reported as ``broker_value``, even when it comes from the exchange.
    """
    is_missing = col("outcome").isin(*labels.MISSING_TYPES)
    columns = {
        "break_type": col("outcome"),
        "broker_value": coalesce("broker_price", "exchange_price"),
        "exchange_value": when(~is_missing, col("exchange_price")),
        "difference": price_gap(),
        "break_category": when(is_missing, labels.MISSING_CATEGORY).otherwise(
            labels.MISMATCH_CATEGORY
        ),
        "priority_order": priority_rank(col("priority")),
    }
    return ledger.filter(is_break()).withColumns(columns).select(*BREAK_REPORT.names)


def get_primary_breaks(breaks_df: DataFrame) -> DataFrame:
    """Return the highest-priority break per trade, resolving ties by ascending type, symbol and side."""
    output_cols = ["break_type", "symbol", "side", "priority"]
    primary_break = F.min(
        struct(priority_rank(col("priority")).alias("rank"), *output_cols)
    )
    return (
        breaks_df.groupBy("trade_id")
        .agg(primary_break.alias("first"))
        .select("trade_id", "first.*")
        .drop("rank")
    )


def report_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two break reports, including duplicate counts, and label each differing trade NEW, CLEARED or CHANGED."""
    combined_df = before_df.withColumn("is_new", lit(False)).unionByName(
        after_df.withColumn("is_new", lit(True))
    )
    old_count = col("rows_before")
    new_count = col("rows_after")
    change_kind = (
        when(old_count == 0, "NEW").when(new_count == 0, "CLEARED").otherwise("CHANGED")
    )
    return (
        combined_df.groupBy(*BREAK_REPORT.names)
        .agg(
            count_if(~col("is_new")).alias("rows_before"),
            count_if("is_new").alias("rows_after"),
        )
        .groupBy("trade_id")
        .agg(
            F.sum(old_count).alias("rows_before"),
            F.sum(new_count).alias("rows_after"),
            bool_or(old_count != new_count).alias("differs"),
        )
        .filter("differs")
        .select("trade_id", change_kind.alias("change_kind"), old_count, new_count)
    )


def outcome_counts(outcomes_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute matched, mismatched, missing and HIGH-priority counts and the match rate, overall or per group."""
    outcome = col("outcome")
    counts_df = outcomes_df.groupBy(*group_cols).agg(
        count_pairs(outcomes_df).alias("total_trades"),
        count_pairs(outcomes_df, ~is_break()).alias("matched_count"),
        count_pairs(outcomes_df, outcome.isin(*labels.MISMATCH_TYPES)).alias(
            "mismatched_count"
        ),
        count_pairs(outcomes_df, outcome.isin(*labels.MISSING_TYPES)).alias(
            "missing_count"
        ),
        count_pairs(outcomes_df, col("priority") == labels.HIGH).alias("high_count"),
    )
    return with_match_rate(counts_df)


def with_match_rate(counts_df: DataFrame) -> DataFrame:
    """Derive ``total_breaks`` and ``match_rate`` from ``total_trades`` and ``matched_count``."""
    total = col("total_trades")
    matched = col("matched_count")
    return counts_df.withColumns(
        {"total_breaks": total - matched, "match_rate": percent(matched, total)}
    )


def match_summary(
    outcomes_df: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the match rate and health grade. ``as_of`` sets the summary date and does not filter."""
    return _as_summary(outcome_counts(outcomes_df), as_of, rules)


def apply_summary_changes(
    summary_df: DataFrame,
    changes_df: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update a summary with the counts in ``changes_df``, where removed pairs have negative counts."""
    count_cols = ["total_trades", "matched_count"]
    combined_df = summary_df.select(*count_cols).unionByName(
        outcome_counts(changes_df).select(*count_cols)
    )
    return _as_summary(
        with_match_rate(
            combined_df.agg(*(F.sum(name).alias(name) for name in count_cols))
        ),
        as_of,
        rules,
    )


def _as_summary(metrics_df: DataFrame, as_of: datetime, rules: Rules) -> DataFrame:
    summary_cols = {
        "summary_date": lit(as_of.date()),
        "status": health_grade(col("match_rate"), rules),
    }
    return metrics_df.withColumns(summary_cols).select(*SUMMARY.names)


def latest_summary(summaries_df: DataFrame) -> DataFrame:
    """Return the published summary with the latest ``summary_date``."""
    return summaries_df.orderBy(desc("summary_date")).limit(1)


def breaks_by_priority(breaks_df: DataFrame) -> DataFrame:
    """Count breaks for each priority present, highest priority first."""
    counts_df = breaks_df.groupBy("priority").agg(
        count_pairs(breaks_df).alias("break_count")
    )
    ranked_df = counts_df.select(
        "priority",
        priority_rank(col("priority")).alias("priority_order"),
        "break_count",
    )
    return ranked_df.orderBy("priority_order")


def breaks_by_type(breaks_df: DataFrame) -> DataFrame:
    """Return the count and percentage of breaks for each type present, ranked by descending count."""
    # An unpartitioned window is safe here because there is only one row per break type.
    rank_window = Window.orderBy(desc("break_count"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        breaks_df.groupBy("break_type")
        .agg(count_pairs(breaks_df).alias("break_count"))
        .withColumn("all", F.sum("break_count").over(total_window))
        .withColumn("share_pct", percent(col("break_count"), col("all")))
        .withColumn("list_rank", rank().over(rank_window).cast(LONG))
        .drop("all")
    )


def alert_digest(
    breaks_df: DataFrame,
    summaries_df: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row with the daily metrics, alert level and message. Summary metrics are zero if no summary exists."""
    priority_filters = {
        f"{priority.lower()}_count": col("priority") == priority
        for priority in labels.PRIORITIES
    }
    counts_df = breaks_df.agg(
        *(
            count_pairs(breaks_df, condition).alias(name)
            for name, condition in priority_filters.items()
        )
    )
    metrics_df = concat_columns(counts_df, latest_summary(summaries_df)).select(
        lit(as_of.date()).alias("alert_date"),
        *priority_filters,
        zeroifnull("match_rate").cast(PERCENT).alias("match_rate"),
        zeroifnull("total_trades").alias("total_trades"),
        zeroifnull("total_breaks").alias("total_breaks"),
    )
    message = format_string(
        "%s: reconciliation of %s matched %s%% of %s trades. %s breaks: %s HIGH, %s MEDIUM, %s LOW.",
        "alert_level",
        col("alert_date").cast("string"),
        col("match_rate").cast("string"),
        format_number("total_trades", 0),
        format_number("total_breaks", 0),
        *priority_filters,
    )
    level = alert_level(col("high_count"), col("total_breaks"), rules)
    return metrics_df.withColumn("alert_level", level).withColumn("message", message)
