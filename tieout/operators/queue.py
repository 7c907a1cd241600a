"""Build the desk's work queue by joining current breaks to their resolution log entries.

The queue's SLA countdown uses the break report's priority and continues after resolution. The SLA report uses the
log's priority, stops at resolution, and is the source of truth for SLA status.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    substring,
    when,
    zeroifnull,
)

from tieout import labels
from tieout.functions.clock import hours_between, timestamp_lit
from tieout.functions.counting import PAIR_COUNT_COLUMN, count_pairs, total
from tieout.functions.grading import priority_rank
from tieout.functions.sla import is_resolved, sla_status, sla_target, sla_urgency
from tieout.operators.reports import get_primary_breaks
from tieout.plans.ordering import SortKey
from tieout.plans.skew import salted_lookup_join, skew_join
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import HOURS, RESOLUTION_LOG

PENDING_STATUSES = (labels.UNASSIGNED, labels.IN_PROGRESS)
SHORT_ID_LENGTH = 8

DISPLAY_COLUMNS = (
    *("trade_id", "symbol", "side", "break_type", "priority"),
    *("broker_value", "exchange_value", "difference", "traded_at"),
)
_LOG_COLUMNS = ("status", "break_id", "resolved_by", "resolution_note", "detected_at")


def _display_status() -> Column:
    return coalesce("status", lit(labels.UNASSIGNED))


def _age_hours(as_of: datetime) -> Column:
    return hours_between(col("detected_at"), timestamp_lit(as_of))


def with_sla_countdown(
    entries_df: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each row's SLA target based on ``priority``, rounded age, remaining hours and urgency."""
    return (
        entries_df.withColumns(
            {
                "sla_hours": sla_target(col("priority"), rules),
                "hours_open": _age_hours(as_of),
            }
        )
        .withColumn(
            "sla_remaining_hours", (col("sla_hours") - col("hours_open")).cast(HOURS)
        )
        .withColumn("urgency", sla_urgency(col("sla_remaining_hours"), rules))
    )


def with_log_entries(report_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Left join a stored break report to the log on trade ID. Breaks with no log entry default to UNASSIGNED."""
    joined_df = skew_join(
        report_df.select(*DISPLAY_COLUMNS),
        log_df.select("trade_id", *_LOG_COLUMNS),
        "trade_id",
        "left",
    )
    return joined_df.withColumn("status", _display_status())


def work_queue(
    report_df: DataFrame,
    log_df: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all current breaks with their log entries and remaining SLA time."""
    return with_sla_countdown(with_log_entries(report_df, log_df), as_of, rules)


def urgency_sort_keys() -> list[SortKey]:
    """Return sort keys for highest priority first, then least SLA time remaining, with unlogged breaks last.

    The remaining keys break ties to keep pagination stable.
    """
    tie_breakers = (
        "sla_remaining_hours",
        "trade_id",
        "break_id",
        "break_type",
        "symbol",
        "side",
    )
    return [
        SortKey(priority_rank(col("priority"))),
        *(SortKey(col(name)) for name in tie_breakers),
    ]


def queue_tally(
    breaks_df: DataFrame,
    log_df: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the queue into ``pairs`` and ``overdue`` counts per trade, priority, symbol and status.

    Both sides are aggregated before the join to avoid fan-out for trades with many breaks and many log entries.
    """
    age_hours = _age_hours(as_of)
    entry_counts_df = log_df.groupBy("trade_id", "status").agg(
        count("*").alias("entries"),
        *(
            count_if(age_hours > limit).alias(f"overdue_if_{priority}")
            for priority, limit in rules.sla_hours.items()
        ),
    )
    break_counts_df = breaks_df.groupBy("trade_id", "priority", "symbol").agg(
        count_pairs(breaks_df).alias("breaks")
    )
    overdue_count = coalesce(
        *(
            when(col("priority") == priority, col(f"overdue_if_{priority}"))
            for priority in rules.sla_hours
        )
    )
    return break_counts_df.join(entry_counts_df, "trade_id", "left").select(
        "trade_id",
        "priority",
        "symbol",
        _display_status().alias("status"),
        (col("breaks") * coalesce("entries", lit(1))).alias(PAIR_COUNT_COLUMN),
        (col("breaks") * zeroifnull(overdue_count)).alias("overdue"),
    )


def queue_kpis(tally_df: DataFrame) -> DataFrame:
    """Aggregate a queue tally into one row of status and SLA breach counts. The status counts exclude OPEN."""
    statuses = (labels.UNASSIGNED, labels.IN_PROGRESS, labels.RESOLVED)
    status_counts = [
        count_pairs(tally_df, col("status") == status).alias(status.lower())
        for status in statuses
    ]
    return tally_df.agg(*status_counts, total(col("overdue")).alias("sla_breached"))


def get_primary_entries(log_df: DataFrame) -> DataFrame:
    """Deduplicate the log to one entry per trade, by earliest ``detected_at`` (nulls last), then lowest break ID."""
    sort_key = struct(col("detected_at").isNull(), "detected_at", "break_id")
    primary_entry = min_by(struct(*RESOLUTION_LOG.names), sort_key)
    return (
        log_df.groupBy("trade_id").agg(primary_entry.alias("entry")).select("entry.*")
    )


def with_allowed_actions(queue_df: DataFrame) -> DataFrame:
    """Add flags for the allowed actions. Resolved breaks allow none, and those reported as HIGH cannot be escalated."""
    is_open = ~is_resolved()
    can_escalate = is_open & (col("priority") != labels.HIGH)
    return queue_df.withColumns(
        {"can_own": is_open, "can_resolve": is_open, "can_escalate": can_escalate}
    )


def break_detail(
    breaks_df: DataFrame,
    log_df: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the primary queue row and its allowed actions for each trade with a break.

    That row combines the primary break and the primary log entry, so both sides are deduplicated before the join.
    """
    entries_df = get_primary_entries(log_df).select("trade_id", *_LOG_COLUMNS)
    primary_df = (
        get_primary_breaks(breaks_df)
        .join(entries_df, "trade_id", "left")
        .withColumn("status", _display_status())
    )
    return with_allowed_actions(
        with_sla_countdown(primary_df, as_of, rules).select(
            "trade_id",
            substring("trade_id", 1, SHORT_ID_LENGTH).alias("short_id"),
            *("symbol", "side", "break_type", "priority", "status"),
            *("break_id", "resolved_by", "resolution_note", "sla_remaining_hours"),
        )
    )


def sla_verdict_conflicts(
    breaks_df: DataFrame,
    log_df: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return log entries where the queue and the SLA report disagree on BREACHED status, per queue priority."""
    sla_status_df = log_df.withColumn(
        "sla_status", sla_status(as_of, rules)
    ).withColumnRenamed("priority", "log_priority")
    joined_df = salted_lookup_join(
        sla_status_df, breaks_df.select("trade_id", "priority").distinct(), ["trade_id"]
    )
    return (
        with_sla_countdown(joined_df, as_of, rules)
        .filter(
            (col("urgency") == labels.BREACHED)
            != (col("sla_status") == labels.BREACHED)
        )
        .select(
            "break_id",
            col("priority").alias("queue_priority"),
            *(
                "trade_id",
                "log_priority",
                "status",
                "sla_remaining_hours",
                "urgency",
                "sla_status",
            ),
        )
    )
