"""Reports on the resolution log: SLA compliance, resolution times and workload."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    max_by,
    median,
    min_by,
    product,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DecimalType

from tieout import labels
from tieout.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_lit,
    week_start,
)
from tieout.functions.grading import priority_rank
from tieout.functions.ratios import WIDE_INTEGER, percent, rounded_ratio, integer_divide
from tieout.functions.sla import hours_open, is_resolved, sla_status, sla_target
from tieout.operators.actions import ACCEPTED_VERDICTS
from tieout.operators.browse import filter_facets
from tieout.operators.outcomes import is_break
from tieout.plans.ordering import SortKey, with_rank
from tieout.plans.skew import salted_lookup_join
from tieout.plans.timeline import with_session_start
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import HOURS, LONG, PERCENT, SLA_REPORT

ACTIVE_STATUSES = (labels.OPEN, labels.IN_PROGRESS)

# Consecutive claims on a break within this interval count as a conflict rather than a handover.
OWNERSHIP_CONFLICT_GAP = timedelta(minutes=30)

# Offsets floating-point error so that a product that should be an exact half still rounds up.
_ROUNDING_TOLERANCE = 1e-9


def with_sla_verdict(
    log_df: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the hours open, SLA target and SLA status to each log row."""
    return log_df.withColumns(
        {
            "hours_open": hours_open(as_of),
            "sla_target_hours": sla_target(col("priority"), rules),
            "sla_status": sla_status(as_of, rules),
        }
    )


def sla_report(
    log_df: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the log with SLA statuses, ranked by priority and then by most recent detection."""
    sort_keys = [
        SortKey(priority_rank(col("priority"))),
        SortKey(col("detected_at"), descending=True),
    ]
    return with_sla_verdict(with_rank(log_df, sort_keys), as_of, rules).select(
        *SLA_REPORT.names
    )


def resolution_tracker(
    log_df: DataFrame, as_of: datetime, statuses: Collection[str] = ACTIVE_STATUSES
) -> DataFrame:
    """Return the log rows in the given statuses with their hours open, ranked by most recent detection."""
    filtered_df = filter_facets(log_df, {"status": statuses}).select(
        *("break_id", "trade_id", "break_type", "priority", "status"),
        hours_open(as_of).alias("hours_open"),
        *("detected_at", "resolved_by", "resolution_note"),
    )
    return with_rank(filtered_df, [SortKey(col("detected_at"), descending=True)])


def tracker_kpis(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with counts by status and the mean resolution time, based on the tracker's rounded hours."""
    statuses = (labels.OPEN, labels.IN_PROGRESS, labels.RESOLVED)
    return log_df.withColumn(
        "tenths", when(is_resolved(), (hours_open(as_of) * 10).cast(LONG))
    ).agg(
        count("*").alias("total_logged"),
        *(
            count_if(col("status") == status).alias(f"{status.lower()}_count")
            for status in statuses
        ),
        rounded_ratio(F.sum("tenths"), count("tenths") * 10, HOURS).alias("avg_hours"),
    )


def resolution_time_by_type(log_df: DataFrame) -> DataFrame:
    """Return the resolved count and mean resolution hours per break type, based on unrounded durations."""
    duration = micros_between(col("detected_at"), col("resolved_at")).cast(WIDE_INTEGER)
    avg_hours = rounded_ratio(
        F.sum(duration), count(duration).cast(WIDE_INTEGER) * MICROS_PER_HOUR, HOURS
    )
    resolved_df = log_df.filter(is_resolved())
    return resolved_df.groupBy("break_type").agg(
        avg_hours.alias("avg_hours"), count("*").alias("resolved_count")
    )


def timed_resolutions(log_df: DataFrame) -> DataFrame:
    """Return the rows resolved at or after detection, with the unrounded duration as ``actual_hours``."""
    elapsed_micros = micros_between(col("detected_at"), col("resolved_at"))
    resolved_df = log_df.filter(
        is_resolved() & (col("resolved_at") >= col("detected_at"))
    )
    return resolved_df.withColumn("actual_hours", elapsed_micros / MICROS_PER_HOUR)


def resolution_survival(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier percentage of breaks still open, per priority and elapsed hour with a resolution.

    A mean over resolved rows is biased low, because the slowest breaks are still unresolved. Here those breaks are
    right-censored: each stays in the at-risk count (``watched``) for as long as it has been open.
    """
    end_time = when(is_resolved(), col("resolved_at")).otherwise(timestamp_lit(as_of))
    elapsed_micros = micros_between(col("detected_at"), end_time)
    hour_no = integer_divide(elapsed_micros, lit(MICROS_PER_HOUR)) + 1
    # Window partitions stay small: they have only one row per hour.
    by_priority = Window.partitionBy("priority")
    survival_rate = product(1 - col("resolved") / col("watched")).over(
        by_priority.orderBy("hour_no")
    )
    return (
        log_df.filter(elapsed_micros >= 0)
        .groupBy("priority", hour_no.alias("hour_no"))
        .agg(count("*").alias("ended"), count_if(is_resolved()).alias("resolved"))
        .withColumn(
            "watched", F.sum("ended").over(by_priority.orderBy(desc("hour_no")))
        )
        .filter("resolved > 0")
        .withColumn(
            "still_open_pct", (100 * survival_rate + _ROUNDING_TOLERANCE).cast(PERCENT)
        )
        .select("priority", "hour_no", "watched", "resolved", "still_open_pct")
    )


def sla_compliance_by_week(
    log_df: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return SLA status counts, percentage met and exact median resolution hours per detection week and priority."""
    sla_df = with_sla_verdict(
        log_df.filter(col("detected_at").isNotNull()), as_of, rules
    )
    statuses = (labels.MET, labels.BREACHED, labels.ON_TRACK)
    # The median keeps one counter per distinct value, and tenths of an hour have low cardinality at any row count.
    hour_tenths = when(
        is_resolved() & col("resolved_at").isNotNull(),
        (col("hours_open") * 10).cast(LONG),
    )
    weekly_df = sla_df.groupBy(
        week_start(col("detected_at")).alias("week_start"), "priority"
    ).agg(
        *(
            count_if(col("sla_status") == status).alias(status.lower())
            for status in statuses
        ),
        median(hour_tenths).alias("median_tenths"),
    )
    return weekly_df.withColumns(
        {
            "met_pct": percent(col("met"), col("met") + col("breached")),
            "median_hours": rounded_ratio(
                col("median_tenths") * 2, lit(20), DecimalType(13, 2)
            ),
        }
    ).drop("median_tenths")


def _normalise_handle(column: str) -> Column:
    """Trim and lower-case a user handle column, replacing null with an empty string."""
    return lower(trim(coalesce(column, lit(""))))


def owner_workload(
    log_df: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise resolved, unresolved and SLA-breached rows per owner. Unowned rows are grouped under an empty name."""
    resolved = is_resolved()
    breached = sla_status(as_of, rules) == labels.BREACHED
    return log_df.groupBy(_normalise_handle("resolved_by").alias("owner_name")).agg(
        count_if(resolved).alias("resolved_count"),
        count_if(~resolved).alias("unresolved_count"),
        count_if(resolved & breached).alias("resolved_late"),
        count_if(~resolved & breached).alias("overdue"),
        F.min(when(~resolved, col("detected_at"))).alias("oldest_unresolved_at"),
    )


def ownership_clashes(
    actions_df: DataFrame, gap: timedelta = OWNERSHIP_CONFLICT_GAP
) -> DataFrame:
    """Find sessions in which multiple users claimed the same trade, each claim within ``gap`` of the previous one.

    The log keeps only the last claim, so earlier claimants may unknowingly be duplicating work. ``actions_df`` holds
    stored actions with their verdicts. Rejected claims do not assign ownership and are ignored.
    """
    df = actions_df.filter(col("verdict").isin(*ACCEPTED_VERDICTS)).withColumn(
        "claimant", _normalise_handle("actor")
    )
    df = df.filter((col("action_type") == labels.OWN) & (col("claimant") != ""))
    claim_order = struct("acted_at", "action_id")
    return (
        with_session_start(df, ["trade_id"], "acted_at", gap, "started_at")
        .groupBy("trade_id", "started_at")
        .agg(
            F.max("acted_at").alias("ended_at"),
            count_distinct("claimant").alias("claimants"),
            min_by("claimant", claim_order).alias("first_claimant"),
            max_by("claimant", claim_order).alias("last_claimant"),
        )
        .filter(col("claimants") > 1)
    )


def stale_log_entries(log_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Find log rows that no longer agree with the feeds, each with the first ``finding`` that applies."""
    break_types = collect_set(when(is_break(), col("outcome")))
    current_df = outcomes_df.groupBy("trade_id").agg(break_types.alias("current_types"))
    current_types = col("current_types")
    has_breaks = size(current_types) > 0
    finding = (
        when(current_types.isNull(), "UNKNOWN_TRADE")
        .when(is_resolved() & has_breaks, "STILL_BROKEN")
        .when(~is_resolved() & ~has_breaks, "CLEARED")
        .when(
            has_breaks & ~array_contains(current_types, col("break_type")),
            "TYPE_CHANGED",
        )
    )
    output_columns = ["break_id", "trade_id", "break_type", "status"]
    joined_df = salted_lookup_join(
        log_df.select(*output_columns), current_df, ["trade_id"], "left"
    )
    return joined_df.select(*output_columns, finding.alias("finding")).filter(
        col("finding").isNotNull()
    )
