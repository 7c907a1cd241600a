"""SLA expressions for logged breaks. Functions without column arguments read the resolution log's columns."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tieout import labels
from tieout.functions.clock import hours_interval, hours_between, timestamp_lit
from tieout.rules import DEFAULT_RULES, Rules


def is_resolved() -> Column:
    """Return whether the status is exactly RESOLVED. Never null."""
    return col("status").eqNullSafe(labels.RESOLVED)


def sla_target(priority: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the SLA target in hours for a priority, or null if the priority is unknown."""
    return coalesce(
        *(when(priority == name, hours) for name, hours in rules.sla_hours.items())
    )


def deadline(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the SLA deadline. Unknown priorities fall back to the LOW target."""
    return col("detected_at") + hours_interval(
        coalesce(sla_target(col("priority"), rules), lit(rules.low_sla_hours))
    )


def resolved_in_time(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the break is known to have been resolved by its deadline. Never null."""
    return is_resolved() & coalesce(col("resolved_at") <= deadline(rules), lit(False))


def hours_open(as_of: datetime) -> Column:
    """Return the hours from detection to resolution, or to ``as_of`` if ``resolved_at`` is null."""
    return hours_between(
        col("detected_at"), coalesce("resolved_at", timestamp_lit(as_of))
    )


def sla_status(as_of: datetime, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the SLA status from unrounded times. A resolved break missing either timestamp counts as breached."""
    return (
        when(resolved_in_time(rules), labels.MET)
        .when(is_resolved() | (deadline(rules) < timestamp_lit(as_of)), labels.BREACHED)
        .otherwise(labels.ON_TRACK)
    )


def sla_urgency(remaining_hours: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify urgency by the hours remaining until the SLA deadline."""
    return (
        when(remaining_hours.isNull(), labels.NOT_LOGGED)
        .when(remaining_hours < 0, labels.BREACHED)
        .when(remaining_hours < rules.due_soon_hours, labels.DUE_SOON)
        .otherwise(labels.ON_TIME)
    )
