"""Column expressions that classify trade pairs, match rates, alerts and feed freshness."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tieout import labels
from tieout.functions.clock import hours_interval
from tieout.rules import DEFAULT_RULES, Rules


def break_type(price_differs: Column, quantity_differs: Column) -> Column:
    """Classify the mismatch between two records of a trade, returning null if they match."""
    return (
        when(price_differs & quantity_differs, labels.PRICE_AND_QTY_MISMATCH)
        .when(price_differs, labels.PRICE_MISMATCH)
        .when(quantity_differs, labels.QTY_MISMATCH)
    )


def break_priority(price_gap: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a mismatch's priority. It depends only on the price difference, so a quantity-only mismatch is LOW."""
    return (
        when(price_gap > lit(rules.high_price_gap), labels.HIGH)
        .when(price_gap > lit(rules.medium_price_gap), labels.MEDIUM)
        .otherwise(labels.LOW)
    )


def priority_rank(priority: Column) -> Column:
    """Return 1 for HIGH, 2 for MEDIUM and 3 for anything else."""
    return (
        when(priority == labels.HIGH, 1).when(priority == labels.MEDIUM, 2).otherwise(3)
    )


def health_grade(match_rate: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the health status for a match rate. A null rate is CRITICAL."""
    return (
        when(match_rate >= lit(rules.good_rate), labels.GOOD)
        .when(match_rate >= lit(rules.warning_rate), labels.WARNING)
        .otherwise(labels.CRITICAL)
    )


def needs_action(high_count: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the number of HIGH priority breaks exceeds the configured threshold."""
    return high_count > rules.tolerated_high_breaks


def alert_level(
    high_count: Column, total_breaks: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the severity of the daily alert."""
    return (
        when(needs_action(high_count, rules), labels.ACTION_REQUIRED)
        .when(total_breaks > 0, labels.BREAKS_DETECTED)
        .otherwise(labels.ALL_CLEAR)
    )


def freshness(time_since_load: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the freshness status for the interval since a feed's last load. A feed that never loaded is stale."""
    return (
        when(time_since_load <= hours_interval(rules.ageing_hours), labels.FRESH)
        .when(time_since_load <= hours_interval(rules.stale_hours), labels.AGEING)
        .otherwise(labels.STALE)
    )
