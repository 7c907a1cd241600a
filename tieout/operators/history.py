"""Reconstruct the results of all past runs in a single pass over the data instead of one pass per run.

Each record is valid for a half-open span of runs, [``first_run``, ``end_run``). Records are aggregated per span,
and only those few aggregates are expanded to individual runs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tieout import labels
from tieout.feeds import Feeds
from tieout.functions.clock import MICROS_PER_HOUR, MICROSECOND, micros_between
from tieout.functions.counting import PAIR_COUNT_COLUMN, total
from tieout.functions.grading import alert_level, break_priority, health_grade
from tieout.functions.ratios import WIDE_INTEGER, rounded_ratio
from tieout.functions.sla import deadline
from tieout.operators.pair_counts import count_partners
from tieout.operators.reports import outcome_counts
from tieout.operators.schedule import SPAN_COLUMNS, Schedule
from tieout.operators.staging import is_stageable
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.frames import union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import transform_per_key
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import HOURS, SUMMARY_HISTORY


def _build_trade_states(
    raw: Feeds,
    schedule: Schedule,
    then: Callable[[DataFrame], DataFrame] = lambda states: states,
) -> DataFrame:
    """Return one row per trade and span of runs over which its staged rows were unchanged.

    The ``broker`` and ``exchange`` structs summarise each side's staged rows: ingestion time, row count, minimum
    price and quantity, and ``mixed``, which is true if price or quantity varies. A side with no rows is null.
    ``then`` applies a further transformation that can reuse the same shuffle.
    """
    is_mixed = (F.min("price") != F.max("price")) | (
        F.min("quantity") != F.max("quantity")
    )
    aggregates = {
        "rows": count("*"),
        "price": F.min("price"),
        "quantity": F.min("quantity"),
        "mixed": is_mixed,
    }

    # Each window partition has one row per load of the trade, regardless of how many rows those loads contain.
    trade_window = Window.partitionBy("trade_id").orderBy("ingested_at", "source")
    running_window = trade_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    load = struct("ingested_at", *aggregates)
    latest_loads = [
        last(when(col("source") == source, load), True)
        .over(running_window)
        .alias(source)
        for source in labels.SOURCES
    ]
    end_run = lead("first_run", 1, len(schedule)).over(trade_window)

    def build_states(rows: DataFrame) -> DataFrame:
        loads = rows.groupBy("trade_id", "source", "ingested_at")
        loads = loads.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        loads_with_run = schedule.with_first_run(loads, "ingested_at", "first_run")
        return loads_with_run.select(
            "trade_id", *latest_loads, "first_run", end_run.alias("end_run")
        ).filter("first_run < end_run")

    return transform_per_key(
        raw.stacked().filter(is_stageable()),
        "trade_id",
        lambda rows: then(build_states(rows)),
    )


def _sides_agree() -> Column:
    return F.expr(
        "broker.price = exchange.price AND broker.quantity = exchange.quantity"
    )


def _is_one_sided() -> Column:
    return col("broker").isNull() | col("exchange").isNull()


def _is_mixed_pairing() -> Column:
    return ~_is_one_sided() & (col("broker.mixed") | col("exchange.mixed"))


def _tally_by_span(raw: Feeds, states: DataFrame, rules: Rules) -> DataFrame:
    """Count pairs per span by outcome and priority. Only the rare mixed states are joined back to the raw rows."""
    broker_count, exchange_count = (
        coalesce(f"{source}.rows", lit(1)) for source in labels.SOURCES
    )
    priority = break_priority(F.abs(col("broker.price") - col("exchange.price")), rules)
    is_uniform = ~_is_mixed_pairing()
    loads = array(
        *(
            struct(lit(source).alias("source"), f"{source}.ingested_at")
            for source in labels.SOURCES
        )
    )
    totals = checkpoint_to_storage(
        states.groupBy(
            *SPAN_COLUMNS,
            when(is_uniform & _sides_agree(), labels.MATCHED).alias("outcome"),
            when(_is_one_sided(), labels.HIGH)
            .when(is_uniform & ~_sides_agree(), priority)
            .alias("priority"),
            when(~is_uniform, col("trade_id")).alias("trade_id"),
            when(~is_uniform, loads).alias("loads"),
        ).agg(F.sum(broker_count * exchange_count).alias(PAIR_COUNT_COLUMN))
    )

    load_key = ["trade_id", "source", "ingested_at"]
    rows = raw.stacked().filter(is_stageable()).select(*load_key, "price", "quantity")
    mixed_rows = broadcast_join_if_small(
        rows, totals.select("trade_id", *SPAN_COLUMNS, inline("loads")), load_key
    )
    mixed_counts = count_partners(
        checkpoint_to_storage(mixed_rows), ["trade_id", *SPAN_COLUMNS], rules
    )
    mixed_counts = mixed_counts.withColumn(
        PAIR_COUNT_COLUMN, col(PAIR_COUNT_COLUMN) * col("broker_rows")
    )
    return union_all([totals.filter(col("loads").isNull()), mixed_counts]).select(
        *SPAN_COLUMNS, "outcome", "priority", PAIR_COUNT_COLUMN
    )


def summary_by_run(
    raw: Feeds, schedule: Schedule, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each run's summary and alert level from the loads ingested at or before its run time."""
    tally = _tally_by_span(raw, _build_trade_states(raw, schedule), rules)
    span_totals = tally.groupBy(*SPAN_COLUMNS, "outcome", "priority").agg(
        F.sum(PAIR_COUNT_COLUMN).alias(PAIR_COUNT_COLUMN)
    )
    run_metrics = outcome_counts(
        schedule.spread(union_all([span_totals, schedule.whole_span()])),
        "run",
        "run_at",
    )
    status_columns = {
        "status": health_grade(col("match_rate"), rules),
        "alert_level": alert_level(col("high_count"), col("total_breaks"), rules),
        "is_latest": col("run") == len(schedule) - 1,
    }
    return run_metrics.withColumns(status_columns).select(*SUMMARY_HISTORY.names)


def break_lifecycle(raw: Feeds, schedule: Schedule) -> DataFrame:
    """Return one row per trade and break episode (consecutive runs with a break), with its open and clear times."""
    # A mixed side always has at least one row that differs from any given row on the other side.
    is_broken = _is_one_sided() | _is_mixed_pairing() | ~_sides_agree()
    trade_window = Window.partitionBy("trade_id").orderBy("first_run")

    def build_episodes(states: DataFrame) -> DataFrame:
        return (
            states.withColumn("broken", is_broken)
            .withColumn("was_broken", lag("broken", 1, False).over(trade_window))
            .filter("broken != was_broken")
            .withColumn(
                "end_run", lead("first_run", 1, len(schedule)).over(trade_window)
            )
            .filter("broken")
            .withColumn("episode_no", row_number().over(trade_window))
        )

    episodes = schedule.with_time(
        _build_trade_states(raw, schedule, then=build_episodes),
        "first_run",
        "opened_at",
    )
    return schedule.with_time(episodes, "end_run", "cleared_at").select(
        "trade_id",
        "episode_no",
        "opened_at",
        "cleared_at",
        (col("end_run") - col("first_run")).alias("runs_open"),
    )


def logging_delay(lifecycle: DataFrame, break_log: DataFrame) -> DataFrame:
    """Summarise logging status and average logging delay by the run in which each trade first had a break.

    The SLA clock starts only when a break is logged, so no SLA metric captures this delay.
    """
    broken_trades = lifecycle.groupBy("trade_id").agg(
        F.min("opened_at").alias("run_at"),
        bool_or(col("cleared_at").isNull()).alias("is_open"),
    )
    logged_trades = break_log.groupBy("trade_id").agg(
        F.min("detected_at").alias("logged_at"), count("*").alias("entries")
    )
    is_logged = col("entries").isNotNull()
    elapsed_micros = micros_between(col("run_at"), col("logged_at"))
    delay = when(elapsed_micros < 0, 0).otherwise(elapsed_micros).cast(WIDE_INTEGER)
    avg_delay_hours = rounded_ratio(
        F.sum(delay), count(delay).cast(WIDE_INTEGER) * MICROS_PER_HOUR, HOURS
    )
    return (
        broken_trades.join(logged_trades, "trade_id", "left")
        .groupBy("run_at")
        .agg(
            count("*").alias("new_breaks"),
            count_if(is_logged).alias("logged"),
            count_if(~is_logged & ~col("is_open")).alias("cleared_unlogged"),
            count_if(~is_logged & col("is_open")).alias("still_unlogged"),
            avg_delay_hours.alias("avg_delay_hours"),
        )
    )


def backlog_by_run(
    break_log: DataFrame, schedule: Schedule, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count open and overdue log entries per run and priority, with the detection time of the oldest open entry."""
    log_with_runs = break_log.withColumn(
        "overdue_at", deadline(rules) + lit(MICROSECOND)
    )
    run_columns = {
        "detected_at": "first_run",
        "resolved_at": "end_run",
        "overdue_at": "overdue_run",
    }
    for time_column, run_column in run_columns.items():
        log_with_runs = schedule.with_first_run(log_with_runs, time_column, run_column)
    span_totals = log_with_runs.groupBy("priority", *run_columns.values()).agg(
        count("*").alias("entries"), F.min("detected_at").alias("oldest")
    )
    # Add a zero-count span covering all runs so that each priority appears even when it has no open entries.
    spans = array(
        struct(*SPAN_COLUMNS, "entries"),
        struct(
            lit(0).alias("first_run"),
            lit(len(schedule)).alias("end_run"),
            lit(0).alias("entries"),
        ),
    )
    entries = col("entries")
    return (
        schedule.spread(
            span_totals.select("priority", "overdue_run", "oldest", inline(spans))
        )
        .groupBy("run_at", "priority")
        .agg(
            total(entries).alias("open_count"),
            total(entries, col("run") >= col("overdue_run")).alias("overdue_count"),
            F.min(when(entries > 0, col("oldest"))).alias("oldest_detected_at"),
        )
    )
