"""Feed ingestion metrics: freshness, control totals, corrections and lag.

These operators first aggregate to one row per run or hour, or per trade and load, so window partition sizes are
bounded by the number of periods or loads rather than by the number of trades.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tieout import labels
from tieout.feeds import Feeds
from tieout.functions.clock import (
    HOUR,
    as_micros,
    hours_between,
    timestamp_lit,
    period_number,
)
from tieout.functions.counting import total
from tieout.functions.grading import break_type, freshness
from tieout.functions.ratios import percent
from tieout.operators.schedule import Schedule
from tieout.operators.staging import is_stageable, is_valid
from tieout.plans.frames import union_all
from tieout.plans.skew import transform_per_key
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import DATE, FRESHNESS, MONEY_TOTAL

LOAD_KEY = ["source", "ingested_at"]


def _get_ingested_rows(raw: Feeds) -> DataFrame:
    return raw.stacked().filter(col("ingested_at").isNotNull())


def _load_bounds_by_period(ingested_rows: DataFrame, period: Column) -> DataFrame:
    bounds = [
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("last_load"),
    ]
    return ingested_rows.groupBy("source", period.alias("period")).agg(*bounds)


def loading_hours(raw: Feeds) -> DataFrame:
    """Return ``first_load`` and ``last_load`` for each feed and clock hour with any ingested rows, valid or not."""
    return _load_bounds_by_period(
        _get_ingested_rows(raw), period_number(col("ingested_at"), HOUR)
    )


def _with_freshness_status(latest_loads: DataFrame, rules: Rules) -> DataFrame:
    loaded_at = col("newest_load")
    run_at = col("run_at")
    return latest_loads.withColumns(
        {
            "age_hours": hours_between(loaded_at, run_at),
            "status": freshness(run_at - loaded_at, rules),
        }
    )


def source_freshness(
    raw: Feeds, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the age and freshness status of each feed's latest load. A stale feed does not block processing."""
    latest_loads = raw.map(
        lambda rows: rows.agg(F.max("ingested_at").alias("newest_load"))
    ).stacked()
    return _with_freshness_status(
        latest_loads.withColumn("run_at", timestamp_lit(as_of)), rules
    ).select(*FRESHNESS.names)


def freshness_by_run(
    raw: Feeds, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each feed's freshness at each run, based on the loads ingested at or before the run time."""
    run_sources = runs.select(
        "run_at", explode(lit(list(labels.SOURCES))).alias("source")
    )
    load_bounds = _load_bounds_by_period(
        Schedule(runs).with_first_run(_get_ingested_rows(raw), "ingested_at", "run"),
        col("run"),
    )
    running_window = Window.partitionBy("source").orderBy(
        coalesce("last_load", "run_at")
    )
    timeline = union_all([load_bounds, run_sources]).withColumn(
        "newest_load", F.max("last_load").over(running_window)
    )
    return _with_freshness_status(
        timeline.filter(col("run_at").isNotNull()), rules
    ).select("run_at", *FRESHNESS.names)


def feed_gaps(
    hourly_loads: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return gaps between ``loading_hours`` that exceed the freshness thresholds. An ongoing gap has a null end.

    Every threshold is at least an hour, so gaps within a single hour can be ignored.
    """
    start = col("gap_start")
    end = coalesce("gap_end", timestamp_lit(as_of))
    next_load = lead("first_load").over(
        Window.partitionBy("source").orderBy("first_load")
    )
    return (
        hourly_loads.filter(col("first_load") <= timestamp_lit(as_of))
        .select(
            "source", col("last_load").alias("gap_start"), next_load.alias("gap_end")
        )
        .withColumns(
            {
                "gap_hours": hours_between(start, end),
                "status": freshness(end - start, rules),
            }
        )
        .filter(col("status") != labels.FRESH)
    )


def load_audit(raw: Feeds) -> DataFrame:
    """Compute each load's control totals and the number of trade ids it inserted or replaced in staging."""
    rows = _get_ingested_rows(raw)
    is_late = col("traded_at").cast(DATE) < col("ingested_at").cast(DATE)
    totals = rows.groupBy(*LOAD_KEY).agg(
        count("*").alias("row_count"),
        count_if(is_valid()).alias("valid_rows"),
        count_if(is_valid() & is_late).alias("late_rows"),
        total(col("quantity"), is_valid()).alias("total_quantity"),
        total((col("price") * col("quantity")).cast(MONEY_TOTAL), is_valid()).alias(
            "total_value"
        ),
    )
    upsert_counts = (
        transform_per_key(rows.filter(is_valid()), "trade_id", _classify_upserts)
        .groupBy(*LOAD_KEY)
        .agg(
            count_if("is_first").alias("new_ids"),
            count_if(~col("is_first")).alias("replaced_ids"),
        )
    )
    audit = totals.join(upsert_counts, LOAD_KEY, "left").fillna(
        0, ["new_ids", "replaced_ids"]
    )
    count_columns = ["row_count", "valid_rows", "new_ids", "replaced_ids", "late_rows"]
    return audit.select(*LOAD_KEY, *count_columns, "total_quantity", "total_value")


def _classify_upserts(rows: DataFrame) -> DataFrame:
    """Flag each id's first load per source as an insert (``is_first``). Later loads are replacements."""
    first_load = F.min("ingested_at").over(Window.partitionBy("trade_id", "source"))
    return (
        rows.select("trade_id", *LOAD_KEY)
        .distinct()
        .withColumn("is_first", col("ingested_at") == first_load)
    )


def trade_version_history(raw: Feeds) -> DataFrame:
    """Build the SCD Type 2 history of price and quantity per trade and source. Unchanged resends add no version."""
    return transform_per_key(
        raw.stacked().filter(is_stageable()), "trade_id", _build_versions
    )


def _build_versions(rows: DataFrame) -> DataFrame:
    states = rows.groupBy("trade_id", *LOAD_KEY).agg(
        F.max(struct("price", "quantity")).alias("state")
    )
    version_window = Window.partitionBy("trade_id", "source").orderBy("ingested_at")
    flagged_states = states.withColumn(
        "is_resend", col("state").eqNullSafe(F.lag("state").over(version_window))
    )
    return flagged_states.filter(~col("is_resend")).select(
        "source",
        "trade_id",
        row_number().over(version_window).alias("version_no"),
        "state.*",
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(version_window).alias("valid_to"),
    )


def correction_scorecard(raw: Feeds) -> DataFrame:
    """Count disputed trades by break type and resolution, to show which side's records are usually wrong.

    Compares each side's first and latest versions of a trade. A trade is disputed if the sides disagreed initially or
    disagree now. ``course`` records who corrected it, that it is unresolved, or that a correction caused the break.
    """
    ingested_micros = as_micros(col("ingested_at"))
    terms = struct("price", "quantity").alias("terms")
    aggregates = {
        f"{source}_{suffix}": F.max(
            when(col("source") == source, struct(sort_key, terms))
        )["terms"]
        for source in labels.SOURCES
        for suffix, sort_key in (("first", -ingested_micros), ("last", ingested_micros))
    }
    broker_first, broker_last, exchange_first, exchange_last = map(col, aggregates)
    resolution = (
        when(broker_first == exchange_first, "BROKEN_BY_CORRECTION")
        .when(broker_last != exchange_last, "UNSETTLED")
        .when(exchange_first == exchange_last, "BROKER_CORRECTED")
        .when(broker_first == broker_last, "EXCHANGE_CORRECTED")
        .otherwise("BOTH_CORRECTED")
    )
    break_types = (
        break_type(
            broker["price"] != exchange["price"],
            broker["quantity"] != exchange["quantity"],
        )
        for broker, exchange in (
            (broker_first, exchange_first),
            (broker_last, exchange_last),
        )
    )
    return (
        raw.stacked()
        .filter(is_stageable())
        .groupBy("trade_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(coalesce(*break_types).alias("break_type"), resolution.alias("course"))
        .dropna()
        .groupBy("break_type", "course")
        .agg(count("*").alias("trade_count"))
    )


def first_arrivals(raw: Feeds) -> DataFrame:
    """Return each trade id's first ingestion time per source and its latest overall, using valid rows only."""
    ingested_at = col("ingested_at")
    first_seen = [
        F.min(when(col("source") == source, ingested_at)).alias(f"{source}_seen")
        for source in labels.SOURCES
    ]
    return (
        raw.stacked()
        .filter(is_stageable())
        .groupBy("trade_id")
        .agg(*first_seen, F.max(ingested_at).alias("last_seen"))
    )


def counterpart_lag(raw: Feeds) -> DataFrame:
    """Count trades by days from broker arrival to exchange arrival, with the cumulative percentage by absolute lag."""
    lag = datediff(col("exchange_seen").cast(DATE), col("broker_seen").cast(DATE))
    lags = first_arrivals(raw).select(lag.alias("lag_days")).dropna()
    counts = lags.groupBy("lag_days").agg(count("*").alias("trade_count"))
    # Unpartitioned windows are safe here because there is only one row per distinct lag.
    running_window = Window.orderBy(F.abs("lag_days"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "within": F.sum("trade_count").over(running_window),
        "all": F.sum("trade_count").over(full_window),
    }
    cumulative_pct = percent(col("within"), col("all"))
    return counts.withColumns(totals).select(
        "lag_days", "trade_count", cumulative_pct.alias("within_pct")
    )
