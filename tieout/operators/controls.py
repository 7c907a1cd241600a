"""Completeness controls: check that all data arrived and each line, raw row and break is counted exactly once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    percentile,
    sort_array,
    struct,
    when,
)

from tieout import labels
from tieout.feeds import Feeds
from tieout.functions.counting import total
from tieout.operators.landing import FILE_KEY, parse_lines
from tieout.operators.outcomes import is_break
from tieout.operators.schedule import Schedule
from tieout.operators.staging import (
    VERSION,
    with_version,
    is_stageable,
    is_valid,
    rejection_reason,
)
from tieout.plans.frames import union_all
from tieout.plans.skew import find_hot_values, salted_lookup_join, with_group_totals
from tieout.schemas import MONEY_TOTAL

# A feed's baseline volume is the median of up to _RECENT_RUNS previous runs, and requires at least _MIN_RUNS.
_RECENT_RUNS = 10
_MIN_RUNS = 5

# A load is anomalous if it deviates from the baseline volume by more than this fraction.
VOLUME_TOLERANCE = 0.5


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Report whether each file is accepted and the value of its valid lines, which are also withheld on rejection.

    ``violations`` lists the rules the file violates, so the sender can fix them all in one resend.
    """
    is_valid_line = col("violation").isNull()
    notional = (col("price") * col("quantity")).cast(MONEY_TOTAL)
    # The collected set is bounded: at most one entry per landing table rule.
    violated_rules = array_join(sort_array(collect_set("violation")), ",")
    return (
        parse_lines(lines)
        .groupBy(*FILE_KEY, "violation")
        .agg(count("*").alias("lines"), total(notional, is_valid_line).alias("value"))
        .groupBy(*FILE_KEY)
        .agg(
            bool_and(is_valid_line).alias("accepted"),
            total(col("lines"), is_valid_line).alias("good_lines"),
            total(col("lines"), ~is_valid_line).alias("bad_lines"),
            F.sum("value").alias("good_value"),
            violated_rules.alias("violations"),
        )
    )


def _unique_price_and_quantity(
    price_col: str, quantity_col: str, condition: Column
) -> Column:
    """Aggregate rows matching ``condition`` to their unique (price, quantity); null if there are none or several."""
    terms = when(
        condition,
        struct(col(price_col).alias("price"), col(quantity_col).alias("quantity")),
    )
    return when(F.min(terms) == F.max(terms), F.min(terms))


def refused_file_impact(withheld: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each rejected file with valid lines, count its withheld trades and the breaks that a resend would clear.

    A break clears if the trade has a line that passes staging and all such lines match all rows of the other feed.
    A cleared trade is *awaited* if it is currently missing from the file's feed, and *disputed* if the feeds disagree.
    """
    source_terms = (
        _unique_price_and_quantity(
            f"{source}_price", f"{source}_qty", isnotnull(f"{source}_price")
        ).alias(source)
        for source in labels.SOURCES
    )
    # A trade is either missing from one side or mismatched, so any one of its break types identifies the category.
    trades = ledger.groupBy("trade_id").agg(
        F.min(when(is_break(), col("outcome"))).alias("break_type"), *source_terms
    )
    withheld_terms = withheld.groupBy(*FILE_KEY, "trade_id").agg(
        _unique_price_and_quantity("price", "quantity", is_valid()).alias("resent")
    )

    counterpart = when(col("feed") == labels.BROKER, col(labels.EXCHANGE)).otherwise(
        col(labels.BROKER)
    )
    cleared_type = when(col("resent") == counterpart, col("break_type"))
    return (
        salted_lookup_join(
            withheld_terms,
            trades,
            ["trade_id"],
            "left",
            find_hot_values(withheld, "trade_id"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("withheld_trades"),
            count_if(cleared_type.isin(*labels.MISSING_TYPES)).alias("awaited_trades"),
            count_if(cleared_type.isin(*labels.MISMATCH_TYPES)).alias(
                "disputed_trades"
            ),
        )
    )


def volume_by_run(
    raw: Feeds, schedule: Schedule, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Count new rows per feed and run, classified as SHORT, USUAL or SWOLLEN against the feed's recent runs.

    This catches gaps that other checks miss: reconciliation cannot detect trades omitted by both sides, and a single
    row is enough to pass the freshness check.
    """
    run_counts = (
        schedule.with_first_run(raw.stacked(), "ingested_at", "run")
        .groupBy("source", "run")
        .count()
    )
    loaded = schedule.with_time(
        run_counts.filter(col("run") < len(schedule)), "run", "run_at"
    )
    all_runs = schedule.spread(schedule.whole_span()).withColumn(
        "source", explode(lit(list(labels.SOURCES)))
    )
    row_count = col("new_rows")
    baseline = col("usual_rows")
    status = (
        when(row_count < baseline * (1 - tolerance), "SHORT")
        .when(row_count > baseline * (1 + tolerance), "SWOLLEN")
        .when(baseline.isNotNull(), "USUAL")
    )
    # Each window partition is small, with only one row per run.
    trailing_window = (
        Window.partitionBy("source").orderBy("run_at").rowsBetween(-_RECENT_RUNS, -1)
    )
    median = when(
        count("*").over(trailing_window) >= _MIN_RUNS,
        floor(percentile(row_count, 0.5).over(trailing_window)),
    )
    volumes = (
        union_all([loaded, all_runs])
        .groupBy("run_at", "source")
        .agg(total(col("count")).alias("new_rows"))
    )
    return volumes.withColumn("usual_rows", median).withColumn("status", status)


def staging_proof(raw: Feeds) -> DataFrame:
    """Total the rows, quantity and value per feed and ``fate``: STAGED, SUPERSEDED, or the rejection reason.

    The totals sum to the raw feed, which verifies that staging neither dropped nor duplicated rows.
    """
    versioned = with_version(raw.stacked(), when(is_stageable(), col("ingested_at")))
    version_status = when(col(VERSION) == col("newest"), "STAGED").otherwise(
        "SUPERSEDED"
    )
    return (
        with_group_totals(versioned, ["trade_id", "source"], {"newest": F.max(VERSION)})
        .groupBy("source", coalesce(rejection_reason(), version_status).alias("fate"))
        .agg(
            count("*").alias("row_count"),
            total(col("quantity")).alias("total_quantity"),
            total((col("price") * col("quantity")).cast(MONEY_TOTAL)).alias(
                "total_value"
            ),
        )
    )


def break_rollforward(lifecycle: DataFrame, runs: DataFrame) -> DataFrame:
    """Roll forward the count of broken trades per run: brought forward + new + reopened - cleared = carried forward.

    A stable break count can hide either high turnover or none at all; the movements distinguish the two.
    """
    opening_type = when(col("episode_no") == 1, "new").otherwise("reopened")
    movements = array(
        struct(col("opened_at").alias("run_at"), opening_type.alias("movement")),
        struct(col("cleared_at").alias("run_at"), lit("cleared").alias("movement")),
    )
    counts = [
        count_if(col("movement") == kind).alias(f"{kind}_trades")
        for kind in ("new", "reopened", "cleared")
    ]
    net_change = col("new_trades") + col("reopened_trades") - col("cleared_trades")
    # An unpartitioned window is safe here because there is only one row per run.
    balance = F.sum(net_change).over(Window.orderBy("run_at"))
    return (
        union_all([lifecycle.select(inline(movements)).dropna(), runs])
        .groupBy("run_at")
        .agg(*counts)
        .withColumns(
            {"brought_forward": balance - net_change, "carried_forward": balance}
        )
        .select(
            "run_at",
            "brought_forward",
            "new_trades",
            "reopened_trades",
            "cleared_trades",
            "carried_forward",
        )
    )
