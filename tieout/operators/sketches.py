"""Fast approximations with known error rates, for when a full reconciliation is too expensive or too slow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    sqrt,
    trunc,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tieout.feeds import Feeds
from tieout.functions.clock import week_start
from tieout.operators.matching import Comparison
from tieout.operators.outcomes import is_break
from tieout.operators.staging import is_stageable
from tieout.operators.tracker import timed_resolutions
from tieout.plans.frames import create_literal_df
from tieout.plans.skew import with_totals_by_window
from tieout.schemas import DATE

# 2**14 HyperLogLog registers: about 16 kB and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# Quantiles to estimate, with a relative rank error of 1 / _RANK_ACCURACY.
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_RANK_ACCURACY = 10_000

# Blocked Bloom filter of 64-bit words: 21 bits per ID gives a false positive rate under 0.3%.
_IDS_PER_WORD = 3
_BITS_PER_ID = 7


def daily_sketches(raw_feeds: Feeds) -> DataFrame:
    """Compute the row count and a fixed-size HyperLogLog sketch of trade IDs per feed and load date."""
    ingested_df = raw_feeds.stacked().filter(col("ingested_at").isNotNull())
    # Hash the IDs first because the sketch ignores empty strings, and an empty ID must still be counted.
    sketch = hll_sketch_agg(xxhash64("trade_id"), _HLL_REGISTER_BITS)
    daily_groups = ingested_df.groupBy(
        "source", col("ingested_at").cast(DATE).alias("load_date")
    )
    return daily_groups.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def distinct_trades_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct trade IDs per day, week and month by merging the daily sketches."""
    load_date = col("load_date")
    period_starts = {
        "day": load_date,
        "week": week_start(load_date),
        "month": trunc(load_date, "month"),
    }
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches_df.withColumns(period_starts)
        .unpivot(
            ["source", "row_count", "sketch"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("source", "grain", "period_start")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("approx_trades"))
    )


def _approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: Column, count_col: str, unit: str
) -> DataFrame:
    estimates = percentile_approx(
        value.cast("double"), list(_QUANTILES.values()), _RANK_ACCURACY
    )
    aggregated_df = df.groupBy(*group_cols).agg(
        count("*").alias(count_col), estimates.alias("estimates")
    )
    quantile_cols = [
        col("estimates")[index].alias(f"{name}_{unit}")
        for index, name in enumerate(_QUANTILES)
    ]
    return aggregated_df.select(*group_cols, count_col, *quantile_cols)


def resolution_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 resolution time in hours per priority."""
    return _approx_quantiles(
        timed_resolutions(log_df),
        ["priority"],
        col("actual_hours"),
        "resolved_count",
        "hours",
    )


def trade_value_quantiles(staged_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trade value per feed and symbol."""
    return _approx_quantiles(
        staged_df,
        ["source", "symbol"],
        col("price") * col("quantity"),
        "trade_count",
        "value",
    )


def _bloom_word_index(num_words: int) -> Column:
    """Return the index of the Bloom filter word that a trade ID hashes to."""
    return pmod(xxhash64("trade_id"), lit(num_words)).alias("word")


def _bloom_bit_mask() -> Column:
    """Return the bit mask that a trade ID sets in its Bloom filter word."""
    bit_positions = (
        f"CAST(shiftright(xxhash64(trade_id, 'bits'), {6 * i}) & 63 AS INT)"
        for i in range(_BITS_PER_ID)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))


def build_id_bloom_filter(trades_df: DataFrame, num_words: int) -> DataFrame:
    """Build a trade ID Bloom filter as a DataFrame of at most ``num_words`` rows, so it need not fit on one node."""
    return trades_df.groupBy(_bloom_word_index(num_words)).agg(
        bit_or(_bloom_bit_mask()).alias("set_bits")
    )


def screen_ids(
    trades_df: DataFrame, bloom_filter_df: DataFrame, num_words: int
) -> DataFrame:
    """Return each distinct trade ID, flagged if the other feed's Bloom filter shows it is definitely missing.

    ``bloom_filter_df`` is the output of ``build_id_bloom_filter`` for the other feed.
    """
    # Each word has only a few IDs, so collect_set deduplicates them in the same shuffle that the join uses.
    ids_by_word_df = trades_df.groupBy(_bloom_word_index(num_words)).agg(
        collect_set("trade_id").alias("ids")
    )
    probed_df = ids_by_word_df.join(bloom_filter_df, "word", "left").select(
        explode("ids").alias("trade_id"), "set_bits"
    )
    unset_bits = _bloom_bit_mask().bitwiseAND(bitwise_not(zeroifnull("set_bits")))
    return probed_df.select("trade_id", (unset_bits != 0).alias("surely_missing"))


def screen_missing_trades(raw_feeds: Feeds) -> DataFrame:
    """Return each feed's stageable trade IDs, flagged if they are definitely missing from the other feed.

    Bloom filter false positives leave a few missing IDs unflagged.
    """
    num_words = max(df.count() for df in raw_feeds) // _IDS_PER_WORD + 1
    broker_df, exchange_df = raw_feeds.map(lambda df: df.filter(is_stageable()))
    screened_feeds = Feeds(
        screen_ids(broker_df, build_id_bloom_filter(exchange_df, num_words), num_words),
        screen_ids(exchange_df, build_id_bloom_filter(broker_df, num_words), num_words),
    )
    return screened_feeds.stacked().select("source", "trade_id", "surely_missing")


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return values of the string ``columns`` whose relative frequency exceeds ``min_support``, with row counts.

    A Misra-Gries pass with ``2 / min_support`` counters per column finds all candidate heavy hitters, and a second
    pass counts only those. The remaining values, which are the vast majority, are never shuffled.
    """
    frequent_items = zip(
        columns, df.freqItems(list(columns), min_support / 2).first(), strict=True
    )
    candidates_df = create_literal_df(
        df.sparkSession,
        [
            (column, value, value)
            for column, values in frequent_items
            for value in values
        ],
        "column_name string, value string, key_value string",
    )
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .join(broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
    )
    # Window partitions stay small: one row per candidate, plus one for all other values.
    counts_df = with_totals_by_window(
        counts_df, ["column_name"], {"total_rows": F.sum("approx_rows")}
    )
    return counts_df.filter(
        col("key_value").isNotNull()
        & (col("approx_rows") > col("total_rows") * min_support)
    )


def sample_trades(raw_feeds: Feeds, fraction: float) -> Feeds:
    """Sample approximately ``fraction`` of the trade IDs, keeping all rows for each sampled ID.

    Both feeds are sampled by the same hash, so sampling does not introduce false breaks.
    """
    normalized_hash = shiftrightunsigned(
        xxhash64("trade_id", lit("sample")), 11
    ) / float(2**53)
    return raw_feeds.map(lambda df: df.filter(normalized_hash < fraction))


def estimate_clean_share(raw_feeds: Feeds, fraction: float = 0.1) -> DataFrame:
    """Return one row with a sample estimate of the proportion of trade IDs without breaks, and its standard error."""
    tally_df = Comparison.of_raw(sample_trades(raw_feeds, fraction)).tally()
    trade_flags_df = tally_df.groupBy("trade_id").agg(
        bool_or(is_break()).alias("broken")
    )
    clean_share = col("clean_share")
    return (
        trade_flags_df.agg(
            count("*").alias("sampled_ids"), count_if(~col("broken")).alias("clean_ids")
        )
        .withColumn("clean_share", try_divide("clean_ids", "sampled_ids"))
        .withColumn(
            "std_error",
            sqrt(try_divide(clean_share * (1 - clean_share), "sampled_ids")),
        )
    )
