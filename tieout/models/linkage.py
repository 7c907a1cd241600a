"""Probabilistic record linkage for orphan trades whose id, time, price and quantity may all differ.

Uses the model of Fellegi and Sunter, "A Theory for Record Linkage" (1969), which needs no labelled links. Each
candidate pair is reduced to an agreement pattern. BUY/SELL pairs generated by the same blocking rules serve as decoys
(known non-matches): they share the market's price and timing distributions, so they estimate how often each pattern
occurs by chance. Expectation-maximisation attributes the excess over chance to true links.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    log,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tieout import labels
from tieout.functions.clock import MICROSECOND, as_micros
from tieout.operators.counterparts import match_one_to_one
from tieout.operators.fills import match_fill_subsets, match_split_fills
from tieout.operators.orphans import (
    PAIR_KEY,
    split_by_source,
    find_mistyped_id_pairs,
    normalise_trade_id,
    single_row_orphans,
)
from tieout.plans.frames import create_literal_df, union_all
from tieout.plans.graphs import greedy_matching
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.parallel import run_in_parallel
from tieout.plans.skew import salted_lookup_join, skew_join

# Same-symbol pairs within this time window and price band are scored, regardless of quantity and id.
# Pairs with equal quantities only need to be within the time window, regardless of price.
CANDIDATE_WINDOW = timedelta(minutes=2)
PRICE_BAND = 0.02

# Pairs with equal price and quantity are scored within this wider time window.
EQUAL_TERMS_WINDOW = timedelta(hours=1)

# Inclusive upper bounds of the comparison levels. Values above the last bound form one more level.
_ID_EDIT_DISTANCES = (1, 4)
_TIME_GAP_SECONDS = (0, 5, 60, 600, 3600)
_PRICE_GAP_RATIOS = (0, 0.002, 0.02)
_QUANTITY_GAP_RATIOS = (0, 0.2)

_PATTERN_COLUMNS = ["id_level", "time_level", "price_level", "quantity_level"]
_EM_STEPS = 50

# Added to each pattern's decoy count, so that a single candidate is not treated as evidence of a link.
_DECOY_PSEUDOCOUNT = 1.0

Pattern = tuple[int, ...]


def _find_close_pairs(
    orphans_df: DataFrame, blocking_cols: Sequence[str], coordinates: Sequence[Column]
) -> DataFrame:
    """Find pairs that match on ``blocking_cols`` and differ by at most 1 in all ``coordinates``, ignoring trade side.

    Coordinates are bucketed into unit grid cells, and each broker orphan is replicated to its own and adjacent cells.
    """
    axes = range(len(coordinates))
    broker_df, exchange_df = split_by_source(
        orphans_df.withColumn("position", array(*coordinates))
    )
    offsets = explode(
        lit([list(offset) for offset in product((-1, 0, 1), repeat=len(axes))])
    )
    offset_dfs = broker_df.withColumn("step", offsets), exchange_df.withColumn(
        "step", lit([0 for _ in axes])
    )
    blocking_key = xxhash64(
        *blocking_cols,
        *(floor(col("position")[axis]) + col("step")[axis] for axis in axes),
    )
    join_inputs = (
        df.select(blocking_key, "trade_id", "position").toDF(
            "block", f"{source}_trade_id", source
        )
        for source, df in zip(labels.SOURCES, offset_dfs, strict=True)
    )
    is_close = " AND ".join(
        f"abs(broker[{axis}] - exchange[{axis}]) <= 1" for axis in axes
    )
    return skew_join(*join_inputs, "block").filter(is_close).select(*PAIR_KEY)


def _find_nearby_candidates(orphans_df: DataFrame) -> DataFrame:
    """Return exact matches, plus all close pairs among orphans with no exact match on the same trade side.

    Removing exact matches first avoids a cross product between the identical slices of a large order.
    """
    exact_df = match_one_to_one(orphans_df.withColumn("side", lit(""))).select(
        *PAIR_KEY
    )
    with_sides_df = exact_df
    for id_col in PAIR_KEY:
        with_sides_df = with_sides_df.join(
            orphans_df.select("trade_id", "side").toDF(id_col, f"side_of_{id_col}"),
            id_col,
        )
    matched_df = with_sides_df.filter(
        "side_of_broker_trade_id = side_of_exchange_trade_id"
    )
    unmatched_df = checkpoint_to_storage(
        orphans_df.join(
            matched_df.select(explode(array(*PAIR_KEY)).alias("trade_id")),
            "trade_id",
            "anti",
        )
    )

    micros = as_micros(col("traded_at"))
    scaled_log_price = log("price") / math.log1p(PRICE_BAND)
    nearby_df = _find_close_pairs(
        unmatched_df,
        ["symbol"],
        [micros / (CANDIDATE_WINDOW // MICROSECOND), scaled_log_price],
    )
    same_terms_df = _find_close_pairs(
        unmatched_df,
        ["symbol", "price", "quantity"],
        [micros / (EQUAL_TERMS_WINDOW // MICROSECOND)],
    )
    same_quantity_df = _find_close_pairs(
        unmatched_df,
        ["symbol", "quantity"],
        [micros / (CANDIDATE_WINDOW // MICROSECOND)],
    )
    return union_all([exact_df, nearby_df, same_terms_df, same_quantity_df])


def _comparison_level(diff: Column, thresholds: tuple) -> Column:
    return sum(
        (when(diff > threshold, 1).otherwise(0) for threshold in thresholds), lit(0)
    )


def _compare_candidates(orphans_df: DataFrame) -> DataFrame:
    """Return same-symbol candidate pairs with their field differences, agreement pattern and decoy flag."""
    candidate_dfs = run_in_parallel(
        orphans_df.sparkSession,
        lambda: _find_nearby_candidates(orphans_df),
        lambda: find_mistyped_id_pairs(orphans_df),
    )
    pairs_df = union_all(df.select(*PAIR_KEY) for df in candidate_dfs).distinct()
    for source, source_df in split_by_source(orphans_df).items():
        id_col = f"{source}_trade_id"
        details_df = source_df.select(
            col("trade_id").alias(id_col), struct("*").alias(source)
        )
        pairs_df = salted_lookup_join(
            checkpoint_to_storage(pairs_df), details_df, [id_col]
        )

    def abs_diff(column: str) -> Column:
        return F.abs(col(f"broker.{column}") - col(f"exchange.{column}"))

    time_gap_us = F.abs(
        as_micros(col("broker.traded_at")) - as_micros(col("exchange.traded_at"))
    )
    return pairs_df.filter(col("broker.symbol") == col("exchange.symbol")).select(
        *PAIR_KEY,
        col("broker.symbol").alias("symbol"),
        col("broker.traded_at").alias("traded_at"),
        time_gap_us.alias("time_gap_us"),
        abs_diff("price").alias("price_diff"),
        abs_diff("quantity").alias("qty_diff"),
        (col("broker.side") != col("exchange.side")).alias("is_decoy"),
        _comparison_level(
            levenshtein(*(normalise_trade_id(col(id_col)) for id_col in PAIR_KEY)),
            _ID_EDIT_DISTANCES,
        ).alias("id_level"),
        _comparison_level(time_gap_us / 1e6, _TIME_GAP_SECONDS).alias("time_level"),
        _comparison_level(
            abs_diff("price") / col("broker.price"), _PRICE_GAP_RATIOS
        ).alias("price_level"),
        _comparison_level(
            abs_diff("quantity") / col("broker.quantity"), _QUANTITY_GAP_RATIOS
        ).alias("quantity_level"),
    )


def estimate_link_probabilities(
    candidate_counts: Mapping[Pattern, int], decoy_counts: Mapping[Pattern, int]
) -> dict[Pattern, float]:
    """Estimate, for each agreement pattern, the probability that a candidate pair is a true link.

    Field agreements are assumed to be independent among true links, which lets rare patterns borrow strength from
    similar ones. No independence is assumed for non-matches.
    """
    chance_counts = {
        pattern: decoy_counts.get(pattern, 0) + _DECOY_PSEUDOCOUNT
        for pattern in sorted(candidate_counts)
    }
    probabilities = {
        pattern: max(1 - chance_counts[pattern] / candidate_counts[pattern], 0.01)
        for pattern in chance_counts
    }
    for _ in range(_EM_STEPS):
        link_counts = {
            pattern: candidate_counts[pattern] * probabilities[pattern]
            for pattern in chance_counts
        }
        total_links = sum(link_counts.values())
        if not total_links:
            break
        level_counts: Counter[tuple[int, int]] = Counter()
        for pattern, count in link_counts.items():
            level_counts.update(dict.fromkeys(enumerate(pattern), count))
        for pattern in chance_counts:
            expected_links = total_links * math.prod(
                level_counts[level] / total_links for level in enumerate(pattern)
            )
            probabilities[pattern] = expected_links / (
                expected_links + chance_counts[pattern]
            )
    return probabilities


def link_orphans(missing_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return likely one-to-one links between broker and exchange orphans, with their differences and probability.

    Ids with multiple distinct rows and trades matched to simultaneous split fills are excluded, as they are not
    one-to-one. A trade is also never linked to one of the fills that sum to it over time.
    """
    split_fill_ids_df = (
        match_split_fills(missing_df)
        .select(explode(array(*PAIR_KEY)).alias("trade_id"))
        .distinct()
    )
    orphans_df = checkpoint_to_storage(
        single_row_orphans(missing_df).join(split_fill_ids_df, "trade_id", "left_anti")
    )
    candidates_df, fills_df = run_in_parallel(
        missing_df.sparkSession,
        lambda: _compare_candidates(orphans_df),
        lambda: match_fill_subsets(orphans_df),
    )
    comparisons_df = checkpoint_to_storage(
        candidates_df.join(fills_df.select(*PAIR_KEY), PAIR_KEY, "left_anti")
    )

    # Safe to collect: there are at most 216 patterns, regardless of the number of pairs.
    pattern_counts: dict[bool, dict[Pattern, int]] = {False: {}, True: {}}
    for is_decoy, *pattern, count in (
        comparisons_df.groupBy("is_decoy", *_PATTERN_COLUMNS).count().collect()
    ):
        pattern_counts[is_decoy][tuple(pattern)] = count
    probabilities = estimate_link_probabilities(
        pattern_counts[False], pattern_counts[True]
    )
    likely_patterns_df = create_literal_df(
        missing_df.sparkSession,
        [
            (*pattern, probability)
            for pattern, probability in probabilities.items()
            if probability >= min_probability
        ],
        ", ".join(f"{level_col} int" for level_col in _PATTERN_COLUMNS)
        + ", probability double",
    )
    scored_df = comparisons_df.filter(~col("is_decoy")).join(
        broadcast(likely_patterns_df), _PATTERN_COLUMNS
    )

    # Match greedily by descending probability, breaking ties by the smallest time gap.
    probability_cost = F.round((1 - col("probability")) * 1e6).cast("long")
    cost = shiftleft(probability_cost, 40) + least("time_gap_us", lit(2**40 - 1))
    edges_df = scored_df.select(*PAIR_KEY, cost, struct("symbol", "traded_at")).toDF(
        "a", "b", "cost", "place"
    )
    matches_df = greedy_matching(edges_df).select("a", "b").toDF(*PAIR_KEY)
    return scored_df.join(matches_df, PAIR_KEY).select(
        *PAIR_KEY, "symbol", "time_gap_us", "price_diff", "qty_diff", "probability"
    )
