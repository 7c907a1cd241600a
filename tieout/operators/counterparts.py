"""Greedy one-to-one matching of orphans: the smallest time gap is matched first, with ties broken by id.

An order split into thousands of equal slices would produce a quadratic number of candidate pairs. Such skewed groups
are matched without enumerating every pair: narrow search windows run first, leaving fewer orphans for the wider ones,
and orphans with the same timestamp are paired by rank.
"""

from collections import Counter
from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tieout.labels import BROKER, EXCHANGE, SOURCES
from tieout.operators.orphans import (
    PAIR_KEY,
    MATCH_WINDOW,
    find_candidate_id_pairs,
    find_candidate_point_pairs,
    with_time_bucket,
    orphan_points,
)
from tieout.plans.blocks import scan_blocks
from tieout.plans.frames import union_all
from tieout.plans.graphs import greedy_matching
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.ordering import with_row_number
from tieout.plans.skew import salted_lookup_join, skew_join, with_group_totals
from tieout.schemas import LONG

# A ``terms`` key is skewed if both sides have more than this many orphans within one window.
SKEW_THRESHOLD = 200

# Progressively wider search windows, tried before the full window for as long as the data remains skewed.
_SEARCH_WINDOWS = tuple(
    timedelta(seconds=seconds) for seconds in (0, 0.001, 0.03, 1, 8)
)

_EDGE_COLUMNS = ["a", "b", "cost", "place"]
_QUEUE_KEY = ["terms", "break_type", "micros"]

# A match step pairs two queues. In each, at least the first ``gone`` ids and at most ``lead`` are matched elsewhere.
_MATCH_STEP_COLUMNS = [
    f"{side}_{name}" for side in SOURCES for name in ("head", "gone", "lead")
]
_MATCH_STEP_SCHEMA = StructType(
    [
        StructField(name, LONG)
        for name in ("gap_us", *_MATCH_STEP_COLUMNS, "exchange_size")
    ]
)


def match_one_to_one(
    missing: DataFrame, window: timedelta = MATCH_WINDOW, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Match each missing id to at most one counterpart and return the pairs with their ``gap_us``.

    ``crowd`` is the skew threshold; it affects the execution plan but not the result.
    """
    points = orphan_points(missing)
    matches: list[DataFrame] = []
    for reach in (*(reach for reach in _SEARCH_WINDOWS if reach < window), window):
        if matches:
            matched_ids = matches[-1].select(explode(array("a", "b")).alias("trade_id"))
            points = checkpoint_to_storage(
                salted_lookup_join(points, matched_ids, ["trade_id"], "left_anti")
            )
        if not _is_skewed(points, window, crowd):
            matches.append(
                greedy_matching(
                    find_candidate_id_pairs(points, window).toDF(*_EDGE_COLUMNS)
                )
            )
            break
        matches.append(greedy_matching(_prune_candidate_pairs(points, reach, crowd)))
    return union_all(matches).toDF(*PAIR_KEY, "gap_us")


def _is_skewed(points: DataFrame, window: timedelta, crowd: int) -> bool:
    hot_buckets = (
        with_time_bucket(points, window)
        .groupBy("terms", "break_type", "cell")
        .count()
        .filter(col("count") > crowd)
    )
    side_counts = hot_buckets.groupBy("terms").agg(
        count_distinct("break_type").alias("sides")
    )
    return not side_counts.filter("sides = 2").isEmpty()


def _simulate_queue_matching(meetings: Iterator[tuple]) -> Iterator[tuple]:
    """Simulate matching the skewed queues of one ``terms`` key using only their sizes, smallest gap first.

    Each row of ``meetings`` is a queue pair: the time gap, then each queue's head, size and number of ids that could
    be matched outside the simulation. Yields rows conforming to ``_MATCH_STEP_SCHEMA``.
    """
    min_matched, max_matched = Counter(), Counter()
    for gap, group in groupby(meetings, key=lambda row: row[0]):
        tied_pairs = [(row[1:4], row[4:7]) for row in group]
        max_counts = [
            min(size - min_matched[head] for head, size, _ in pair)
            for pair in tied_pairs
        ]
        for pair, max_count in zip(tied_pairs, max_counts):
            max_matched.update({head: max_count for head, _, _ in pair})
        guaranteed = Counter()
        for (broker, exchange), max_count in zip(tied_pairs, max_counts):
            max_offsets = {
                head: max_matched[head] - max_count + external
                for head, _, external in (broker, exchange)
            }
            min_count = min(
                size - max_offsets[head] for head, size, _ in (broker, exchange)
            )
            guaranteed.update(dict.fromkeys(max_offsets, max(min_count, 0)))
            if max_count:
                yield gap, *(
                    value
                    for head, offset in max_offsets.items()
                    for value in (head, min_matched[head], offset)
                ), exchange[1]
        min_matched.update(guaranteed)


def _compute_match_steps(queues: DataFrame, reach: timedelta, crowd: int) -> DataFrame:
    """Compute a match step per queue pair within ``reach``. Bounds are tight if both queues are skewed, else loose."""
    fields = (
        f"{side}.{name} AS {side}_{name}"
        for side in SOURCES
        for name in ("head", "size", "shared")
    )
    queue_pairs = find_candidate_point_pairs(
        checkpoint_to_storage(queues), reach
    ).selectExpr("broker.terms", "gap_us", *fields)
    both_skewed = least("broker_size", "exchange_size") > crowd
    for side, other_side in ((BROKER, EXCHANGE), (EXCHANGE, BROKER)):
        other_size = col(f"{other_side}_size")
        shared = col(f"{side}_shared")
        totals = {
            "in_reach": F.sum(other_size),
            "strays": F.sum(when(both_skewed, 0).otherwise(other_size)),
        }
        bounds = {
            "gone": lit(0),
            "lead": col("in_reach") - other_size + shared,
            "outside": col("strays") + shared,
        }
        queue_pairs = with_group_totals(
            checkpoint_to_storage(queue_pairs), [f"{side}_head"], totals
        )
        queue_pairs = queue_pairs.withColumns(
            {f"{side}_{name}": value for name, value in bounds.items()}
        ).drop(*totals)

    queue_columns = (
        f"{side}_{name}" for side in SOURCES for name in ("head", "size", "outside")
    )
    simulated = scan_blocks(
        queue_pairs.filter(both_skewed),
        ["terms"],
        ["gap_us", *queue_columns],
        _simulate_queue_matching,
        _MATCH_STEP_SCHEMA,
    )
    return checkpoint_to_storage(
        queue_pairs.filter(~both_skewed)
        .select(*_MATCH_STEP_SCHEMA.names)
        .unionByName(simulated)
    )


def _prune_candidate_pairs(
    points: DataFrame, reach: timedelta, crowd: int
) -> DataFrame:
    """Return the candidate pairs within ``reach``, excluding those that greedy matching could never select.

    Orphans with the same side, terms and timestamp form a queue in which lower ids are matched first. Two queues
    therefore pair up by rank, except that a queue is offset by one for each of its ids that is matched elsewhere:
    with an orphan of another queue within ``reach``, or through another row with the same id.
    """
    counted = with_group_totals(points, ["trade_id"], {"points_of_id": count("*")})
    numbered = with_row_number(counted, [*_QUEUE_KEY, "trade_id"], "number")
    queues = numbered.groupBy(*_QUEUE_KEY).agg(
        F.min("number").alias("head"),
        count("*").alias("size"),
        count_if(col("points_of_id") > 1).alias("shared"),
    )

    queued = checkpoint_to_storage(
        with_group_totals(numbered, _QUEUE_KEY, {"broker_head": F.min("number")})
    )
    rank = col("number") - col("broker_head")
    min_rank = col("exchange_gone") + greatest(rank - col("broker_lead"), lit(0))
    max_rank = least(
        rank - col("broker_gone") + col("exchange_lead"), col("exchange_size") - 1
    )
    candidate_numbers = sequence(
        col("exchange_head") + min_rank, col("exchange_head") + max_rank
    )
    candidates = (
        skew_join(queued, _compute_match_steps(queues, reach, crowd), "broker_head")
        .filter((rank >= col("broker_gone")) & (min_rank <= max_rank))
        .select(
            "trade_id",
            explode(candidate_numbers),
            "gap_us",
            struct("terms", "micros", "number"),
        )
        .toDF("a", "number", "cost", "place")
    )
    edges = salted_lookup_join(
        checkpoint_to_storage(candidates),
        numbered.selectExpr("number", "trade_id AS b"),
        ["number"],
    )
    return edges.groupBy("a", "b").agg(
        F.min("cost").alias("cost"), F.min("place").alias("place")
    )
