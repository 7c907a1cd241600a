"""Suggest matches between orphans: missing trades that may be the same trade booked under two ids.

The missing trades passed in should be stored or checkpointed. Suggestions are advisory and do not clear any breaks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from tieout import labels
from tieout.feeds import Feeds
from tieout.functions.clock import MICROSECOND, as_micros
from tieout.functions.ratios import integer_divide
from tieout.plans.graphs import connected_components
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import salted_lookup_join, skew_join, with_group_totals
from tieout.schemas import TRADE

# Two orphans are a candidate match if these columns are equal and their trade times are within the match window.
TERM_COLUMNS = ["symbol", "side", "quantity", "price"]
MATCH_WINDOW = timedelta(seconds=60)

PAIR_KEY = ["broker_trade_id", "exchange_trade_id"]


def is_broker_orphan() -> Column:
    """Return whether a missing trade appears only in the broker feed."""
    return col("break_type") == labels.MISSING_FROM_EXCHANGE


def split_by_source(orphans: DataFrame) -> Feeds:
    """Split orphans into broker and exchange DataFrames."""
    return Feeds(
        orphans.filter(is_broker_orphan()), orphans.filter(~is_broker_orphan())
    )


def single_row_orphans(missing: DataFrame) -> DataFrame:
    """Deduplicate missing trades to one row per id. Ids with conflicting rows are ambiguous and are dropped."""
    row = struct(*TRADE.names, "break_type")
    bounds = missing.groupBy("trade_id").agg(
        F.min(row).alias("least"), F.max(row).alias("greatest")
    )
    return bounds.filter(col("least") == col("greatest")).select("least.*")


def orphan_points(missing: DataFrame) -> DataFrame:
    """Reduce orphans to distinct points with the fields used for matching: ``terms`` and trade time in ``micros``."""
    terms = struct(*TERM_COLUMNS).alias("terms")
    micros = as_micros(col("traded_at")).alias("micros")
    return checkpoint_to_storage(
        missing.select("trade_id", "break_type", terms, micros).distinct()
    )


def with_time_bucket(points: DataFrame, window: timedelta) -> DataFrame:
    """Add a window-sized time bucket, ``cell``, so that a point's matches fall in the same or an adjacent bucket."""
    return points.withColumn(
        "cell", integer_divide(col("micros"), lit(window // MICROSECOND + 1))
    )


def _explode_adjacent_buckets(points: DataFrame) -> DataFrame:
    """Explode each point into three rows, with ``cell`` offset by a ``step`` of -1, 0 and 1."""
    exploded = points.withColumn("step", explode(lit([-1, 0, 1])))
    return exploded.withColumn("cell", col("cell") + col("step"))


def find_candidate_point_pairs(points: DataFrame, window: timedelta) -> DataFrame:
    """Return matching pairs of points as ``broker`` and ``exchange`` structs, with their time difference ``gap_us``."""
    broker, exchange = split_by_source(with_time_bucket(points, window))
    blocking_key = xxhash64("terms", "cell").alias("block")
    sides = Feeds(_explode_adjacent_buckets(broker), exchange).items()
    return (
        skew_join(
            *(
                rows.select(blocking_key, struct(*points.columns).alias(source))
                for source, rows in sides
            ),
            "block",
        )
        .selectExpr(
            "broker", "exchange", "abs(broker.micros - exchange.micros) AS gap_us"
        )
        .filter(
            (col("broker.terms") == col("exchange.terms"))
            & (col("gap_us") <= window // MICROSECOND)
        )
    )


def find_candidate_id_pairs(points: DataFrame, window: timedelta) -> DataFrame:
    """Return each pair of ids with matching points and their minimum ``gap_us``.

    ``place`` is a sort key that keeps competing pairs close together.
    """
    return (
        find_candidate_point_pairs(points, window)
        .groupBy(
            *(
                col(f"{source}.trade_id").alias(f"{source}_trade_id")
                for source in labels.SOURCES
            )
        )
        .agg(
            F.min("gap_us").alias("gap_us"),
            F.min(struct("broker.terms", "broker.micros")).alias("place"),
        )
    )


def pair_candidates(missing: DataFrame, window: timedelta = MATCH_WINDOW) -> DataFrame:
    """Return all candidate id pairs, flagged as ``unambiguous`` when neither id has another candidate."""
    pairs = find_candidate_id_pairs(orphan_points(missing), window).drop("place")
    for id_column in PAIR_KEY:
        pairs = with_group_totals(
            checkpoint_to_storage(pairs),
            [id_column],
            {f"{id_column}_pairs": count("*")},
        )
    is_unambiguous = greatest(*(f"{id_column}_pairs" for id_column in PAIR_KEY)) == 1
    return pairs.select(*PAIR_KEY, "gap_us", is_unambiguous.alias("unambiguous"))


def _build_spanning_edges(points: DataFrame, window: timedelta) -> DataFrame:
    """Build at most three edges per point, preserving the connected components of the full candidate graph.

    For the same terms, every broker row matches every exchange row in its bucket. A row with any match in an adjacent
    bucket also matches the row nearest the boundary. It is therefore enough to link each row to the other side's
    first row in the same and next buckets, and to its last row in the previous bucket.
    """
    bucketed = with_time_bucket(points, window)
    point = struct("micros", "trade_id")
    bucket_bounds = bucketed.groupBy(
        "terms", "cell", is_broker_orphan().alias("wants_broker")
    ).agg(F.min(point).alias("first"), F.max(point).alias("last"))
    probe_rows = _explode_adjacent_buckets(bucketed).withColumn(
        "wants_broker", ~is_broker_orphan()
    )
    target = when(col("step") < 0, col("last")).otherwise(col("first"))
    return (
        salted_lookup_join(probe_rows, bucket_bounds, ["terms", "cell", "wants_broker"])
        .filter(F.abs(target["micros"] - col("micros")) <= window // MICROSECOND)
        .select("trade_id", target["trade_id"], struct("terms", "micros"))
        .toDF("a", "b", "place")
    )


def group_into_cases(missing: DataFrame, window: timedelta = MATCH_WINDOW) -> DataFrame:
    """Assign each missing id to a case: its connected component in the graph of candidate pairs."""
    points = orphan_points(missing)
    cases = connected_components(_build_spanning_edges(points, window)).toDF(
        "trade_id", "case_id"
    )
    members = (
        points.select("trade_id", "break_type")
        .distinct()
        .join(cases, "trade_id", "left")
    )
    members = checkpoint_to_storage(
        members.withColumn("case_id", coalesce("case_id", "trade_id"))
    )
    id_counts = {
        "broker_ids": count_if(is_broker_orphan()),
        "exchange_ids": count_if(~is_broker_orphan()),
    }
    return with_group_totals(members, ["case_id"], id_counts)


def normalise_trade_id(trade_id: Column) -> Column:
    """Remove spaces and hyphens from a trade id and lowercase its ASCII letters."""
    return translate(
        trade_id, "ABCDEFGHIJKLMNOPQRSTUVWXYZ -", "abcdefghijklmnopqrstuvwxyz"
    )


def _filter_shared_prefix_or_suffix(ids: DataFrame) -> DataFrame:
    """Keep ids whose normalised form (``plain``) shares a prefix or suffix with an id from the other side.

    Few random ids pass this filter. A single edit leaves one half of the shorter id intact, and the shorter id is
    either the same length as this one or one character shorter.
    """
    normalised_id = col("plain")
    affix_lengths = [
        integer_divide(F.length(normalised_id) - length_diff, lit(2)).cast("int")
        for length_diff in (0, 1)
    ]
    affix_hashes = array(
        *(
            xxhash64(extract(normalised_id, length))
            for extract in (F.left, F.right)
            for length in affix_lengths
        )
    )
    keyed_ids = ids.withColumn("half", explode(array_distinct(affix_hashes)))
    source_flags = {
        "at_broker": F.max(is_broker_orphan()),
        "at_exchange": F.max(~is_broker_orphan()),
    }
    return (
        with_group_totals(keyed_ids, ["half"], source_flags)
        .filter("at_broker AND at_exchange")
        .select(*ids.columns)
        .distinct()
    )


def find_mistyped_id_pairs(missing: DataFrame) -> DataFrame:
    """Return pairs of missing ids whose normalised forms have a Levenshtein distance of at most 1.

    Two such ids become equal after deleting at most one character from each. Joining on these deletion variants
    finds every pair and, unlike a prefix join, does not pair ids that only share a prefix.
    """
    normalised_id = col("plain")
    ids = missing.select(
        "trade_id", "break_type", normalise_trade_id(col("trade_id")).alias("plain")
    ).filter(normalised_id != "")
    candidate_ids = checkpoint_to_storage(
        _filter_shared_prefix_or_suffix(checkpoint_to_storage(ids.distinct()))
    )
    # The last deletion position is past the end of the string, which yields the unchanged id.
    deletions = candidate_ids.withColumn(
        "cut", explode(sequence(lit(0), F.length(normalised_id)))
    )
    variant_hash = xxhash64(
        concat(F.left(normalised_id, col("cut")), substr(normalised_id, col("cut") + 2))
    )
    left, right = (
        rows.select(
            variant_hash.alias("shortened"), col("trade_id").alias(f"{source}_trade_id")
        )
        for source, rows in split_by_source(deletions).items()
    )
    candidate_pairs = skew_join(left, right, "shortened").select(*PAIR_KEY).distinct()
    distance = levenshtein(
        *(normalise_trade_id(col(id_column)) for id_column in PAIR_KEY), 1
    )
    return candidate_pairs.withColumn("distance", distance).filter(col("distance") >= 0)
