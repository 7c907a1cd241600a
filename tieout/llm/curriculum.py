"""Mix sources according to weights that change during training, using only built-in Spark functions.

A source's schedule gives its weight at evenly spaced positions from 0 (the start of training) to 1, with linear
interpolation in between. Its integral determines how many words the source supplies in total, and the integral up to a
position is the cumulative demand at that point. The source's documents are taken in shuffled order, once per epoch, and
each copy is placed where the cumulative demand reaches its midpoint. Sorting by that position interleaves the sources
in the scheduled proportions throughout training.

Documents also have a ``source``, and null is treated as a source of its own. Words are separated by ASCII whitespace,
and null text has no words. Empty input produces an empty mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    col,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.functions.counting import total
from tieout.llm.corpus import (
    document_key,
    pack_rows,
    stored,
    text_or_empty,
    unpack_rows,
)
from tieout.llm.running_totals import hash_range_bucket, with_exclusive_running_total
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.ordering import with_row_number

MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CONVERGENCE_RATIO = 1 + 1e-12


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("name"))


def cycle_schedules(docs: DataFrame, schedules: Sequence[Sequence[float]]) -> DataFrame:
    """Assign ``schedules`` round-robin to the documents' sources, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = with_row_number(sources, [asc_nulls_last("source")], "number", start=0)
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return numbered.select(
        "source",
        get(schedule_array, (col("number") % len(schedules)).cast("int")).alias(
            "schedule"
        ),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's schedule ``knots``, the cumulative ``areas`` up to each knot, and the mean ``weight``."""
    clamped_weights = transform(
        F.max("schedule").cast("array<double>"),
        lambda weight: greatest(weight, lit(0.0)),
    )
    df = (
        schedules.groupBy(_null_safe_source_key().alias("source"))
        .agg(clamped_weights.alias("knots"))
        .filter(F.size("knots") > 0)
    )
    knots = col("knots")
    df = df.withColumn(
        "knots", when(F.size(knots) == 1, concat(knots, knots)).otherwise(knots)
    )
    areas = aggregate(
        sequence(lit(1), F.size(knots) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(acc, acc[i - 1] + (knots[i - 1] + knots[i]) / 2),
    )
    return df.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1) / (F.size(knots) - 1)
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    capacity = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            total(capacity, is_capped),
            total(col("weight"), ~is_capped),
        ).first()
        if (
            not uncapped_weight
            or (share * total_words - capped_words) / uncapped_weight
            <= words_per_weight * _CONVERGENCE_RATIO
        ):
            return sources.withColumn(
                "target",
                least(capacity.cast("double"), col("weight") * words_per_weight),
            )
        words_per_weight = (share * total_words - capped_words) / uncapped_weight


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the position at which the cumulative demand for a row's source reaches ``demand`` words."""
    knots, areas = col("knots"), col("areas")
    area = demand / col("target") * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda knot_area: knot_area < area)) - 1
    remainder = area - areas[segment]
    weight = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    # Solve weight * x + slope * x ** 2 / 2 = remainder, using the form that also holds when the slope is zero.
    offset = (
        2
        * remainder
        / (weight + sqrt(greatest(weight * weight + 2 * slope * remainder, lit(0.0))))
    )
    return (segment + offset) / (F.size(knots) - 1)


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of ``share`` times the corpus's word count from ``schedules`` (``source`` and ``schedule`` columns).

    Returns each document's ``identity``, ``source``, ``n_rows``, ``size`` in words, the ``source_size`` and ``target``
    of its source, and the ``positions`` of up to ``max_epochs`` copies. Documents are never split, so a source misses
    its target by at most half a document. Rows with the same id, text and source are planned together, as ``n_rows``
    rows at each position. Documents without words and sources without a schedule are never sampled; null or negative
    weights count as 0. The result depends only on the rows and ``seed``, not on partitioning.
    """
    size = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    row_sizes = docs.select(
        document_key().alias("identity"),
        _null_safe_source_key().alias("source"),
        size.alias("size"),
    )
    doc_sizes = stored(
        row_sizes.groupBy(*row_sizes.columns).agg(count("*").alias("n_rows"))
    )
    word_count = col("size") * col("n_rows")

    totals = doc_sizes.groupBy("source").agg(F.sum(word_count).alias("source_size"))
    source_weights = stored(
        totals.join(_integrate_schedules(schedules), "source", "left").fillna(
            {"weight": 0.0}
        )
    )
    sources = _with_targets(source_weights, share, max_epochs)

    shuffled = doc_sizes.withColumn("turn", xxhash64("identity", lit(seed)))
    shuffled = shuffled.withColumn(
        "stretch", hash_range_bucket(docs.sparkSession, "turn")
    )
    joined = broadcast_join_if_small(shuffled, sources, ["source"])
    with_offsets = with_exclusive_running_total(
        joined, "source", ["turn", "identity"], word_count, "words_before"
    )

    epochs = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("words_before") + word_count / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (word_count > 0) & (midpoint <= col("target"))
    )
    positions = transform(sampled_midpoints, _invert_cumulative_demand).alias(
        "positions"
    )
    return with_offsets.select(
        "identity",
        col("source.name").alias("source"),
        "n_rows",
        "size",
        "source_size",
        "target",
        positions,
    )


def training_steps(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per copy, with its ``position`` and a zero-based ``step`` ordered by position.

    A document that is not sampled gets a single row in which both are null.
    """
    copies = (
        stored(plan)
        .withColumn("position", explode_outer("positions"))
        .drop("positions")
    )
    numbered = with_row_number(
        copies, [asc_nulls_last("position"), "identity", "source"], "step", start=0
    )
    return numbered.withColumn("step", when(isnotnull("position"), col("step")))


def apply_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document once per position in ``plan``, range-partitioned and sorted by position."""
    sampled = plan.filter(F.size("positions") > 0).select(
        "identity", _null_safe_source_key().alias("source"), "positions"
    )
    # The input partition id only breaks ties between duplicate rows, so the sort can spread them out and avoid skew.
    packed = pack_rows(
        docs,
        identity=document_key(),
        source=_null_safe_source_key(),
        origin=spark_partition_id(),
    )
    copies = packed.join(stored(sampled), ["identity", "source"]).withColumn(
        "position", explode("positions")
    )
    return unpack_rows(copies.orderBy("position", "identity", "source", "origin"))
