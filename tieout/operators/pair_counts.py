"""Count each trade's pairs by outcome without materializing the many-to-many join.

A placeholder ID with a million rows on each side would produce a trillion pairs. A pair's outcome and priority depend
only on its price difference and whether the quantities match, so cumulative counts over exchange prices are enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from tieout import labels
from tieout.rules import DEFAULT_RULES, Rules


def _count_by_price_band(partition_cols: Sequence[str], rules: Rules) -> Column:
    """Return an array of exchange row counts by difference from the current row's price: zero, LOW, MEDIUM, HIGH.

    Each window partition has one row per distinct price, so its size is bounded by the number of price levels
    regardless of the trade's row count.
    """
    price_window = Window.partitionBy(*partition_cols).orderBy("cents")

    def cumulative_count(offset: int) -> Column:
        running_total = F.sum("exchange_rows").over(
            price_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(running_total, lit(0))

    limits_cents = (
        0,
        int(rules.medium_price_gap * 100),
        int(rules.high_price_gap * 100),
    )
    counts_within = [
        lit(0),
        *(
            cumulative_count(limit) - cumulative_count(-limit - 1)
            for limit in limits_cents
        ),
        cumulative_count(Window.unboundedFollowing),
    ]
    return array(
        *(outer - inner for inner, outer in zip(counts_within, counts_within[1:]))
    )


def count_partners(
    df: DataFrame, key_cols: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count exchange rows by outcome for each distinct broker price and quantity of a trade.

    ``df`` contains both sources, and ``key_cols`` identify a trade. The result has the key columns, ``price``,
    ``quantity`` and ``broker_rows`` (the number of broker rows with those values), with one row per ``outcome`` and
    ``priority`` present. ``pairs`` is the pair count per broker row. Trades found in only one source are omitted.
    """
    is_broker = col("source") == labels.BROKER
    price_levels_df = (
        df.groupBy(*key_cols, "price", "quantity")
        .agg(
            count_if(is_broker).alias("broker_rows"),
            count_if(~is_broker).alias("exchange_rows"),
        )
        .withColumn("cents", (col("price") * 100).cast("long"))
    )
    any_quantity_df = (
        price_levels_df.groupBy(*key_cols, "cents")
        .agg(F.sum("exchange_rows").alias("exchange_rows"))
        .select(
            *key_cols,
            "cents",
            _count_by_price_band(key_cols, rules).alias("any_quantity")
        )
    )
    same_quantity_df = price_levels_df.withColumn(
        "same_quantity", _count_by_price_band([*key_cols, "quantity"], rules)
    )

    same_qty = col("same_quantity")
    any_qty = col("any_quantity")
    outcome_counts = [
        (labels.MATCHED, None, same_qty[0]),
        (labels.QTY_MISMATCH, labels.LOW, any_qty[0] - same_qty[0]),
    ]
    for band, priority in enumerate(reversed(labels.PRIORITIES), start=1):
        outcome_counts.append((labels.PRICE_MISMATCH, priority, same_qty[band]))
        outcome_counts.append(
            (labels.PRICE_AND_QTY_MISMATCH, priority, any_qty[band] - same_qty[band])
        )
    count_structs = [
        struct(
            lit(outcome).alias("outcome"),
            lit(priority).cast("string").alias("priority"),
            n.alias("pairs"),
        )
        for outcome, priority, n in outcome_counts
    ]
    return (
        same_quantity_df.filter(col("broker_rows") > 0)
        .join(any_quantity_df, [*key_cols, "cents"])
        .select(
            *key_cols, "price", "quantity", "broker_rows", inline(array(*count_structs))
        )
        .filter(col("pairs") > 0)
    )
