"""Match broker trades that the exchange reports as multiple fills. Every matcher takes the missing trades as input."""

from datetime import timedelta
from functools import partial, update_wrapper

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tieout.functions.clock import MICROSECOND, as_micros
from tieout.functions.ratios import integer_divide
from tieout.operators.fill_search import Allocation, allocate_fills
from tieout.operators.orphans import MATCH_WINDOW, is_broker_orphan, single_row_orphans
from tieout.plans.blocks import scan_blocks
from tieout.plans.frames import union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.ordering import with_row_number
from tieout.plans.skew import with_totals_by_window, with_group_totals
from tieout.schemas import LONG, TRADE

_INSTRUMENT_KEY = ["symbol", "side", "price"]
_LOT_KEY = [*_INSTRUMENT_KEY, "is_order", "micros", "quantity"]
_ALLOCATION_SCHEMA = StructType(
    [StructField(name, LONG) for name in Allocation._fields]
)


def match_split_fills(missing: DataFrame) -> DataFrame:
    """Return groups of two or more exchange fills that sum to the only broker trade with their instrument and time."""
    group_keys = [*_INSTRUMENT_KEY, "traded_at"]
    totals = {
        "orders": count_if(is_broker_orphan()),
        "broker_trade_id": F.max(when(is_broker_orphan(), col("trade_id"))),
        "broker_qty": F.max(when(is_broker_orphan(), col("quantity"))),
        "fill_count": count_if(~is_broker_orphan()),
        "filled": F.sum(when(~is_broker_orphan(), col("quantity"))),
    }
    is_split = (
        (col("orders") == 1)
        & (col("fill_count") >= 2)
        & (col("filled") == col("broker_qty"))
    )
    return (
        with_group_totals(
            checkpoint_to_storage(
                missing.select(*TRADE.names, "break_type").distinct()
            ),
            group_keys,
            totals,
        )
        .filter(is_split & ~is_broker_orphan())
        .withColumnsRenamed({"trade_id": "exchange_trade_id", "quantity": "fill_qty"})
        .select(
            *group_keys,
            "broker_trade_id",
            "broker_qty",
            "exchange_trade_id",
            "fill_qty",
            "fill_count",
        )
    )


def _build_alternating_blocks(lots: DataFrame, reach: int, parity: int) -> DataFrame:
    """Assign a block to the orders in every second time bucket and to all their candidate fills.

    Buckets span twice ``reach``, so no two blocks share a fill.
    """
    bucket_width = 2 * reach + 1
    shifted_micros = col("micros") + (2 - parity) * bucket_width
    in_active_bucket = integer_divide(shifted_micros, lit(bucket_width)) % 2 == 0
    block = integer_divide(shifted_micros + reach, lit(2 * bucket_width))
    return lots.filter(in_active_bucket | ~col("is_order")).withColumn("block", block)


def _allocate(blocks: DataFrame, reach: int) -> DataFrame:
    """Allocate fills to orders within each instrument and ``block`` until no more orders can be filled."""
    search = update_wrapper(partial(allocate_fills, reach=reach), allocate_fills)
    columns = ["is_order", "micros", "quantity", "lot", "next", "end"]
    block_keys = [*_INSTRUMENT_KEY, "block"]
    # Most blocks have no order or fewer than two fills, so filter them out before they reach the Python workers.
    totals = {
        "has_order": F.max("is_order"),
        "fills": F.sum(when(~col("is_order"), col("end") - col("next"))),
    }
    candidate_blocks = with_totals_by_window(blocks, block_keys, totals).filter(
        "has_order AND fills >= 2"
    )
    return checkpoint_to_storage(
        scan_blocks(candidate_blocks, block_keys, columns, search, _ALLOCATION_SCHEMA)
    )


def _get_remaining_lots(lots: DataFrame, allocations: list[DataFrame]) -> DataFrame:
    """Return the lots not exhausted by ``allocations``, with ``next`` set to the first unallocated row number."""
    if not allocations:
        return lots
    # Both orders and fills are allocated sequentially from the start of their lot.
    end_offsets = [
        struct(
            col(f"{kind}_lot").alias("lot"),
            (col(f"first_{kind}") + col("length")).alias("used_to"),
        )
        for kind in ("order", "fill")
    ]
    consumed = (
        union_all(allocations)
        .select(inline(array(*end_offsets)))
        .groupBy("lot")
        .agg(F.max("used_to").alias("used_to"))
    )
    return (
        lots.join(consumed, "lot", "left")
        .withColumn("next", coalesce("used_to", "next"))
        .filter("next < end")
    )


def match_fill_subsets(
    missing: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return each exchange orphan with the broker orphan, if any, that it fills as part of a group of two to four.

    Only ids with a single distinct row are eligible. The matching is disjoint (no id is in two groups), maximal (no
    further group can be formed from the remaining orphans) and deterministic.

    Orphans that differ only in id are interchangeable. They are numbered consecutively and searched as one *lot*,
    a range of row numbers, so a task processes each distinct time and quantity in a block of a few minutes once,
    however many ids share it. Two passes over alternating time buckets check every order against all its remaining
    candidate fills.
    """
    lot_columns = {
        "is_order": is_broker_orphan(),
        "micros": as_micros(col("traded_at")),
    }
    eligible = (
        single_row_orphans(missing)
        .withColumns(lot_columns)
        .select("trade_id", *_LOT_KEY)
    )
    numbered = with_row_number(eligible, [*_LOT_KEY, "trade_id"], "number")
    lots = numbered.groupBy(*_LOT_KEY).agg(
        F.min("number").alias("lot"), (F.max("number") + 1).alias("end")
    )
    lots = checkpoint_to_storage(lots.withColumn("next", col("lot")))

    reach = window // MICROSECOND
    allocations: list[DataFrame] = []
    for parity in (0, 1):
        allocations.append(
            _allocate(
                _build_alternating_blocks(
                    _get_remaining_lots(lots, allocations), reach, parity
                ),
                reach,
            )
        )

    fill_to_order = (
        union_all(allocations)
        .repartition("first_fill")
        .withColumn("step", explode(sequence(lit(0), col("length") - 1)))
        .selectExpr("first_fill + step AS number", "first_order + step AS order_number")
        .join(
            numbered.filter("is_order").selectExpr(
                "number AS order_number", "trade_id AS order_id"
            ),
            "order_number",
        )
    )
    fills = numbered.filter("NOT is_order").join(fill_to_order, "number", "left")
    return fills.selectExpr(
        "trade_id AS exchange_trade_id",
        "quantity AS fill_qty",
        "order_id AS broker_trade_id",
    )
