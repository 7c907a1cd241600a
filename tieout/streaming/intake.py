"""Streaming ingestion of inbound lines and monitoring of the feeds."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import Feeds
from tieout.functions.clock import HOUR, timestamp_lit, period_start
from tieout.functions.counting import total
from tieout.labels import SOURCES
from tieout.operators import landing, loads, staging
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.parallel import parallel_map
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import TRADE
from tieout.sources.warehouse import Warehouse
from tieout.streaming.batches import start_stream, use_rocksdb_state_store


def start_landing_stream(
    lines_df: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid lines to the landing tables and invalid lines to ``rejected_lines``.

    Lines are validated individually, because the rest of their file may not have arrived yet.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        now = clock()
        trades_df = landing.with_ingestion_time(
            landing.parse_valid_lines(batch_df), now
        )
        dfs = {
            table: trades_df.filter(col("feed") == source)
            for source, table in warehouse.landing.items()
        }
        dfs[warehouse.rejected_lines] = landing.get_invalid_lines(batch_df).withColumn(
            "rejected_at", timestamp_lit(now)
        )
        parallel_map(warehouse.spark, dfs, lambda table: table.append(dfs[table], tag))

    return start_stream(lines_df, warehouse, "land_lines", process_batch, every)


def _aggregate_hourly_volumes(trades_df: DataFrame) -> DataFrame:
    source_filters = {source: col("source") == source for source in SOURCES}
    return trades_df.groupBy(
        "symbol", period_start(col("traded_at"), HOUR).alias("hour_start")
    ).agg(
        *(
            count_if(condition).alias(f"{source}_rows")
            for source, condition in source_filters.items()
        ),
        *(
            total(col("quantity"), condition).alias(f"{source}_qty")
            for source, condition in source_filters.items()
        ),
    )


def start_control_totals_stream(
    raw_feeds: Feeds, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each feed's row count and total quantity per symbol and hour. Duplicates count once, however late."""
    table = warehouse.control_totals
    # A streaming dropDuplicates would shuffle all duplicates of a row to one task; partial aggregation merges them
    # first. The batch timestamp is checkpointed with the offsets, so a replayed batch flags the same rows as new.
    trades_df = (
        staging.clean(raw_feeds, keep=staging.is_valid())
        .stacked()
        .withColumn("batch", current_timestamp())
    )
    deduped_df = trades_df.groupBy("source", *TRADE.names).agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )
    balanced = (col("broker_rows") == col("exchange_rows")) & (
        col("broker_qty") == col("exchange_qty")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_df = checkpoint_to_storage(
            _aggregate_hourly_volumes(batch_df.filter("is_new"))
        )
        stored_df = table.read_matching(new_df.select(*table.key)).select(
            *new_df.columns
        )
        sums = [
            F.sum(name).alias(name) for name in new_df.columns if name not in table.key
        ]
        table.upsert(
            stored_df.unionByName(new_df)
            .groupBy(*table.key)
            .agg(*sums)
            .withColumn("balanced", balanced),
            tag,
        )

    with use_rocksdb_state_store(warehouse.spark):
        return start_stream(
            deduped_df, warehouse, "control_totals", process_batch, every, "update"
        )


def monitor_feed_gaps(
    raw_feeds: Feeds,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table of feed gaps that exceed the freshness thresholds. The state is one row per feed and hour."""

    def process_batch(hourly_df: DataFrame, tag: str) -> None:
        warehouse.feed_gaps.replace(
            loads.feed_gaps(checkpoint_to_storage(hourly_df), clock(), rules), tag
        )

    return start_stream(
        loads.loading_hours(raw_feeds),
        warehouse,
        "feed_gaps",
        process_batch,
        every,
        "complete",
    )
