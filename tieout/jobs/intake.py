"""Ingest deliveries into the landing tables and stage them."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from tieout.feeds import Feeds
from tieout.functions.clock import from_micros, timestamp_lit, to_micros
from tieout.functions.ratios import WIDE_INTEGER
from tieout.operators import landing, staging
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.parallel import parallel_map, run_in_parallel
from tieout.schemas import RAW_TRADES, TRADE
from tieout.sources.marks import (
    get_high_water_mark,
    set_high_water_mark,
    read_writes_above_mark,
)
from tieout.sources.tables import RUN_PREFIX, Table, make_run_tag
from tieout.sources.warehouse import OutOfOrderError, Warehouse

logger = logging.getLogger(__name__)


class LoadTimestampConflictError(OutOfOrderError):
    """Raised when a delivery's load timestamp was already used by another load, or by a run that had no load."""

    def __init__(self, as_of: datetime) -> None:
        super().__init__(
            f"this delivery is not the load of {as_of}; land what is new in it under a later time"
        )


def _checksum(df: DataFrame, columns: Sequence[str]) -> str:
    """Return an order-independent checksum for comparing deliveries: the row count and the sum of the row hashes."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(*columns).cast(WIDE_INTEGER))
    ).first()
    return f"{row_count}_{hash_sum}"


def _store_load(
    table: Table, trades: DataFrame, as_of: datetime, replace: bool
) -> None:
    if not table.has(make_run_tag(as_of)):
        write_fn = table.replace if replace else table.append
        write_fn(landing.with_ingestion_time(trades, as_of), make_run_tag(as_of))
        set_high_water_mark(table, table.writes()[-1], "ingested_at", to_micros(as_of))


def _land_empty_delivery(table: Table, as_of: datetime, replace: bool) -> None:
    """Truncate the table if ``replace`` is set, unless it has a load at or after ``as_of``.

    The write is untagged, so a non-empty delivery can still use the same timestamp.
    """
    is_superseded = any(
        tag.startswith(RUN_PREFIX) and tag >= make_run_tag(as_of)
        for tag in table.tags()
    )
    if replace and not is_superseded and not table.read().isEmpty():
        table.replace(table.read().limit(0))


def require_same_delivery(
    warehouse: Warehouse, lines: DataFrame, as_of: datetime
) -> None:
    """Raise if ``as_of`` was already used and ``lines`` is non-empty and differs from the delivery stored for it."""
    tag = make_run_tag(as_of)
    checksum_columns = [*landing.FILE_KEY, "line_text"]
    tables = [
        warehouse.deliveries,
        *warehouse.landing.values(),
        *warehouse.staged.values(),
    ]
    if any(table.has(tag) for table in tables) and not lines.isEmpty():
        if _checksum(lines, checksum_columns) != _checksum(
            warehouse.deliveries.written_by(tag), checksum_columns
        ):
            raise LoadTimestampConflictError(as_of)


def land_files(
    warehouse: Warehouse, lines: DataFrame, as_of: datetime, replace: bool = False
) -> None:
    """Land the delivered files as the load for ``as_of``, appending to or overwriting the landing tables.

    A file with any invalid line is rejected entirely, and its invalid lines are recorded. Lines are stored once with
    their validation results and everything else is derived from that snapshot, so files arriving mid-run cannot bypass
    validation. Only one load is allowed per ``as_of``: a retry with identical or empty input resumes the load or is a
    no-op, and any other input is rejected.
    """
    tag = make_run_tag(as_of)
    require_same_delivery(warehouse, lines, as_of)
    if not warehouse.deliveries.has(tag):
        if lines.isEmpty():
            for table in warehouse.landing.values():
                _land_empty_delivery(table, as_of, replace)
            return
        warehouse.deliveries.replace(landing.parse_lines(lines), tag)
    validated_df = warehouse.deliveries.written_by(tag)
    rejected_df = validated_df.filter(col("violation").isNotNull()).withColumn(
        "rejected_at", timestamp_lit(as_of)
    )

    def write_accepted_trades() -> None:
        trades = landing.filter_accepted_files(validated_df)
        trades_by_table = {
            table: trades.filter(col("feed") == source)
            for source, table in warehouse.landing.items()
        }
        parallel_map(
            warehouse.spark,
            trades_by_table,
            lambda table: _store_load(table, trades_by_table[table], as_of, replace),
        )

    run_in_parallel(
        warehouse.spark,
        write_accepted_trades,
        lambda: warehouse.rejected_lines.append(rejected_df, tag),
    )


def land_trades(
    warehouse: Warehouse,
    source: str,
    trades: DataFrame,
    as_of: datetime,
    replace: bool = False,
) -> None:
    """Land one feed's already parsed trades as its single load for ``as_of``. Any invalid row fails the entire load."""
    table = warehouse.landing[source]
    tag = make_run_tag(as_of)
    validated_df = landing.enforce_landing_rules(trades).withColumn(
        "line_id", lit(None)
    )
    if trades.isEmpty():
        _land_empty_delivery(table, as_of, replace)
    elif not table.has(tag):
        _store_load(table, validated_df, as_of, replace)
    elif _checksum(validated_df, TRADE.names) != _checksum(
        table.written_by(tag), TRADE.names
    ):
        raise LoadTimestampConflictError(as_of)


def land_batches(
    warehouse: Warehouse, source: str, trades: DataFrame, as_of: datetime
) -> None:
    """Append batches of one feed's typed trades, accepting or rejecting each batch as a whole.

    Rows are batched by ``ingested_at``, which is preserved. Rows where it is null form one batch timestamped ``as_of``.
    The invalid rows of a rejected batch are recorded, and the other batches still land. The call is idempotent.
    """
    validated_df = checkpoint_to_storage(
        landing.validate_trades(trades).select(*RAW_TRADES.names, "violation")
    )
    if validated_df.isEmpty():
        return
    tag = f"batches-{as_of:%Y%m%dT%H%M%S%f}-{_checksum(validated_df, RAW_TRADES.names)}"
    # Wrap the timestamp in a struct to make the batch join key null-safe.
    batch_columns = {
        "batch": struct("ingested_at"),
        "ingested_at": coalesce("ingested_at", timestamp_lit(as_of)),
    }
    batched_df = validated_df.withColumns(
        {**batch_columns, "source": lit(source), "line_id": lit(None)}
    )
    invalid_df = batched_df.filter(col("violation").isNotNull())
    warehouse.rejected_batches.append(invalid_df, f"{source}-{tag}")
    warehouse.landing[source].append(
        broadcast_join_if_small(
            batched_df, invalid_df.select("batch").distinct(), ["batch"], "left_anti"
        ),
        tag,
    )


def exclude_withdrawn_loads(
    warehouse: Warehouse, source: str, raw_df: DataFrame
) -> DataFrame:
    """Filter out a feed's rows that belong to withdrawn loads."""
    if not warehouse.withdrawn_trades.exists():
        return raw_df
    withdrawn_timestamps = (
        warehouse.withdrawn_trades.read()
        .filter(col("source") == source)
        .select("ingested_at")
        .distinct()
    )
    return broadcast_join_if_small(
        raw_df, withdrawn_timestamps, ["ingested_at"], "left_anti"
    )


def stage_new_loads(
    warehouse: Warehouse, source: str, raw_df: DataFrame | None = None, tag: str = ""
) -> None:
    """Upsert the loads in ``raw_df`` (default: all landed loads) that are above the staged table's high-water mark.

    Only new landing folders are read and only their rows are written. The high-water mark comes from the staged table
    itself, so a rerun finds nothing new. If a run fails after landing a load, the next run still stages that load, even
    after overwriting it in the landing table.
    """
    table = warehouse.staged[source]
    if table.has(tag):
        return
    watermark_micros = get_high_water_mark(table, "ingested_at")
    watermark = None if watermark_micros is None else from_micros(watermark_micros)
    logger.info(
        "staging the %s feed's loads since %s", source, watermark or "the start"
    )
    raw_df = (
        read_writes_above_mark(
            warehouse.landing[source], "ingested_at", watermark_micros
        )
        if raw_df is None
        else raw_df
    )
    new_rows = exclude_withdrawn_loads(
        warehouse,
        source,
        staging.filter_valid_trades(staging.filter_after_watermark(raw_df, watermark)),
    )
    if not table.exists():
        table.replace(staging.standardise(new_rows, source), tag)
    elif tag or not new_rows.isEmpty():
        table.upsert(staging.standardise(new_rows, source), tag)


def stage_history(warehouse: Warehouse, raw_feeds: Feeds) -> None:
    """Update both staged tables from externally landed raw feeds."""
    parallel_map(
        warehouse.spark,
        raw_feeds.items(),
        lambda feed: stage_new_loads(warehouse, *feed),
    )
