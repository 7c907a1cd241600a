"""Staging transformations that clean raw rows and select the latest version of each trade.

A load is the set of rows in one feed that share an ``ingested_at``. The valid rows of a load replace all earlier rows
with the same trade id. Duplicates within a single load are retained.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, trim, upper, when

from tieout.feeds import Feeds
from tieout.functions.clock import timestamp_lit
from tieout.labels import SIDES
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import HotKeySplit, find_hot_values, salted_lookup_join
from tieout.schemas import RAW_TRADES, STAGED_TRADES

VERSION = "version"
ROWS_SENT = "rows_sent"


def is_valid() -> Column:
    """Return whether a raw row is a valid trade. Unknown symbols and sides pass; data quality checks report them."""
    return expr(
        "trade_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND price > 0"
    )


def is_stageable() -> Column:
    """Return whether a raw row is valid and has an ingestion timestamp."""
    return is_valid() & col("ingested_at").isNotNull()


def filter_valid_trades(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows, with or without an ingestion timestamp."""
    return raw_df.filter(is_valid())


def standardised_text_columns(prefix: str = "") -> dict[str, Column]:
    """Return the symbol and side columns, trimmed and upper-cased. The trade id is never modified."""
    symbol = col(f"{prefix}symbol")
    side = col(f"{prefix}side")
    return {
        f"{prefix}symbol": upper(trim(symbol)),
        # Nearly all side values are already clean, and checking them is much cheaper than converting them.
        f"{prefix}side": when(side.isin(*SIDES), side).otherwise(upper(trim(side))),
    }


def standardise(raw_df: DataFrame, source: str) -> DataFrame:
    """Standardise the text columns of ``raw_df`` and add a ``source`` column."""
    return raw_df.withColumns(
        {**standardised_text_columns(), "source": lit(source)}
    ).select(*STAGED_TRADES.names)


def clean(raw_feeds: Feeds, keep: Column | None = None) -> Feeds:
    """Filter both feeds by ``keep`` (default: stageable rows) and standardise them. Old versions are retained."""
    keep = is_stageable() if keep is None else keep
    return Feeds(
        *(standardise(df.filter(keep), source) for source, df in raw_feeds.items())
    )


def with_version(df: DataFrame, version: Column | None = None) -> DataFrame:
    """Add the ``version`` column that determines a trade's latest rows. Defaults to ``ingested_at``."""
    return df.withColumn(VERSION, col("ingested_at") if version is None else version)


def current_rows(versions: HotKeySplit) -> DataFrame:
    """Return the rows of the latest version of each trade in one feed.

    ``rows_sent`` counts the trade's rows across all versions. It needs no extra shuffle, and lets duplicate
    detection skip the many trades that were sent only once.
    """
    totals_df = versions.with_totals(
        ["trade_id"], {"newest": F.max(VERSION), ROWS_SENT: count("*")}
    )
    return totals_df.filter(f"{VERSION} = newest").drop("newest")


def stage(raw_feeds: Feeds) -> DataFrame:
    """Return the ``current_rows`` of both staged tables after all loads, however loads are batched into runs."""
    hot_keys = find_hot_values(raw_feeds.stacked(), "trade_id")
    return (
        clean(raw_feeds)
        .map(lambda df: current_rows(hot_keys.route(with_version(df))))
        .stacked()
    )


def filter_by_trade_ids(raw_feeds: Feeds, ids_df: DataFrame) -> Feeds:
    """Filter both feeds to the trade ids in ``ids_df`` in a single scan and checkpoint the result."""
    df = broadcast_join_if_small(
        raw_feeds.stacked(),
        ids_df.select("trade_id").distinct(),
        ["trade_id"],
        "left_semi",
    )
    return Feeds.split(checkpoint_to_storage(df)).map(
        lambda feed_df: feed_df.drop("source")
    )


def filter_after_watermark(raw_df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows ingested strictly after ``watermark``, or all timestamped rows if it is None."""
    ingested_at = col("ingested_at")
    return raw_df.filter(
        ingested_at.isNotNull()
        if watermark is None
        else ingested_at > timestamp_lit(watermark)
    )


def upsert_by_key(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``batch_df`` into ``target_df``, replacing all existing rows for each key in the batch."""
    unchanged_df = salted_lookup_join(
        target_df, batch_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged_df.unionByName(batch_df).select(*target_df.columns)


def rejection_reason() -> Column:
    """Return the first staging rule that a raw row fails, or null if the row is stageable."""
    return (
        when(col("trade_id").isNull() | col("symbol").isNull(), "MISSING_FIELD")
        .when(coalesce("quantity", lit(0)) <= 0, "BAD_QUANTITY")
        .when(coalesce("price", lit(0)) <= 0, "BAD_PRICE")
        .when(col("ingested_at").isNull(), "NO_STAMP")
    )


def rejected_trades(raw_feeds: Feeds) -> DataFrame:
    """Return the raw rows that cannot be staged, unmodified, with their rejection ``reason``."""
    validated_df = raw_feeds.stacked().select(
        "source", *RAW_TRADES.names, rejection_reason().alias("reason")
    )
    return validated_df.filter(col("reason").isNotNull())
