"""Parse delivered text lines into typed rows and validate them against the landing table constraints."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    size,
    split,
    struct,
    to_json,
    when,
)

from tieout.functions.clock import timestamp_lit
from tieout.labels import SOURCES
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.schemas import LANDING_WIDTHS, TRADE

FILE_KEY = ["feed", "file_name"]

# Required formats for non-string fields. A cast alone would also accept spaces, exponents and partial timestamps.
_FIELD_PATTERNS = {
    "quantity": r"^-?[0-9]+\z",
    "price": r"^-?[0-9]+(\.[0-9]+)?\z",
    "traded_at": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _is_too_long() -> Column:
    return reduce(or_, (length(name) > width for name, width in LANDING_WIDTHS.items()))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the six trade columns and each line's first ``violation``, which is null for valid lines.

    Lines are split on every comma, with no quoting, trimming or header handling. Prices round half away from zero.
    """
    fields = col("fields")
    typed_columns = {}
    for position, column in enumerate(TRADE):
        text = get(fields, position)
        pattern = _FIELD_PATTERNS.get(column.name)
        typed_columns[column.name] = (
            when(text.rlike(pattern), text.try_cast(column.dataType))
            if pattern
            else text
        )

    violation = (
        when(~col("feed").isin(*SOURCES), "BAD_FEED")
        .when(size(fields) != len(TRADE), "FIELD_COUNT")
        .when(array_contains(fields, ""), "EMPTY_FIELD")
        .when(_is_too_long(), "TOO_LONG")
        .when(col("quantity").isNull(), "BAD_QUANTITY")
        .when(col("price").isNull(), "BAD_PRICE")
        .when(col("traded_at").isNull(), "BAD_TIME")
    )
    # The explode blocks predicate pushdown. With a plain projection, a later filter would repeat the split per rule.
    split_lines = lines.withColumn(
        "fields", explode(array(split("line_text", ",", len(TRADE) + 1)))
    )
    return (
        split_lines.withColumns(typed_columns)
        .withColumn("violation", violation)
        .drop("fields")
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with its ``violation``."""
    return (
        parse_lines(lines)
        .filter(col("violation").isNotNull())
        .select(*lines.columns, "violation")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the trades parsed from valid lines, even if other lines in the same file are invalid."""
    return (
        parse_lines(lines)
        .filter(col("violation").isNull())
        .select("line_id", *FILE_KEY, *TRADE.names)
    )


def filter_accepted_files(parsed: DataFrame) -> DataFrame:
    """Filter the materialised output of ``parse_lines`` to files with no invalid lines. Files load all-or-nothing."""
    return broadcast_join_if_small(
        parsed,
        parsed.filter(col("violation").isNotNull()).select(*FILE_KEY).distinct(),
        FILE_KEY,
        "left_anti",
    )


def get_withheld_trades(lines: DataFrame) -> DataFrame:
    """Return the valid trades that are not loaded because their file also contains an invalid line."""
    return broadcast_join_if_small(
        parse_valid_lines(lines),
        get_invalid_lines(lines).select(*FILE_KEY).distinct(),
        FILE_KEY,
        "left_semi",
    )


def validate_trades(trades: DataFrame) -> DataFrame:
    """Cast already structured trades to the trade schema and add each row's first ``violation``, if any."""
    if missing_columns := [name for name in TRADE.names if name not in trades.columns]:
        raise ValueError(f"the trades lack the columns {', '.join(missing_columns)}")
    typed_trades = trades.withColumns(
        {column.name: col(column.name).try_cast(column.dataType) for column in TRADE}
    )
    violations = (
        when(col(name).isNull(), f"NO_{name.upper()}") for name in TRADE.names
    )
    return typed_trades.withColumn(
        "violation", coalesce(*violations, when(_is_too_long(), "TOO_LONG"))
    )


def enforce_landing_rules(trades: DataFrame) -> DataFrame:
    """Cast already structured trades to the trade schema. A single invalid row fails the whole write."""
    error_message = concat(
        lit("trade does not fit the landing table: "), to_json(struct(*TRADE.names))
    )
    return (
        validate_trades(trades)
        .filter(assert_true(col("violation").isNull(), error_message).isNull())
        .drop("violation")
    )


def with_ingestion_time(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Set ``ingested_at`` to ``as_of`` on every row, marking ``trades`` as a single load."""
    return trades.withColumn("ingested_at", timestamp_lit(as_of))
