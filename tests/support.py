"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, udf
from pyspark.sql.pandas.types import to_arrow_schema

from tieout import schemas
from tieout.feeds import Feeds
from tieout.plans.frames import create_literal_df

AS_OF = datetime(2024, 3, 29, 16, 30)
NOON = datetime(2024, 3, 28, 12)
LOADED_AT = datetime(2024, 3, 28, 16, 30)

INPUT_TABLES = {
    "raw_broker_trades": schemas.RAW_TRADES,
    "raw_exchange_trades": schemas.RAW_TRADES,
    "inbound_lines": schemas.INBOUND_LINES,
    "break_resolutions": schemas.RESOLUTION_LOG,
    "break_actions": schemas.ACTIONS,
    "listed_symbols": schemas.LISTED_SYMBOLS,
    "scheduled_runs": schemas.SCHEDULED_RUNS,
}


def trade(
    trade_id,
    price="10.00",
    quantity=100,
    *,
    symbol="ABC",
    side="BUY",
    at=NOON,
    loaded=LOADED_AT,
) -> tuple:
    """Build a raw feed row. ``at`` is a datetime or an offset in seconds from ``NOON``."""
    traded_at = at if isinstance(at, datetime) else NOON + timedelta(seconds=at)
    return trade_id, symbol, side, quantity, Decimal(price), traded_at, loaded


def make_log_entry(
    break_id,
    trade_id="T",
    priority="HIGH",
    status="OPEN",
    *,
    detected=NOON,
    resolved=None,
    owner=None,
    note=None,
    kind="PRICE_MISMATCH",
) -> tuple:
    """Build a resolution log row."""
    return break_id, trade_id, kind, priority, detected, resolved, owner, note, status


def make_csv_line(
    trade_id, price="10.00", quantity="100", at="2024-03-29 12:00:00"
) -> str:
    """Build one CSV line of an inbound trade file."""
    return f"{trade_id},ABC,BUY,{quantity},{price},{at}"


def make_delivery(
    broker_lines: Iterable[str] = (), exchange_lines: Iterable[str] = ()
) -> list[tuple]:
    """Build the inbound rows for one broker file and one exchange file."""
    lines = [
        *(("broker", text) for text in broker_lines),
        *(("exchange", text) for text in exchange_lines),
    ]
    return [
        (line_id, feed, "trades.csv", text)
        for line_id, (feed, text) in enumerate(lines)
    ]


def make_raw_trades_df(spark: SparkSession, trades: Iterable[tuple] = ()) -> DataFrame:
    return create_literal_df(spark, trades, schemas.RAW_TRADES)


def make_inbound_lines_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return create_literal_df(spark, rows, schemas.INBOUND_LINES)


def make_feeds(
    spark: SparkSession, broker: Iterable[tuple] = (), exchange: Iterable[tuple] = ()
) -> Feeds:
    return Feeds(make_raw_trades_df(spark, broker), make_raw_trades_df(spark, exchange))


def make_resolution_log_df(
    spark: SparkSession, entries: Iterable[tuple] = ()
) -> DataFrame:
    return create_literal_df(spark, entries, schemas.RESOLUTION_LOG)


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write rows of the input table ``name`` as one Parquet file."""
    schema = INPUT_TABLES[name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def row_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, ignoring order but counting duplicates."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        row_multiset(data, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Add a no-op filter to ``df`` that increments ``counter`` each time a job reads a row."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.where(udf(increment_counter, "boolean").asNondeterministic()())


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    # Hashing every column keeps Spark from pruning the steps that produce them.
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    return max(partition.size for partition in sizes_df.collect())
