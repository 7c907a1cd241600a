"""Container for the paired broker and exchange DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieout.labels import BROKER, EXCHANGE


class Feeds(NamedTuple):
    """Two batch or streaming DataFrames with the same schema, one per source."""

    broker: DataFrame
    exchange: DataFrame

    @classmethod
    def build(cls, df_factory: Callable[[str], DataFrame]) -> Feeds:
        """Build both feeds by calling ``df_factory(source)`` for each source."""
        return cls(df_factory(BROKER), df_factory(EXCHANGE))

    @classmethod
    def split(cls, df: DataFrame) -> Feeds:
        """Split ``df`` by its ``source`` column."""
        return cls.build(lambda source: df.filter(col("source") == source))

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return ``(source, DataFrame)`` pairs."""
        return [(BROKER, self.broker), (EXCHANGE, self.exchange)]

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Feeds:
        """Apply ``transform`` to both feeds."""
        return Feeds(transform(self.broker), transform(self.exchange))

    def stacked(self) -> DataFrame:
        """Union both feeds, adding a ``source`` column that identifies each row's feed."""
        broker_df, exchange_df = (
            df.withColumn("source", lit(source)) for source, df in self.items()
        )
        return broker_df.unionByName(exchange_df)
