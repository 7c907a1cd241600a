"""Reconcile the two feeds by comparing every broker row with every exchange row that has the same trade id."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tieout.feeds import Feeds
from tieout.functions.counting import PAIR_COUNT_COLUMN
from tieout.labels import SOURCES
from tieout.operators import outcomes
from tieout.operators.outcomes import is_break
from tieout.operators.pair_counts import count_partners
from tieout.operators.staging import (
    VERSION,
    with_version,
    current_rows,
    is_stageable,
    standardised_text_columns,
)
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.frames import create_literal_df, union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import (
    HotKeySplit,
    find_hot_join_keys,
    salted_lookup_join,
    skew_join,
)
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import LONG, OUTCOMES, TRADE

# Maps each trade column to its suffix in a joined pair, where columns are named <source>_<suffix>.
_PAIR_SUFFIXES = {
    "symbol": "symbol",
    "side": "side",
    "quantity": "qty",
    "price": "price",
    "traded_at": "traded_at",
}

# A hot key uses a broadcast join if its smaller side has at most this many rows.
_MAX_SMALL_SIDE_ROWS = 8

_TALLY_COLUMNS = [*TRADE.names, "outcome", "priority", PAIR_COUNT_COLUMN]


@dataclass(frozen=True, eq=False)
class Comparison:
    """A skew-aware comparison of both feeds' current rows, which can be listed or counted by outcome.

    For nearly all trades, dropping old versions and the full outer join share a single partitioning by trade id. The
    few hot keys, such as placeholder ids, are handled separately. If one side has few or no rows for a hot key, that
    side is broadcast, and the resulting pairs are unioned with the non-skewed pairs in ``settled`` without a shuffle.
    Rows for the remaining many-to-many hot keys stay unjoined in ``contested``. Their pairs can far outnumber their
    rows, so each result is computed from those rows using the cheapest strategy available to it.
    """

    settled: DataFrame
    contested: DataFrame | None = None
    rules: Rules = DEFAULT_RULES

    @classmethod
    def of_versions(
        cls, broker: HotKeySplit, exchange: HotKeySplit, rules: Rules = DEFAULT_RULES
    ) -> Comparison:
        """Compare the latest versions of standardised rows. Both feeds must be split on the same hot keys."""
        non_skewed = Feeds(
            *(
                current_rows(HotKeySplit(side.ordinary, None))
                for side in (broker, exchange)
            )
        )
        broker_side, exchange_side = _prefix_columns_by_source(non_skewed)
        joined = broker_side.join(exchange_side, "trade_id", "full")
        if broker.hot is None:
            return cls(joined, None, rules)
        broadcast_pairs, contested = _split_hot_keys(
            checkpoint_to_storage(Feeds(broker.hot, exchange.hot).stacked())
        )
        return cls(joined.unionByName(broadcast_pairs), contested, rules)

    @classmethod
    def of_staged(cls, staged: Feeds, rules: Rules = DEFAULT_RULES) -> Comparison:
        """Compare standardised rows, treating every row as current."""
        hot_keys = find_hot_join_keys(*staged, "trade_id")
        return cls.of_versions(
            *(hot_keys.route(with_version(rows, lit(0))) for rows in staged), rules
        )

    @classmethod
    def of_raw(cls, raw: Feeds, rules: Rules = DEFAULT_RULES) -> Comparison:
        """Compare two raw feeds, staging their full history on the fly without persisting it."""
        hot_keys = find_hot_join_keys(*raw, "trade_id")
        comparison = cls.of_versions(
            *(
                hot_keys.route(with_version(rows.filter(is_stageable())))
                for rows in raw
            ),
            rules,
        )
        # Text is not compared, so standardise it last to process only the rows and columns that a result needs.
        settled = comparison.settled.withColumns(
            standardised_text_columns("broker_")
            | standardised_text_columns("exchange_")
        )
        contested = (
            None
            if comparison.contested is None
            else comparison.contested.withColumns(standardised_text_columns())
        )
        return cls(settled, contested, rules)

    def pairs(self) -> DataFrame:
        """Return one row per pair or unpaired row, with both sides' columns plus outcome, priority and exposure."""
        if self.contested is None:
            return self._judge(self.settled)
        return self._judge(
            self.settled.unionByName(skew_join(*self._contested_sides(), "trade_id"))
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome ledger: the columns of ``pairs`` that the reports use."""
        return self.pairs().select(*OUTCOMES.names)

    def merged_outcomes(self) -> DataFrame:
        """Return the ledger for monetary totals, with duplicate ``contested`` rows collapsed into a ``pairs`` count."""
        merged = self._counted_once()
        if self.contested is not None:
            broker, exchange = self._contested_sides()
            broker = broker.groupBy(*broker.columns).agg(
                count("*").alias("broker_rows")
            )
            exchange = exchange.groupBy(
                "trade_id", "exchange_price", "exchange_qty"
            ).count()
            joined = skew_join(
                checkpoint_to_storage(broker),
                checkpoint_to_storage(exchange),
                "trade_id",
            )
            merged = union_all(
                [
                    merged,
                    joined.withColumn(
                        PAIR_COUNT_COLUMN, col("broker_rows") * col("count")
                    ),
                ]
            )
        return self._judge(merged).select(*OUTCOMES.names, PAIR_COUNT_COLUMN)

    def condensed_outcomes(self) -> DataFrame:
        """Return a compact ledger for storage, with duplicate breaks collapsed and matched pairs reduced to counts.

        Matched rows use placeholder values but preserve nulls, which is all that the checks need from them.
        """
        placeholders = {"trade_id": "", "symbol": "", "side": "", "traded_at": None}
        placeholders |= dict.fromkeys(
            ["broker_price", "broker_qty", "exchange_price", "exchange_qty"], 0
        )
        masked_columns = {
            name: when(is_break() | isnull(name), col(name)).otherwise(
                placeholders[name]
            )
            for name in placeholders
        }
        return (
            self.merged_outcomes()
            .withColumns(masked_columns)
            .groupBy(*OUTCOMES.names)
            .agg(F.sum(PAIR_COUNT_COLUMN).alias(PAIR_COUNT_COLUMN))
        )

    def without(self, trade_ids: DataFrame) -> Comparison:
        """Return a comparison that excludes ``trade_ids``, which must be distinct."""
        settled, contested = (
            (
                None
                if rows is None
                else broadcast_join_if_small(rows, trade_ids, ["trade_id"], "left_anti")
            )
            for rows in (self.settled, self.contested)
        )
        return Comparison(settled, contested, self.rules)

    def tally(self) -> DataFrame:
        """Return outcomes for counting: each row is a reported trade weighted by its number of ``pairs``.

        The output stays linear in the input even when a key is hot in both feeds, so prefer it to the ledger whenever
        the exchange's values are not needed.
        """
        tally = self._judge(self._counted_once()).select(*_TALLY_COLUMNS)
        if self.contested is None:
            return tally
        pair_counts = count_partners(self.contested, ["trade_id"], self.rules)
        hot_key_tally = salted_lookup_join(
            Feeds.split(self.contested).broker,
            pair_counts,
            ["trade_id", "price", "quantity"],
        )
        return tally.unionByName(hot_key_tally.select(*_TALLY_COLUMNS))

    def break_tally(self) -> DataFrame:
        """Return the tally filtered to breaks, with ``outcome`` renamed to ``break_type``."""
        return (
            self.tally().filter(is_break()).withColumnRenamed("outcome", "break_type")
        )

    def agreeing_pairs(self) -> DataFrame:
        """Return the matched ``pairs`` without generating the mismatched pairs of many-to-many hot keys."""
        joined = self.settled
        if self.contested is not None:
            broker, exchange = (
                rows.withColumn(
                    "terms",
                    concat_ws("/", f"{source}_price", f"{source}_qty", "trade_id"),
                )
                for source, rows in self._contested_sides().items()
            )
            joined = joined.unionByName(
                skew_join(broker, exchange.drop("trade_id"), "terms").drop("terms")
            )
        return self._judge(joined).filter(~is_break())

    def missing(self) -> DataFrame:
        """Return the rows whose trade id is missing from the other feed."""
        return outcomes.missing(self._judge(self.settled))

    def views(self) -> dict[str, DataFrame]:
        """Return the matched, mismatched and missing views by name. They stay lazy to allow predicate pushdown."""
        view_dfs = (
            outcomes.matched(self.agreeing_pairs()),
            outcomes.mismatched(self.outcomes()),
            self.missing(),
        )
        return dict(zip(outcomes.LEDGER_VIEWS, view_dfs, strict=True))

    def _counted_once(self) -> DataFrame:
        return self.settled.withColumn(PAIR_COUNT_COLUMN, lit(1).cast(LONG))

    def _contested_sides(self) -> Feeds:
        return _prefix_columns_by_source(Feeds.split(self.contested))

    def _judge(self, joined: DataFrame) -> DataFrame:
        coalesced_columns = {
            name: expr(f"coalesce(broker_{suffix}, exchange_{suffix})")
            for name, suffix in _PAIR_SUFFIXES.items()
        }
        return joined.withColumns(coalesced_columns | outcomes.verdict(self.rules))


def _split_hot_keys(versions: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Select the latest versions of the hot keys and split them by join strategy.

    Returns the joined pairs for keys with a small side, and the unjoined rows for many-to-many keys (or ``None``).
    """
    version_key = ["trade_id", "source", VERSION]
    latest_versions = (
        versions.groupBy(*version_key)
        .count()
        .groupBy("trade_id", "source")
        .agg(F.max(VERSION).alias(VERSION), max_by("count", VERSION).alias("size"))
    )

    def filter_versions(keys: list[Row]) -> DataFrame:
        return versions.join(
            broadcast(
                create_literal_df(versions.sparkSession, keys, latest_versions.schema)
            ),
            version_key,
            "left_semi",
        )

    # Safe to collect: there are at most MAX_HOT_KEYS hot keys, with one row per side.
    sides_by_id = defaultdict(list)
    for side in sorted(
        latest_versions.collect(), key=lambda side: side.size, reverse=True
    ):
        sides_by_id[side.trade_id].append(side)

    large_sides = []
    small_sides = []
    many_to_many = []
    for larger, *smaller in sides_by_id.values():
        if any(side.size > _MAX_SMALL_SIDE_ROWS for side in smaller):
            many_to_many += [larger, *smaller]
        else:
            large_sides.append(larger)
            small_sides += smaller
    return _pair_with_small_side(
        filter_versions(large_sides), filter_versions(small_sides)
    ), (filter_versions(many_to_many) if many_to_many else None)


def _pair_with_small_side(large_side: DataFrame, small_side: DataFrame) -> DataFrame:
    """Left join hot-key rows from either source to the other source's rows in ``small_side``.

    ``small_side`` is broadcast, as it has at most ``_MAX_SMALL_SIDE_ROWS`` rows per hot key.
    """
    lookup = small_side.select("trade_id", struct(*_PAIR_SUFFIXES).alias("partner"))
    pair_exprs = (
        f"if(source = '{source}', {name}, partner.{name}) AS {source}_{suffix}"
        for source in SOURCES
        for name, suffix in _PAIR_SUFFIXES.items()
    )
    return large_side.join(broadcast(lookup), "trade_id", "left").selectExpr(
        "trade_id", *pair_exprs
    )


def _prefix_columns_by_source(staged: Feeds) -> Feeds:
    return Feeds(
        *(
            rows.selectExpr(
                "trade_id",
                *(
                    f"{name} AS {source}_{suffix}"
                    for name, suffix in _PAIR_SUFFIXES.items()
                ),
            )
            for source, rows in staged.items()
        )
    )
