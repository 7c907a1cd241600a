"""Assign the most likely explanation to each missing trade, so the desk only has to investigate unexplained ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct

from tieout import labels
from tieout.feeds import Feeds
from tieout.operators.counterparts import match_one_to_one
from tieout.operators.diagnostics import (
    NEVER_SENT,
    find_double_bookings,
    missing_trade_causes,
)
from tieout.operators.fills import match_fill_subsets, match_split_fills
from tieout.operators.orphans import PAIR_KEY, find_mistyped_id_pairs
from tieout.plans.frames import union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.parallel import run_in_parallel

# In order of precedence, from the strongest evidence to none.
EXPLANATIONS = (
    "REFUSED_BY_STAGING",
    "MISTYPED_ID",
    "SPLIT_FILL",
    "REBOOKED",
    "DOUBLE_BOOKING",
    "FILLED_OVER_TIME",
    "UNEXPLAINED",
)


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    def build_directed_pair(id_col: str, related_id_col: str) -> Column:
        return struct(
            col(id_col).alias("trade_id"), col(related_id_col).alias("related_trade_id")
        )

    return pairs.select(
        inline(
            array(
                build_directed_pair(*PAIR_KEY), build_directed_pair(*reversed(PAIR_KEY))
            )
        )
    )


def explain_missing(tally: DataFrame, raw: Feeds) -> DataFrame:
    """Label each missing id in a materialised tally with the first applicable entry of ``EXPLANATIONS``.

    ``related_trade_id`` is the lowest trade id that supports the explanation, if any.
    """
    unmatched = tally.filter(col("outcome").isin(*labels.MISSING_TYPES))
    missing = checkpoint_to_storage(
        unmatched.withColumnRenamed("outcome", "break_type")
    )
    findings = run_in_parallel(
        tally.sparkSession,
        lambda: missing_trade_causes(missing, raw)
        .filter(col("cause") != NEVER_SENT)
        .select("trade_id"),
        lambda: _symmetrise_pairs(find_mistyped_id_pairs(missing)),
        lambda: _symmetrise_pairs(match_split_fills(missing)),
        lambda: _symmetrise_pairs(match_one_to_one(missing)),
        lambda: find_double_bookings(tally).selectExpr(
            "trade_id", "original_trade_id AS related_trade_id"
        ),
        lambda: _symmetrise_pairs(match_fill_subsets(missing).dropna()),
        lambda: missing.select("trade_id", "break_type"),
    )
    explanation = get(lit(list(EXPLANATIONS)), col("best.rank"))
    return (
        union_all(df.withColumn("rank", lit(rank)) for rank, df in enumerate(findings))
        .groupBy("trade_id")
        .agg(
            F.max("break_type").alias("break_type"),
            F.min(struct("rank", "related_trade_id")).alias("best"),
        )
        .select(
            "trade_id",
            "break_type",
            explanation.alias("explanation"),
            "best.related_trade_id",
        )
    )
