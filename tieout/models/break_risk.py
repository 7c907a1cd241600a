"""Predict which broker trades will break, using only features available to the broker at booking time."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, hour, log2, minute, struct

from tieout.labels import MISSING_FROM_BROKER
from tieout.models.linear import fit_probability, predicted_probability
from tieout.operators.outcomes import is_break
from tieout.rules import BOARD_LOT

_FEATURE_COLUMNS = ["symbol", "half_hour", "size_band", "is_odd_lot", "rows_conflict"]


def build_broker_examples(outcomes_df: DataFrame) -> DataFrame:
    """Build one example per broker trade id, with its earliest row's features and timestamp and an ``is_break`` label."""
    trade_terms = struct("price", "quantity")
    trades_df = (
        outcomes_df.filter(col("outcome") != MISSING_FROM_BROKER)
        .groupBy("trade_id")
        .agg(
            bool_or(is_break()).alias("is_break"),
            F.min(struct("traded_at", "symbol", "quantity")).alias("first"),
            (F.min(trade_terms) != F.max(trade_terms)).alias("rows_conflict"),
        )
        .select("trade_id", "is_break", "first.*", "rows_conflict")
    )
    features = {
        "half_hour": hour("traded_at") * 2 + floor(minute("traded_at") / 30),
        "size_band": floor(log2("quantity")),
        "is_odd_lot": col("quantity") % BOARD_LOT != 0,
    }
    return trades_df.withColumns(features).drop("quantity")


def train(examples_df: DataFrame) -> PipelineModel:
    """Train a break probability model on the output of ``build_broker_examples``."""
    return fit_probability(examples_df, _FEATURE_COLUMNS, col("is_break"))


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Add a ``risk`` column with each example's predicted break probability."""
    return model.transform(examples_df).select(
        *examples_df.columns, predicted_probability().alias("risk")
    )
