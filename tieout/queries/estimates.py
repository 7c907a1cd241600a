"""Approximate queries and model predictions."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.clock import timestamp_lit
from tieout.models import break_risk, resolution, themes
from tieout.operators import sketches, staging, tracker
from tieout.plans.lineage import checkpoint_to_storage
from tieout.queries.inputs import DEFAULT_AS_OF, compare_dataset, desk_log
from tieout.sources.dataset import Dataset
from tieout.sources.folders import make_temp_folder
from tieout.sources.warehouse import Warehouse

# Models train on data before this cutoff and score the rest: the last two weeks before DEFAULT_AS_OF.
DEFAULT_CUTOFF = datetime(2024, 3, 18)


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per feed and day, then use them to estimate distinct trades per day, week and month.

    Distinct counts are not additive across days, but sketches are mergeable, so monthly counts need no rescan.
    """
    table = Warehouse.scratch(spark).daily_sketches
    table.replace(sketches.daily_sketches(Dataset(spark, folder).raw_feeds()))
    return sketches.distinct_trades_by_period(table.read())


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate resolution time quantiles for each priority.

    The median, 90th and 99th percentiles show whether an SLA can realistically be met.
    """
    return sketches.resolution_quantiles(desk_log(spark, folder))


def approx_trade_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade value quantiles per feed and symbol.

    The two feeds' quantiles should be close. A difference reveals a unit mismatch without joining any trades.
    """
    return sketches.trade_value_quantiles(
        staging.stage(Dataset(spark, folder).raw_feeds())
    )


def approx_missing_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check each feed's trade IDs against a Bloom filter built from the other feed.

    One row per feed and ID. A flagged ID is definitely missing from the other feed, but a few missing IDs go
    undetected. Only the filters need to be exchanged between feeds.
    """
    return sketches.screen_missing_trades(Dataset(spark, folder).raw_feeds())


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-frequency trade IDs and symbols in each raw feed.

    One row per value that appears in more than 0.5% of a feed's rows. An ID that frequent is a placeholder and
    causes join fan-out during reconciliation.
    """
    frequent_keys = (
        Dataset(spark, folder)
        .raw_feeds()
        .map(lambda df: sketches.find_frequent_keys(df, ["trade_id", "symbol"]))
    )
    return frequent_keys.stacked().select("source", *frequent_keys.broker.columns)


def sampled_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of trades without a break from a 10% sample.

    Returns a single row with the estimate and its standard error, as an early indicator without a full reconciliation.
    """
    return sketches.estimate_clean_share(Dataset(spark, folder).raw_feeds())


def predict_break_risk(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a break risk model on earlier broker trades, save it, and score recent trades with the reloaded model.

    One row per ID first traded at or after ``cutoff``. ``risk`` is available before the exchange reports, and
    ``is_break`` is the label for evaluating it.
    """
    examples_df = checkpoint_to_storage(
        break_risk.build_broker_examples(compare_dataset(spark, folder).tally())
    )
    train_df, test_df = _split_at_cutoff(examples_df, "traded_at", cutoff)
    model_path = f"{make_temp_folder(spark, 'models')}/break_risk"
    break_risk.train(train_df).save(model_path)
    return break_risk.score(PipelineModel.load(model_path), test_df).select(
        "trade_id", "is_break", "risk"
    )


def predict_sla_breach(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on earlier log entries and score recent entries for SLA breach risk.

    One row per entry detected at or after ``cutoff``. The model uses only features available at detection time, so
    its scores can be used to prioritize work.
    """
    train_df, test_df = _split_at_cutoff(
        tracker.with_sla_verdict(desk_log(spark, folder), as_of), "detected_at", cutoff
    )
    predictions_df = resolution.score_breach_risk(
        resolution.train_breach_risk(train_df), test_df
    )
    return predictions_df.select("break_id", "sla_status", "breach_risk")


def predict_resolution_hours(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on earlier resolutions and return predicted and actual resolution hours for recent ones.

    One row per resolved entry detected at or after ``cutoff``, to assess the reliability of estimates given to
    counterparties.
    """
    train_df, test_df = _split_at_cutoff(
        tracker.timed_resolutions(desk_log(spark, folder)), "detected_at", cutoff
    )
    predictions_df = resolution.score_hours(resolution.train_hours(train_df), test_df)
    return predictions_df.select("break_id", "actual_hours", "predicted_hours")


def resolution_note_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Group resolution notes into recurring root causes and count them by break type.

    One row per theme and break type, with an example. The most common causes are the ones worth fixing upstream.
    """
    return themes.summarise_note_themes(desk_log(spark, folder))


def _split_at_cutoff(
    rows: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before ``cutoff`` and those at or after it. Rows with a null timestamp are dropped."""
    is_before_cutoff = col(time_col) < timestamp_lit(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)
