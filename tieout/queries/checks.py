"""Violations of individual data quality checks. An empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import quality, staging
from tieout.queries.inputs import compare_dataset
from tieout.sources.dataset import Dataset


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List source rows with a null in a column that is normally populated by default.

    One row per source row and null column. A trade without an ingestion timestamp is never staged, and a log entry
    without a detection timestamp never becomes overdue.
    """
    dataset = Dataset(spark, folder)
    feeds = {f"raw_{source}_trades": df for source, df in dataset.raw_feeds().items()}
    required_columns = {
        **dict.fromkeys(feeds, ("ingested_at",)),
        "break_resolutions": ("detected_at", "status"),
    }
    return quality.null_violations(
        {**feeds, "break_resolutions": dataset.resolution_log()}, required_columns
    )


def duplicate_trade_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List trade IDs that appear more than once in a staged feed.

    One row per feed and ID. Duplicates cause join fan-out; ``variants`` separates exact duplicates from conflicts.
    """
    return quality.duplicate_trade_ids(
        staging.stage(Dataset(spark, folder).raw_feeds())
    )


def unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """List staged symbols and sides that are not among the accepted values.

    One row per feed, column and value. Staging does not reject these values, so their trades are still reconciled.
    """
    dataset = Dataset(spark, folder)
    return quality.unaccepted_values(
        staging.stage(dataset.raw_feeds()), dataset.listed_symbols()
    )


def match_rate_floor_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List periods with a match rate below the minimum threshold.

    A period is a trade date or ``all``. Dates are also checked because a good overall rate can mask one bad day.
    """
    return quality.match_rate_floor_violations(compare_dataset(spark, folder).tally())


def duplicate_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """List trades that appear more than once in the break report.

    One row per trade. Duplicates inflate the counts and may be investigated twice.
    """
    return quality.check_unique(
        compare_dataset(spark, folder).break_tally(), "trade_id"
    ).withColumnRenamed("row_count", "cnt")
