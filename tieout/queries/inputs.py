"""Common inputs shared by most queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import reports, staging
from tieout.operators.matching import Comparison
from tieout.plans.lineage import checkpoint_to_storage
from tieout.sources.dataset import Dataset

# Default as-of time for queries: the close of the last trading day of Q1 2024.
DEFAULT_AS_OF = datetime(2024, 3, 29, 16, 30)


def compare_dataset(spark: SparkSession, folder: str) -> Comparison:
    """Compare a dataset's two feeds over their full history."""
    return Comparison.of_raw(Dataset(spark, folder).raw_feeds())


def compare_trades(
    spark: SparkSession, folder: str, trade_ids: DataFrame
) -> Comparison:
    """Compare only the trades in ``trade_ids``, for results that do not depend on other trades."""
    return Comparison.of_raw(
        staging.filter_by_trade_ids(Dataset(spark, folder).raw_feeds(), trade_ids)
    )


def compute_current_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a dataset's break report and checkpoint it for reuse within a query."""
    return checkpoint_to_storage(
        reports.break_report(compare_dataset(spark, folder).outcomes())
    )


def compute_current_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a dataset's missing trades and checkpoint them for reuse within a query."""
    return checkpoint_to_storage(compare_dataset(spark, folder).missing())


def desk_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's resolution log."""
    return Dataset(spark, folder).resolution_log()
