"""Streaming ingestion of desk actions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieout.jobs.desk import apply_actions
from tieout.sources.warehouse import Warehouse
from tieout.streaming.batches import start_stream


def start_actions_stream(
    actions_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Validate each batch of actions against the published break report and merge it into the resolution log.

    Batches must arrive in ``(acted_at, action_id)`` order; rows within a batch may be in any order.
    """
    warehouse.require_report()

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        breaks_df = warehouse.break_report.read_matching(
            batch_df.select("trade_id").distinct()
        )
        apply_actions(warehouse, breaks_df, batch_df, tag)

    return start_stream(actions_df, warehouse, "actions", process_batch, every)
