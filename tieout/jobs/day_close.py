"""Close a business day: apply desk actions, run the end-of-day job and publish the next shift's work queue."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieout.functions.ratios import integer_divide
from tieout.jobs import desk
from tieout.jobs.end_of_day import run_end_of_day
from tieout.operators import browse, queue
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.ordering import with_row_number
from tieout.plans.skew import salted_lookup_join, row_salt_hash
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.dataset import Dataset
from tieout.sources.tables import make_run_tag
from tieout.sources.warehouse import OutOfOrderError, Warehouse


def close_day(
    inputs: Dataset, warehouse: Warehouse, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the day's actions, run the end-of-day job, then publish and return the full paginated work queue.

    Actions are validated against the report the desk saw, which predates the day's load. The queue is published even
    if checks fail, because the next shift still needs it. The call is idempotent: a rerun resumes an interrupted close
    without reapplying actions or loads, and is a no-op after a completed one.
    """
    tag = make_run_tag(as_of)
    if warehouse.sla_report.has(tag) and not warehouse.resolution_log.has(tag):
        raise OutOfOrderError(
            f"the run of {as_of} has already reported on the log without the day's actions"
        )
    previous_report = warehouse.break_report.read(before=tag)
    desk.bootstrap_log(warehouse, inputs.resolution_log)
    desk.apply_actions(warehouse, previous_report, inputs.actions(), tag)
    run_end_of_day(inputs, warehouse, as_of, rules)
    if not warehouse.paged_queue.has(tag):
        warehouse.paged_queue.replace(
            _build_paginated_queue(warehouse, previous_report, as_of, rules), tag
        )
    return warehouse.paged_queue.written_by(tag)


def read_published_page(warehouse: Warehouse, page_no: int) -> DataFrame:
    """Read one page of the latest published queue. Each row includes the counts for the whole queue."""
    return (
        warehouse.paged_queue.read().filter(col("page_no") == page_no).orderBy("row_no")
    )


def _build_paginated_queue(
    warehouse: Warehouse, previous_report: DataFrame, as_of: datetime, rules: Rules
) -> DataFrame:
    """Build the queue of pending breaks, sorted by page so that reading one page skips nearly all files."""
    report = warehouse.published_breaks()
    log = warehouse.sla_report.read()
    pending_facets = {"status": queue.PENDING_STATUSES}
    counts = browse.selection_counts(
        queue.queue_tally(report, log, as_of, rules), {"": pending_facets}
    ).drop("selection")

    entries = queue.work_queue(report, log, as_of, rules).drop("resolution_note")
    pending_df = checkpoint_to_storage(browse.filter_facets(entries, pending_facets))
    previous_ids = previous_report.select(
        "trade_id", lit(False).alias("is_new")
    ).distinct()
    pending_df = checkpoint_to_storage(
        salted_lookup_join(pending_df, previous_ids, ["trade_id"], "left").fillna(
            {"is_new": True}
        )
    )
    pending_df = salted_lookup_join(
        pending_df, log.select("break_id", "sla_status"), ["break_id"], "left"
    )

    sort_columns = [*(key.order() for key in queue.urgency_sort_keys()), "scatter"]
    numbered_df = with_row_number(
        pending_df.withColumn("scatter", row_salt_hash(pending_df)),
        sort_columns,
        "row_no",
    )
    page_no = integer_divide(
        col("row_no") + (browse.PAGE_SIZE - 1), lit(browse.PAGE_SIZE)
    )
    totals = {name: lit(count) for name, count in counts.first().asDict().items()}
    return numbered_df.withColumns({"page_no": page_no, **totals})
