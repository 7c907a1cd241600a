"""Registry of streaming jobs by name, each wired to its input tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from tieout.jobs.desk import bootstrap_log
from tieout.jobs.publishing import refresh_breaks, refresh_summary
from tieout.rules import Rules
from tieout.sources.dataset import Dataset
from tieout.sources.warehouse import Warehouse
from tieout.streaming import comparison, deadlines, desk, intake


def _start_landing_job(
    inputs: Dataset, warehouse: Warehouse, _: Rules, every: str | None
) -> StreamingQuery:
    return intake.start_landing_stream(
        inputs.as_streams().inbound_lines(), warehouse, every=every
    )


def _start_staging_job(
    inputs: Dataset, warehouse: Warehouse, rules: Rules, every: str | None
) -> StreamingQuery:
    callbacks = [
        refresh_breaks,
        comparison.refresh_half_hour_rates,
        lambda change: refresh_summary(change, datetime.now()),
    ]
    return comparison.start_staging_stream(
        inputs.as_streams().raw_feeds(), warehouse, callbacks, rules, every
    )


def _start_control_totals_job(
    inputs: Dataset, warehouse: Warehouse, _: Rules, every: str | None
) -> StreamingQuery:
    return intake.start_control_totals_stream(
        inputs.as_streams().raw_feeds(), warehouse, every
    )


def _start_feed_gaps_job(
    inputs: Dataset, warehouse: Warehouse, rules: Rules, every: str | None
) -> StreamingQuery:
    return intake.monitor_feed_gaps(
        inputs.as_streams().raw_feeds(), warehouse, rules=rules, every=every
    )


def _start_counterparts_job(
    inputs: Dataset, warehouse: Warehouse, _: Rules, every: str | None
) -> StreamingQuery:
    return deadlines.monitor_counterparts(
        inputs.as_streams().raw_feeds(), warehouse, every=every
    )


def _start_sla_job(
    inputs: Dataset, warehouse: Warehouse, rules: Rules, every: str | None
) -> StreamingQuery:
    return deadlines.monitor_sla(
        inputs.as_streams().resolution_log(), warehouse, rules=rules, every=every
    )


def _start_actions_job(
    inputs: Dataset, warehouse: Warehouse, _: Rules, every: str | None
) -> StreamingQuery:
    bootstrap_log(warehouse, inputs.resolution_log)
    return desk.start_actions_stream(inputs.as_streams().actions(), warehouse, every)


STREAMS: dict[
    str, Callable[[Dataset, Warehouse, Rules, str | None], StreamingQuery]
] = {
    "land-lines": _start_landing_job,
    "follow-feeds": _start_staging_job,
    "control-totals": _start_control_totals_job,
    "feed-gaps": _start_feed_gaps_job,
    "counterparts": _start_counterparts_job,
    "sla": _start_sla_job,
    "actions": _start_actions_job,
}
