"""Maintain the stored resolution log. ``breaks`` arguments accept a break report or a break tally."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.operators import actions as log_changes
from tieout.plans.frames import create_literal_df
from tieout.plans.parallel import run_in_parallel
from tieout.schemas import ACTIONS
from tieout.sources.dataset import Dataset
from tieout.sources.marks import get_high_water_mark
from tieout.sources.warehouse import Warehouse
from tieout.sources.writers import sole_writer


class Action(NamedTuple):
    """An action taken on a break by a member of the desk."""

    trade_id: str
    action_type: str
    acted_at: datetime
    actor: str | None = None
    note: str | None = None


def current_log(warehouse: Warehouse, inputs: Dataset) -> DataFrame:
    """Return the stored resolution log, falling back to the input log if none exists yet."""
    table = warehouse.resolution_log
    return table.read() if table.exists() else inputs.resolution_log()


def bootstrap_log(warehouse: Warehouse, read_log: Callable[[], DataFrame]) -> None:
    """Seed the stored log from an external one. ``read_log`` is not called if the stored log already exists."""
    table = warehouse.resolution_log
    if not table.exists():
        with sole_writer(table):
            if not table.exists():
                table.replace(read_log())


def apply_actions(
    warehouse: Warehouse, breaks: DataFrame, actions: DataFrame, batch_id: str
) -> None:
    """Merge desk actions into the log once per ``batch_id``, recording each action and its verdict in the audit table.

    Only the affected log rows are written. If there is a concurrent writer, the call fails without changing anything.
    """
    if not batch_id:
        raise ValueError(
            "a batch of actions needs a name, or a retry would apply it twice"
        )
    table = warehouse.resolution_log
    if table.has(batch_id):
        return
    with sole_writer(table, batch_id):
        trade_ids = actions.select("trade_id").distinct()
        entries, last_id = run_in_parallel(
            warehouse.spark,
            lambda: table.read_matching(trade_ids),
            lambda: _last_break_id(warehouse),
        )
        validated_df = log_changes.validate_actions(entries, breaks, actions, last_id)
        # Write the audit records first: while the log is unchanged, a retry produces the same verdicts.
        warehouse.action_audit.append(validated_df, batch_id)
        table.upsert(log_changes.get_changed_entries(validated_df), batch_id)


def submit_action(warehouse: Warehouse, action: Action, request_id: str) -> str:
    """Apply one action to a published break and return its verdict. ``request_id`` is the idempotency key."""
    batch_id = f"request-{request_id}"
    row = (
        1,
        action.trade_id,
        action.action_type,
        action.actor,
        action.note,
        action.acted_at,
    )
    breaks = warehouse.published_breaks().filter(col("trade_id") == action.trade_id)
    apply_actions(
        warehouse, breaks, create_literal_df(warehouse.spark, [row], ACTIONS), batch_id
    )
    return warehouse.action_audit.written_by(batch_id).first().verdict


def log_new_breaks(warehouse: Warehouse, breaks: DataFrame, as_of: datetime) -> None:
    """Create a log entry for every unlogged break to start its SLA tracking."""
    table = warehouse.resolution_log
    with sole_writer(table):
        entries = log_changes.build_new_entries(
            table.read(), breaks, as_of, _last_break_id(warehouse)
        )
        if not entries.isEmpty():
            table.upsert(entries)


def _last_break_id(warehouse: Warehouse) -> int:
    return get_high_water_mark(warehouse.resolution_log, "break_id") or 0
