"""Update the resolution log by applying desk actions and creating entries for new breaks.

Actions take effect in ``(acted_at, action_id)`` order but do not need to be replayed sequentially. RESOLVED is a
terminal state, so actions after a trade's first RESOLVE are rejected. Of the earlier actions, only the first, the last
OWN and the escalation count affect the result. These are plain aggregates, so a trade may have any number of actions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    least,
    lit,
    ltrim,
    repeat,
    struct,
    when,
)

from tieout import labels
from tieout.functions.clock import timestamp_lit
from tieout.operators.queue import get_primary_entries
from tieout.operators.reports import get_primary_breaks
from tieout.operators.staging import upsert_by_key
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.ordering import with_row_number
from tieout.plans.parallel import run_in_parallel
from tieout.plans.skew import find_hot_values, salted_lookup_join
from tieout.schemas import RESOLUTION_LOG

INSERTED, UPDATED = "INSERTED", "UPDATED"
ACCEPTED_VERDICTS = (INSERTED, UPDATED)


def _is_action_type(action_type: str) -> Column:
    return col("action_type") == action_type


def _action_order_key() -> Column:
    return struct("acted_at", "action_id")


def _open_entry_columns(detected_at: Column) -> list[Column]:
    """Return the columns of a new OPEN log row for a primary break that already has a ``break_id``."""
    values = {
        name: col(name) for name in ("break_id", "trade_id", "break_type", "priority")
    }
    values |= {"detected_at": detected_at, "status": lit(labels.OPEN)}
    return [
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in RESOLUTION_LOG
    ]


def assign_break_ids(
    new_rows_df: DataFrame,
    order_by: list[str],
    log_df: DataFrame,
    last_id: int | None = None,
) -> DataFrame:
    """Assign consecutive break ids starting at ``last_id + 1``. ``last_id`` defaults to the log's maximum id."""
    if last_id is None:
        last_id = log_df.agg(coalesce(F.max("break_id"), lit(0))).first()[0]
    return with_row_number(new_rows_df, order_by, "break_id", start=last_id + 1)


def build_new_entries(
    log_df: DataFrame, breaks_df: DataFrame, as_of: datetime, last_id: int | None = None
) -> DataFrame:
    """Build an OPEN log row for each broken trade not yet in the log, assigning break ids in trade id order."""
    unlogged_df = get_primary_breaks(breaks_df).join(
        log_df.select("trade_id").distinct(), "trade_id", "left_anti"
    )
    return assign_break_ids(
        checkpoint_to_storage(unlogged_df), ["trade_id"], log_df, last_id
    ).select(*_open_entry_columns(timestamp_lit(as_of)))


def _build_cases(
    log_df: DataFrame, breaks_df: DataFrame, actions_df: DataFrame, last_id: int | None
) -> DataFrame:
    """Return the initial log ``entry`` and the opening and closing action keys for each broken trade with actions."""
    first_actions_df = actions_df.groupBy("trade_id").agg(
        *(
            F.min(when(_is_action_type(action_type), _action_order_key())).alias(
                f"first_{action_type.lower()}"
            )
            for action_type in labels.ACTION_TYPES
        )
    )
    entries_df = get_primary_entries(log_df).select(
        "trade_id", struct(*RESOLUTION_LOG.names).alias("entry")
    )
    can_escalate = col("priority") != labels.HIGH
    first_valid_action = least(
        "first_own", "first_resolve", when(can_escalate, col("first_escalate"))
    )
    cases_df = checkpoint_to_storage(
        first_actions_df.join(get_primary_breaks(breaks_df), "trade_id")
        .join(entries_df, "trade_id", "left")
        .select(
            *("trade_id", "break_type", "priority", "entry"),
            can_escalate.alias("can_escalate"),
            when(col("entry").isNull(), first_valid_action).alias("opening_turn"),
            col("first_resolve").alias("closing_turn"),
        )
    )
    is_new = col("opening_turn").isNotNull()
    new_cases_df = assign_break_ids(
        cases_df.filter(is_new), ["opening_turn"], log_df, last_id
    )
    new_cases_df = new_cases_df.withColumn(
        "entry", struct(*_open_entry_columns(col("opening_turn.acted_at")))
    ).drop("break_id")
    return (
        cases_df.filter(~is_new)
        .unionByName(new_cases_df)
        .drop("break_type", "priority")
    )


def validate_actions(
    log_df: DataFrame,
    breaks_df: DataFrame,
    actions_df: DataFrame,
    last_id: int | None = None,
) -> DataFrame:
    """Add a ``verdict`` to each action, as if the actions were applied in order.

    Accepted actions also get the ``break_id`` of their target log row and, as ``entry``, that row's state before any
    actions. New rows get ids starting at ``last_id + 1``, where ``last_id`` defaults to the log's maximum id.
    """
    verdict = (
        when(~col("action_type").isin(*labels.ACTION_TYPES), "UNKNOWN_ACTION")
        .when(col("can_escalate").isNull(), "NO_BREAK")
        .when(
            (col("entry.status") == labels.RESOLVED)
            | (_action_order_key() > col("closing_turn")),
            "ALREADY_RESOLVED",
        )
        .when(_is_action_type(labels.ESCALATE) & ~col("can_escalate"), "ALREADY_HIGH")
        .when(_action_order_key() == col("opening_turn"), INSERTED)
        .otherwise(UPDATED)
    )
    cases_df, hot_keys = run_in_parallel(
        log_df.sparkSession,
        lambda: _build_cases(log_df, breaks_df, actions_df, last_id),
        lambda: find_hot_values(actions_df, "trade_id"),
    )
    return (
        salted_lookup_join(actions_df, cases_df, ["trade_id"], "left", hot_keys)
        .select(*actions_df.columns, verdict.alias("verdict"), "entry")
        .withColumn(
            "entry", when(col("verdict").isin(*ACCEPTED_VERDICTS), col("entry"))
        )
        .withColumn("break_id", col("entry.break_id"))
    )


def action_audit(
    log_df: DataFrame, breaks_df: DataFrame, actions_df: DataFrame
) -> DataFrame:
    """Report whether each action inserted a log row, updated one or was rejected, with the rejection reason."""
    return validate_actions(log_df, breaks_df, actions_df).select(
        "action_id", "trade_id", "action_type", "verdict", "break_id"
    )


def get_changed_entries(validated_df: DataFrame) -> DataFrame:
    """Return the final state of each inserted or updated log row, given the output of ``validate_actions``."""
    changes_df = (
        validated_df.filter(col("entry").isNotNull())
        .groupBy("entry")
        .agg(
            F.max(when(col("verdict") == INSERTED, col("action_type"))).alias(
                "opened_by"
            ),
            F.max(
                when(
                    _is_action_type(labels.OWN),
                    struct("acted_at", "action_id", "actor"),
                )
            ).alias("own"),
            F.max(
                when(
                    _is_action_type(labels.RESOLVE), struct("acted_at", "actor", "note")
                )
            ).alias("resolve"),
            count_if(_is_action_type(labels.ESCALATE)).cast("int").alias("escalations"),
        )
        .select("entry.*", "opened_by", "own", "resolve", "escalations")
    )
    return _resolve(_escalate(_apply_ownership(changes_df))).select(
        *RESOLUTION_LOG.names
    )


def apply_actions(
    log_df: DataFrame, breaks_df: DataFrame, actions_df: DataFrame
) -> DataFrame:
    """Upsert the changes from ``actions_df`` and return the full updated log."""
    return upsert_by_key(
        log_df,
        checkpoint_to_storage(
            get_changed_entries(validate_actions(log_df, breaks_df, actions_df))
        ),
        ["break_id"],
    )


def _update_where(
    entries_df: DataFrame, condition: Column, **updates: Column | str
) -> DataFrame:
    return entries_df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _apply_ownership(changes_df: DataFrame) -> DataFrame:
    """Apply the latest OWN: set the status to IN_PROGRESS and the owner to its actor, even if null or empty."""
    return _update_where(
        changes_df,
        col("own").isNotNull(),
        status=labels.IN_PROGRESS,
        resolved_by=col("own.actor"),
    )


def _escalate(changes_df: DataFrame) -> DataFrame:
    """Apply each ESCALATE: set HIGH priority and append a marker to the note, after a space unless it created the row."""
    markers = repeat(lit(f" {labels.ESCALATION_MARK}"), col("escalations"))
    appended_note = concat_ws("", "resolution_note", markers)
    note = when(col("opened_by") == labels.ESCALATE, ltrim(markers)).otherwise(
        appended_note
    )
    return _update_where(
        changes_df, col("escalations") > 0, priority=labels.HIGH, resolution_note=note
    )


def _resolve(changes_df: DataFrame) -> DataFrame:
    """Apply RESOLVE, overwriting the note. An existing row keeps its owner if the action has no actor."""
    actor = col("resolve.actor")
    owner = when((col("opened_by") == labels.RESOLVE) | (actor != ""), actor).otherwise(
        col("resolved_by")
    )
    return _update_where(
        changes_df,
        col("resolve").isNotNull(),
        status=labels.RESOLVED,
        resolved_at=col("resolve.acted_at"),
        resolved_by=owner,
        resolution_note=col("resolve.note"),
    )
