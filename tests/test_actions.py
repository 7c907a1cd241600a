"""The desk's actions. The handles and notes are made up for the tests."""

from datetime import timedelta

import pytest

from tests.support import (
    AS_OF,
    NOON,
    make_log_entry,
    sorted_rows,
    make_resolution_log_df,
)
from tieout.jobs import desk
from tieout.operators import actions
from tieout.plans.frames import create_literal_df
from tieout.schemas import ACTIONS

OWN = ("OWN", "ops1", None)
RESOLVE = ("RESOLVE", "ops2", "done")
ESCALATE = ("ESCALATE", "ops3", None)
OWNED = {"status": "IN_PROGRESS", "owner": "ops0"}

# Trade ID -> (existing log entry or None, ordered actions, expected verdicts, final (priority, status, owner, note)).
CASES = {
    "own": (None, [OWN], ["INSERTED"], ("LOW", "IN_PROGRESS", "ops1", None)),
    "resolve": (
        None,
        [RESOLVE, OWN],
        ["INSERTED", "ALREADY_RESOLVED"],
        ("LOW", "RESOLVED", "ops2", "done"),
    ),
    "resolve unnamed": (
        None,
        [("RESOLVE", "", None)],
        ["INSERTED"],
        ("LOW", "RESOLVED", "", None),
    ),
    "escalate": (
        None,
        [ESCALATE] * 2,
        ["INSERTED", "UPDATED"],
        ("HIGH", "OPEN", None, "[ESCALATED] [ESCALATED]"),
    ),
    "disown": (
        OWNED,
        [("OWN", "", None)],
        ["UPDATED"],
        ("LOW", "IN_PROGRESS", "", None),
    ),
    "keep owner": (
        OWNED,
        [ESCALATE, ("RESOLVE", "", "x")],
        ["UPDATED"] * 2,
        ("HIGH", "RESOLVED", "ops0", "x"),
    ),
    "mark": (
        OWNED,
        [ESCALATE],
        ["UPDATED"],
        ("HIGH", "IN_PROGRESS", "ops0", " [ESCALATED]"),
    ),
    "final": (
        {"status": "RESOLVED"},
        [OWN],
        ["ALREADY_RESOLVED"],
        ("LOW", "RESOLVED", None, None),
    ),
    "high": (
        None,
        [ESCALATE, OWN],
        ["ALREADY_HIGH", "INSERTED"],
        ("HIGH", "IN_PROGRESS", "ops1", None),
    ),
    "matched": (OWNED, [RESOLVE], ["NO_BREAK"], ("LOW", "IN_PROGRESS", "ops0", None)),
    "unknown": (
        OWNED,
        [("own", "ops1", None)],
        ["UNKNOWN_ACTION"],
        ("LOW", "IN_PROGRESS", "ops0", None),
    ),
}


def make_breaks_df(spark, *trade_ids):
    rows = [
        (
            trade_id,
            "PRICE_MISMATCH",
            "HIGH" if trade_id == "high" else "LOW",
            "ABC",
            "BUY",
        )
        for trade_id in trade_ids
    ]
    return create_literal_df(
        spark,
        rows,
        "trade_id string, break_type string, priority string, symbol string, side string",
    )


def make_actions_df(spark, *trade_actions):
    return create_literal_df(
        spark,
        [
            (action_id, trade_id, *action, AS_OF)
            for action_id, (trade_id, action) in enumerate(trade_actions)
        ],
        ACTIONS,
    )


def test_each_action_type_produces_expected_verdict_and_log_entry(spark):
    log_df = make_resolution_log_df(
        spark,
        [
            make_log_entry(break_id, trade_id, "LOW", **case[0])
            for break_id, (trade_id, case) in enumerate(CASES.items())
            if case[0]
        ],
    )
    breaks_df = make_breaks_df(spark, *CASES.keys() - {"matched"})
    actions_df = make_actions_df(
        spark,
        *((trade_id, action) for trade_id, case in CASES.items() for action in case[1])
    )

    verdicts = [
        verdict
        for _, verdict in sorted_rows(
            actions.action_audit(log_df, breaks_df, actions_df), "action_id", "verdict"
        )
    ]
    assert verdicts == [verdict for case in CASES.values() for verdict in case[2]]
    updated_log_df = actions.apply_actions(log_df, breaks_df, actions_df)
    columns = ("trade_id", "priority", "status", "resolved_by", "resolution_note")
    assert sorted_rows(updated_log_df, *columns) == sorted(
        (trade_id, *case[3]) for trade_id, case in CASES.items()
    )


def test_assigns_ids_by_action_time_and_updates_earliest_entry(spark):
    log_df = make_resolution_log_df(
        spark,
        [
            make_log_entry(5, "c", detected=None),
            make_log_entry(9, "c"),
            make_log_entry(7, "c", detected=NOON + timedelta(1)),
        ],
    )
    action_rows = [(1, "a", *OWN, AS_OF), (2, "b", *OWN, NOON), (3, "c", *OWN, NOON)]
    validated_df = actions.validate_actions(
        log_df,
        make_breaks_df(spark, *"abc"),
        create_literal_df(spark, action_rows, ACTIONS),
    )
    changed_df = actions.get_changed_entries(validated_df)
    assert sorted_rows(changed_df, "break_id", "trade_id", "detected_at") == [
        (9, "c", NOON),
        (10, "b", NOON),
        (11, "a", AS_OF),
    ]


def test_apply_actions_is_idempotent_on_retry(spark, warehouse):
    desk.bootstrap_log(
        warehouse,
        lambda: make_resolution_log_df(spark, [make_log_entry(1, "a", note="n")]),
    )
    for _ in range(2):
        desk.bootstrap_log(warehouse, lambda: make_resolution_log_df(spark))
        desk.apply_actions(
            warehouse,
            make_breaks_df(spark, "a"),
            make_actions_df(spark, ("a", ESCALATE), ("b", OWN)),
            "friday",
        )
    assert sorted_rows(warehouse.resolution_log.read(), "resolution_note") == [
        ("n [ESCALATED]",)
    ]
    assert sorted_rows(warehouse.action_audit.read(), "verdict", "break_id") == [
        ("NO_BREAK", None),
        ("UPDATED", 1),
    ]
    with pytest.raises(ValueError, match="needs a name"):
        desk.apply_actions(warehouse, make_breaks_df(spark), make_actions_df(spark), "")


def test_new_breaks_are_logged_once_in_trade_id_order(spark, warehouse):
    for trade_ids in ("cbb", "cb", "abc"):
        desk.log_new_breaks(warehouse, make_breaks_df(spark, *trade_ids), AS_OF)
    assert sorted_rows(warehouse.resolution_log.read(), "break_id", "trade_id") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]
