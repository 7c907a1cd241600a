"""A desk's day through the command line. The handles and notes are made up for the tests."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    AS_OF,
    make_delivery,
    make_log_entry,
    make_csv_line,
    sorted_rows,
    trade,
    write_dataset,
    write_table,
)
from tieout.cli import main
from tieout.cli.commands import ACTION_REFUSED, CHECKS_FAILED
from tieout.queries.catalog import get_all_queries
from tieout.streaming.jobs import STREAMS

pytestmark = pytest.mark.usefixtures("spark")

AS_OF_ARGS = ("--as-of", AS_OF.isoformat())
TABLES = {
    "raw_broker_trades": [trade("a"), trade("b")],
    "raw_exchange_trades": [trade("a")],
    "inbound_lines": make_delivery([make_csv_line("c")], [make_csv_line("c", "10.05")]),
    "break_resolutions": [make_log_entry(7, "a")],
    "break_actions": [(1, "b", "OWN", "ops1", None, AS_OF)],
    "listed_symbols": [("ABC",)],
    "scheduled_runs": [(AS_OF,)],
}


def read_stdout(capsys) -> str:
    """Return stdout captured since the last read, with spaces removed to ignore table padding."""
    return capsys.readouterr().out.replace(" ", "")


@pytest.fixture
def inputs(tmp_path):
    return "--input", write_dataset(tmp_path / "in", **TABLES)


@pytest.fixture
def stored(warehouse):
    return "--warehouse", warehouse.folder


def test_daily_workflow_end_to_end(inputs, stored, warehouse, tmp_path, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"floor_rate": 30, "medium_price_gap": 0.01}')
    assert main(["stage-history", *inputs, *stored]) == 0
    assert (
        main(["end-of-day", *inputs, *stored, *AS_OF_ARGS, "--rules", str(rules_path)])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["match_rate"] == "33.33"

    main(["export", str(tmp_path), *stored, *AS_OF_ARGS, "--priority", "MEDIUM"])
    exported_csv = "".join(
        path.read_text() for path in Path(capsys.readouterr().out.strip()).glob("*.csv")
    )
    assert "PRICE_MISMATCH,MEDIUM,10.00,10.05" in exported_csv
    assert "MISSING" not in exported_csv

    main(["apply-actions", *inputs, *stored, *AS_OF_ARGS])
    main(["log-new-breaks", *inputs, *stored, *AS_OF_ARGS])
    main(["compact", *stored])
    assert (
        f"{warehouse.resolution_log.path}/00000001-full-"
        in capsys.readouterr().out.splitlines()
    )

    sql = "SELECT break_id, l.status, m.symbol FROM resolution_log l LEFT JOIN missing_trades m USING (trade_id)"
    main(["sql", sql, *stored, "--output", str(tmp_path / "answer")])
    expected = [(7, "OPEN", None), (8, "IN_PROGRESS", "ABC"), (9, "OPEN", None)]
    assert sorted_rows(pq.read_table(tmp_path / "answer")) == expected


def test_failed_checks_set_exit_code(inputs, stored):
    assert main(["end-of-day", *inputs, *stored, *AS_OF_ARGS, "--until", "land"]) == 0
    assert main(["end-of-day", *inputs, *stored, *AS_OF_ARGS]) == CHECKS_FAILED


def test_merge_load_after_full_build(inputs, stored, capsys):
    main(["full-build", *inputs, *stored, *AS_OF_ARGS])
    main(["merge-load", *inputs, *stored, *AS_OF_ARGS])
    assert "|c|NEW|0|1|" in read_stdout(capsys)
    main(["sql", "SELECT trade_id, price_diff FROM mismatched_trades", *stored])
    assert "|c|0.05|" in read_stdout(capsys)


def test_pipeline_steps_run_individually(inputs, stored, warehouse, capsys, caplog):
    main(["land", *inputs, *stored, *AS_OF_ARGS])
    main(["freshness", *stored, "--as-of", "2024-03-30T05:30"])
    assert read_stdout(capsys).count("|13.0|warn|") == 2
    main(["stage", *stored])
    main(["publish", *inputs, *stored, *AS_OF_ARGS])
    assert main(["check", *inputs, *stored]) == CHECKS_FAILED
    assert "|match_summary|match_rate|floor|1|false|" in read_stdout(capsys)
    assert (
        "the floor check on match_summary.match_rate has 1 failures" in caplog.messages
    )
    main(["backfill-summaries", *inputs, *stored])
    assert sorted_rows(warehouse.summary_history.read(), "run_at", "total_trades") == [
        (AS_OF, 2)
    ]


def test_close_inspect_and_roll_back_day_with_failed_checks(
    inputs, stored, tmp_path, capsys
):
    main(["land-typed", *inputs, *stored, *AS_OF_ARGS])
    main(["stage", *stored])
    main(["publish", *inputs, *stored, *AS_OF_ARGS])
    main(["close-day", *inputs, *stored, *AS_OF_ARGS])
    assert "|1|1|1|2|2|b|8|HIGH|" in read_stdout(capsys)
    main(["failed-rows", *inputs, *stored, "--kind", "floor"])
    assert "|match_summary|match_rate|floor|NULL|NULL|NULL|NULL|33.33|" in read_stdout(
        capsys
    )
    assert main(["release", *inputs, *stored, *AS_OF_ARGS]) == CHECKS_FAILED
    main(["back-out", "exchange", AS_OF.isoformat(), *stored, *AS_OF_ARGS])
    assert "|c|REMOVED|" in read_stdout(capsys)
    main(
        [
            "export",
            str(tmp_path),
            *stored,
            *AS_OF_ARGS,
            "--priority",
            "HIGH",
            "--name",
            "high",
        ]
    )
    main(["manifest", str(tmp_path), "high", *AS_OF_ARGS])
    assert "|high|break_report_20240329_high|2|2|20.00|0.00|" in read_stdout(capsys)


def test_resolve_break_from_work_queue(inputs, stored, capsys):
    main(["full-build", *inputs, *stored, *AS_OF_ARGS])
    main(["show", "queue", *stored, *AS_OF_ARGS, "--priority", "HIGH"])
    output = read_stdout(capsys)
    assert "|UNASSIGNED|" in output and "Page1of1;1of1rows" in output

    resolve_args = [
        "act",
        "resolve",
        "b",
        *inputs,
        *stored,
        *AS_OF_ARGS,
        "--actor",
        "ops2",
        "--note",
        "resent",
    ]
    assert [
        main([*resolve_args, "--request-id", request_id])
        for request_id in ("1", "1", "2")
    ] == [0, 0, ACTION_REFUSED]
    assert read_stdout(capsys).split() == ["INSERTED", "INSERTED", "ALREADY_RESOLVED"]
    main(["show", "details", *stored, *AS_OF_ARGS, "--trade-id", "b"])
    assert "|RESOLVED|8|ops2|resent|4.0|false|" in read_stdout(capsys)


@pytest.mark.parametrize(
    "command", [("apply-actions", *AS_OF_ARGS), ("stream", "actions"), ("check",)]
)
def test_actions_and_checks_require_published_report(inputs, stored, command):
    with pytest.raises(SystemExit, match="no break report"):
        main([*command, *inputs, *stored])


def test_each_stream_processes_its_input_folder(stored, warehouse, tmp_path):
    for name, rows in TABLES.items():
        write_table(tmp_path / "in" / f"{name}.parquet" / "1.parquet", name, rows)
    for job in STREAMS:
        assert main(["stream", job, "--input", str(tmp_path / "in"), *stored]) == 0
    output_tables = "landed_broker half_hour_rates control_totals feed_gaps counterpart_waits sla_notices resolution_log"
    assert [
        name
        for name in output_tables.split()
        if warehouse.tables()[name].read().isEmpty()
    ] == []
    assert sorted_rows(warehouse.resolution_log.read(), "break_id", "trade_id") == [
        (7, "a"),
        (8, "b"),
    ]

    assert warehouse.counterpart_notices.read().isEmpty()
    main(["release-notices", *stored, *AS_OF_ARGS])
    assert sorted_rows(warehouse.counterpart_notices.read(), "trade_id") == [("b",)]


def test_queries_are_listed_and_accept_as_of_time(inputs, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    main(["query", "source_freshness", *inputs, "--as-of", "2024-03-28T17:30"])
    assert "|1.0|pass|" in read_stdout(capsys)
