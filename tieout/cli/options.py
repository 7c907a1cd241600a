"""The arguments of each subcommand."""

import json
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tieout import labels
from tieout.board import VIEWS
from tieout.cli import commands
from tieout.jobs.end_of_day import STEPS
from tieout.operators.browse import PAGE_SIZE
from tieout.queries.catalog import get_all_queries
from tieout.rules import DEFAULT_RULES, Rules
from tieout.streaming.jobs import STREAMS

_FILE_FORMATS = ("parquet", "orc", "csv", "json")


def _read_rules(path: str) -> Rules:
    return Rules(
        **json.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    )


def _inputs(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--input-format", choices=_FILE_FORMATS, default="parquet")
    parser.add_argument(
        "--inbox", help="read deliveries from the text files <inbox>/<feed>/<file>"
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables that the jobs keep"
    )


def _run_clock(parser: ArgumentParser) -> None:
    meaning = "local time of the run; give the same time again to finish or repeat it"
    parser.add_argument(
        "--as-of", required=True, type=datetime.fromisoformat, help=meaning
    )


def _wall_clock(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        default=datetime.now(),
        type=datetime.fromisoformat,
        help="local time, if not now",
    )


def _rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        type=_read_rules,
        default=DEFAULT_RULES,
        help="JSON file of thresholds to change",
    )


def _break_filters(parser: ArgumentParser) -> None:
    parser.add_argument("--priority", nargs="+", choices=labels.PRIORITIES)
    parser.add_argument("--break-type", nargs="+", choices=labels.BREAK_TYPES)
    parser.add_argument("--symbol", nargs="+")
    parser.add_argument("--trade-id", nargs="+")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new folder rather than print its first rows",
    )
    parser.add_argument("--output-format", choices=_FILE_FORMATS, default="parquet")
    parser.add_argument(
        "--rows",
        type=int,
        default=PAGE_SIZE,
        help="how many rows to print, and the size of a page",
    )


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. It leaves the function to call in ``run``."""
    parser = ArgumentParser(
        prog="tieout", description="Reconcile a broker's and an exchange's trades."
    )
    parser.add_argument("--quiet", action="store_true", help="log only warnings")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = subcommands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for add_options in option_groups:
            add_options(added)
        return added

    end_of_day = command(commands.end_of_day, _inputs, _warehouse, _run_clock, _rules)
    end_of_day.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="stop after this step"
    )
    close_day = command(
        commands.close_day, _inputs, _warehouse, _run_clock, _rules, _output
    )
    close_day.add_argument("--page", type=int, default=1)
    command(commands.release, _inputs, _warehouse, _run_clock, _rules)
    back_out = command(commands.back_out, _warehouse, _wall_clock, _rules, _output)
    back_out.add_argument("feed", choices=labels.SOURCES)
    back_out.add_argument(
        "loaded_at", type=datetime.fromisoformat, help="the load's stamp"
    )
    back_out.add_argument(
        "--history",
        help="folder of the raw feeds, as Parquet, for a load that was landed elsewhere",
    )
    command(commands.stage_history, _inputs, _warehouse)
    command(commands.full_build, _inputs, _warehouse, _run_clock, _rules)
    command(commands.merge_load, _inputs, _warehouse, _run_clock, _rules, _output)
    command(commands.backfill_summaries, _inputs, _warehouse, _rules)

    land = command(commands.land, _inputs, _warehouse, _run_clock)
    land.add_argument(
        "--replace",
        action="store_true",
        help="leave only this load in the landing tables",
    )
    command(commands.land_typed, _inputs, _warehouse, _run_clock)
    command(commands.freshness, _warehouse, _wall_clock, _rules, _output)
    command(commands.stage, _warehouse)
    command(commands.publish, _inputs, _warehouse, _wall_clock, _rules)
    command(commands.check, _inputs, _warehouse, _rules, _output)
    failed_rows = command(commands.failed_rows, _inputs, _warehouse, _rules, _output)
    for part in ("--relation", "--column", "--kind"):
        failed_rows.add_argument(part, nargs="+")

    show = command(
        commands.show, _warehouse, _wall_clock, _rules, _break_filters, _output
    )
    show.add_argument("view", choices=VIEWS)
    show.add_argument("--status", nargs="+")
    show.add_argument("--page", type=int, default=1)
    export = command(commands.export, _warehouse, _wall_clock, _break_filters)
    export.add_argument("folder", help="where to put break_report_<date>")
    export.add_argument(
        "--name",
        default="",
        help="a name for this selection, to keep it apart from the day's others",
    )
    manifest = command(commands.manifest, _wall_clock, _output)
    manifest.add_argument("folder")
    manifest.add_argument("names", nargs="+", metavar="NAME")
    command(commands.sql, _warehouse, _rules, _output).add_argument("statement")

    act = command(commands.act, _inputs, _warehouse, _wall_clock)
    act.add_argument("action", type=str.upper, choices=labels.ACTION_TYPES)
    act.add_argument("trade", metavar="TRADE_ID")
    act.add_argument("--actor")
    act.add_argument("--note", help="how the break was resolved")
    act.add_argument(
        "--request-id",
        help="a name for this action, so that a retry does not apply it again",
    )
    command(commands.apply_actions, _inputs, _warehouse, _run_clock)
    command(commands.log_new_breaks, _inputs, _warehouse, _wall_clock)

    stream = command(commands.stream, _inputs, _warehouse, _rules)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running with a batch this often, such as '1 minute'"
    )
    command(commands.release_notices, _warehouse, _wall_clock)
    command(commands.compact, _warehouse)

    query = command(commands.query, _output)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--input", required=True, help="folder of the input tables, as Parquet"
    )
    query.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="local time, for a query that has a clock",
    )
    command(commands.queries)
    return parser
