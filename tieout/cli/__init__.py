"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
from collections.abc import Sequence

from tieout.cli.commands import CommandContext
from tieout.cli.options import build_parser
from tieout.sources.warehouse import OutOfOrderError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status. Results go to standard output and progress to standard error."""
    call = build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tieout").setLevel(
        logging.WARNING if call.quiet else logging.INFO
    )
    try:
        return call.run(call) or 0
    except OutOfOrderError as error:
        raise SystemExit(f"tieout: {error}") from error
