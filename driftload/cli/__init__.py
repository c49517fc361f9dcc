"""Run jobs from a scheduler or shell. Exits with status 1 if a job is rejected or a check fails."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from driftload.cli.commands import COMMANDS
from driftload.errors import DriftloadError
from driftload.scratch import scratch_scope
from driftload.session import build_session
from driftload.sinks.warehouse import DATABASE

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("driftload").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(build_session(args.master), args)
    except DriftloadError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="driftload", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    parser.add_argument(
        "--database", default=DATABASE, help="production's; test adds _test"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument.name, **argument.options)
    return parser
