"""Argument definitions shared by the CLI commands."""

from argparse import ArgumentTypeError
from datetime import datetime
from typing import Any

from driftload.functions.routing import PRODUCTION, TEST
from driftload.operators.binding import BindingMode
from driftload.schema import ChangeStep, add_column, delete_column


class Argument:
    """An argument name and its options for `ArgumentParser.add_argument`."""

    def __init__(self, name: str, **options: Any):
        self.name = name
        self.options = options


def added_column(text: str) -> ChangeStep:
    parts = text.split(":")
    if len(parts) not in (2, 3):
        raise ArgumentTypeError(f"{text!r} is not NAME:TYPE or NAME:TYPE:AFTER")
    return add_column(*parts)


def sample_value(text: str) -> tuple[str, str]:
    name, has_value, value = text.partition("=")
    if not has_value:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


INPUT = Argument("input", help="a folder of CSV files, or ARCHIVE/BUCKET")
OUTPUT = Argument("output", help="the folder of the published tables")
WAREHOUSE = (
    OUTPUT,
    Argument(
        "--environment",
        choices=[PRODUCTION, TEST],
        help="by default the folder decides",
    ),
)
RESULTS = Argument(
    "--results", help="save all rows here as CSV instead of showing some"
)
VER_DATE = Argument("--ver-date", help="the day of the file, as yyyymmdd")
TIME = Argument("time", type=datetime.fromisoformat, help="ISO time, by default in UTC")
BIND = Argument(
    "--bind", type=BindingMode, choices=list(BindingMode), default=BindingMode.NAME
)
ACCUMULATE = Argument(
    "--accumulate", action="store_true", help="a load replaces only its own day"
)
LOAD_OPTIONS = (
    BIND,
    ACCUMULATE,
    Argument(
        "--allow-empty", action="store_true", help="accept a file without records"
    ),
    Argument("--keep-history", action="store_true", help="record the load, for as-of"),
    Argument("--lineage", action="store_true", help="stamp the run's id on every row"),
    Argument("--now", type=datetime.fromisoformat, help="the clock, as ISO time"),
)
_STEP = {"dest": "steps", "action": "append", "default": []}
STEPS = (
    Argument("--add", type=added_column, metavar="NAME:TYPE[:AFTER]", **_STEP),
    Argument("--delete", type=delete_column, metavar="NAME", **_STEP),
)
SAMPLES = Argument(
    "--sample",
    type=sample_value,
    action="append",
    default=[],
    metavar="NAME=VALUE",
    help="a value of an added column, as the supplier will write it",
)
EXPECTED = Argument(
    "--expected", required=True, help="a CSV file of the rows that the load gives"
)
