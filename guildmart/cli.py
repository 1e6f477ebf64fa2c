"""Command-line interface: ``python -m guildmart <job> --data <location> ...``, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame

from guildmart.catalog import OPERATIONS, jobs
from guildmart.session import build_session

_OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(offered: Iterable[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, defaulting to all warehouse and mart jobs."""
    parser = argparse.ArgumentParser("guildmart", description="Run a job on Spark.")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in offered or (*OPERATIONS, *jobs().values()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, offered: Iterable[Callable] = ()) -> None:
    """Run a job and either preview its result or save it in full as Parquet."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("guildmart").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "on_stage"):
            continue
        is_required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_OPTION_TYPES.get(hints[name], str),
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                None
                if is_required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    parser.set_defaults(job=job)
