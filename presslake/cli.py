"""Command-line interface: ``python -m presslake JOB DATA_DIR [--out-dir DIR] [options]``.

Options are generated from each job's function signature, so ``JOB --help`` is always up to date.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from presslake import (
    documents,
    estimates,
    graph,
    marts,
    plans,
    reports,
    search,
    streaming,
    warehouse,
)
from presslake.session import build_session

JOB_PACKAGES = (
    reports,
    warehouse,
    documents,
    marts,
    search,
    graph,
    streaming,
    estimates,
    plans,
)

Jobs = dict[str, Callable[..., DataFrame]]

_CONVERTERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    float: float,
    int: int,
    str: str,
}


def discover_jobs() -> Jobs:
    """Return all job functions keyed by name."""
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }


def build_parser(offered: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="presslake", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="a new folder to write the whole result to instead"
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the job specified on the command line and print or save its result."""
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    name = options.pop("job")
    num_rows = options.pop("show")
    save_dir = options.pop("save")
    logging.basicConfig()
    logging.getLogger("presslake").setLevel(logging.INFO)
    result = offered[name](build_session(f"presslake {name}"), **options)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(num_rows, truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if get_origin(annotation) is Callable:
        return
    value_type = (get_args(annotation) or [annotation])[0]
    kwargs: dict[str, Any] = {"type": _CONVERTERS[value_type]}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "*"
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            metavar=(
                "SECONDS" if value_type is timedelta else value_type.__name__.upper()
            ),
            help="default: %(default)s",
            **kwargs,
        )
